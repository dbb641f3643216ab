"""Genre breakdowns of player libraries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import money_mean
from shelfworth.functions.text import genre_label
from shelfworth.joins import join_catalog, skew_aware_join, repartition_by_size
from shelfworth.operators.apps import compute_app_totals
from shelfworth.operators.catalog import compute_app_values, get_distinct_genres
from shelfworth.operators.frames import collect_repeated_list, strip_column_spaces
from shelfworth.operators.players import with_country
from shelfworth.operators.ranking import get_top_k
from shelfworth.schemas import GENRE_COLUMNS, DEFAULT_GENRES

# 2**14 HyperLogLog registers give a standard error of about 0.8% in 8 KB.
_SKETCH_BITS = 14
_LIST_COLUMNS = ("steamid", "NumberOfGamesOwned", "Games")
# List aggregation sorts rows along with all their genre columns, so wider rows need smaller tasks.
_MAX_CELLS_PER_AGGREGATION = 50


def _compute_label_weights(apps: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the weight of one ownership row for each catalog app and genre label."""
    label_counts = genres.groupBy(
        "appid", genre_label("genre").alias("genre_label")
    ).count()
    return label_counts.join(compute_app_values(apps), "appid").selectExpr(
        "appid", "genre_label", "count * weight AS weight"
    )


def player_library(
    games: DataFrame, apps: DataFrame, genres: DataFrame | None = None
) -> DataFrame:
    """Return each player's ascending ``Games`` list and its length, ``NumberOfGamesOwned``.

    An app appears as many times as ``players.compute_player_totals`` counts it: once per genre
    row when ``genres`` is provided.
    """
    return _aggregate_libraries(games, compute_app_values(apps, genres), cells=[])


def _aggregate_libraries(
    games: DataFrame, app_weights: DataFrame, cells: Sequence[str]
) -> DataFrame:
    """Build each player's list columns and sum the ``cells`` columns in one scan of ``games``.

    Duplicate rows are aggregated first, so the catalog size bounds a player's rows in a task.
    They are counted after a shuffle, since map-side aggregation would have to hold every distinct
    row of an input split. The wide catalog rows are joined only after the last shuffle.
    """
    keys = ["steamid", "appid"]
    copy_counts = (
        repartition_by_size(games.select(keys), keys)
        .groupBy(keys)
        .agg(F.expr("count(*) AS copies"))
    )
    sum_exprs = (F.expr(f"sum(copies * {column}) AS {column}") for column in cells)
    width_factor = max(1, len(cells) / _MAX_CELLS_PER_AGGREGATION)
    return (
        join_catalog(
            repartition_by_size(copy_counts, ["steamid"], width_factor), app_weights
        )
        .groupBy("steamid")
        .agg(
            collect_repeated_list("appid", "int(copies * weight)").alias("Games"),
            *sum_exprs,
        )
        .selectExpr(
            "steamid", "bigint(size(Games)) AS NumberOfGamesOwned", "Games", *cells
        )
    )


def _pivot_app_genres(
    apps: DataFrame, genres: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Pivot genre weights into one column per label for each catalog app that has a genre."""
    position = F.array_position(
        F.lit(list(labels)).cast("array<string>"), F.col("genre_label")
    )
    pivot_sql = ", ".join(
        f"sum(if(position = {i + 1}, weight, 0))" for i in range(len(labels))
    )
    return (
        _compute_label_weights(apps, genres)
        .withColumn("position", position)
        .groupBy("appid")
        .agg(F.expr(f"struct({pivot_sql}) AS cells"))
        .select("appid", "cells.*")
    )


def _rename_genre_columns(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rename the trailing columns to their genre labels.

    Empty labels and case-insensitive name collisions get a numbered name, with the default genres
    taking precedence. The original label is stored in column metadata, which Parquet preserves.
    """
    leading_columns = counts.columns[: len(counts.columns) - len(labels)]
    default_labels = set(labels) & set(GENRE_COLUMNS)
    used_names = {"", *map(str.lower, (*_LIST_COLUMNS, *default_labels))}
    label_names = set(map(str.lower, labels))
    names, original_labels = [], {}
    for position, label in enumerate(labels, start=1):
        name = label
        if label not in default_labels and label.lower() in used_names:
            name = f"genre_{position}"
            while name in label_names:
                name += "_"
            original_labels[name] = label
        used_names.add(label.lower())
        names.append(name)
    counts = counts.toDF(*leading_columns, *names)
    for name, label in original_labels.items():
        counts = counts.withMetadata(name, {"genre_label": label})
    return counts


def get_genre_columns(df: DataFrame) -> dict[str, str]:
    """Map each genre label in a ``player_games_and_genres`` result to its quoted column name."""
    return {
        field.metadata.get("genre_label", field.name): "`"
        + field.name.replace("`", "``")
        + "`"
        for field in df.schema
        if field.name not in _LIST_COLUMNS
    }


def count_player_games_by_genre(
    games: DataFrame,
    apps: DataFrame,
    genres: DataFrame,
    columns: Sequence[str] = GENRE_COLUMNS,
) -> DataFrame:
    """Count games per label in ``columns`` for each player who owns a game with any genre.

    Pivoting the catalog is cheap, and leaves only a sum to compute over the ownership rows.
    """
    genre_weights = _pivot_app_genres(apps, genres, columns)
    sums_sql = ", ".join(f"sum({column})" for column in genre_weights.columns[1:])
    counts = (
        join_catalog(games, genre_weights)
        .groupBy("steamid")
        .agg(F.expr(f"struct({sums_sql}) AS cells"))
    )
    return _rename_genre_columns(counts.select("steamid", "cells.*"), columns)


def player_games_and_genres(
    games: DataFrame,
    apps: DataFrame,
    genres: DataFrame,
    columns: Sequence[str] = GENRE_COLUMNS,
    once_per_game: bool = False,
) -> DataFrame:
    """Return the combined columns of ``player_library`` and ``count_player_games_by_genre``.

    Genres outside ``columns`` count toward the list but get no column. Use ``genre_crosstab``
    for counts of all genres.
    """
    pivoted = _pivot_app_genres(apps, genres, columns)
    app_weights = compute_app_values(apps, None if once_per_game else genres).join(
        pivoted, "appid", "left"
    )
    return _rename_genre_columns(
        _aggregate_libraries(games, app_weights.fillna(0), pivoted.columns[1:]), columns
    )


def sum_genre_columns(df: DataFrame) -> DataFrame:
    """Summarize each genre column of ``player_games_and_genres`` as a row with its position."""
    columns = get_genre_columns(df)
    counts = F.array(*map(F.expr, columns.values())).cast("array<bigint>")
    totals = (
        df.select(F.posexplode(counts))
        .groupBy("pos")
        .agg(
            F.expr("count_if(col > 0) AS players"),
            F.expr("count_if(col = 0) AS zero_players"),
            F.expr("sum(col) AS game_count"),
            F.expr("max(col) AS max_count"),
        )
    )
    label = (
        F.lit(list(columns)).cast("array<string>")[F.col("pos")].alias("genre_label")
    )
    return totals.select(label, F.expr("pos + 1 AS position"), *totals.columns[1:])


def _get_owned_labels(games: DataFrame, label_weights: DataFrame) -> DataFrame:
    owned_labels = label_weights.join(
        games.select("appid").distinct(), "appid", "left_semi"
    )
    return owned_labels.select("genre_label").distinct()


def discover_genre_columns(
    games: DataFrame, apps: DataFrame, genres: DataFrame
) -> list[str]:
    """Return the genre labels of all owned apps in byte order, for use as ``columns``."""
    max_columns = int(games.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = _get_owned_labels(games, _compute_label_weights(apps, genres)).take(
        max_columns + 1
    )
    labels = sorted((row.genre_label for row in rows), key=str.encode)
    if len(labels) > max_columns:
        raise ValueError(
            f"over {max_columns} genres cannot be columns; use genre_crosstab"
        )
    return labels


def genre_crosstab(games: DataFrame, apps: DataFrame, genres: DataFrame) -> DataFrame:
    """Count games per player and genre label in long format, zero-filled for all owned genres."""
    label_weights = _compute_label_weights(apps, genres)
    all_labels = (
        _get_owned_labels(games, label_weights)
        .agg(F.collect_set("genre_label"))
        .scalar()
    )
    return (
        join_catalog(games.select("steamid", "appid"), label_weights)
        .groupBy("steamid", "genre_label")
        .agg(F.expr("sum(weight) AS games"))
        .groupBy("steamid")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(genre_label, games))) AS games"
            )
        )
        .select("steamid", "games", F.explode(all_labels).alias("genre_label"))
        .selectExpr(
            "steamid", "genre_label", "coalesce(games[genre_label], 0) AS game_count"
        )
    )


def compute_genre_counts(
    games: DataFrame, apps: DataFrame, genres: DataFrame
) -> DataFrame:
    """Aggregate copies, apps, owners, value and play time by genre for apps in the catalog."""
    catalog_genres = get_distinct_genres(genres).join(
        apps.select("appid").distinct(), "appid"
    )
    totals = (
        join_catalog(compute_app_totals(games, apps), catalog_genres)
        .groupBy("genre")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS apps"),
            F.expr("sum(total_value) AS total_value"),
            F.expr("sum(total_playtime) AS total_playtime"),
        )
    )
    owner_counts = (
        join_catalog(games, catalog_genres)
        .groupBy("genre")
        .agg(F.expr("count(DISTINCT steamid) AS owners"))
    )
    return totals.join(owner_counts, "genre").select(
        "genre", "copies", "apps", "owners", "total_value", "total_playtime"
    )


def get_top_apps_per_genre(
    games: DataFrame, apps: DataFrame, genres: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` priced apps in each genre by total library value."""
    priced_apps = compute_app_totals(games, apps).filter("total_value IS NOT NULL")
    apps_with_genre = join_catalog(priced_apps, get_distinct_genres(genres))
    top_apps = get_top_k(
        apps_with_genre, ["genre"], [F.desc("total_value"), "appid"], k
    )
    return top_apps.select("genre", "position", "appid", "copies", "total_value")


def get_top_genre(columns: Mapping[str, str]) -> Column:
    """Return the genre label with the highest count, or ``none`` if all counts are 0.

    ``columns`` is a mapping from ``get_genre_columns``. Ties go to the first label in byte order.
    """
    labels = ["none", *sorted(columns, key=str.encode)]
    counts_sql = f"array({', '.join(['0L', *map(columns.get, labels[1:])])})"
    return F.lit(labels)[
        F.expr(f"array_position({counts_sql}, array_max({counts_sql})) - 1")
    ]


def aggregate_worth_by_top_genre(
    genre_profiles: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate account counts, net worth and play time by each player's top genre."""
    top_genre = get_top_genre(get_genre_columns(genre_profiles))
    player_top_genres = genre_profiles.select("steamid", top_genre.alias("top_genre"))
    return (
        skew_aware_join(accounts, player_top_genres, "steamid")
        .groupBy("top_genre")
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr("sum(NetWorth) AS total_worth"),
            money_mean(F.sum("NetWorth"), F.count("NetWorth")).alias("mean_worth"),
            F.expr("avg(TotalPlayTime) AS mean_playtime"),
        )
    )


def pivot_genre_copies_by_country(
    games: DataFrame, genres: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count ownership rows per country, with one column for each default genre."""
    games_with_country = with_country(games.select("steamid", "appid"), profiles)
    games_with_genre = join_catalog(games_with_country, get_distinct_genres(genres))
    pivoted = (
        games_with_genre.groupBy("country").pivot("genre", list(DEFAULT_GENRES)).count()
    )
    return strip_column_spaces(pivoted.fillna(0))


def estimate_genre_audience(
    games: DataFrame, genres: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute exact copy counts and approximate owner counts over a genre and country cube.

    A null dimension marks a total across its values. HyperLogLog sketches are built from the rows
    only at the finest grain, then merged for the totals.
    """
    games_with_country = with_country(games.select("steamid", "appid"), profiles)
    return (
        join_catalog(games_with_country, get_distinct_genres(genres))
        # Sketch aggregation sorts by the grouping key, which is twice as fast on a single integer.
        .groupBy(F.xxhash64("genre", "country"))
        .agg(
            F.expr("first(genre) AS genre"),
            F.expr("first(country) AS country"),
            F.expr("count(*) AS copies"),
            F.expr(f"hll_sketch_agg(steamid, {_SKETCH_BITS}) AS sketch"),
        )
        .cube("genre", "country")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(copies)) AS owners"
            ),
        )
    )
