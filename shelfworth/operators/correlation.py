"""Correlations between spending and activity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import Literal

from pyspark.sql import DataFrame

from shelfworth.joins import skew_aware_join
from shelfworth.operators.frames import drop_incomplete, union_with_labels
from shelfworth.operators.ranking import rank_distinct_values
from shelfworth.sources.scratch import materialize

ACCOUNT_MEASURES = ("NumberOfGamesOwned", "NetWorth", "TotalPlayTime")


def pearson_sql(x: str, y: str, predicate: str = "true") -> str:
    """Build a SQL aggregate for the Pearson correlation over rows where both values are non-null.

    The result is null if either column is constant. In that case, Spark's ``corr`` raises under
    ANSI mode or returns a ratio of rounding errors.
    """
    filter_sql = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL AND {predicate})"
    has_variance = " AND ".join(
        f"min({column}) {filter_sql} < max({column}) {filter_sql}" for column in (x, y)
    )
    stddev_product = " * ".join(
        f"stddev_pop({column}) {filter_sql}" for column in (x, y)
    )
    return f"if({has_variance}, try_divide(covar_pop({x}, {y}) {filter_sql}, {stddev_product}), NULL)"


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``x, y, n, corr`` for each column pair in one pass, excluding nulls pairwise."""
    structs_sql = ", ".join(
        f"struct('{x}' AS x, '{y}' AS y, count({x}, {y}) AS n, {pearson_sql(x, y)} AS corr)"
        for x, y in pairs
    )
    columns = dict.fromkeys(column for pair in pairs for column in pair)
    values = df.selectExpr(
        *(f"CAST({column} AS DOUBLE) AS {column}" for column in columns)
    )
    return values.selectExpr(f"array({structs_sql}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def compute_group_correlations(group_stats: DataFrame) -> DataFrame:
    """Correlate group size with the three member averages, excluding groups with any null."""
    mean_columns = (
        "AverageMemberNetWorth",
        "AverageNumberOfGames",
        "AverageTotalPlayTime",
    )
    return compute_correlations(
        drop_incomplete(group_stats), [("NumberOfMembers", y) for y in mean_columns]
    )


def compute_playtime_correlations(
    accounts: DataFrame, nulls: Literal["zero", "pairwise"] = "zero"
) -> DataFrame:
    """Correlate library size and net worth with playtime.

    Nulls are filled with zero or excluded pairwise, depending on ``nulls``.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError(f"nulls must be 'zero' or 'pairwise', not {nulls!r}")
    if nulls == "zero":
        accounts = accounts.fillna(0, list(ACCOUNT_MEASURES))
    pairs = [("NumberOfGamesOwned", "TotalPlayTime"), ("NetWorth", "TotalPlayTime")]
    return compute_correlations(accounts, pairs)


def compute_all_correlations(group_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Union the group and playtime correlations, labeled by a ``dataset`` column."""
    results = {
        "groups": compute_group_correlations(group_stats),
        "accounts": compute_playtime_correlations(accounts),
    }
    return union_with_labels("dataset", results)


def compute_net_worth_correlations(users: DataFrame) -> DataFrame:
    """Correlate net worth with groups, games and playtime, excluding users with any null."""
    activity_columns = ("NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime")
    return compute_correlations(
        drop_incomplete(users), [("NetWorth", y) for y in activity_columns]
    )


def compute_rank_correlations(
    df: DataFrame, columns: Sequence[str] = ACCOUNT_MEASURES
) -> DataFrame:
    """Compute Pearson and Spearman correlations for all column pairs, excluding nulls pairwise.

    Tied values share their mean rank. Reads ``df`` twice.
    """
    pairs = list(combinations(columns, 2))
    stack_args = ", ".join(
        f"{i}, double({x}), double({y})" for i, (x, y) in enumerate(pairs)
    )
    points = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    ).dropna()
    unpivoted = points.unpivot("pair", ["x", "y"], "side", "number")
    ranks = materialize(
        rank_distinct_values(unpivoted, "number", ["pair", "side"]).selectExpr(
            "pair", "side", "value", "(below + 1 + upto) / 2 AS rank"
        )
    )
    for side in ("x", "y"):
        side_ranks = ranks.filter(f"side = '{side}'")
        rank_lookup = side_ranks.selectExpr(
            "pair", f"value AS {side}", f"rank AS {side}_rank"
        )
        points = skew_aware_join(points, rank_lookup, ["pair", side])
    structs_sql = ", ".join(
        f"struct('{x}' AS x, '{y}' AS y, count_if(pair = {i}) AS n, "
        f"{pearson_sql('x', 'y', f'pair = {i}')} AS pearson, "
        f"{pearson_sql('x_rank', 'y_rank', f'pair = {i}')} AS spearman)"
        for i, (x, y) in enumerate(pairs)
    )
    return points.selectExpr(f"array({structs_sql}) AS pairs").selectExpr(
        "inline(pairs)"
    )
