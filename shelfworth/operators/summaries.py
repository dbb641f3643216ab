"""Summary statistics and percentiles for numeric columns, computed in one pass per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfworth.operators.frames import union_with_labels
from shelfworth.operators.ranking import value_at, rank_distinct_values

# Percentiles reported by the basic, standard and concentration summaries, respectively.
QUARTILES = (25, 50, 75)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
TAIL_PERCENTILES = (*PERCENTILES, 99.9)

# percentile_approx returns an observed value with a rank error of at most n / accuracy.
_PERCENTILE_ACCURACY = 20_000
_ID_COLUMNS = ("steamid", "groupid", "appid")


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding ID columns."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name not in _ID_COLUMNS]


def _build_statistic_exprs(column: str, percentiles: Sequence[float]) -> dict[str, str]:
    """Build SQL aggregate expressions keyed by label. All percentiles share one sketch."""
    value_expr = f"CAST(`{column}` AS DOUBLE)"
    fractions = ", ".join(f"{percentile / 100:.10f}D" for percentile in percentiles)
    sketch_expr = (
        f"percentile_approx({value_expr}, array({fractions}), {_PERCENTILE_ACCURACY})"
    )
    return {
        "count": f"count({value_expr})",
        "mean": f"avg({value_expr})",
        "stddev": f"stddev_samp({value_expr})",
        "min": f"min({value_expr})",
        "max": f"max({value_expr})",
        **{
            f"{percentile:g}%": f"{sketch_expr}[{i}]"
            for i, percentile in enumerate(percentiles)
        },
    }


def _build_summary(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[float],
    labels: Sequence[str] = (),
) -> DataFrame:
    stat_exprs = {
        column: _build_statistic_exprs(column, percentiles) for column in columns
    }
    row_exprs = []
    for label in labels or stat_exprs[columns[0]]:
        field_exprs = [
            f"CAST({stat_exprs[name][label]} AS DOUBLE) AS `{name}`" for name in columns
        ]
        row_exprs.append(f"struct('{label}' AS summary, {', '.join(field_exprs)})")
    return df.selectExpr(f"array({', '.join(row_exprs)}) AS summary").selectExpr(
        "inline(summary)"
    )


def summarize_basic(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per statistic: count, mean, sample stddev, min, quartiles and max."""
    labels = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
    return _build_summary(df, columns or get_measure_columns(df), QUARTILES, labels)


def summarize_percentiles(
    df: DataFrame,
    columns: Sequence[str] = (),
    percentiles: Sequence[float] = PERCENTILES,
) -> DataFrame:
    """Return one row per statistic: count, mean, sample stddev, min, max, then percentiles."""
    return _build_summary(df, columns or get_measure_columns(df), percentiles)


def profile_measures(
    datasets: Mapping[str, DataFrame], percentiles: Sequence[float] = TAIL_PERCENTILES
) -> DataFrame:
    """Return one row per dataset and measure, with one column per statistic."""
    aliases = ["n", "mean", "stddev", "min_value", "max_value"]
    aliases += [f"p{percentile:g}".replace(".", "_") for percentile in percentiles]
    profiles = {}
    for dataset, df in datasets.items():
        row_exprs = []
        for measure in get_measure_columns(df):
            field_exprs = map(
                "{} AS {}".format,
                _build_statistic_exprs(measure, percentiles).values(),
                aliases,
            )
            row_exprs.append(
                f"struct('{measure}' AS measure, {', '.join(field_exprs)})"
            )
        aggregated = df.selectExpr(f"array({', '.join(row_exprs)}) AS measures")
        profiles[dataset] = aggregated.selectExpr("inline(measures)")
    return union_with_labels("dataset", profiles)


def summarize_prices(prices: DataFrame) -> DataFrame:
    """Return one row with the non-null count, null count and distribution of ``Price``."""
    stat_exprs = _build_statistic_exprs("Price", QUARTILES)
    return prices.selectExpr(
        "count(Price) AS priced",
        "count_if(Price IS NULL) AS unpriced",
        f"{stat_exprs['mean']} AS mean",
        f"{stat_exprs['stddev']} AS stddev",
        f"{stat_exprs['min']} AS min_value",
        *(f"{stat_exprs[f'{quartile}%']} AS p{quartile}" for quartile in QUARTILES),
        f"{stat_exprs['max']} AS max_value",
    )


def summarize_array_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize lengths and distinct IDs per array column; ``tables`` is keyed by column name."""
    arrays_by_column = {
        name: table.selectExpr(f"`{name}` AS ids") for name, table in tables.items()
    }
    arrays = union_with_labels("list_column", arrays_by_column)
    length_stats = (
        rank_distinct_values(
            arrays.withColumn("length", F.size("ids")), "length", ["list_column"]
        )
        .groupBy("list_column")
        .agg(
            F.expr("sum(ties) AS lists"),
            F.expr("sum(value * ties) AS elements"),
            F.expr(f"bigint({value_at(0.5)}) AS median_length"),
            F.expr("bigint(max(value)) AS max_length"),
        )
    )
    distinct_counts = (
        arrays.selectExpr("list_column", "explode(ids) AS id")
        .groupBy("list_column")
        .agg(F.expr("count(DISTINCT id) AS distinct_elements"))
    )
    column_names = F.explode(F.lit(list(tables))).alias("list_column")
    return (
        arrays.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(length_stats, "list_column", "left")
        .join(distinct_counts, "list_column", "left")
        .selectExpr(
            "list_column",
            "coalesce(lists, 0) AS lists",
            "coalesce(elements, 0) AS elements",
            "coalesce(distinct_elements, 0) AS distinct_elements",
            "elements / lists AS mean_length",
            "median_length",
            "max_length",
        )
    )
