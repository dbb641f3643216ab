"""Exact ranks, quantiles and top-k rows, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale buckets, each about 6% wide. Bucket IDs are monotonic in the value and need no sampling,
# and the entire 64-bit range maps to fewer than 1,400 buckets.
_LOG_BUCKET_EXPR = "signum(value) * floor(16 * log1p(abs(CAST(value AS DOUBLE))))"


def rank_distinct_values(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), money: bool = False
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its exact rank range in the group.

    ``ties`` counts the rows with that value, which occupy ascending ranks ``below + 1`` to ``upto``
    among the group's ``n`` non-null values. Null gets an unranked row. With ``money``, ``sum_upto``
    is the cumulative sum up to and including this value, and ``total`` is the group total.

    Ties are aggregated before the shuffle, so a very frequent value becomes one row. Running totals
    are then computed independently per log-scale bucket (``slab``), starting from an offset row
    that holds the totals of all preceding buckets.
    """
    measures = {"upto": ("n", "BIGINT", "if(value IS NULL, 0, ties)")}
    if money:
        measures["sum_upto"] = ("total", "DECIMAL(38,2)", "coalesce(value * ties, 0)")
    measure_exprs = [
        f"CAST({amount} AS {sql_type}) AS {name}"
        for name, (_, sql_type, amount) in measures.items()
    ]
    value_counts = (
        df.groupBy(*group_cols, F.col(column).alias("value"))
        .agg(F.expr("count(*) AS ties"))
        .selectExpr("*", f"{_LOG_BUCKET_EXPR} AS slab", *measure_exprs)
    )

    offset_exprs, window_exprs = [], {}
    running_window = (
        Window.partitionBy(*group_cols, "slab")
        .orderBy(F.expr("ties IS NOT NULL"), "value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for name, (total_col, sql_type, _) in measures.items():
        sum_args = f"CAST(0 AS {sql_type}), (a, b) -> a + b"
        offset_exprs.append(
            f"aggregate(slice(slabs.{name}, 1, i), {sum_args}) AS {name}"
        )
        window_exprs[name] = F.sum(name).over(running_window)
        window_exprs[total_col] = F.first(total_col).over(running_window)
    bucket_offsets = (
        value_counts.groupBy(*group_cols, "slab")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("slab", *measures))).alias("slabs"),
            *(
                F.sum(name).alias(total_col)
                for name, (total_col, _, _) in measures.items()
            ),
        )
        .selectExpr(
            "*",
            f"inline(transform(slabs, (s, i) -> struct(s.slab AS slab, {', '.join(offset_exprs)})))",
        )
        .drop("slabs")
    )
    return (
        value_counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(window_exprs)
        .filter("ties IS NOT NULL")
        .withColumn("upto", F.expr("if(value IS NULL, NULL, upto)"))
        .withColumn("below", F.expr("upto - ties"))
        .drop("slab")
    )


def build_quantile_predicate(rank_col: str, fraction: float) -> str:
    """Build a SQL predicate for ``rank_col >= fraction * n`` that avoids rounding errors.

    Applies to the output of ``rank_distinct_values``. Use ``upto`` to match values at or above the
    quantile, and ``below`` to match values strictly above it.
    """
    exact_fraction = Fraction(str(fraction))
    if not 0 < exact_fraction <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, not {fraction}")
    return (
        f"({rank_col} * {exact_fraction.denominator} >= n * {exact_fraction.numerator})"
    )


def value_at(fraction: float) -> str:
    """Build a SQL aggregate for the value at ascending rank ``ceil(fraction * n)``.

    Applies to the output of ``rank_distinct_values``.
    """
    return f"min(if({build_quantile_predicate('upto', fraction)}, value, NULL))"


def compute_medians(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact lower ``median`` of each group."""
    return (
        rank_distinct_values(df, column, group_cols)
        .groupBy(*group_cols)
        .agg(F.expr(f"{value_at(0.5)} AS median"))
    )


def quantile_breaks(
    df: DataFrame, column: str, fractions: Sequence[float], relative_error: float = 0.0
) -> DataFrame:
    """Return quantiles as ``prob, value`` rows, without interpolation and ignoring nulls.

    Quantiles are exact by default. A nonzero ``relative_error`` uses a one-pass approximate sketch.
    """
    if relative_error:
        quantiles_expr = F.percentile_approx(
            column, list(fractions), int(1 / relative_error + 0.5)
        )
    else:
        df = rank_distinct_values(df, column)
        quantiles_expr = F.expr(f"array({', '.join(map(value_at, fractions))})")
    probabilities = F.posexplode(
        F.lit([float(fraction) for fraction in fractions])
    ).alias("i", "prob")
    quantiles = df.agg(quantiles_expr.alias("found")).select(probabilities, "found")
    return quantiles.selectExpr("prob", "found[i] AS value")


def compute_exact_quantiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> list:
    """Return exact quantiles as Python values for use as thresholds. Triggers a Spark job."""
    ranked_values = rank_distinct_values(df, column)
    return list(ranked_values.selectExpr(*map(value_at, fractions)).first())


def get_top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups do not skew
    the final stage.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {k:d}")


def with_running_totals(
    df: DataFrame, group_col: str, bucket_col: str, order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the group's exclusive running total of ``amount``, by bucket then ``order``.

    Rows are summed within each bucket, and buckets within each group, so a task only needs one
    bucket of a group, or one row per bucket. Reads ``df`` twice.
    """
    group_window = Window.partitionBy(group_col).orderBy(bucket_col)
    bucket_offsets = (
        df.groupBy(group_col, bucket_col)
        .agg(F.sum(amount).alias("total"))
        .select(
            group_col,
            bucket_col,
            (F.sum("total").over(group_window) - F.col("total")).alias("base"),
        )
    )
    bucket_window = Window.partitionBy(group_col, bucket_col).orderBy(*order)
    bucket_prefix_sum = (
        F.sum(amount).over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - amount
    )
    # The window needs this shuffle anyway, so a broadcast would only cost memory.
    joined = df.join(bucket_offsets.hint("merge"), [group_col, bucket_col])
    return joined.withColumn("before", F.col("base") + bucket_prefix_sum).drop("base")
