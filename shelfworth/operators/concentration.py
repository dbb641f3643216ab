"""Concentration of net worth across accounts.

Each report is one aggregation over the ranked distinct net worth values (see ``ranking``). A
value's rank determines which side of a quantile it falls on, so boundaries and segments are exact
and need only one scan of the input. Accounts with a null net worth count as users but belong to
no segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import MONEY_TYPE, safe_ratio
from shelfworth.joins import skew_aware_join
from shelfworth.operators.ranking import (
    build_quantile_predicate,
    value_at,
    rank_distinct_values,
)

# Net worth quantiles used to split accounts into tails and bands.
TAIL_FRACTIONS = (0.25, 0.5, 0.75, 0.9, 0.93, 0.95, 0.97, 0.99, 0.999)
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
SHARE_COLUMNS = (
    "NumberOfUsers",
    "TotalNetWorth",
    "PercentOfUsers",
    "PercentOfNetWorth",
)

# A segment pairs the SQL for its label columns with a SQL predicate on the ranked values.
_Segment = tuple[str, str]


def _compute_segment_shares(
    accounts: DataFrame, segments: Iterable[_Segment]
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct({labels_sql}, "
        f"coalesce(sum(ties) FILTER (WHERE {predicate}), 0) AS NumberOfUsers, "
        f"sum(amount) FILTER (WHERE {predicate}) AS TotalNetWorth)"
        for labels_sql, predicate in segments
    )
    return (
        rank_distinct_values(
            accounts.selectExpr(f"CAST(NetWorth AS {MONEY_TYPE}) AS worth"), "worth"
        )
        .selectExpr("*", "value * ties AS amount")
        .selectExpr(
            f"array({structs_sql}) AS segments",
            "coalesce(sum(ties), 0) AS AllUsers",
            "sum(amount) AS AllNetWorth",
        )
        .selectExpr("inline(segments)", "AllUsers", "AllNetWorth")
        .withColumn(
            "PercentOfUsers", safe_ratio(F.col("NumberOfUsers"), F.col("AllUsers"))
        )
        .withColumn(
            "PercentOfNetWorth",
            safe_ratio(F.col("TotalNetWorth"), F.col("AllNetWorth")),
        )
    )


def _bottom_segment(fraction: float) -> _Segment:
    label = f"'Bottom: {100 * fraction:.1f}' AS Percentile"
    return (
        f"{label}, {value_at(fraction)} AS BreakValue",
        f"NOT {build_quantile_predicate('upto', fraction)}",
    )


def _top_segment(fraction: float) -> _Segment:
    label = f"'Top: {100 * (1 - fraction):.1f}' AS Percentile"
    return f"{label}, {value_at(fraction)} AS BreakValue", build_quantile_predicate(
        "below", fraction
    )


def compute_net_worth_totals(accounts: DataFrame) -> DataFrame:
    """Return one row of totals. Its two shares are 100, whereas segment shares are fractions."""
    return accounts.selectExpr(
        "count(*) AS NumberOfUsers",
        "sum(NetWorth) AS TotalNetWorth",
        "100D AS PercentOfUsers",
        "100D AS PercentOfNetWorth",
        "'AllUsers' AS Percentile",
    )


def compute_bottom_shares(
    accounts: DataFrame, fractions: Sequence[float] = TAIL_FRACTIONS
) -> DataFrame:
    """Compute counts, totals and fractional shares for accounts strictly below each quantile."""
    return _compute_segment_shares(accounts, map(_bottom_segment, fractions)).select(
        *SHARE_COLUMNS, "Percentile"
    )


def compute_top_shares(
    accounts: DataFrame, fractions: Sequence[float] = TAIL_FRACTIONS
) -> DataFrame:
    """Compute counts, totals and fractional shares for accounts strictly above each quantile."""
    return _compute_segment_shares(accounts, map(_top_segment, fractions)).select(
        *SHARE_COLUMNS, "Percentile"
    )


def compute_tail_shares(
    accounts: DataFrame, fractions: Sequence[float] = TAIL_FRACTIONS
) -> DataFrame:
    """Compute each quantile's value and both tail shares. Accounts equal to it are in neither."""
    tails = [
        build_segment(fraction)
        for fraction in fractions
        for build_segment in (_bottom_segment, _top_segment)
    ]
    return _compute_segment_shares(accounts, tails).select(
        "Percentile", "BreakValue", *SHARE_COLUMNS, "AllUsers", "AllNetWorth"
    )


def decile_shares(accounts: DataFrame) -> DataFrame:
    """Compute shares for ten bands: zero to the first decile, between deciles, and above the ninth.

    Bounds are inclusive, so accounts on a boundary fall in several bands. The first band excludes
    negative net worth.
    """

    def build_band(label: str, bounds: Sequence[float], predicate: str) -> _Segment:
        amounts_sql = " || ' to ' || ".join(
            f"CAST({value_at(bound)} AS STRING)" for bound in bounds
        )
        return f"'{label}' AS Grouping, {amounts_sql} AS DollarAmount", predicate

    bands = [
        build_band(
            "10%", [0.1], f"value >= 0 AND NOT {build_quantile_predicate('below', 0.1)}"
        )
    ]
    for low, high in zip(DECILES, DECILES[1:]):
        in_range = f"{build_quantile_predicate('upto', low)} AND NOT {build_quantile_predicate('below', high)}"
        bands.append(build_band(f"{low} to {high}", [low, high], in_range))
    bands.append(build_band("90% - 100", [0.9], build_quantile_predicate("below", 0.9)))
    return _compute_segment_shares(accounts, bands).select(
        "Grouping", "DollarAmount", *SHARE_COLUMNS
    )


def decile_shares_disjoint(accounts: DataFrame) -> DataFrame:
    """Compute shares for ten disjoint ``(lower, upper]`` decile bands, so shares are additive."""
    bands = []
    for band_number, (low, high) in enumerate(
        zip((None, *DECILES), (*DECILES, None)), start=1
    ):
        lower, upper = (
            value_at(bound) if bound else f"CAST(NULL AS {MONEY_TYPE})"
            for bound in (low, high)
        )
        above_lower = build_quantile_predicate("below", low) if low else "true"
        above_upper = build_quantile_predicate("below", high) if high else "false"
        labels_sql = (
            f"{band_number} AS band, {lower} AS lower_break, {upper} AS upper_break"
        )
        bands.append((labels_sql, f"{above_lower} AND NOT {above_upper}"))
    shares = _compute_segment_shares(accounts, bands)
    return shares.select("band", "lower_break", "upper_break", *SHARE_COLUMNS)


def rank_players_by_worth(net_worth: DataFrame) -> DataFrame:
    """Rank players with a non-null net worth in descending order.

    Includes the share of players below each player and the total net worth at or above theirs.
    Tied players get the same three values. Reads ``net_worth`` twice.
    """
    ranks = rank_distinct_values(net_worth, "NetWorth", money=True).selectExpr(
        "value AS NetWorth",
        "n - upto + 1 AS worth_rank",
        "try_divide(below, n) AS share_below",
        "total - sum_upto + value * ties AS worth_at_or_above",
    )
    return skew_aware_join(net_worth.select("steamid", "NetWorth"), ranks, "NetWorth")


def lorenz_curve(net_worth: DataFrame) -> DataFrame:
    """Compute cumulative net worth at each ascending percentile, and the Gini coefficient."""
    next_cutoff = "((100 * (below + 1) + n - 1) DIV n * n DIV 100)"
    contains_cutoff = f"value IS NOT NULL AND {next_cutoff} <= upto"
    step_sql = "get(filter(cut_steps, step -> step.below < players AND players <= step.upto), 0)"
    return (
        rank_distinct_values(net_worth, "NetWorth", money=True)
        .selectExpr(
            "coalesce(max(n), 0) AS n",
            "max(total) AS total",
            "sum(value * ties * (below + upto - n)) AS spread",
            f"collect_list(if({contains_cutoff}, struct(value, below, upto, sum_upto), NULL)) "
            "AS cut_steps",
        )
        .selectExpr("*", "explode(sequence(1, 100)) AS percent")
        .selectExpr("*", "percent * n DIV 100 AS players")
        .selectExpr("*", f"{step_sql} AS step")
        .selectExpr(
            "*",
            "coalesce(step.sum_upto - (step.upto - players) * step.value, 0) AS cumulative_worth",
        )
        .select(
            "percent",
            "players",
            "cumulative_worth",
            safe_ratio(F.col("cumulative_worth"), F.col("total")).alias("worth_share"),
            safe_ratio(F.col("spread"), F.expr("n * total")).alias("gini"),
        )
    )
