"""The results of ``distribution`` in DuckDB SQL.

Percentiles are exact here. The summaries' sketches are too while a table has under 10,000 rows.
"""

from collections.abc import Sequence

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import cast_to_double, exact_quantile, safe_divide

_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def _build_statistic_exprs(column: str, percentiles: Sequence[float]) -> dict[str, str]:
    aggregates = {
        "count": f"count({column})",
        "mean": f"avg({column})",
        "stddev": f"stddev_samp({column})",
        "min": f"min({column})",
        "max": f"max({column})",
        **{
            f"{percent}%": exact_quantile(column, f"0.01 * {percent}")
            for percent in percentiles
        },
    }
    return {label: f"{aggregate}::DOUBLE" for label, aggregate in aggregates.items()}


def build_summary_query(
    query: str, columns: Sequence[str], percentiles: Sequence[float] = _PERCENTILES
) -> str:
    """One row per statistic, with a column for each of the query's ``columns``."""
    cells = (
        f"unnest([{', '.join(_build_statistic_exprs(name, percentiles).values())}]) AS {name}"
        for name in columns
    )
    labels = list(_build_statistic_exprs(columns[0], percentiles))
    return f"SELECT unnest({labels}) AS summary, {', '.join(cells)} FROM ({query})"


def _build_measure_profile_query(dataset: str, measure: str) -> str:
    names = "mean stddev min_value max_value p1 p10 p25 p50 p75 p90 p99 p99_9".split()
    _, *values = _build_statistic_exprs(measure, (*_PERCENTILES, 99.9)).values()
    cells = ", ".join(map("{} AS {}".format, values, names))
    return f"""
    SELECT '{dataset}' AS dataset, '{measure}' AS measure, count({measure}) AS n, {cells}
    FROM {dataset}"""


_ACCOUNT_MEASURES = ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"]
_MEASURES = {
    "accounts": _ACCOUNT_MEASURES,
    "complete_accounts": _ACCOUNT_MEASURES,
    "users": ["NumberOfGroups", *_ACCOUNT_MEASURES],
    "groups": [
        "NumberOfMembers",
        "AverageMemberNetWorth",
        "NetWorthOfGroup",
        "AverageNumberOfGames",
        "TotalNumberOfGames",
        "AverageTotalPlayTime",
        "TotalPlayTime",
    ],
}

GROUP_SUMMARY = build_summary_query(
    common.GROUPS, _MEASURES["groups"][:3], (25, 50, 75)
)

ACCOUNT_SUMMARY = build_summary_query(
    common.ACCOUNTS, _ACCOUNT_MEASURES, (*_PERCENTILES, 99.9)
)

REPORT_SUMMARIES = f"""
WITH accounts AS ({common.ACCOUNTS}), complete_accounts AS ({common.COMPLETE_ACCOUNTS}),
     groups AS ({common.GROUPS}), users AS ({common.USERS})
""" + " UNION ALL ".join(
    _build_measure_profile_query(dataset, measure)
    for dataset, measures in _MEASURES.items()
    for measure in measures
)

_TAIL_QUANTILES = "[0.25, 0.5, 0.75, 0.9, 0.93, 0.95, 0.97, 0.99, 0.999]"
_GLOBAL_TOTALS = f"""
SELECT count(*) AS AllUsers, sum(NetWorth) AS AllNetWorth, count(NetWorth) AS n,
       coalesce(list(NetWorth ORDER BY NetWorth) FILTER (NetWorth IS NOT NULL), []) AS worths
FROM ({common.ACCOUNTS})"""
_SHARES = f"""
len(inside) AS NumberOfUsers, list_sum(inside)::DOUBLE AS TotalNetWorth,
{safe_divide("len(inside)", "AllUsers")} AS PercentOfUsers,
{safe_divide("list_sum(inside)", "AllNetWorth")} AS PercentOfNetWorth"""
_BREAKS = f"""
SELECT *, worths[ceil(p * n)::BIGINT] AS break
FROM (SELECT *, unnest({_TAIL_QUANTILES}) AS p FROM ({_GLOBAL_TOTALS}))"""
_DECILE_BANDS = f"""
SELECT *, if(band > 1, worths[ceil((band - 1) * 0.1 * n)::BIGINT], NULL) AS low,
          if(band < 10, worths[ceil(band * 0.1 * n)::BIGINT], NULL) AS high
FROM (SELECT *, unnest(range(1, 11))::INT AS band FROM ({_GLOBAL_TOTALS}))"""

QUANTILE_BREAKS = f"SELECT p::DOUBLE AS prob, break::DOUBLE AS value FROM ({_BREAKS})"

INTERQUARTILE_ACCOUNTS = f"""
WITH accounts AS ({cast_to_double(common.ACCOUNTS, "NetWorth")})
SELECT * FROM accounts
WHERE NetWorth BETWEEN (SELECT {exact_quantile("NetWorth", 0.25)} FROM accounts)
                   AND (SELECT {exact_quantile("NetWorth", 0.75)} FROM accounts)"""

NET_WORTH_TOTALS = f"""
SELECT count(*) AS NumberOfUsers, sum(NetWorth)::DOUBLE AS TotalNetWorth,
       100::DOUBLE AS PercentOfUsers, 100::DOUBLE AS PercentOfNetWorth, 'AllUsers' AS Percentile
FROM ({common.ACCOUNTS})"""

NET_WORTH_CONCENTRATION = f"""
WITH breaks AS ({_BREAKS})
SELECT Percentile, break::DOUBLE AS BreakValue, {_SHARES}, AllUsers,
       AllNetWorth::DOUBLE AS AllNetWorth
FROM (
    SELECT *, 'Bottom: ' || (100 * p)::DECIMAL(4,1) AS Percentile,
           list_filter(worths, lambda worth: worth < break) AS inside FROM breaks
    UNION ALL
    SELECT *, 'Top: ' || (100 - 100 * p)::DECIMAL(4,1),
           list_filter(worths, lambda worth: worth > break) FROM breaks)"""

_TAIL_SHARES = f"""
SELECT NumberOfUsers, TotalNetWorth, PercentOfUsers, PercentOfNetWorth, Percentile
FROM ({NET_WORTH_CONCENTRATION})"""

BOTTOM_SHARES = f"{_TAIL_SHARES} WHERE Percentile LIKE 'Bottom%'"

TOP_SHARES = f"{_TAIL_SHARES} WHERE Percentile LIKE 'Top%'"

DECILE_SHARES = f"""
SELECT CASE band WHEN 1 THEN '10%' WHEN 10 THEN '90% - 100'
                 ELSE '0.' || (band - 1) || ' to 0.' || band END AS "Grouping",
       nullif(concat_ws(' to ', low, high), '') AS DollarAmount, {_SHARES}
FROM (
    SELECT *, list_filter(worths, lambda worth:
        if(band = 10, worth > low, worth BETWEEN coalesce(low, 0) AND high)) AS inside
    FROM ({_DECILE_BANDS}))"""

DECILE_SHARES_DISJOINT = f"""
SELECT band, low::DOUBLE AS lower_break, high::DOUBLE AS upper_break, {_SHARES}
FROM (
    SELECT *, list_filter(worths, lambda worth:
        (band = 1 OR worth > low) AND (band = 10 OR worth <= high)) AS inside
    FROM ({_DECILE_BANDS}))"""

PLAYER_WORTH_RANK = f"""
SELECT steamid, NetWorth::DOUBLE AS NetWorth, rank() OVER (ORDER BY NetWorth DESC) AS worth_rank,
       (rank() OVER (ORDER BY NetWorth) - 1) / count(*) OVER () AS share_below,
       (sum(NetWorth) OVER (ORDER BY NetWorth DESC))::DOUBLE AS worth_at_or_above
FROM ({common.WORTH}) WHERE NetWorth IS NOT NULL"""

LORENZ_CURVE = f"""
WITH ordered AS (
    SELECT NetWorth, row_number() OVER (ORDER BY NetWorth) AS i, count(*) OVER () AS n
    FROM ({common.WORTH}) WHERE NetWorth IS NOT NULL),
steps AS (
    SELECT unnest(range(1, 101))::INT AS percent, count(*) AS n, sum(NetWorth) AS total,
           {safe_divide("sum((2 * i - n - 1) * NetWorth)", "count(*) * sum(NetWorth)")} AS gini
    FROM ordered)
SELECT "percent", "percent" * n // 100 AS players, coalesce(held, 0)::DOUBLE AS cumulative_worth,
       {safe_divide("coalesce(held, 0)", "total")} AS worth_share, gini
FROM steps
LEFT JOIN (SELECT i, sum(NetWorth) OVER (ORDER BY i) AS held FROM ordered)
    ON i = "percent" * n // 100"""
