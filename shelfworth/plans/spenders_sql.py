"""DuckDB SQL equivalents of the queries in ``spenders``."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import (
    exact_quantile,
    select_latest_profile_value,
    safe_divide,
    aggregate_player_totals,
    with_country,
)


def _quantile(fraction: float) -> str:
    return f"(SELECT {exact_quantile('NetWorth', fraction)} FROM worth)"


_TIER = f"""
CASE WHEN NetWorth IS NULL THEN 'unknown' WHEN NetWorth <= {_quantile(0.5)} THEN 'low'
     WHEN NetWorth <= {_quantile(0.9)} THEN 'middle'
     WHEN NetWorth <= {_quantile(0.99)} THEN 'high' ELSE 'top' END"""

SPENDER_RETENTION = f"""
WITH worth AS ({common.WORTH}),
lives AS (
    SELECT {_TIER} AS tier, retrieved - logoff > 90 AS gone,
           ((if(gone, logoff, retrieved) - created) // 365)::INT AS account_year
    FROM worth
    JOIN (SELECT steamid, min(timecreated) AS created FROM ({common.CREATION_DATES}) GROUP BY 1)
        USING (steamid)
    JOIN (
        SELECT steamid, max(lastlogoff)::DATE AS logoff, max(dateretrieved)::DATE AS retrieved
        FROM player_summaries GROUP BY 1) USING (steamid)
    WHERE logoff BETWEEN created AND retrieved)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY tier ORDER BY account_year) AS retained
FROM (
    SELECT tier, account_year,
           (sum(count(*)) OVER (PARTITION BY tier ORDER BY account_year DESC))::BIGINT AS at_risk,
           count(*) FILTER (gone) AS lapsed
    FROM lives GROUP BY tier, account_year)"""

SPENDING_TIERS = f"""
WITH worth AS ({aggregate_player_totals(common.PRICED_ROWS)})
SELECT {_TIER} AS tier,
       count(*) AS players, sum(NetWorth)::DOUBLE AS total_worth,
       avg(NumberOfGamesOwned) AS mean_games, avg(coalesce(TotalPlayTime, 0)) AS mean_playtime,
       avg((SELECT count(DISTINCT groupid) FROM group_memberships AS joined
            WHERE joined.steamid = worth.steamid)) AS mean_groups,
       avg((SELECT count(DISTINCT steamid_b) FROM friends
            WHERE steamid_a = worth.steamid AND steamid_b <> steamid_a)) AS mean_friends
FROM worth GROUP BY tier"""

TOP_SPENDER_LIST = f"""
WITH worth AS ({common.WORTH})
SELECT steamid, value AS personaname, NumberOfGames, NetWorth::DOUBLE AS NetWorth,
       {safe_divide("NetWorth", "(SELECT sum(NetWorth) FROM worth)")} AS worth_share
FROM worth LEFT JOIN ({select_latest_profile_value("personaname")}) USING (steamid)
WHERE NetWorth > {_quantile(0.99)}"""

COUNTRY_CONCENTRATION = f"""
WITH located AS (SELECT * FROM ({with_country(common.WORTH)}) WHERE NetWorth IS NOT NULL),
breaks AS (
    SELECT country, {exact_quantile("NetWorth", 0.5)} AS middle, {exact_quantile("NetWorth", 0.9)} AS high
    FROM located GROUP BY country)
SELECT country, count(*) AS players, sum(NetWorth)::DOUBLE AS total_worth,
       middle::DOUBLE AS median_worth, high::DOUBLE AS p90_worth,
       {safe_divide("sum(if(NetWorth > high, NetWorth, 0))", "sum(NetWorth)")} AS top_share
FROM located JOIN breaks USING (country) GROUP BY country, middle, high"""

SIGNUP_COHORT_WORTH = f"""
SELECT signup_year, count(*) AS players, avg(NumberOfGames) AS mean_games,
       sum(NetWorth)::DOUBLE AS total_worth, avg(NetWorth) AS mean_worth,
       {exact_quantile("NetWorth", 0.5)}::DOUBLE AS median_worth
FROM ({common.WORTH})
LEFT JOIN (
    SELECT steamid, year(min(timecreated))::INT AS signup_year
    FROM ({common.CREATION_DATES}) GROUP BY steamid) USING (steamid)
GROUP BY signup_year"""

GENRE_MIX_OF_TOP_SPENDERS = f"""
WITH worth AS ({common.WORTH}),
counts AS (
    SELECT genre, count(*) FILTER (is_top) AS top_holdings,
           count(*) FILTER (NOT is_top) AS other_holdings
    FROM (SELECT steamid, NetWorth > {_quantile(0.99)} AS is_top FROM worth)
    JOIN ({common.HOLDINGS}) USING (steamid) JOIN ({common.DISTINCT_GENRES}) USING (appid)
    WHERE is_top IS NOT NULL AND appid IN (SELECT appid FROM app_id_info) GROUP BY genre)
SELECT *, {safe_divide("top_share", "other_share")} AS lift
FROM (
    SELECT *, {safe_divide("top_holdings", "sum(top_holdings) OVER ()")} AS top_share,
              {safe_divide("other_holdings", "sum(other_holdings) OVER ()")} AS other_share
    FROM counts)"""
