"""DuckDB reference queries for the ``crawls`` plans."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import priced, safe_divide
from shelfworth.plans.friends_sql import FRIEND_LINKS
from shelfworth.plans.ingest_sql import EXPORT_RECORDS, SQL_DUMP_ROWS, select_typed_rows
from shelfworth.schemas import (
    APPS,
    GAMES,
    PROFILES,
    VALUATION_INPUTS,
    SourceTableSchema,
)

_BOTH_CRAWLS = f"""
SELECT * FROM (
    SELECT *, false AS dumped FROM games
    UNION ALL SELECT *, true FROM ({select_typed_rows(SQL_DUMP_ROWS, GAMES)}))
WHERE appid IS NOT NULL"""

MERGE_GAMES_CRAWL = f"""
SELECT * EXCLUDE (dumped),
       CASE WHEN bool_and(dumped) OVER (PARTITION BY steamid, appid) THEN 'inserted'
            WHEN dumped THEN 'updated' ELSE 'kept' END AS outcome
FROM ({_BOTH_CRAWLS})
QUALIFY row_number() OVER (
    PARTITION BY steamid, appid
    ORDER BY dateretrieved DESC NULLS LAST, dumped DESC, playtime_forever DESC NULLS LAST,
             playtime_2weeks DESC NULLS LAST) = 1"""

_OBSERVED = "SELECT steamid, dateretrieved, personaname, loccountrycode FROM"

PROFILE_HISTORY = f"""
WITH observations AS (
    SELECT * FROM (
        {_OBSERVED} player_summaries
        UNION ALL {_OBSERVED} ({select_typed_rows(EXPORT_RECORDS, PROFILES)})
        UNION ALL {_OBSERVED} ({select_typed_rows(SQL_DUMP_ROWS, PROFILES)}))
    WHERE dateretrieved IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY steamid, dateretrieved
        ORDER BY personaname DESC NULLS LAST, loccountrycode DESC NULLS LAST) = 1),
starts AS (
    SELECT * FROM observations
    QUALIFY [personaname, loccountrycode] IS DISTINCT FROM
        lag([personaname, loccountrycode]) OVER (PARTITION BY steamid ORDER BY dateretrieved))
SELECT steamid, dateretrieved AS valid_from,
       lead(dateretrieved) OVER (PARTITION BY steamid ORDER BY dateretrieved) AS valid_to,
       personaname, loccountrycode
FROM starts"""

REVALUE_AFTER_PRICE_CHANGES = f"""
WITH price_list AS ({select_typed_rows(SQL_DUMP_ROWS, APPS)}),
merged AS (
    SELECT * FROM price_list
    UNION ALL SELECT * FROM app_id_info WHERE appid NOT IN (SELECT appid FROM price_list)),
revalued AS (
    SELECT steamid, sum(price) AS revised
    FROM games JOIN ({priced("merged")}) USING (appid) GROUP BY steamid)
SELECT steamid, NetWorth::DOUBLE AS old_worth, revised::DOUBLE AS new_worth,
       (coalesce(revised, 0) - coalesce(NetWorth, 0))::DOUBLE AS worth_change
FROM ({common.WORTH}) FULL JOIN revalued USING (steamid)
WHERE NetWorth IS DISTINCT FROM revised"""

SPENDING_BETWEEN_CRAWLS = f"""
WITH seen AS ({_BOTH_CRAWLS})
SELECT steamid, count(*) FILTER (NOT earlier) AS added_apps,
       count(*) FILTER (NOT later) AS removed_apps,
       count(*) FILTER (earlier AND later) AS kept_apps,
       coalesce(sum(price) FILTER (NOT earlier), 0)::DOUBLE AS spend
FROM (
    SELECT steamid, appid, bool_or(NOT dumped) AS earlier, bool_or(dumped) AS later
    FROM seen GROUP BY steamid, appid)
LEFT JOIN ({common.HIGHEST_PRICES}) USING (appid)
WHERE steamid IN (
    SELECT steamid FROM seen GROUP BY steamid
    HAVING max(dateretrieved) FILTER (dumped) > max(dateretrieved) FILTER (NOT dumped))
GROUP BY steamid"""

FRIEND_PURCHASE_LIFT = f"""
WITH owned AS MATERIALIZED (SELECT steamid, appid FROM ({common.HOLDINGS})),
gained AS (SELECT DISTINCT steamid, appid, 1 AS bought FROM ({_BOTH_CRAWLS}) WHERE dumped),
exposure AS (
    SELECT links.steamid, appid, count(*) AS owning
    FROM ({FRIEND_LINKS}) AS links JOIN owned ON owned.steamid = friend GROUP BY ALL),
pairs AS (
    SELECT coalesce(owning, 0) AS owning_friends, bought,
           avg(coalesce(bought, 0)) OVER (PARTITION BY appid) AS rate
    FROM (
        SELECT steamid, unnest((SELECT list(DISTINCT appid) FROM app_id_info)) AS appid
        FROM ({SPENDING_BETWEEN_CRAWLS}) EXCEPT SELECT * FROM owned)
    LEFT JOIN gained USING (steamid, appid) LEFT JOIN exposure USING (steamid, appid))
SELECT owning_friends, count(*) AS candidates, count(bought) AS purchases,
       count(bought) / count(*) AS purchase_rate, sum(rate) AS expected_purchases,
       {safe_divide("count(bought)", "sum(rate)")} AS lift
FROM pairs GROUP BY owning_friends"""


def _build_upsert_query(table: SourceTableSchema) -> str:
    """Build a query that upserts dump rows into a stored table, replacing rows by key."""
    merge_key = table.columns[0]
    changes_query = select_typed_rows(SQL_DUMP_ROWS, table)
    if "dateretrieved" in table.columns:
        changes_query = f"""
        SELECT * EXCLUDE (known) FROM ({changes_query})
        LEFT JOIN (SELECT steamid, max(dateretrieved) AS known FROM {table.name} GROUP BY 1)
            USING (steamid)
        QUALIFY known IS NULL OR max(dateretrieved) OVER (PARTITION BY steamid) >= known"""
    return f"""
    WITH changes AS MATERIALIZED ({changes_query})
    SELECT * FROM changes UNION ALL SELECT * FROM {table.name} ANTI JOIN changes USING ({merge_key})"""


_MERGED_TABLE_CTES = ", ".join(
    f"new_{t.name} AS MATERIALIZED ({_build_upsert_query(t)})" for t in VALUATION_INPUTS
)
_TABLE_OVERRIDE_CTES = ", ".join(
    f"{t.name} AS (SELECT * FROM new_{t.name})" for t in VALUATION_INPUTS
)

REFRESH_REPORTS_AFTER_CRAWL = f"""
WITH {_MERGED_TABLE_CTES}
SELECT coalesce(earlier.groupid, later.groupid) AS groupid,
       coalesce(earlier.NumberOfMembers, 0) AS old_members,
       coalesce(later.NumberOfMembers, 0) AS new_members,
       earlier.NetWorthOfGroup::DOUBLE AS old_worth, later.NetWorthOfGroup::DOUBLE AS new_worth,
       earlier.TotalPlayTime AS old_playtime, later.TotalPlayTime AS new_playtime
FROM ({common.GROUPS}) AS earlier
FULL JOIN (WITH {_TABLE_OVERRIDE_CTES} {common.GROUPS}) AS later
    ON earlier.groupid IS NOT DISTINCT FROM later.groupid"""
