"""DuckDB SQL for the expected output of the jobs in ``streams``."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import cast_to_double
from shelfworth.plans.ingest_sql import SQL_DUMP_ROWS, select_typed_rows
from shelfworth.schemas import GAMES

STREAM_DUMP_INGEST = select_typed_rows(SQL_DUMP_ROWS, GAMES, "line_id", "tuple_no")

STREAM_LATEST_OWNERSHIP = """
SELECT *, count(*) OVER (PARTITION BY steamid, appid) AS sightings
FROM games WHERE appid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY steamid, appid
    ORDER BY dateretrieved DESC NULLS LAST, playtime_forever DESC NULLS LAST,
             playtime_2weeks DESC NULLS LAST) = 1"""

STREAM_PLAYER_ACCOUNTS = cast_to_double(common.ACCOUNTS, "NetWorth")

STREAM_GROUP_STATISTICS = cast_to_double(common.GROUPS, "NetWorthOfGroup")

STREAM_DAILY_CRAWL = f"""
SELECT crawl_date, count(*) AS ownership_rows, count(DISTINCT steamid) AS players,
       count(DISTINCT steamid) FILTER (crawl_date = first_date) AS new_players,
       count(*) - count(price) AS unlisted_rows, coalesce(sum(price), 0)::DOUBLE AS total_value
FROM (
    SELECT *, dateretrieved::DATE AS crawl_date,
           min(dateretrieved::DATE) OVER (PARTITION BY steamid) AS first_date
    FROM games WHERE dateretrieved IS NOT NULL)
LEFT JOIN ({common.HIGHEST_PRICES}) USING (appid)
GROUP BY crawl_date"""
