"""DuckDB SQL equivalents of the ``players`` plans."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import (
    cast_to_double,
    safe_divide,
    aggregate_player_totals,
)
from shelfworth.plans.distribution_sql import build_summary_query

PRICED_GAMES = cast_to_double(common.PRICED_ROWS, "Price")

GAMES_BY_GENRE = cast_to_double(common.GENRE_ROWS, "Price")

PLAYER_NET_WORTH = cast_to_double(common.WORTH, "NetWorth")

PLAYER_NET_WORTH_SUMMARY = build_summary_query(
    common.WORTH, ["NumberOfGames", "NetWorth"]
)

PLAYER_TOTALS = cast_to_double(aggregate_player_totals(common.GENRE_ROWS), "NetWorth")

ACCOUNT_CREATED_DATES = common.CREATION_DATES

PLAYER_ACCOUNTS = cast_to_double(common.ACCOUNTS, "NetWorth")

PLAYER_ACCOUNTS_ONCE_PER_GAME = f"""
SELECT * FROM ({common.CREATION_DATES})
JOIN ({cast_to_double(aggregate_player_totals(common.PRICED_ROWS), "NetWorth")}) USING (steamid)"""

COMPLETE_ACCOUNTS = cast_to_double(common.COMPLETE_ACCOUNTS, "NetWorth")

STORED_ACCOUNTS = PLAYER_ACCOUNTS

LOOKUP_PLAYER = f"{PLAYER_NET_WORTH} WHERE steamid = (SELECT min(steamid) FROM games)"

UNPLAYED_LIBRARY_VALUE = f"""
SELECT steamid, count(*) AS holdings, sum(price)::DOUBLE AS library_value,
       count(*) FILTER (played = 0) AS unplayed,
       coalesce(sum(price) FILTER (played = 0), 0)::DOUBLE AS unplayed_value,
       {safe_divide("sum(price) * 60", "sum(played)")} AS cost_per_hour
FROM (SELECT *, if(minutes > 0, minutes, 0) AS played FROM ({common.HOLDINGS}))
JOIN ({common.HIGHEST_PRICES}) USING (appid)
GROUP BY steamid"""
