"""DuckDB reference queries for the non-iterative ``friends`` plans."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import pearson, safe_divide

FRIEND_LINKS = """
SELECT steamid_a AS steamid, steamid_b AS friend FROM friends WHERE steamid_a <> steamid_b
UNION SELECT steamid_b, steamid_a FROM friends WHERE steamid_a <> steamid_b"""

_VALUED_LINKS = f"""
WITH worth AS ({common.WORTH})
SELECT links.steamid, own.NetWorth AS worth, other.NetWorth AS friend_worth
FROM ({FRIEND_LINKS}) AS links
LEFT JOIN worth AS own ON own.steamid = links.steamid
LEFT JOIN worth AS other ON other.steamid = links.friend"""

FRIEND_WORTH_COMPARISON = f"""
SELECT steamid, worth::DOUBLE AS NetWorth, count(*) AS friend_count,
       count(friend_worth) AS valued_friends, avg(friend_worth) AS mean_friend_worth,
       if(worth IS NULL, NULL, count(*) FILTER (friend_worth > worth)) AS richer_friends
FROM ({_VALUED_LINKS}) GROUP BY steamid, worth"""

FRIEND_WORTH_CORRELATIONS = f"""
SELECT 'friend_worth' AS measure, count(*) AS n, {pearson("worth", "friend_worth")} AS corr
FROM ({_VALUED_LINKS}) WHERE worth IS NOT NULL AND friend_worth IS NOT NULL
UNION ALL
SELECT 'friend_count', count(*), {pearson("NetWorth", "friend_count")}
FROM ({FRIEND_WORTH_COMPARISON}) WHERE NetWorth IS NOT NULL"""

FRIEND_TRIANGLES = f"""
WITH links AS ({FRIEND_LINKS}),
closed AS (
    SELECT one.steamid, count(*) AS found
    FROM links AS one JOIN links AS two ON one.steamid = two.steamid AND one.friend < two.friend
    JOIN links AS third ON third.steamid = one.friend AND third.friend = two.friend
    GROUP BY one.steamid)
SELECT steamid, friend_count, coalesce(found, 0) AS triangles,
       {safe_divide("triangles", "friend_count * (friend_count - 1) / 2")} AS clustering
FROM (SELECT steamid, count(*) AS friend_count FROM links GROUP BY steamid)
LEFT JOIN closed USING (steamid)"""
