"""DuckDB SQL equivalents of the ``groups`` plans."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import cast_to_double, exact_quantile, safe_divide

MEMBER_ACCOUNTS = cast_to_double(common.MEMBERS, "NetWorth")

GROUP_STATISTICS = cast_to_double(common.GROUPS, "NetWorthOfGroup")

PLAYER_GROUP_COUNTS = cast_to_double(common.USERS, "NetWorth")

GROUP_MEMBERS = f"""
SELECT groupid, list(steamid ORDER BY steamid) AS Members, count(*) AS NumberOfMembers
FROM ({common.MEMBERS}) GROUP BY groupid"""

GROUP_MEMBER_PAGES = f"""
SELECT groupid, page, list(steamid ORDER BY steamid) AS Members
FROM (
    SELECT *, (row_number() OVER (PARTITION BY groupid ORDER BY steamid) - 1) // 1000 AS page
    FROM ({common.MEMBERS}))
GROUP BY groupid, page"""

PLAYER_GROUPS = f"""
SELECT steamid,
       coalesce(list(groupid ORDER BY groupid) FILTER (groupid IS NOT NULL), []) AS "groups",
       count(groupid) AS NumberOfGroups
FROM ({common.MEMBERS}) GROUP BY steamid"""

STORED_PLAYER_GROUPS = PLAYER_GROUPS

TOP_GROUPS = f"WITH statistics AS ({GROUP_STATISTICS}) " + " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS board,
           (row_number() OVER (ORDER BY {metric} DESC NULLS LAST, groupid NULLS FIRST))::INT
               AS position,
           groupid, NumberOfMembers, AverageMemberNetWorth, NetWorthOfGroup
    FROM statistics QUALIFY position <= 30"""
    for metric in ("NumberOfMembers", "AverageMemberNetWorth", "NetWorthOfGroup")
)

GROUP_TOP_MEMBERS = f"""
SELECT groupid,
       (row_number() OVER (PARTITION BY groupid ORDER BY NetWorth DESC, steamid))::INT AS position,
       steamid, NetWorth::DOUBLE AS NetWorth,
       {safe_divide("NetWorth", "sum(NetWorth) OVER (PARTITION BY groupid)")} AS worth_share
FROM (SELECT DISTINCT groupid, steamid FROM group_memberships WHERE groupid IS NOT NULL)
JOIN ({common.WORTH}) USING (steamid)
WHERE NetWorth IS NOT NULL QUALIFY position <= 3"""

_LISTS = {
    "Games": common.GAMES_AND_GENRES,
    "Members": GROUP_MEMBERS,
    "groups": PLAYER_GROUPS,
}

ARRAY_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS list_column, count(*) AS lists,
           coalesce(sum(len(ids)), 0)::BIGINT AS elements,
           coalesce(list_unique(flatten(list(ids))), 0)::BIGINT AS distinct_elements,
           avg(len(ids)) AS mean_length, {exact_quantile("len(ids)", 0.5)} AS median_length,
           max(len(ids)) AS max_length
    FROM (SELECT "{column}" AS ids FROM ({query}))"""
    for column, query in _LISTS.items()
)
