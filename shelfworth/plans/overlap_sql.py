"""Brute-force DuckDB SQL equivalents of the ``overlap`` plans."""

from shelfworth.plans import common_sql as common

CO_OWNED_APPS = f"""
WITH owned AS (SELECT *, count(*) OVER (PARTITION BY appid) AS owners FROM ({common.HOLDINGS}))
SELECT appid,
       (row_number() OVER (PARTITION BY appid ORDER BY jaccard DESC, other_appid))::INT AS position,
       other_appid, shared_owners, jaccard
FROM (
    SELECT a.appid, b.appid AS other_appid, count(*) AS shared_owners,
           count(*) / (a.owners + b.owners - count(*)) AS jaccard
    FROM owned AS a JOIN owned AS b ON a.steamid = b.steamid AND a.appid <> b.appid
    GROUP BY a.appid, b.appid, a.owners, b.owners HAVING count(*) >= 2)
QUALIFY position <= 10"""

ALL_SIMILAR_LIBRARIES = f"""
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY steamid) AS apps FROM ({common.HOLDINGS})
    QUALIFY apps >= 20)
SELECT a.steamid AS steamid_a, b.steamid AS steamid_b, count(*) AS shared_apps,
       count(*) / (a.apps + b.apps - count(*)) AS jaccard
FROM owned AS a JOIN owned AS b ON a.appid = b.appid AND a.steamid < b.steamid
GROUP BY a.steamid, b.steamid, a.apps, b.apps
HAVING 5 * count(*) >= 4 * (a.apps + b.apps - count(*))"""

GROUP_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY groupid) AS size
    FROM (SELECT DISTINCT groupid, steamid FROM group_memberships WHERE groupid IS NOT NULL)
    LEFT JOIN ({common.WORTH}) USING (steamid))
SELECT a.groupid AS groupid_a, b.groupid AS groupid_b, count(*) AS shared_members,
       count(*) / (a.size + b.size - count(*)) AS jaccard, sum(a.NetWorth)::DOUBLE AS shared_worth
FROM members AS a JOIN members AS b ON a.steamid = b.steamid AND a.groupid < b.groupid
GROUP BY a.groupid, b.groupid, a.size, b.size HAVING count(*) >= 3"""
