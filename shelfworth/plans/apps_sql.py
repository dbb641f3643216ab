"""DuckDB reference queries for the ``apps`` plans."""

from string import ascii_lowercase, ascii_uppercase

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import exact_quantile, safe_divide, with_country

GAME_PRICES = f"SELECT appid, price::DOUBLE AS Price FROM ({common.CATALOG})"

PRICE_SUMMARY = f"""
SELECT count(Price) AS priced, count(*) - count(Price) AS unpriced, avg(Price) AS mean,
       stddev_samp(Price) AS stddev, min(Price) AS min_value, {exact_quantile("Price", 0.25)} AS p25,
       {exact_quantile("Price", 0.5)} AS p50, {exact_quantile("Price", 0.75)} AS p75, max(Price) AS max_value
FROM ({GAME_PRICES})"""

APP_OWNERSHIP_STATS = f"""
SELECT appid, count(steamid) AS owners, count(played) AS active_owners,
       sum(played)::BIGINT AS total_minutes, {exact_quantile("played", 0.5)} AS median_minutes,
       avg(NetWorth) AS mean_owner_worth
FROM (SELECT DISTINCT appid FROM app_id_info)
LEFT JOIN (
    SELECT *, if(minutes > 0, minutes, NULL) AS played
    FROM ({common.HOLDINGS}) LEFT JOIN ({common.WORTH}) USING (steamid)) USING (appid)
GROUP BY appid"""

LIBRARY_VALUE_CUBE = f"""
SELECT grouping(country, app_type, is_multiplayer)::INT AS level, country, app_type, is_multiplayer,
       count(*) AS copies, count(DISTINCT steamid) AS owners, sum(price)::DOUBLE AS total_value
FROM ({with_country("SELECT * FROM games")}) JOIN ({common.CATALOG}) USING (appid)
GROUP BY CUBE (country, app_type, is_multiplayer) HAVING count(*) > 0"""

STUDIO_VALUE_SHARES = f"WITH owned AS ({common.PRICED_ROWS}) " + " UNION ALL ".join(f"""
    SELECT '{role}' AS studio_role, coalesce(name, '') AS studio, count(DISTINCT appid) AS apps,
           count(DISTINCT steamid) AS owners,
           sum(coalesce(Price, 0) / coalesce(studios, 1)) AS total_value,
           total_value / (SELECT nullif(sum(Price), 0) FROM owned) AS value_share
    FROM owned
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY appid) AS studios
        FROM (
            SELECT DISTINCT appid,
                   translate(trim({role}, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS name
            FROM games_{role}s)
        WHERE name <> '') USING (appid)
    GROUP BY studio""" for role in ("developer", "publisher"))

ACHIEVEMENT_ENGAGEMENT = f"""
SELECT coalesce(easiness, -1) AS band, count(DISTINCT appid) AS apps, count(*) AS holdings,
       {safe_divide("count(*) FILTER (minutes > 0)", "count(*)")} AS played_share,
       avg(minutes) AS mean_minutes
FROM ({common.HOLDINGS})
LEFT JOIN (
    SELECT appid, least(floor({exact_quantile("percentage", 0.5)} / 10), 9)::INT AS easiness
    FROM (SELECT DISTINCT * FROM achievement_percentages WHERE percentage BETWEEN 0 AND 100)
    GROUP BY appid) USING (appid)
GROUP BY band"""
