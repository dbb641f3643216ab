"""DuckDB SQL equivalents of the ``genres`` plans."""

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import with_country
from shelfworth.schemas import GENRE_COLUMNS, DEFAULT_GENRES

PLAYER_LIBRARY = (
    f"SELECT steamid, NumberOfGamesOwned, Games FROM ({common.GAMES_AND_GENRES})"
)

PLAYER_GAMES_AND_GENRES = common.GAMES_AND_GENRES

GENRE_CROSSTAB = f"""
WITH cells AS (
    SELECT steamid, coalesce(replace(Genre, ' ', ''), 'null') AS genre_label, count(*) AS games
    FROM ({common.GENRE_ROWS}) GROUP BY ALL)
SELECT steamid, genre_label, coalesce(games, 0) AS game_count
FROM (
    SELECT steamid, unnest((SELECT list(DISTINCT genre_label) FROM cells)) AS genre_label
    FROM (SELECT DISTINCT steamid FROM cells))
LEFT JOIN cells USING (steamid, genre_label)"""

STORED_GENRE_COLUMNS = f"""
SELECT genre_label, (row_number() OVER (ORDER BY genre_label))::INT AS position,
       count(*) FILTER (game_count > 0) AS players,
       count(*) FILTER (game_count = 0) AS zero_players,
       sum(game_count)::BIGINT AS game_count, max(game_count) AS max_count
FROM ({GENRE_CROSSTAB}) GROUP BY genre_label"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS copies, count(DISTINCT appid) AS apps, count(DISTINCT steamid) AS owners,
       sum(Price)::DOUBLE AS total_value, sum(playtime_forever)::BIGINT AS total_playtime
FROM ({common.PRICED_ROWS}) JOIN ({common.DISTINCT_GENRES}) USING (appid) GROUP BY genre"""

TOP_APPS_PER_GENRE = f"""
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY sum(Price) DESC, appid))::INT AS position,
       appid, count(*) AS copies, sum(Price)::DOUBLE AS total_value
FROM ({common.PRICED_ROWS}) JOIN ({common.DISTINCT_GENRES}) USING (appid)
GROUP BY genre, appid HAVING count(Price) > 0 QUALIFY position <= 10"""

TOP_GENRE_WORTH = f"""
WITH counts AS (SELECT * EXCLUDE (NumberOfGamesOwned, Games) FROM ({common.GAMES_AND_GENRES})),
leaders AS (
    SELECT steamid, if(owned = 0, 'none', genre) AS top_genre
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (steamid)) INTO NAME genre VALUE owned)
    QUALIFY row_number() OVER (PARTITION BY steamid ORDER BY owned DESC, genre) = 1)
SELECT top_genre, count(*) AS accounts, sum(NetWorth)::DOUBLE AS total_worth,
       avg(NetWorth) AS mean_worth, avg(TotalPlayTime) AS mean_playtime
FROM ({common.ACCOUNTS}) JOIN leaders USING (steamid) GROUP BY top_genre"""

_COPIES = ", ".join(
    f"count(*) FILTER (genre = '{genre}') AS \"{column}\""
    for genre, column in zip(DEFAULT_GENRES, GENRE_COLUMNS)
)

GENRE_COPIES_BY_COUNTRY = f"""
SELECT country, {_COPIES}
FROM ({with_country("SELECT * FROM games")}) JOIN ({common.DISTINCT_GENRES}) USING (appid)
GROUP BY country"""

EXACT_GENRE_AUDIENCE = f"""
SELECT genre, country, count(*) AS copies, count(DISTINCT steamid) AS owners
FROM ({with_country("SELECT * FROM games")}) JOIN ({common.DISTINCT_GENRES}) USING (appid)
GROUP BY CUBE (genre, country) HAVING count(*) > 0"""
