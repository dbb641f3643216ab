"""DuckDB reference queries for the derived tables shared across reports.

SQL in this package favors readability over performance, using row-level joins and full sorts.
"""

from shelfworth.schemas import GENRE_COLUMNS


def cast_to_double(query: str, *columns: str) -> str:
    """Wrap a query to cast the given monetary columns to DOUBLE."""
    cast_exprs = ", ".join(f"{column}::DOUBLE AS {column}" for column in columns)
    return f"SELECT * REPLACE ({cast_exprs}) FROM ({query})"


def exact_quantile(column: str, fraction: float | str) -> str:
    """Build an aggregate for the non-null value at ascending rank ``ceil(fraction * n)``."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return f"({sorted_values})[ceil({fraction} * count({column}))::BIGINT]"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a double-precision division that returns null when the denominator is zero."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that returns null if either input is constant."""
    return (
        f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"
    )


def priced(catalog_table: str) -> str:
    """Build a query that selects catalog rows with ``price`` parsed as a decimal."""
    trimmed_price = "trim(price, ' ' || chr(9) || chr(10) || chr(13))"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""
    SELECT * REPLACE (
        TRY_CAST(if(regexp_full_match({trimmed_price}, '{number_pattern}'), {trimmed_price}, NULL) AS DECIMAL(12,2)) AS price)
    FROM {catalog_table}"""


def select_latest_profile_value(expression: str) -> str:
    """Build a ``steamid, value`` query evaluating an expression on each player's latest profile."""
    return f"""
    SELECT steamid, {expression} AS value FROM player_summaries
    QUALIFY row_number() OVER (
        PARTITION BY steamid ORDER BY dateretrieved DESC NULLS LAST, value DESC NULLS LAST) = 1"""


def with_country(query: str) -> str:
    """Wrap a query to add ``country`` from each player's latest profile."""
    return f"""
    SELECT rows.*, coalesce(nullif(latest.value, ''), 'unknown') AS country
    FROM ({query}) AS rows
    LEFT JOIN ({select_latest_profile_value("upper(trim(loccountrycode, ' '))")}) AS latest USING (steamid)"""


def aggregate_player_totals(ownership_query: str) -> str:
    """Build a query for per-player counts and sums over priced ownership rows."""
    return f"""
    SELECT steamid, count(*) AS NumberOfGamesOwned, sum(Price) AS NetWorth,
           sum(playtime_forever)::BIGINT AS TotalPlayTime
    FROM ({ownership_query}) GROUP BY steamid"""


CATALOG = priced("app_id_info")

PRICED_ROWS = f"""
SELECT appid, steamid, playtime_forever, price AS Price FROM games JOIN ({CATALOG}) USING (appid)"""

GENRE_ROWS = f"""
SELECT appid, steamid, playtime_forever, Price, genre AS Genre
FROM ({PRICED_ROWS}) JOIN games_genres USING (appid)"""

DISTINCT_GENRES = """
SELECT DISTINCT appid, trim(genre, ' ') AS genre FROM games_genres WHERE trim(genre, ' ') <> ''"""

HIGHEST_PRICES = (
    f"SELECT appid, coalesce(max(price), 0) AS price FROM ({CATALOG}) GROUP BY appid"
)

HOLDINGS = """
SELECT steamid, appid, max(playtime_forever) AS minutes
FROM games WHERE appid IS NOT NULL GROUP BY steamid, appid"""

WORTH = f"""
SELECT steamid, count(*) AS NumberOfGames, sum(Price) AS NetWorth
FROM ({PRICED_ROWS}) GROUP BY steamid"""

CREATION_DATES = r"""
SELECT steamid,
       TRY_CAST(if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001', day, NULL) AS DATE)
           AS timecreated
FROM (SELECT steamid, left(trim(timecreated, ' '), 10) AS day FROM player_summaries)"""

ACCOUNTS = f"SELECT * FROM ({CREATION_DATES}) JOIN ({aggregate_player_totals(GENRE_ROWS)}) USING (steamid)"

COMPLETE_ACCOUNTS = f"SELECT * FROM ({ACCOUNTS}) WHERE COLUMNS(*) IS NOT NULL"

_GENRE_COUNTS = ", ".join(
    f"count(*) FILTER (replace(Genre, ' ', '') = '{name}') AS \"{name}\""
    for name in GENRE_COLUMNS
)

GAMES_AND_GENRES = f"""
SELECT steamid, count(*) AS NumberOfGamesOwned, list(appid ORDER BY appid) AS Games, {_GENRE_COUNTS}
FROM ({GENRE_ROWS}) GROUP BY steamid"""

MEMBERS = f"""
SELECT steamid, groupid, NumberOfGamesOwned, TotalPlayTime, NetWorth
FROM group_memberships JOIN ({ACCOUNTS}) USING (steamid)"""

GROUPS = f"""
SELECT groupid, count(*) AS NumberOfMembers,
       {safe_divide("100 * sum(NetWorth)", "100 * count(NetWorth)")} AS AverageMemberNetWorth,
       sum(NetWorth) AS NetWorthOfGroup,
       {safe_divide("sum(NumberOfGamesOwned)", "count(*)")} AS AverageNumberOfGames,
       sum(NumberOfGamesOwned)::BIGINT AS TotalNumberOfGames,
       {safe_divide("sum(TotalPlayTime)", "count(TotalPlayTime)")} AS AverageTotalPlayTime,
       sum(TotalPlayTime)::BIGINT AS TotalPlayTime
FROM ({MEMBERS}) GROUP BY groupid"""

USERS = f"""
SELECT steamid, NumberOfGroups, NumberOfGamesOwned, TotalPlayTime, NetWorth
FROM (SELECT steamid, count(groupid) AS NumberOfGroups FROM ({MEMBERS}) GROUP BY steamid)
JOIN ({ACCOUNTS}) USING (steamid)"""

COMPLETE_USERS = f"SELECT * FROM ({USERS}) WHERE COLUMNS(*) IS NOT NULL"
