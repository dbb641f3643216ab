"""DuckDB reference queries for the ``audits`` plans."""

from shelfworth.plans import common_sql as common

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in (
        "games",
        "app_id_info",
        "games_genres",
        "player_summaries",
        "group_memberships",
    )
)

MISSING_CREATION_DATES = """
SELECT count(*) AS players, count(*) FILTER (coalesce(timecreated, 'NULL') = 'NULL') AS missing
FROM player_summaries"""

LOAD_CHECKS = f"""
SELECT table_name AS input_table, row_count,
       if(table_name = 'player_summaries', (SELECT missing FROM ({MISSING_CREATION_DATES})), NULL)
           AS missing_creation_dates
FROM ({TABLE_ROW_COUNTS})"""

JOIN_LOSS_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS total_rows, count(*) FILTER (lost) AS lost_rows,
           count(DISTINCT {join_key}) FILTER (lost) AS lost_keys
    FROM (SELECT {join_key}, ({join_key} IN (SELECT {join_key} FROM {right_table})) IS NOT TRUE AS lost FROM {left_table})"""
    for check_name, left_table, join_key, right_table in (
        ("games_without_app", "games", "appid", "app_id_info"),
        ("games_without_genre", "games", "appid", "games_genres"),
        ("games_without_profile", "games", "steamid", "player_summaries"),
        ("profiles_without_games", "player_summaries", "steamid", "games"),
        (
            "memberships_without_account",
            "group_memberships",
            "steamid",
            f"({common.ACCOUNTS})",
        ),
    )
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS input_table, coalesce(sum(repeats), 0)::BIGINT AS total_rows,
           coalesce(sum(variants), 0)::BIGINT AS distinct_rows, count(*) AS distinct_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys,
           coalesce(max(repeats), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS repeats, count(DISTINCT whole) AS variants
        FROM {table} AS whole GROUP BY {key_columns})"""
    for table, key_columns in (
        ("games", "steamid, appid"),
        ("player_summaries", "steamid"),
        ("group_memberships", "steamid, groupid"),
        ("friends", "steamid_a, steamid_b"),
        ("app_id_info", "appid"),
        ("games_genres", "appid, genre"),
    )
)

_PRICED_BY_EFFECT = {
    "distinct holdings": f"({common.HOLDINGS}) JOIN ({common.HIGHEST_PRICES}) USING (appid)",
    "repeated ownership rows": f"games JOIN ({common.HIGHEST_PRICES}) USING (appid)",
    "repeated catalog rows": f"({common.PRICED_ROWS})",
    "apps without a genre": f"({common.PRICED_ROWS}) SEMI JOIN games_genres USING (appid)",
    "one count per genre": f"({common.GENRE_ROWS})",
    "players without a profile": (
        f"({common.GENRE_ROWS}) SEMI JOIN player_summaries USING (steamid)"
    ),
    "repeated profiles": f"({common.GENRE_ROWS}) JOIN player_summaries USING (steamid)",
}
_TOTALS = " UNION ALL ".join(
    f"SELECT {step} AS step, '{effect}' AS effect, coalesce(sum(price), 0) AS total FROM {from_clause}"
    for step, (effect, from_clause) in enumerate(_PRICED_BY_EFFECT.items(), start=1)
)

WORTH_RECONCILIATION = f"""
SELECT step, effect, total::DOUBLE AS total_worth,
       (total - lag(total) OVER (ORDER BY step))::DOUBLE AS change
FROM ({_TOTALS})"""
