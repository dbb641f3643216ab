"""DuckDB SQL equivalents of the ``ingest`` plans."""

from shelfworth import schemas
from shelfworth.plans import common_sql as common
from shelfworth.schemas import SourceTableSchema

_FIELD = r"(?:[^',()]+|'(?:[^'\\]|\\.|'')*')"
_RECORD = f"{_FIELD}(?:,{_FIELD})*"
_INSERT_PREFIX = "INSERT INTO `[^`]*` VALUES "
_STATEMENT = rf"{_INSERT_PREFIX}\({_RECORD}\)(?:,\({_RECORD}\))*;[ \t\r\n]*"
_IS_COMPLETE_STATEMENT = f"regexp_full_match(line_text, $$(?s){_STATEMENT}$$)"
_RAW_FIELDS = f"regexp_extract_all(record, $$(?s){_FIELD}$$)"
_COLUMN_COUNT_CASES = " ".join(
    f"WHEN '{t.dump_name}' THEN {len(t.columns)}" for t in schemas.SOURCE_TABLES
)
_HEADER_CASES = " ".join(
    f"WHEN '{t.dump_name}' THEN '{t.header}'" for t in schemas.SOURCE_TABLES
)
_MATCHES_SCHEMA = rf"""(
    regexp_full_match(record, $$(?s)\d{{1,18}}(?:,{_FIELD})*$$)
    AND len({_RAW_FIELDS}) = CASE source_table {_COLUMN_COUNT_CASES} ELSE 0 END)"""
_DECODED_FIELDS = rf"""
list_transform({_RAW_FIELDS}, lambda field: CASE
    WHEN field = 'NULL' THEN NULL
    WHEN field[1] <> '''' THEN field
    ELSE coalesce(array_to_string(list_transform(
        regexp_extract_all(field[2:-2], $$(?s)\\.|''|[^\\']+$$),
        lambda piece: CASE
            WHEN piece = '\n' THEN chr(10) WHEN piece = '\r' THEN chr(13)
            WHEN piece = '\t' THEN chr(9) WHEN piece[1] IN ('\', '''') THEN piece[2]
            ELSE piece END), ''), '') END)"""
_TIME = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _cast_field(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    if data_type == "timestamp_ntz":
        is_valid = f"regexp_full_match({expr}, '{_TIME}') AND {expr} >= '0001'"
        return f"TRY_CAST(if({is_valid}, {expr}, NULL) AS TIMESTAMP)"
    return rf"TRY_CAST(if(regexp_full_match({expr}, '-?\d+'), {expr}, NULL) AS {data_type})"


def _select_valid_records(records_sql: str) -> str:
    return f"SELECT *, {_DECODED_FIELDS} AS fields FROM ({records_sql}) WHERE {_MATCHES_SCHEMA}"


def select_typed_rows(
    records_sql: str, table: SourceTableSchema, *passthrough_columns: str
) -> str:
    """Build a query that selects a table's valid records and casts them to its schema."""
    typed_columns = [
        f"{_cast_field(f'fields[{position}]', data_type)} AS {name}"
        for position, (name, data_type) in enumerate(table.types.items(), start=1)
    ]
    return f"""
    SELECT {", ".join([*passthrough_columns, *typed_columns])}
    FROM ({_select_valid_records(records_sql)}) WHERE source_table = '{table.dump_name}'"""


EXPORT_RECORDS = "SELECT *, line_text AS record FROM csv_lines"

SQL_DUMP_ROWS = rf"""
SELECT line_id, tuple_no::INT AS tuple_no, source_table, {_RAW_FIELDS}[1] AS record_key, record
FROM (
    SELECT line_id, source_table, unnest(records) AS record,
           generate_subscripts(records, 1) AS tuple_no
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(line_text, '^{_INSERT_PREFIX}', ''), $$(?s)\(({_RECORD})\)$$, 1) AS records
        FROM dump_lines WHERE {_IS_COMPLETE_STATEMENT}))"""

SQL_DUMP_TABLE = select_typed_rows(
    SQL_DUMP_ROWS, schemas.PROFILES, "line_id", "tuple_no"
)

SQL_DUMP_AUDIT = f"""
SELECT source_table, file_name, count(*) AS line_count,
       count(*) FILTER (whole) AS whole_statements,
       count(*) FILTER (NOT whole AND line_text LIKE 'INSERT INTO%') AS broken_statements,
       count(*) FILTER (line_text NOT LIKE 'INSERT INTO%') AS other_lines,
       coalesce(sum(fitting), 0)::BIGINT AS fitting_tuples,
       coalesce(sum(tuples - fitting), 0)::BIGINT AS rejected_tuples
FROM (SELECT *, {_IS_COMPLETE_STATEMENT} AS whole FROM dump_lines)
LEFT JOIN (
    SELECT line_id, count(*) AS tuples, count(*) FILTER ({_MATCHES_SCHEMA}) AS fitting
    FROM ({SQL_DUMP_ROWS}) GROUP BY line_id) USING (line_id)
GROUP BY source_table, file_name"""

SQL_DUMP_TO_CSV = f"""
SELECT source_table, record_key, fields FROM ({_select_valid_records(SQL_DUMP_ROWS)})"""

_DUMPED_TABLES = ", ".join(
    f"{table.name} AS MATERIALIZED ({select_typed_rows(SQL_DUMP_ROWS, table)})"
    for table in (
        schemas.GAMES,
        schemas.APPS,
        schemas.GENRES,
        schemas.PROFILES,
        schemas.MEMBERSHIPS,
    )
)

DUMP_TO_REPORTS = f"""
WITH {_DUMPED_TABLES}
SELECT 'PlayerNetWorth' AS output_table, count(*) AS row_count,
       sum(NetWorth)::DOUBLE AS control_total FROM ({common.WORTH})
UNION ALL SELECT 'PlayerNetWorthSum', 12, NULL
UNION ALL SELECT 'PlayerAccountData', count(*), sum(NetWorth) FROM ({common.ACCOUNTS})
UNION ALL SELECT 'PlayerGamesAndGenres', count(*), sum(len(Games)) FROM ({common.GAMES_AND_GENRES})
UNION ALL SELECT 'GroupPlayerStatistics', count(*), sum(NetWorthOfGroup) FROM ({common.GROUPS})
UNION ALL SELECT 'UsersNumberOfGroups', count(*), sum(NetWorth) FROM ({common.USERS})
UNION ALL SELECT 'GroupsPlayers', count(*), sum(length)
    FROM (SELECT count(*) AS length FROM ({common.MEMBERS}) GROUP BY groupid)
UNION ALL SELECT 'PlayersGroups', count(*), sum(length)
    FROM (SELECT count(groupid) AS length FROM ({common.MEMBERS}) GROUP BY steamid)"""

READ_CSV_PROFILES = select_typed_rows(EXPORT_RECORDS, schemas.TYPED_PROFILES)

CSV_EXPORT_REJECTS = f"""
SELECT * EXCLUDE (record) FROM ({EXPORT_RECORDS})
WHERE NOT {_MATCHES_SCHEMA} AND line_text IS DISTINCT FROM CASE source_table {_HEADER_CASES} END"""

INFER_CSV_TYPES = rf"""
SELECT source_table, position::INT AS position,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, '-?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN count({_cast_field("field", "timestamp_ntz")}) = count(field) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(field) AS present_values, count(*) - count(field) AS missing_values
FROM (
    SELECT source_table, generate_subscripts(fields, 1) AS position,
           unnest(list_transform(fields, lambda f: nullif(f, '0000-00-00 00:00:00'))) AS field
    FROM ({_select_valid_records(EXPORT_RECORDS)}))
GROUP BY source_table, position"""

NET_WORTH_FROM_CSV = f"""
SELECT steamid, count(*) AS NumberOfGames, sum(price)::DOUBLE AS NetWorth,
       sum(playtime_forever)::BIGINT AS TotalPlayTime
FROM ({select_typed_rows(EXPORT_RECORDS, schemas.GAMES)}) JOIN ({common.CATALOG}) USING (appid)
GROUP BY steamid"""
