"""Builders for small test inputs. All ids, names and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfworth import schemas
from shelfworth.schemas import TableSchema

# At this magnitude, consecutive ids collide when cast to double.
FIRST_STEAM_ID = 70_000_000_000_000_001
START_TIME = datetime(2021, 3, 13, 2, 30)

EDGE_CASE_TEXTS = (
    "plain",
    "",
    " ",
    " padded ",
    "NULL",
    "a),(b",
    "it's, VALUES (x",
    "''",
    '"',
    '""',
    'say "hi", twice',
    "c:\\new\\table",
    "ends with \\",
    "\\\n",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks\n",
    "\ttab",
    "#hash",
    "semi;colon);",
    "`tick` $1",
    "Ünï çödé 名前 🎮",
    "\ufeffmark \u2028 \x85",
    "nul\x00byte",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, table: TableSchema, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file, filling missing trailing columns with nulls."""
    types = table.types
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema), path
    )


def write_crawl(folder: Path, tables: Mapping[TableSchema, Iterable[Sequence]]) -> str:
    """Write a crawl dataset and return its path. Omitted tables are written empty."""
    for table in (*schemas.SOURCE_TABLES, schemas.DUMP_LINES, schemas.CSV_LINES):
        write_table(folder / f"{table.name}.parquet", table, tables.get(table, ()))
    return str(folder)


def write_text_files(folder: Path, lines: Iterable[Sequence]) -> str:
    """Append each row of a lines table to the text file it names and return the folder path."""
    for _, _, file_name, text in lines:
        path = folder / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8", newline="") as file:
            file.write(text + "\n")
    return str(folder)


def make_profile_row(steamid: int, **values) -> tuple:
    return tuple(
        {"steamid": steamid, **values}.get(name) for name in schemas.PROFILES.columns
    )


def sql_record(row: Sequence, quote: str = "\\'") -> str:
    """Format a row as comma-separated SQL literals, escaping single quotes as ``quote``."""
    escapes = str.maketrans(
        {"\\": "\\\\", "'": quote, "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    )

    def format_literal(value) -> str:
        if isinstance(value, str | datetime):
            return f"'{str(value).translate(escapes)}'"
        return "NULL" if value is None else str(value)

    return ",".join(map(format_literal, row))


def build_insert_statement(rows: Iterable[Sequence], quote: str = "\\'") -> str:
    return (
        "INSERT INTO `t` VALUES "
        + ",".join(f"({sql_record(r, quote)})" for r in rows)
        + ";"
    )


def make_line_rows(
    lines: Iterable[tuple[str, str]], suffix: str = "sql"
) -> list[tuple]:
    """Build rows for a lines table from ``(source_table, line_text)`` pairs."""
    return [
        (i, name, f"{name}/part.{suffix}", text)
        for i, (name, text) in enumerate(lines, 1)
    ]


def _make_catalog_tables(
    rng: random.Random, scale: int
) -> dict[TableSchema, list[tuple]]:
    def pick_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def pick_time():
        return maybe_null(START_TIME + timedelta(hours=6 * rng.randrange(16)))

    pick = rng.choice
    ids = range(FIRST_STEAM_ID, FIRST_STEAM_ID + 90)
    apps = range(10, 50)
    groups = range(100, 125)
    prices = (
        "9.99",
        "9.99",
        "0.10",
        "0.20",
        "0.30",
        "0",
        "-1.00",
        " 5\t",
        "12.495",
        "1e1",
        "+.5",
    )
    invalid_prices = ("NULL", "Free", "4,99", "", "NaN", "1e10", "9999999999.995", "1d")
    created = (
        "2010-01-02 03:04:05",
        " 2012-02-29",
        "2013-02-29",
        "2014-1-2",
        "NULL",
        "0000-00-00",
    )
    genres = (
        "Action",
        "Action ",
        "action",
        "RPG",
        "Racing",
        "Free to Play",
        "Odd",
        "",
        "null",
    )
    studios = ("Acme", " ACME ", "Ärger", "ärger", "", "Other")

    def make_game():
        minutes = (maybe_null(pick((0, -5, 60, rng.randrange(5000)))) for _ in range(2))
        return (
            pick_skewed(ids[:80]),
            maybe_null(pick_skewed(apps)),
            *minutes,
            pick_time(),
        )

    def make_profile():
        return make_profile_row(
            pick_skewed((ids[0], *ids[5:])),
            personaname=maybe_null(pick_skewed(EDGE_CASE_TEXTS)),
            timecreated=maybe_null(pick_skewed(created)),
            loccountrycode=maybe_null(pick_skewed(("US", " us", "DE", "", " "))),
            dateretrieved=pick_time(),
        )

    def make_app():
        price = maybe_null(pick(pick((prices, prices, prices, invalid_prices))))
        app_type = maybe_null(pick(("game", "dlc")))
        multiplayer = maybe_null(pick((0, 1)))
        return (
            pick(apps[:36]),
            pick(EDGE_CASE_TEXTS),
            app_type,
            price,
            pick_time(),
            -1,
            0,
            multiplayer,
        )

    def make_achievement():
        return (
            pick_skewed(apps),
            maybe_null(pick("abc")),
            maybe_null(pick((-1, 0, 9.9, 10, 100, 101))),
        )

    row_factories = {
        schemas.GAMES: (60, make_game),
        schemas.PROFILES: (24, make_profile),
        schemas.MEMBERSHIPS: (
            36,
            lambda: (pick_skewed(ids), maybe_null(pick_skewed(groups)), pick_time()),
        ),
        schemas.FRIENDS: (
            16,
            lambda: (
                pick_skewed(ids),
                maybe_null(pick(ids)),
                "friend",
                None,
                None,
                "t",
            ),
        ),
        schemas.APPS: (6, make_app),
        schemas.GENRES: (8, lambda: (pick(apps), maybe_null(pick(genres)))),
        schemas.DEVELOPERS: (5, lambda: (pick(apps), maybe_null(pick(studios)))),
        schemas.PUBLISHERS: (5, lambda: (pick(apps), maybe_null(pick(studios)))),
        schemas.ACHIEVEMENTS: (10, make_achievement),
    }
    tables = {}
    for table, (base_row_count, make_row) in row_factories.items():
        rows = [make_row() for _ in range(base_row_count * scale)]
        tables[table] = rows + rows[:3]
    return tables


def make_edge_case_tables(seed: int = 7) -> dict[TableSchema, list[tuple]]:
    """Generate all eleven tables, skewed so one player, app and group each get a third of the rows."""
    rng = random.Random(seed)
    dump_lines, csv_lines = [], []
    for table, rows in _make_catalog_tables(rng, 5).items():
        name, first = table.dump_name, rows[0]
        inserts = [
            build_insert_statement(rows[i::4], rng.choice(("\\'", "''")))
            for i in range(4)
        ]
        invalid_rows = [
            first[:-1],
            (*first, 1),
            ("1", *first[1:]),
            (10**18, *first[1:]),
        ]
        wrong_type_row = (first[0], *("n/a\n" for _ in first[1:]))
        ignored = ["", "-- " + inserts[0], "LOCK TABLES `t` WRITE;", " " + inserts[0]]
        malformed_sql = [
            inserts[1][:-9],
            inserts[1] + " x",
            "INSERT INTO `t` VALUES (1,,2);",
        ]
        edge_cases = [
            inserts[2] + " \t",
            build_insert_statement([*invalid_rows, wrong_type_row]),
        ]
        dump_lines += [
            (name, text) for text in (*inserts, *edge_cases, *ignored, *malformed_sql)
        ]
    dump_lines.append(
        ("games", build_insert_statement([(FIRST_STEAM_ID, 10, 1, 1, START_TIME)]))
    )
    for table, rows in list(_make_catalog_tables(rng, 3).items())[:4]:
        records = [sql_record(row) for row in (*rows, rows[0][:-1])]
        malformed_csv = ["1,'cut", "off',2", ""]
        csv_lines += [
            (table.dump_name, text) for text in (table.header, *records, *malformed_csv)
        ]
    return {
        **_make_catalog_tables(rng, 10),
        schemas.DUMP_LINES: make_line_rows(dump_lines),
        schemas.CSV_LINES: make_line_rows(csv_lines, "csv"),
    }
