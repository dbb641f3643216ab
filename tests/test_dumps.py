"""Tests for SQL dump parsing and conversion. The malformed lines are synthetic."""

import csv
import random
from datetime import datetime

import pytest

from shelfworth import schemas
from shelfworth.jobs import convert, valuation
from shelfworth.operators.players import player_net_worth
from shelfworth.plans import ingest_sql
from shelfworth.sources import dumps, exports
from shelfworth.sources.files import read_csv, write_csv
from shelfworth.sources.lines import read_lines
from shelfworth.sources.tables import Crawl, read_source
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    fetch_sql_rows,
)
from tests.made_up import (
    EDGE_CASE_TEXTS,
    make_edge_case_tables,
    create_df,
    build_insert_statement,
    make_line_rows,
    write_text_files,
)


def create_genre_lines_df(spark, *texts):
    rows = make_line_rows(("Games_Genres", text) for text in texts)
    return create_df(spark, schemas.DUMP_LINES.ddl, rows)


def load_genres(spark, *texts):
    return dumps.load_sql_dump_table(
        create_genre_lines_df(spark, *texts), schemas.GENRES
    ).select("appid", "genre")


def make_random_texts(count):
    rng = random.Random(1)
    alphabet = [*"'\\\",();nrt \n\r\t#é", "NULL", "🎮"]
    random_texts = (
        "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)
    )
    return list(enumerate([None, *EDGE_CASE_TEXTS, *random_texts]))


def csv_files(folder):
    files = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            files.append(list(csv.reader(file)))
    return files


def test_raw_records_preserve_quoting(spark):
    line = r"INSERT INTO `a (1),'` VALUES ('k,1',NULL),(2,'it\'s, VALUES (x','a),(b');"
    assert_rows_equal(
        dumps.parse_sql_dump_rows(
            create_genre_lines_df(spark, "-- comment", line)
        ).drop("source_table"),
        [(2, 1, "'k,1'", "'k,1',NULL"), (2, 2, "2", r"2,'it\'s, VALUES (x','a),(b'")],
    )


@pytest.mark.parametrize("quote", ["\\'", "''"])
def test_sql_quoting_round_trips_arbitrary_text(spark, quote):
    rows = make_random_texts(3000)
    assert_rows_equal(load_genres(spark, build_insert_statement(rows, quote)), rows)


def test_loads_dump_with_custom_schema(spark, tmp_path):
    (tmp_path / "apps.sql").write_text(
        "INSERT INTO `Apps` VALUES (1,'a),(b',NULL),(3,'NULL',1.005),(4,'it''s',-1),(5,NULL,'x');"
    )
    ddl = "appid bigint, Title string, Price decimal(12,2)"
    table = schemas.SourceTableSchema(
        "apps", ddl, dump_name="Apps", header="appid,Title,Price"
    )
    df = dumps.load_sql_dump_table(read_lines(spark, str(tmp_path), table), table).drop(
        *dumps.LINEAGE_COLUMNS
    )
    assert_rows_equal(
        df, [(1, "a),(b", None), (3, "NULL", 1.01), (4, "it's", -1.0), (5, None, None)]
    )


def test_decodes_unknown_escapes_and_unquoted_text(spark):
    line = r"INSERT INTO `t` VALUES (1,'\0\Z\%\\n'),(2,a\n b),(3,null);"
    assert_rows_equal(
        load_genres(spark, line), [(1, "0Z%\\n"), (2, "a\\n b"), (3, "null")]
    )


def test_filter_does_not_duplicate_decoding_or_decode_unvalidated_lines(
    spark, awkward_crawl
):
    crawl = Crawl(spark, awkward_crawl)
    for games in (
        dumps.load_sql_dump_table(crawl.dump_lines, schemas.GAMES),
        exports.export_table(crawl.csv_lines, schemas.GAMES),
    ):
        played_games = games.filter("playtime_forever > 0")
        assert (
            get_executed_plan(player_net_worth(played_games, crawl.apps)).count(
                "transform("
            )
            == 1
        )


def test_parses_very_long_lines_and_strings(spark):
    rows = [(i, "x") for i in range(60_000)] + [(0, "it's \\ " * 50_000)]
    assert_rows_equal(load_genres(spark, build_insert_statement(rows)), rows)


def test_rejects_malformed_statements_and_schema_mismatches(spark):
    truncated = "INSERT INTO `t` VALUES (1,'a'),(2,'b"
    lines = create_genre_lines_df(
        spark, truncated, "INSERT INTO `t` VALUES (1),(2,'ok'),(-3,'x');", "-- (4,'c')"
    )
    validated = dumps.validate_records(lines)
    assert_rows_equal(dumps.loaded_rows(validated, schemas.GENRES), [(2, 2, 2, "ok")])
    assert_rows_equal(
        dumps.get_rejected_records(validated).drop("source_table", "file_name"),
        [
            (1, None, "broken statement", truncated),
            (2, 1, "tuple does not fit", "1"),
            (2, 3, "tuple does not fit", "-3,'x'"),
        ],
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, line_breaks):
    rows = [
        row
        for row in make_random_texts(3000)
        if line_breaks or not {"\n", "\r"} & {*str(row[1])}
    ]
    rows = [(text, row_id, text) for row_id, text in rows]
    ddl = "first string, id bigint, last string"
    write_csv(create_df(spark, ddl, rows), str(tmp_path / "out"), max_files=3)
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), ddl), rows)

    stdlib_rows = [row for file in csv_files(tmp_path / "out") for row in file[1:]]
    assert_rows_equal(
        stdlib_rows, [(text or "", str(i), text or "") for text, i, _ in rows]
    )


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,price,name\n70000000000000001,1.5,a\n2,,\n")
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("id", "bigint"), ("price", "double"), ("name", "string")]
    assert_rows_equal(df, [(70000000000000001, 1.5, "a"), (2, None, None)])


def test_converted_files_have_headers_and_are_partitioned_and_sorted_by_key(
    spark, tmp_path
):
    rows = [(i % 120, f"name, {i}") for i in range(500)]
    dump = tmp_path / "dump.sql"
    output = tmp_path / "out"
    dump.write_text(
        build_insert_statement(rows)
        + "\r\n"
        + build_insert_statement([(1, 2, 3)])
        + "\n"
    )
    convert.convert_dump(spark, str(dump), str(output), "stale,header", 7)
    report = convert.convert_dump(spark, str(dump), str(output), "id,Full Name", 3)

    files = csv_files(output)
    assert len(files) == 3
    assert all(file[0] == ["id", "Full Name"] for file in files)
    keys_by_file = [[row[0] for row in file[1:]] for file in files]
    assert all(keys == sorted(keys) for keys in keys_by_file)
    assert sum(len(set(keys)) for keys in keys_by_file) == 120
    assert_rows_equal(
        [(int(key), name) for file in files for key, name in file[1:]], rows
    )
    assert_rows_equal(report["Conversion"].drop("source_table"), [(500, 1, 0)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/_rejects").select("text"), [("1,2,3",)]
    )


def test_dump_folder_conversion_matches_reference_sql(spark, tmp_path, awkward_crawl):
    folder = write_text_files(
        tmp_path / "dumps", make_edge_case_tables()[schemas.DUMP_LINES]
    )
    convert.convert_dumps(spark, folder, str(tmp_path / "csv"))
    expected = fetch_sql_rows(awkward_crawl, ingest_sql.SQL_DUMP_TO_CSV)
    assert_rows_equal(convert.read_converted(spark, str(tmp_path / "csv")), expected)
    for table in schemas.SOURCE_TABLES:
        files = csv_files(tmp_path / "csv" / table.dump_name)
        assert 1 <= len(files) <= table.max_files
        assert {",".join(file[0]) for file in files} == {table.header}


@pytest.mark.parametrize(
    ("load", "lines", "records"),
    [
        (convert.load_dumps, schemas.DUMP_LINES, ingest_sql.SQL_DUMP_ROWS),
        (convert.load_exports, schemas.CSV_LINES, ingest_sql.EXPORT_RECORDS),
    ],
    ids=["dumps", "exports"],
)
def test_text_files_load_into_a_crawl_folder(
    spark, tmp_path, awkward_crawl, load, lines, records
):
    crawl = Crawl(spark, str(tmp_path / "crawl"))
    load(
        spark,
        write_text_files(tmp_path / "text", make_edge_case_tables()[lines]),
        crawl.folder,
    )
    for table in (schemas.GAMES, schemas.FRIENDS, schemas.APPS):
        expected = fetch_sql_rows(
            awkward_crawl, ingest_sql.select_typed_rows(records, table)
        )
        assert_rows_equal(crawl.read(table), expected)
    assert not crawl.profiles.filter("timecreated = '2010-01-02 03:04:05'").isEmpty()
    assert not spark.read.parquet(f"{crawl.folder}/rejects").isEmpty()


def test_decoding_runs_before_output_shuffle(spark, sample_crawl):
    validated = dumps.validate_records(Crawl(spark, sample_crawl).dump_lines)
    post_shuffle, pre_shuffle = get_executed_plan(
        convert.to_csv_rows(validated, schemas.GAMES)
    ).split("Exchange", 1)
    assert "transform(" in pre_shuffle and "regexp" not in post_shuffle


def test_converted_games_are_read_in_splits_without_prescan(
    spark, sample_crawl, tmp_path, monkeypatch
):
    convert.lines_to_csv(Crawl(spark, sample_crawl).dump_lines, str(tmp_path))
    monkeypatch.delattr("pyspark.sql.DataFrameReader.text")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        games = read_source(spark, str(tmp_path / "Games"), schemas.GAMES)
        assert games.rdd.getNumPartitions() > schemas.GAMES.max_files


def test_csv_timestamps_preserve_fractional_seconds_and_accept_iso_format(
    spark, tmp_path
):
    # The first timestamp falls in the session time zone's daylight saving gap.
    timestamps = [datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 1, 10, 0, 0, 123456)]
    ddl = "steamid bigint, dateretrieved timestamp_ntz"
    write_csv(create_df(spark, ddl, enumerate(timestamps)), str(tmp_path))
    (tmp_path / "iso.csv").write_text(
        "steamid,dateretrieved\n2,2021-03-01T10:00:00.123\n"
    )
    expected = [*enumerate([*timestamps, datetime(2021, 3, 1, 10, 0, 0, 123000)])]
    assert_rows_equal(read_source(spark, str(tmp_path), schemas.GAMES), expected)
    assert_rows_equal(read_csv(spark, str(tmp_path)), expected)


def test_find_player_returns_stored_values_unchanged(spark, tmp_path):
    lines = ["steamid,name,state,seen", "1,007,01,2021-03-14 02:30:00", "2,1.5,,"]
    (tmp_path / "players.csv").write_text("\n".join(lines))
    (actual,) = valuation.find_player(spark, str(tmp_path), 1).values()
    assert_rows_equal(actual, [("1", "007", "01", "2021-03-14 02:30:00")])
