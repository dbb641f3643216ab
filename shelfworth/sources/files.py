"""Read and write standard CSV and Parquet files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from shelfworth.sources.folders import HadoopPath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]"
# Empty marker files that tell readers whether any value contains a line break.
_LINE_BREAK_MARKERS = {False: "_NO_LINE_BREAKS", True: "_LINE_BREAKS"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or directory with headers, inferring the schema unless one is given.

    An empty field is null and ``""`` is an empty string. Timestamps are inferred without a time
    zone. Multiline CSV is not splittable, so that mode is enabled only when needed, as determined
    by ``multi_line``, then a ``write_line_break_marker`` file, then a scan for quoted line breaks.
    """
    if multi_line is None:
        multi_line = _has_quoted_line_break(spark, path)
    # With Spark's default nullValue, the empty string, quoted empty strings would be null too.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, nullValue=null_sentinel
    )
    reader = reader.options(
        timestampFormat=_TIMESTAMP_NTZ_FORMAT, timestampNTZFormat=_TIMESTAMP_NTZ_FORMAT
    )
    df = (
        reader.option("inferSchema", schema is None)
        .options(**options)
        .csv(path, schema=schema)
    )
    if schema is not None or "timestamp" not in dict(df.dtypes).values():
        return df
    type_overrides = {TimestampType(): TimestampNTZType()}
    fields = [
        StructField(f.name, type_overrides.get(f.dataType, f.dataType))
        for f in df.schema
    ]
    return reader.csv(path, schema=StructType(fields))


def write_line_break_marker(
    spark: SparkSession, path: str, has_line_breaks: bool
) -> None:
    """Record whether a CSV directory has multiline values, so readers can skip the scan."""
    (HadoopPath(spark, path) / _LINE_BREAK_MARKERS[has_line_breaks]).touch()


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    for has_line_breaks, marker in _LINE_BREAK_MARKERS.items():
        if (HadoopPath(spark, path) / marker).exists():
            return has_line_breaks
    has_unclosed_quote = F.col("value").rlike(r'\A(?:[^"]*+"[^"]*+")*+[^"]*+"')
    return not spark.read.text(path).filter(has_unclosed_quote).isEmpty()


def write_csv(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Write CSV files with headers, overwriting previous output.

    Preserves nulls, surrounding whitespace, line breaks and any fractional seconds.
    """
    timestamp_casts = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    _create_overwrite_writer(df.withColumns(timestamp_casts), path, max_files).options(
        **_CSV_OPTIONS
    ).csv(path)


def write_parquet(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Write Parquet files, overwriting previous output."""
    _create_overwrite_writer(df, path, max_files).parquet(path)


def _create_overwrite_writer(
    df: DataFrame, path: str, max_files: int | None
) -> DataFrameWriter:
    """Create a writer in overwrite mode.

    Raises if the path contains anything but Spark output, so a typo cannot delete unrelated files.
    """
    names = HadoopPath(df.sparkSession, path).children()
    unexpected_names = [name for name in names if not name.startswith(("part-", "_"))]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not earlier output: it holds {unexpected_names[0]}"
        )
    # Use repartition, since coalesce would also reduce the parallelism of the final aggregation.
    return (df.repartition(max_files) if max_files else df).write.mode("overwrite")
