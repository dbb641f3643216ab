"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and delete its shuffle files immediately.

    Spark otherwise keeps them until garbage collection, so disk usage would grow with each step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, compression="zstd")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it."""
    with _setting_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _setting_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def text_bytes() -> Column:
    """Return ``text`` as a UTF-8 ``bytes`` column, treating null as empty."""
    return F.expr("coalesce(binary(text), X'')").alias("bytes")


def document_key(*extra_cols: str) -> Column:
    """Build a composite ``key`` from the document id and a hash of the text and ``extra_cols``."""
    content_hash = F.xxhash64(text_bytes(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), content_hash.alias("content")
    ).alias("key")


def digest(data: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, as a compact key for a long value."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def uniform(seed: int, *columns: str | Column) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int, *key_cols: str
) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, independently of how ``df`` is partitioned."""
    random_value = uniform(seed, *key_cols)
    fraction = (2 * max_rows + 30) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)


def nest_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns with the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join the columns of ``results`` to the documents on ``key``."""
    joined = skew_aware_join(
        nest_columns(docs, key.alias("key")), results, "key", "left"
    )
    return unnest_columns(
        joined, **{name: F.col(name) for name in results.columns if name != "key"}
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``[start, end)`` byte spans from binary data. Spans must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], F.lit(0))
    ends = F.array_append(spans["start"], F.octet_length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
