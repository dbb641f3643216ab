"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shelfworth.sources.folders import HadoopPath

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset. It gets the system's
    temporary folder, and its own settings stay as they are.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_app_scratch_dir(context: SparkContext, shared: str) -> str:
    scratch_dir = posixpath.join(shared, f"shelfworth-{uuid.uuid4().hex}")
    HadoopPath(context, scratch_dir).make_temporary()
    return scratch_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return posixpath.join(
        _get_app_scratch_dir(spark.sparkContext, get_scratch_root(spark)),
        uuid.uuid4().hex,
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, and the result survives executor loss. Parquet also lets later
    steps prune columns and choose join strategies based on the actual data size.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again.

    Only the exact DataFrame objects returned by ``materialize`` are affected; others are ignored.
    """
    for df in dfs:
        if path := _scratch_paths.pop(df, None):
            HadoopPath(df.sparkSession, path).remove()
