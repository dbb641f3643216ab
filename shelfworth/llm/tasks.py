"""Helpers for running NumPy kernels on Spark partitions, batches and groups.

A kernel takes Arrow data and returns its result columns in the order of the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfworth.llm.arrays import find_run_bounds, whole

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | Sequence]
Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` bytes in their ``bytes`` column.

    This bounds a kernel's memory by that size plus the longest text.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["bytes"]).to_numpy()
        bounds = find_run_bounds(np.cumsum(lengths, dtype=np.int64) // slice_bytes)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply a kernel to each partition, allowing it to keep state across batches."""
    arrow_schema = _layout(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (_batch(columns, arrow_schema) for columns in kernel(batches))
        # Python workers are reused, and the next task may need this memory for NumPy instead.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to each slice produced by ``slice_text_batches``."""
    return map_partitions(
        df,
        lambda batches: map(kernel, slice_text_batches(batches, slice_bytes)),
        schema,
    )


def make_text_udf(
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over binary texts. Each task calls ``kernel_factory`` once, lazily."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            slices = slice_text_batches([pa.record_batch([texts], ["bytes"])])
            yield pa.concat_arrays([kernel(batch["bytes"]) for batch in slices])

    return F.arrow_udf(apply, return_type)


def map_groups(
    groups: GroupedData, kernel: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a kernel to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _layout(schema)
    return groups.applyInArrow(
        lambda group: pa.table(_batch(kernel(group), arrow_schema)), schema
    )


def map_cogroups(
    groups: PandasCogroupedOps,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each pair of cogrouped tables. Group sizes must be bounded."""
    arrow_schema = _layout(schema)
    return groups.applyInArrow(
        lambda left, right: pa.table(_batch(kernel(left, right), arrow_schema)), schema
    )


def _layout(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            whole(column).cast(field.type)
            if isinstance(column, (pa.Array, pa.ChunkedArray))
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.record_batch(arrays, schema=layout)
