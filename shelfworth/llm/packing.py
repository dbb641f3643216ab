"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each partition is packed locally in row order, without a shuffle, using a bounded number of open
bins. Each chunk goes to the best-fitting bin; if none fits and the open-bin limit is reached, the
fullest bin is emitted. Only the bins still open at the end are shuffled, to be merged with those
of neighbouring partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.llm.encoding import ID_TYPE, Encoder
from shelfworth.llm.tables import store, text_bytes
from shelfworth.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_text_batches,
)

_CHUNKS_DDL = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint, leftover boolean"
)
_PARTITIONS_PER_MERGE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of at most ``length`` tokens, with ``end_id`` after each document.

    A document is split if it is longer than a sequence, or to fill a bin that would otherwise be
    emitted with more than ``max_padding`` unused positions. Setting ``max_padding`` to ``length``
    gives plain best-fit packing, which never splits a document that fits in one sequence.
    """

    end_id: int
    length: int = 2048
    open_windows: int = 128
    max_padding: int = 32

    def __post_init__(self):
        if min(self.length, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, max_padding not negative"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, layout: PackingConfig
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk.

    Every token belongs to exactly one chunk. A chunk holds ``length`` of the ``doc_tokens`` tokens
    of ``doc_id``, beginning at ``start`` and encoded as little-endian 32-bit ``ids``. It is placed
    at ``offset`` in ``sequence_id``. Sequences have no gaps; their ids are unique but not
    consecutive. Ties between equally fitting bins go to the least recently updated one.

    A null or empty text produces only the end id, and a long text fills whole sequences first.
    Every row is packed, including duplicates and rows with a null id. Other columns are dropped;
    empty input gives empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    pack_fn = partial(_pack_partition, definition=definition, layout=layout)
    chunks = store(
        map_partitions(docs.select("doc_id", text_bytes()), pack_fn, _CHUNKS_DDL)
    )
    merge_key = F.expr(f"shiftright(sequence_id, 32) DIV {_PARTITIONS_PER_MERGE}")
    leftover_groups = (
        chunks.filter("leftover").withColumn("merge", merge_key).groupBy("merge")
    )
    merged = map_groups(
        leftover_groups, partial(_merge_leftovers, layout=layout), _CHUNKS_DDL
    )
    return chunks.filter("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(
    chunks: DataFrame, layout: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into ``sequence_id, n_tokens, ids`` rows.

    Each sequence is padded to full length unless its token count is a power of two.
    """
    ordered_ids = F.expr(
        "sort_array(collect_list(struct(offset, string(ids) AS ids))).ids"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.array_join(ordered_ids, "").cast("binary").alias("ids"),
    )
    padded_length = F.expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {layout.length:d}))"
    )
    pad_bytes = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", padded_length * ID_TYPE.itemsize, pad_bytes)
    )


class DocumentChunk(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, end: int) -> DocumentChunk:
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_TYPE.itemsize, ids=ids
        )


class SequenceBin(NamedTuple):
    room: int
    pieces: list[DocumentChunk]


class BestFitPacker:
    """Best-fit packer with at most ``limit`` open bins. ``open`` is kept sorted, fullest first."""

    def __init__(self, layout: PackingConfig, limit: int):
        self._layout = layout
        self._limit = limit
        self.open: list[SequenceBin] = []

    def place(self, chunk: DocumentChunk) -> Iterator[SequenceBin]:
        """Place a chunk no longer than a sequence, and yield any bins closed as a result."""
        while (
            self.open
            and self.open[-1].room < chunk.length
            and len(self.open) >= self._limit
        ):
            remaining, chunks = fullest_bin = self.open.pop(0)
            if remaining > self._layout.max_padding:
                fullest_bin = SequenceBin(0, [*chunks, chunk.part(0, remaining)])
                chunk = chunk.part(remaining, chunk.length)
            yield fullest_bin

        best_idx = bisect_left(self.open, chunk.length, key=attrgetter("room"))
        remaining, chunks = (
            self.open.pop(best_idx)
            if best_idx < len(self.open)
            else (self._layout.length, [])
        )
        chunks.append(chunk)
        if remaining == chunk.length:
            yield SequenceBin(0, chunks)
        else:
            insort(
                self.open,
                SequenceBin(remaining - chunk.length, chunks),
                key=attrgetter("room"),
            )

    def drain(self) -> Iterator[SequenceBin]:
        """Flush all bins, repacking the emptiest until at most one exceeds ``max_padding``."""
        self._limit = 1
        while len(self.open) > 1 and self.open[-2].room > self._layout.max_padding:
            for chunk in self.open.pop().pieces:
                yield from self.place(chunk)
        yield from self.open
        self.open = []


def _pack_partition(
    batches: Batches, definition: Broadcast, layout: PackingConfig
) -> Iterator[Columns]:
    encoder = None
    packer = BestFitPacker(layout, layout.open_windows)
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    eos_bytes = np.array(layout.end_id, ID_TYPE).tobytes()
    for batch in slice_text_batches(batches):
        encoder = encoder or Encoder(definition.value)
        ids, bounds = encoder.encode(batch["bytes"])
        closed_bins = []
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
        ):
            document = DocumentChunk(
                doc_id,
                len(tokens) + 1,
                0,
                len(tokens) + 1,
                tokens.tobytes() + eos_bytes,
            )
            for start in range(0, document.length, layout.length):
                closed_bins += packer.place(document.part(start, start + layout.length))
        yield _bins_to_columns(closed_bins, sequence_ids, leftover=False)
    yield _bins_to_columns(packer.open, sequence_ids, leftover=True)


def _merge_leftovers(rows: pa.Table, layout: PackingConfig) -> Columns:
    """Repack leftover chunks, longest first, with sequence ids above any used by the partition."""
    position_order = [("sequence_id", "ascending"), ("offset", "ascending")]
    rows = rows.sort_by([("length", "descending"), *position_order])
    packer = BestFitPacker(layout, limit=len(rows))
    chunks = map(
        DocumentChunk, *(rows[name].to_pylist() for name in DocumentChunk._fields)
    )
    closed_bins = [
        sequence_bin for chunk in chunks for sequence_bin in packer.place(chunk)
    ]
    sequence_ids = count(
        int(rows["sequence_id"].to_numpy().min()) >> 32 << 32 | 1 << 31
    )
    return _bins_to_columns(
        [*closed_bins, *packer.drain()], sequence_ids, leftover=False
    )


def _bins_to_columns(
    bins: Iterable[SequenceBin], sequence_ids: Iterator[int], leftover: bool
) -> Columns:
    rows = []
    for sequence_bin, sequence_id in zip(bins, sequence_ids):
        offset = 0
        for chunk in sequence_bin.pieces:
            rows.append((*chunk, sequence_id, offset, leftover))
            offset += chunk.length
    return list(zip(*rows)) or [()] * (len(DocumentChunk._fields) + 3)
