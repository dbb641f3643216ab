"""Suffix-array deduplication of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so suffixes are sharded such that
those with a long common prefix are co-located. The shard key is a suffix's *anchor* (minimizer):
the minimum hash of the short substrings in its first ``min_bytes``. Adjacent suffixes usually
share an anchor and are shuffled as one *segment* of text. Segments whose anchor occurs only once
cannot match anything and are filtered out first. Each shard then builds its suffix array blockwise.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join, repartition_and_group
from shelfworth.llm import arrays
from shelfworth.llm.suffix_array import mark_repeated_starts
from shelfworth.llm.tables import (
    nest_columns,
    digest,
    document_key,
    store,
    text_bytes,
    unnest_columns,
    remove_spans,
)
from shelfworth.llm.tasks import Columns, map_groups, map_texts
from shelfworth.sources.scratch import release

# Number of suffixes to compute anchors for at a time. This also bounds the segment length.
_CHUNK = 1 << 15
_POSITION_BITS = np.uint64((1 << 24) - 1)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    All occurrences are removed, including overlapping ones and those within a single document, so
    duplicate rows of at least that length become empty. Substrings are matched against the
    original input and never cross document boundaries.

    Adds ``n_bytes``, ``removed`` (maximal spans, as ``start`` and ``end`` byte offsets) and
    ``kept_bytes``. ``text`` is replaced by the remaining text, with U+FFFD for partially removed
    characters; null text stays null and has zero bytes. Every input row is returned regardless of
    id or length, and other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.

    ``shard_bytes`` is the amount of text a task sorts at a time; it does not affect the result.
    """
    if not 24 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must lie between 24 and 2 ** 20")
    texts = docs.select(document_key(), text_bytes())
    spans = store(
        _merge_spans(
            _find_repeated_spans(texts, min_bytes, min_bytes // 3, shard_bytes)
        )
    )
    docs_with_spans = skew_aware_join(
        nest_columns(docs, document_key()), spans, "key", "left"
    ).selectExpr(
        "row",
        "coalesce(binary(row.text), X'') AS bytes",
        "coalesce(spans, array()) AS spans",
    )
    return unnest_columns(
        docs_with_spans.withColumn(
            "kept", remove_spans(F.col("bytes"), F.col("spans"))
        ),
        text=F.expr("nvl2(row.text, make_valid_utf8(string(kept)), NULL)"),
        n_bytes=F.expr("bigint(octet_length(bytes))"),
        removed=F.col("spans"),
        kept_bytes=F.col("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping ``key, start, end`` spans covering all repeated substrings.

    Identical segments are deduplicated and counted before sorting. If one anchor's distinct
    segments still exceed the shard size, e.g. at the boundary of a frequently quoted passage, they
    are recursively resharded with longer anchors, at most until the anchor is the whole substring.
    """
    segments = _shared_segments(texts, length, anchor_length)
    distinct_segments = store(
        segments.groupBy("segment", "anchor", "bytes")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("size", F.octet_length("bytes"))
    )
    skewed_anchors = store(
        distinct_segments.groupBy("anchor")
        .agg(F.expr("sum(size) AS size"))
        .filter((F.col("size") > shard_bytes) & F.lit(anchor_length < length))
        .select("anchor")
    )
    (total_bytes,) = distinct_segments.selectExpr("coalesce(sum(size), 1)").first()
    num_shards = math.ceil(total_bytes / shard_bytes)
    sharded_segments = skew_aware_join(
        distinct_segments, skewed_anchors, "anchor", "left_anti"
    ).selectExpr(
        "segment", "bytes", "copies", f"pmod(xxhash64(anchor), {num_shards}) AS shard"
    )
    spans = map_groups(
        repartition_and_group(sharded_segments, ["shard"], num_shards),
        partial(_search_shard, length=length),
        "segment binary, start int, end int",
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = skew_aware_join(
            distinct_segments, skewed_anchors, "anchor", "left_semi"
        ).selectExpr(
            "segment AS key",
            "explode(array_repeat(bytes, int(least(copies, 2)))) AS bytes",
        )
        next_anchor_length = length - (length - anchor_length) // 12
        spans = spans.union(
            _find_repeated_spans(
                skewed_segments, length, next_anchor_length, shard_bytes
            ).distinct()
        )
    spans = store(spans)
    release(distinct_segments, skewed_anchors)
    return skew_aware_join(segments, spans, "segment").selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _shared_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their offset and digest."""
    key_type = texts.schema["key"].dataType.simpleString()
    runs = store(
        map_texts(
            texts,
            partial(_split_anchor_runs, length=length, anchor_length=anchor_length),
            f"key {key_type}, anchor bigint, offset int, size int, occurrences int",
        )
    )
    shared_anchors = (
        runs.groupBy("anchor").agg(F.expr("sum(occurrences) AS n")).filter("n > 1")
    )
    candidate_runs = store(
        skew_aware_join(runs, shared_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(offset, size, anchor))) AS runs"))
    )
    release(runs)
    segment_expr = (
        "struct(r.offset, r.anchor, substring(bytes, r.offset + 1, r.size) AS bytes)"
    )
    segments = store(
        skew_aware_join(texts, candidate_runs, "key")
        .selectExpr("key", f"inline(transform(runs, r -> {segment_expr}))")
        .withColumn("segment", digest(F.col("bytes")))
    )
    release(candidate_runs)
    return segments


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.expr("min(start) AS start"), F.expr("max(end) AS end"))
        .groupBy("key")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )


def _split_anchor_runs(
    texts: pa.RecordBatch, length: int, anchor_length: int
) -> Columns:
    """Split the suffixes of at least ``length`` bytes into consecutive runs with the same anchor."""
    data, bounds = arrays.unpack(texts["bytes"])
    start_limits = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    text_edges = np.union1d(bounds, start_limits)
    runs = [np.empty((5, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK):
        chunk = data[chunk_start : chunk_start + _CHUNK + length - 1]
        hashes, anchor_idx = _choose_anchors(chunk, length, anchor_length)
        inner_edges = text_edges[
            slice(
                *np.searchsorted(
                    text_edges, [chunk_start, chunk_start + len(anchor_idx)]
                )
            )
        ]
        edges = np.union1d(
            chunk_start + arrays.find_run_bounds(anchor_idx), inner_edges
        )
        text_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        is_valid = edges[:-1] < start_limits[text_idx]
        text_idx = text_idx[is_valid]
        starts = edges[:-1][is_valid]
        ends = edges[1:][is_valid]
        anchors = hashes[anchor_idx[starts - chunk_start]].view(np.int64)

        # Periodic text repeats an anchor consecutively. Merge those runs and count the occurrences.
        run_bounds = arrays.find_run_bounds(text_idx, anchors)
        first, last = run_bounds[:-1], run_bounds[1:] - 1
        offsets = starts[first] - bounds[text_idx[first]]
        sizes = ends[last] - starts[first]
        runs.append(
            [
                text_idx[first],
                anchors[first],
                offsets,
                sizes + length - 1,
                np.diff(run_bounds),
            ]
        )
    text_idx, *columns = np.concatenate(runs, axis=1)
    return texts["key"].take(text_idx), *columns


def _choose_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate anchor hashes and the index of each window's leftmost minimum."""
    byte_windows = arrays.uint64_windows(data)[:-7].astype(np.uint64)
    hashes = arrays.mix64(arrays.window_hashes(byte_windows, anchor_length, covered=8))
    indexed_hashes = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    return (
        hashes,
        arrays.sliding_reduce(indexed_hashes, length - anchor_length + 1, np.minimum)
        & _POSITION_BITS,
    )


def _search_shard(segments: pa.Table, length: int) -> Columns:
    """Find the repeated spans in each segment using the shard's suffix array."""
    data, bounds = arrays.unpack(segments["bytes"])
    suffix_counts = np.diff(bounds) - length + 1
    starts = arrays.concat_ranges(bounds[:-1], suffix_counts)
    is_repeated = mark_repeated_starts(data, starts, length)
    is_repeated[starts[np.repeat(segments["copies"].to_numpy() > 1, suffix_counts)]] = (
        True
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(bounds, run_starts, "right") - 1
    offsets = bounds[segment_idx]
    return (
        segments["segment"].take(segment_idx),
        run_starts - offsets,
        run_ends - 1 + length - offsets,
    )
