"""Cross-document deduplication of word n-grams (windows), with a count-min sketch prefilter.

Documents are hash-partitioned into *blocks*, and the window hash range is split into *shards*.
A sketch accurate enough for a large corpus is too big for a broadcast or a single task, so it
stays distributed. Blocks and shards exchange packed messages in two rounds:

1. Each block sends its sketch in sparse form, at four bytes per window. Each shard merges its part
   of all sketches and flags the entries with an estimated count of two or more. A count-min
   sketch never underestimates, so there are no false negatives.
2. Each block sends the full fingerprint of each distinct candidate, with its minimum document id.
   Each shard groups by fingerprint and flags those that another block reported with a smaller id.

Full fingerprints are 128 bits. Among 10 ** 13 windows, the probability of a collision is below
10 ** -12.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfworth.joins import (
    skew_aware_join,
    repartition_and_group,
    repartition_by_group_count,
)
from shelfworth.llm import arrays
from shelfworth.llm.tables import (
    nest_columns,
    document_key,
    store,
    text_bytes,
    unnest_columns,
    remove_spans,
)
from shelfworth.llm.tasks import Columns, map_cogroups, map_groups
from shelfworth.llm.words import Words
from shelfworth.sources.scratch import release

_MAX_DOC_ID = (1 << 63) - 1
_BLOCKS_PER_SHARD = 2
_RESPONSES_DDL = "block bigint, shard bigint, exchange int, flags binary"


@dataclass(frozen=True)
class WindowDedupConfig:
    """Settings for deduplicating windows of ``width`` words. Only ``width`` affects the result.

    The sketch has ``depth`` rows, each sized by ``counters_per_window``. A task needs roughly 40
    times ``block_bytes`` of memory. Larger blocks produce fewer, larger messages, so for
    terabyte-scale corpora set it as high as executor memory allows.
    """

    width: int = 13
    block_bytes: int = 3 << 20
    depth: int = 3
    counters_per_window: float = 4.0

    def __post_init__(self):
        if min(self.width, self.block_bytes, self.depth, self.counters_per_window) <= 0:
            raise ValueError("all settings must be positive")


def remove_repeated_windows(
    docs: DataFrame, config: WindowDedupConfig = WindowDedupConfig()
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input. Rows with equal ids are not deduplicated against
    each other, and a null id is treated as the largest. Words are removed with their trailing
    whitespace; the rest of ``text`` is unchanged, and null stays null. Adds or replaces
    ``n_removed`` (word count) and ``removed`` (spans, as ``start`` and ``end`` byte offsets). Every
    row is returned, and texts shorter than a window are unchanged. Empty input produces empty output.
    """
    deduplicated = _apply_removals(docs, config)
    return unnest_columns(
        deduplicated,
        text=deduplicated["kept"],
        n_removed=deduplicated["n"],
        removed=deduplicated["spans"],
    )


def drop_repeated_windows(
    docs: DataFrame, config: WindowDedupConfig = WindowDedupConfig()
) -> DataFrame:
    """Like ``remove_repeated_windows``, but add no columns and drop rows with all words removed."""
    deduplicated = _apply_removals(docs, config)
    return unnest_columns(deduplicated.filter("NOT emptied"), text=F.col("kept"))


def _apply_removals(docs: DataFrame, config: WindowDedupConfig) -> DataFrame:
    docs_with_spans = skew_aware_join(
        nest_columns(docs, document_key()), _find_removals(docs, config), "key", "left"
    ).selectExpr(
        "row",
        "coalesce(n, 0L) AS n",
        "coalesce(emptied, false) AS emptied",
        "coalesce(spans, array()) AS spans",
        "binary(row.text) AS bytes",
    )
    remaining_text = remove_spans(F.col("bytes"), F.col("spans")).cast("string")
    return docs_with_spans.withColumn(
        "kept", F.when(F.col("n") > 0, remaining_text).otherwise(F.col("row.text"))
    )


def _find_removals(docs: DataFrame, config: WindowDedupConfig) -> DataFrame:
    """Return the spans to remove, with one row per affected document key."""
    (total_bytes,) = docs.select(F.sum(F.octet_length(text_bytes()) + 32)).first()
    num_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    search = _DuplicateSearch(config, math.ceil(num_blocks / _BLOCKS_PER_SHARD))
    texts = _group_into_blocks(docs, num_blocks)

    def group_by_shard(messages: DataFrame) -> GroupedData:
        return repartition_and_group(messages, ["shard"], search.shards)

    def cogroup_with_texts(responses: DataFrame):
        return texts.cogroup(repartition_and_group(responses, ["block"], num_blocks))

    sketches = map_groups(
        texts, search.sketch, "block bigint, shard bigint, cells binary"
    )
    estimates = store(
        map_groups(group_by_shard(sketches), search.estimate, _RESPONSES_DDL)
    )
    candidates = map_cogroups(
        cogroup_with_texts(estimates),
        search.report_suspects,
        "block bigint, shard bigint, high binary, low binary, first_ids binary",
    )
    duplicate_flags = map_groups(
        group_by_shard(candidates), _flag_duplicates, _RESPONSES_DDL
    )
    spans = store(
        map_cogroups(
            cogroup_with_texts(estimates.union(duplicate_flags)),
            search.removed_spans,
            "key struct<id bigint, content bigint>, n bigint, emptied boolean, "
            "spans array<struct<start int, end int>>",
        )
    )
    release(estimates)
    return spans


def _group_into_blocks(docs: DataFrame, num_blocks: int) -> GroupedData:
    """Deduplicate by document key and group by block. Ids spread identical texts across blocks."""
    texts = docs.select(document_key(), text_bytes())
    texts = texts.withColumn("block", F.expr(f"pmod(xxhash64(key), {num_blocks})"))
    row_number = F.row_number().over(Window.partitionBy("block", "key").orderBy("key"))
    partitioned = repartition_by_group_count(texts, ["block"], num_blocks).withColumn(
        "repeat", row_number
    )
    return partitioned.filter("repeat = 1").drop("repeat").groupBy("block")


def count_min_estimates(entries: np.ndarray, depth: int, width: int) -> np.ndarray:
    """Build a count-min sketch of 32-bit entries and return each entry's estimated count.

    The rows of the sketch are independent, so only one is in memory at a time.
    """
    estimates = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
    hashes = entries.astype(np.uint64)
    for _ in range(depth):
        hashes = arrays.mix64(hashes)
        buckets = _scale_hashes(hashes, width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _scale_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to ``[0, num_buckets)``, preserving their order."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def _build_response(
    messages: pa.Table, exchange: int, flags: np.ndarray, bounds: np.ndarray
) -> Columns:
    exchanges = np.full(len(messages), exchange)
    return messages["block"], messages["shard"], exchanges, arrays.pack(flags, bounds)


def _collect_response_flags(responses: pa.Table, exchange: int) -> np.ndarray:
    """Concatenate a block's flags from all shards for one exchange, one per entry in send order."""
    exchange_responses = responses.filter(pc.field("exchange") == exchange).sort_by(
        "shard"
    )
    return arrays.unpack(exchange_responses["flags"], bool)[0]


def _build_sketch_entries(hashes: np.ndarray) -> np.ndarray:
    """Sort the hashes and keep at most two of each, which is enough to detect duplicates."""
    entries = np.sort(hashes)
    return np.concatenate([entries[:2], entries[2:][entries[2:] != entries[:-2]]])


def _flag_duplicates(messages: pa.Table) -> Columns:
    """Group a shard's candidates by full fingerprint and flag those above the group's minimum id."""
    first_ids, bounds = arrays.unpack(messages["first_ids"], np.int64)
    lanes = [arrays.unpack(messages[lane], np.uint64)[0] for lane in ("high", "low")]
    order, group_bounds = arrays.group_fingerprints(np.stack(lanes))
    min_ids = np.repeat(
        np.minimum.reduceat(first_ids[order], group_bounds[:-1]), np.diff(group_bounds)
    )
    is_duplicate = np.empty(len(order), dtype=bool)
    is_duplicate[order] = first_ids[order] > min_ids
    return _build_response(messages, 2, is_duplicate, bounds)


class _CandidateWindows:
    """A block's windows that the sketch flagged as possible duplicates, grouped by fingerprint."""

    def __init__(self, texts: pa.Table, responses: pa.Table, width: int):
        self.words = Words(texts["bytes"])
        window_starts, window_counts = self.words.windows(width)
        fingerprints = arrays.window_hashes(self.words.fingerprints(), width)
        hashes = fingerprints[0][window_starts]
        candidate_hashes = pa.array(
            _build_sketch_entries(hashes)[_collect_response_flags(responses, 1)]
        )
        is_candidate = pc.is_in(pa.array(hashes), candidate_hashes).to_numpy(
            zero_copy_only=False
        )

        order, self.bounds = arrays.group_fingerprints(
            fingerprints[:, window_starts[is_candidate]]
        )
        doc_ids = pc.struct_field(texts["key"], "id").fill_null(_MAX_DOC_ID).to_numpy()
        self.ids = np.repeat(doc_ids, window_counts)[is_candidate][order]
        self.first_words = window_starts[is_candidate][order]
        self.fingerprints = fingerprints[:, self.first_words[self.bounds[:-1]]]
        self.least_ids = np.minimum.reduceat(self.ids, self.bounds[:-1])


@dataclass(frozen=True)
class _DuplicateSearch:
    """Block and shard kernels for the duplicate search. A block's messages are sorted by hash, so
    they do not depend on input row order and a retried task stays aligned with earlier responses.
    """

    windows: WindowDedupConfig
    shards: int

    def sketch(self, texts: pa.Table) -> Columns:
        words = Words(texts["bytes"])
        hashes = arrays.window_hashes(
            words.fingerprints(lanes=1)[0], self.windows.width
        )
        entries = _build_sketch_entries(hashes[words.windows(self.windows.width)[0]])
        return self._messages(texts, entries, entries.astype(np.uint32))

    def estimate(self, messages: pa.Table) -> Columns:
        entries, bounds = arrays.unpack(messages["cells"], np.uint32)
        sketch_width = math.ceil(self.windows.counters_per_window * len(entries))
        estimates = count_min_estimates(entries, self.windows.depth, sketch_width)
        return _build_response(messages, 1, estimates > 1, bounds)

    def report_suspects(self, texts: pa.Table, responses: pa.Table) -> Columns:
        candidates = _CandidateWindows(texts, responses, self.windows.width)
        high, low = candidates.fingerprints
        return self._messages(texts, high, high, low, candidates.least_ids)

    def removed_spans(self, texts: pa.Table, responses: pa.Table) -> Columns:
        candidates = _CandidateWindows(texts, responses, self.windows.width)
        words = candidates.words
        group_sizes = np.diff(candidates.bounds)
        is_duplicate = np.repeat(_collect_response_flags(responses, 2), group_sizes)
        is_duplicate |= candidates.ids > np.repeat(candidates.least_ids, group_sizes)
        removed_idx = np.flatnonzero(
            words.covered(candidates.first_words[is_duplicate], self.windows.width)
        )

        text_idx = np.searchsorted(words.bounds, removed_idx, "right") - 1
        run_bounds = arrays.find_run_bounds(
            text_idx, removed_idx - np.arange(len(removed_idx))
        )
        run_starts = removed_idx[run_bounds[:-1]]
        run_ends = removed_idx[run_bounds[1:] - 1] + 1
        text_idx = text_idx[run_bounds[:-1]]
        text_starts = words.text_bounds[text_idx]
        text_ends = words.text_bounds[text_idx + 1]
        span_ends = np.minimum(
            np.append(words.starts, len(words.data))[run_ends], text_ends
        )
        span_offsets = [words.starts[run_starts] - text_starts, span_ends - text_starts]
        spans = pa.StructArray.from_arrays(span_offsets, ["start", "end"])
        list_offsets = arrays.find_run_bounds(text_idx)
        text_idx = text_idx[list_offsets[:-1]]
        removed_counts = np.diff(run_bounds[list_offsets])
        span_lists = pa.ListArray.from_arrays(list_offsets, spans)
        return (
            texts["key"].take(text_idx),
            removed_counts,
            removed_counts == words.counts[text_idx],
            span_lists,
        )

    def _messages(
        self, texts: pa.Table, hashes: np.ndarray, *payloads: np.ndarray
    ) -> Columns:
        """Pack the payloads into one row per destination shard. ``hashes`` must be sorted."""
        shard_ids = _scale_hashes(hashes, self.shards)
        bounds = arrays.find_run_bounds(shard_ids)
        block_ids = texts["block"].take(np.zeros(len(bounds) - 1, np.int64))
        return (
            block_ids,
            shard_ids[bounds[:-1]],
            *(arrays.pack(payload, bounds) for payload in payloads),
        )
