"""Mix the sources of a corpus to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and repeated up to its target size, and the
resulting stream is split into fixed-size blocks. The training run is a sequence of numbered slots.
A slot is assigned to the source whose cumulative weight interval contains its van der Corput point
(the bit-reversed slot number), and a source's n-th slot receives its n-th block. Any contiguous
range of slots then matches the source proportions, with an error in blocks that grows only
logarithmically with the length of the range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.llm.tables import (
    nest_columns,
    store,
    text_bytes,
    unnest_columns,
    uniform,
)
from shelfworth.llm.tasks import Columns, map_texts
from shelfworth.llm.words import WORD_PATTERN, Words
from shelfworth.operators.ranking import with_running_totals

_POINTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture. Sizes are in words.

    ``weights`` maps each ``source`` to its weight, defaulting to 0. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. The total size, ``budget``
    times the corpus size, is allocated by weight. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget) < 0:
            raise ValueError(
                "needs weights, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_words) < 1:
            raise ValueError("max_epochs and block_words must be positive")


class DataMixture:
    """A mixture of documents weighted by ``source``, independent of input partitioning.

    Null is treated as its own source. Each source contributes exactly its target, rounded to whole
    words, so at most one of its documents is truncated. Null and blank texts are never sampled, and
    long texts span multiple blocks. Exact duplicate rows are distinguished by their ``copy`` number,
    so ids may be null or duplicated. Other columns may have any name. Empty input produces empty
    output.

    ``sources`` has columns ``source, source_size, target``. ``pieces`` is the schedule: each row
    places ``length`` words of a document, beginning at word ``start``, at an ``offset`` in a
    ``slot`` for a given ``epoch``. Unused slots are omitted, so slot numbers have gaps.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig):
        self._docs = docs
        source_type = docs.schema["source"].dataType.simpleString()
        doc_sizes = map_texts(
            docs.select(self._key(), F.struct("source").alias("origin"), text_bytes()),
            _count_words,
            f"key struct<id bigint, content bigint>, origin struct<source {source_type}>, "
            "size bigint",
        )
        doc_sizes = store(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.expr("count(*) AS copies"))
        )
        sources = store(_compute_source_targets(doc_sizes, config))
        self._sized = skew_aware_join(doc_sizes, sources, "origin")
        self._pieces = store(
            _split_into_blocks(self._sized, config).join(
                _assign_block_slots(sources).hint("merge"), ["source_id", "block"]
            )
        )
        self.sources = sources.select("origin.source", "source_size", "target")
        self.pieces = self._pieces.withColumn("doc_id", F.col("key.id")).select(
            "slot",
            "offset",
            "origin.source",
            "doc_id",
            "copy",
            "epoch",
            "start",
            "length",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for every input row."""
        words_sampled = self._pieces.groupBy("key", "copy").agg(
            F.expr("sum(length) AS taken")
        )
        return (
            _explode_copies(self._sized)
            .join(words_sampled, ["key", "copy"], "left")
            .selectExpr(
                "key.id AS doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0L) AS taken",
                "origin.source",
            )
        )

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, once per epoch in which they are sampled.

        A partially sampled text is truncated after its last sampled word.
        """
        doc_epochs = self._pieces.groupBy("key", "copy", "epoch", "size").agg(
            F.expr("min(struct(slot, offset)) AS place"),
            F.expr("int(sum(length)) AS words"),
        )
        unique_docs = nest_columns(self._docs, self._key()).dropDuplicates(["key"])
        ordered = skew_aware_join(doc_epochs, unique_docs, "key").orderBy(
            "place.slot", "place.offset"
        )
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
        )
        truncated = F.array_join(F.slice(words_with_whitespace, 1, F.col("words")), "")
        text = F.when(F.expr("words < size"), truncated).otherwise(F.col("row.text"))
        return unnest_columns(ordered, text=text)

    def _key(self) -> Column:
        content_hash = F.xxhash64(
            "text", F.to_json(F.struct("*").dropFields("text"))
        ).alias("content")
        return F.struct(F.col("doc_id").cast("long").alias("id"), content_hash).alias(
            "key"
        )


def _count_words(docs: pa.RecordBatch) -> Columns:
    return docs["key"], docs["origin"], Words(docs["bytes"]).counts


def _explode_copies(doc_sizes: DataFrame) -> DataFrame:
    return _explode_range(doc_sizes, "0L", "copies", "copy")


def _explode_range(
    df: DataFrame, start: str, end: str, output_col: str, spread: bool = False
) -> DataFrame:
    """Explode the non-empty range [start, end) into rows, in chunks to avoid one large array."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({start}, {end} - 1, {_POINTS_PER_ROW})) AS part"
    )
    if spread:
        chunks = chunks.repartition("part")
    chunk_end = f"least(part + {_POINTS_PER_ROW}, {end}) - 1"
    return chunks.selectExpr(
        "* EXCEPT (part)", f"explode(sequence(part, {chunk_end})) AS {output_col}"
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_id") % len(weights)
        ]
    source = F.col("origin.source")
    cases = (
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per source with its ``target``, rounded ``quota`` and number of ``blocks``.

    Targets are allocated by water-filling as ``least(cap, level * weight)``. Sources saturate in
    order of cap / weight. Each source gives a candidate level by assuming that only the preceding
    sources are saturated. Every candidate is a lower bound, and that of the first unsaturated
    source is exact, so the level is their maximum.
    The unpartitioned windows process one row per source, not per document.
    """
    name_window = Window.orderBy(F.asc_nulls_last("origin.source"))
    sources = (
        doc_sizes.groupBy("origin")
        .agg(
            F.expr("sum(size * copies) AS source_size"),
            F.expr("count(*) AS source_rows"),
        )
        .withColumn("source_id", F.row_number().over(name_window) - 1)
        .withColumn("weight", _source_weight(config.weights))
        .withColumn(
            "cap", F.expr(f"if(weight > 0, {config.max_epochs:d} * source_size, 0)")
        )
    )
    saturation_window = Window.orderBy(F.expr("try_divide(cap, weight)"), "source_id")
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum("cap").over(saturation_window) - F.col("cap")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    remaining_budget = (
        config.budget * F.sum("source_size").over(global_window) - allocated
    )
    level = F.coalesce(F.max("guess").over(global_window), F.lit(0.0))
    return (
        sources.withColumn("guess", F.try_divide(remaining_budget, remaining_weight))
        .withColumn("target", F.least("cap", level * F.col("weight")))
        .withColumn("quota", F.expr("bigint(round(target))"))
        .withColumn("blocks", F.ceil(F.col("quota") / config.block_words))
        .withColumn("blocks_through", F.sum("blocks").over(Window.orderBy("source_id")))
        .drop("weight", "cap", "guess")
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign each source's blocks to slots, returning ``source_id, block, slot``.

    The first 2 ** n van der Corput points cover each multiple of 2 ** -n exactly once. With every
    block weighted 2 ** -n, a source's interval contains exactly one point per block. Slots whose
    point falls outside all intervals stay empty.
    """
    (total_blocks,) = sources.selectExpr("greatest(sum(blocks), 2)").first()
    num_bits = (total_blocks - 1).bit_length()
    intervals = sources.filter("blocks > 0").select(
        "source_id", "blocks", "blocks_through"
    )
    reversed_bits = f"conv(reverse(lpad(bin(point), {num_bits}, '0')), 2, 10)"
    # Materialize the slots, or Spark estimates their size from the sources and broadcasts them.
    slots = store(
        _explode_range(
            intervals, "blocks_through - blocks", "blocks_through", "point", spread=True
        )
        .selectExpr("source_id", f"bigint({reversed_bits}) AS slot")
        .withColumn("stretch", F.shiftright("slot", max(num_bits // 2, 10)))
    )
    ranked = with_running_totals(slots, "source_id", "stretch", ["slot"], F.lit(1))
    return ranked.selectExpr("source_id", "before AS block", "slot")


def _split_into_blocks(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Split each source's shuffled stream into blocks, with one row per document span in a block."""
    bucketed = (
        doc_sizes.filter("size > 0 AND quota > 0")
        .withColumn("draw", uniform(config.seed, "key"))
        .withColumn("pile", F.expr("floor(draw * 4 * sqrt(source_rows))"))
    )
    doc_offsets = with_running_totals(
        bucketed, "source_id", "pile", ["draw", "key"], F.expr("size * copies")
    )
    block_words = config.block_words
    return (
        _explode_copies(doc_offsets)
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .withColumn("first", F.expr("epoch * source_size + before + copy * size"))
        .withColumn("beyond", F.expr("least(first + size, quota)"))
        .filter("first < beyond")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {block_words}, (beyond - 1) DIV {block_words})) AS block",
        )
        .withColumn("begin", F.expr(f"greatest(first, block * {block_words})"))
        .selectExpr(
            *("source_id", "block", "origin", "key", "copy", "epoch", "size"),
            f"begin - block * {block_words} AS offset",
            "begin - first AS start",
            f"least(beyond, (block + 1) * {block_words}) - begin AS length",
        )
    )
