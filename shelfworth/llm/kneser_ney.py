"""Per-language byte n-gram models with interpolated, modified Kneser-Ney smoothing.

Spark counts every n-gram of every text and estimates the model (Chen and Goodman, 1998) without
pruning. Byte n-grams need no tokenizer, support scripts without spaces and let each task
pre-aggregate its counts to a small fraction of its input size before the shuffle.

An n-gram is encoded as an integer: a leading 1 bit followed by its bytes. Its context is therefore
``gram >> 8``, and n-grams of all orders fit in one column. Languages are identified by the hash of
``lang``, with null treated as a separate language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.llm import arrays
from shelfworth.llm.tables import store, text_bytes
from shelfworth.llm.tasks import Batches, Columns, map_partitions, slice_text_batches

# Fixed-point scale. Costs are integers, so their sum does not depend on summation order.
UNITS_PER_BIT = 1 << 16
# Output schema of ``FrequentNgrams.score``, with one row per text.
SCORE_COLUMNS = "cost bigint, type_cost bigint, rare array<bigint>"
COST_COLUMNS = ("cost", "type_cost")

# Pads the start and end of each text. This byte never occurs in valid UTF-8.
_BOUNDARY_BYTE = 0xFF
_COUNTS_PER_TASK = 1 << 21


def language() -> Column:
    return F.xxhash64("lang").alias("language")


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney language model.

    ``counts`` holds the highest-order n-gram counts. ``contexts`` holds, for each context of any
    order, the ``next`` byte counts, their ``total`` and the mass ``freed`` by discounting.

    Set ``leave_one_out`` when scoring the training corpus to exclude each occurrence from the
    counts used to score it. Otherwise gibberish would score well because of its own n-grams.
    """

    order: int
    counts: DataFrame
    contexts: DataFrame
    leave_one_out: bool

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 5, leave_one_out: bool = False
    ) -> KneserNeyModel:
        """Count and smooth the n-grams in the ``text`` column, grouped by ``lang``."""
        if not 2 <= order <= 7:
            raise ValueError("order must lie between 2 and 7")
        partial_counts = map_partitions(
            docs.select(language(), text_bytes()),
            partial(_count_partition_ngrams, order=order),
            "language bigint, gram bigint, n bigint",
        )
        counts = store(
            partial_counts.groupBy("language", "gram").agg(F.expr("sum(n) AS n"))
        )
        return cls(
            order,
            counts,
            store(_apply_smoothing(_compute_adjusted_counts(counts, order))),
            leave_one_out,
        )

    def costs(self, grams: DataFrame) -> DataFrame:
        """Add ``cost``, the last byte's -log2 probability, to distinct ``language, gram`` rows.

        ``type_cost`` is the same measure without the highest order. Lower orders count only
        distinct n-grams, so repeating a text any number of times cannot reduce it.
        """
        orders = range(1, self.order + 1)
        per_order = grams.select(
            "language", "gram", F.explode(F.lit(list(orders))).alias("k")
        )
        per_order = per_order.withColumn(
            "context", F.expr(f"shiftright({_suffix_sql('k')}, 8)")
        )
        with_counts = skew_aware_join(
            per_order, self.contexts, ["language", "context"], "left"
        ).selectExpr(
            "* EXCEPT (next)", "coalesce(try_element_at(next, int(gram & 255)), 0) AS n"
        )
        term_sql = {
            "n": "n",
            "total": "coalesce(total, 0)",
            "freed": "freed",
            "discount": _discount_sql("n"),
            "refund": f"{_discount_sql('n')} - {_discount_sql('n - 1')}",
        }
        pivot_sql = (
            f"max(if(k = {k}, {term_sql[name]}, NULL)) AS {name}{k}"
            for k in orders
            for name in term_sql
        )
        terms = with_counts.groupBy("language", "gram").agg(*map(F.expr, pivot_sql))
        probs = [F.lit(1 / 256)]
        for k in orders:
            n, total, backoff_mass, discount, discount_delta = (
                F.col(f"{name}{k}") for name in term_sql
            )
            # Decrement a lower-order count only if every higher-order n-gram is a singleton.
            held_out = F.lit(int(self.leave_one_out))
            for higher_order in range(k + 1, self.order + 1):
                held_out *= F.expr(f"int(n{higher_order} = 1)")
            discounted = n - discount - held_out * (1 - discount_delta)
            prob = (
                discounted + (backoff_mass - held_out * discount_delta) * probs[-1]
            ) / (total - held_out)
            probs.append(F.when(total > held_out, prob).otherwise(probs[-1]))
        type_cost, cost = (
            F.rint(-F.log2(p) * UNITS_PER_BIT).cast("int") for p in probs[-2:]
        )
        return terms.select(
            "language", "gram", cost.alias("cost"), type_cost.alias("type_cost")
        )

    def frequent(self, max_ngrams: int) -> FrequentNgrams:
        """Broadcast the costs of up to ``max_ngrams`` of the most frequent n-grams."""
        histogram = self.counts.groupBy(F.expr("length(bin(n)) AS bits")).count()
        min_bits, remaining = 65, max_ngrams
        for bits, count in sorted(histogram.collect(), reverse=True):
            if (remaining := remaining - count) >= 0:
                min_bits = bits
        table = self.costs(self.counts.filter(f"length(bin(n)) >= {min_bits}"))
        table = (
            table.selectExpr("language ^ gram AS hash", *COST_COLUMNS)
            .toArrow()
            .sort_by("hash")
        )
        # Lookup misses have index -1, which selects the zero appended here.
        costs = [
            np.append(table[name].to_numpy(), np.int32(0)) for name in COST_COLUMNS
        ]
        broadcast_table = self.counts.sparkSession.sparkContext.broadcast(
            (table["hash"].to_numpy(), costs)
        )
        return FrequentNgrams(self.order, broadcast_table)

    def add_rare(self, scored: DataFrame) -> DataFrame:
        """Add the costs of each row's ``rare`` n-grams to its totals.

        ``scored`` must be materialized and have unique ``key`` values.
        """
        rare_grams = scored.select("key", "language", F.explode("rare").alias("gram"))
        if rare_grams.isEmpty():
            return scored.drop("rare")
        costs = self.costs(rare_grams.select("language", "gram").distinct())
        rare_totals = skew_aware_join(rare_grams, costs, ["language", "gram"]).groupBy(
            "key"
        )
        rare_totals = rare_totals.agg(
            *(F.sum(name).alias(f"more_{name}") for name in COST_COLUMNS)
        )
        totals = {
            name: F.expr(f"{name} + coalesce(more_{name}, 0)") for name in COST_COLUMNS
        }
        updated = scored.join(rare_totals, "key", "left").withColumns(totals)
        return updated.select(*scored.columns).drop("rare")


@dataclass(frozen=True)
class FrequentNgrams:
    """Broadcast lookup table of sorted n-gram hashes and their costs, for map-side scoring."""

    order: int
    table: Broadcast

    def score(self, texts: pa.RecordBatch) -> Columns:
        """Return each text's total costs for n-grams in the table, plus its unmatched n-grams."""
        hashes, costs = self.table.value
        grams, offsets = _extract_ngrams(texts["bytes"], self.order)
        language_hashes = np.repeat(texts["language"].to_numpy(), np.diff(offsets))
        encoded = pa.array(grams ^ language_hashes).dictionary_encode()
        table_idx = arrays.find_sorted(hashes, encoded.dictionary.to_numpy())
        codes = encoded.indices.to_numpy().astype(np.intp)
        sums = [
            np.add.reduceat(c[table_idx][codes], offsets[:-1], dtype=np.int64)
            for c in costs
        ]
        rare_idx = np.flatnonzero((table_idx < 0)[codes])
        return *sums, pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, offsets), grams[rare_idx]
        )


def _suffix_sql(length: str) -> str:
    """Build SQL for the n-gram formed by the last ``length`` bytes of ``gram``."""
    marker_bit = f"shiftleft(1L, 8 * ({length}))"
    return f"(gram & ({marker_bit} - 1) | {marker_bit})"


def _discount_sql(count: str) -> str:
    """Build SQL that looks up the discount for ``count`` in the ``discounts`` of its order."""
    return f"if({count} > 0, discounts[int(least({count}, 3)) - 1], 0)"


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return the adjusted counts for each order ``k``.

    The highest order keeps its raw counts. Lower orders use continuation counts, the number of
    distinct preceding bytes.
    """
    extended = counts.selectExpr("*", f"explode(sequence(1, {order - 1})) AS k")
    extended = extended.selectExpr(
        "language", "k", f"{_suffix_sql('k + 1')} AS gram"
    ).distinct()
    lower_orders = extended.groupBy(
        "language", "k", F.expr(f"{_suffix_sql('k')} AS gram")
    )
    return lower_orders.agg(F.expr("count(*) AS n")).unionByName(
        counts.withColumn("k", F.lit(order))
    )


def _apply_smoothing(adjusted_counts: DataFrame) -> DataFrame:
    """Aggregate counts by context, with separate discounts for counts of 1, 2 and 3 or more.

    Discounts are estimated from the counts of counts. If there are too few n-grams for a valid
    estimate, they fall back to 0.5, 1 and 1.5 respectively.
    """
    counts_of_counts = adjusted_counts.groupBy("language", "k").agg(
        *(F.expr(f"count_if(n = {c}) AS n{c}") for c in (1, 2, 3, 4))
    )
    discounts = []
    for c in (1, 2, 3):
        estimate = (
            f"{c} - {c + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{c + 1}, n{c})"
        )
        discounts.append(
            f"if({estimate} > 0 AND {estimate} < {c}, {estimate}, {c} / 2)"
        )
    discounts_by_order = counts_of_counts.selectExpr(
        "language", "k", f"array({', '.join(discounts)}) AS discounts"
    )
    backoff_mass_sql = (
        f"reduce(map_values(next), 0D, (so_far, n) -> so_far + {_discount_sql('n')})"
    )
    return (
        skew_aware_join(adjusted_counts, discounts_by_order, ["language", "k"])
        .groupBy("language", F.expr("shiftright(gram, 8) AS context"), "discounts")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr(
                "map_from_entries(sort_array(collect_list((int(gram & 255), n)))) AS next"
            ),
        )
        .withColumn("freed", F.expr(backoff_mass_sql))
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, with per-text offsets."""
    data, offsets = arrays.unpack(texts)
    pad_width = order - 1
    padded = np.insert(data, np.repeat(offsets, pad_width), _BOUNDARY_BYTE)
    grams = (arrays.uint64_windows(padded)[:-pad_width] >> 8 * (8 - order)).view(
        np.int64
    )
    grams |= 1 << 8 * order
    ends = offsets[1:] + pad_width * np.arange(len(texts))
    padding_idx = np.add.outer(ends, np.arange(1, pad_width)).ravel()
    return np.delete(grams, padding_idx), offsets + np.arange(len(offsets))


def _count_partition_ngrams(batches: Batches, order: int):
    """Pre-aggregate n-gram counts across slices, flushing when the buffer exceeds its limit."""
    buffer: list[pa.Table] = []
    for texts in slice_text_batches(batches):
        languages = texts["language"].to_numpy()
        for lang_hash in np.unique(languages):
            grams = np.sort(
                _extract_ngrams(texts["bytes"].filter(languages == lang_hash), order)[0]
            )
            runs = arrays.find_run_bounds(grams)
            columns = [
                np.full(len(runs) - 1, lang_hash),
                grams[runs[:-1]],
                np.diff(runs),
            ]
            buffer.append(pa.table(columns, ["language", "gram", "n"]))
        if sum(map(len, buffer)) > _COUNTS_PER_TASK:
            yield _sum_counts(buffer)
            buffer = []
    if buffer:
        yield _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> Columns:
    groups = pa.concat_tables(counts).group_by(["language", "gram"], use_threads=False)
    return (
        groups.aggregate([("n", "sum")]).select(["language", "gram", "n_sum"]).columns
    )
