"""Document quality filtering using count-based heuristics and per-language perplexity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.llm import arrays, kneser_ney
from shelfworth.llm.kneser_ney import FrequentNgrams, KneserNeyModel
from shelfworth.llm.tables import (
    join_results,
    nest_columns,
    document_key,
    store,
    text_bytes,
    unnest_columns,
)
from shelfworth.llm.tasks import Columns, map_texts
from shelfworth.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each metric is one of the model's costs normalized by text length.
_METRIC_EXPRESSIONS = {
    "bits_per_byte": "cost / (n_bytes + 1)",
    "bits_per_word": "cost / greatest(n_spelled, 1)",
    "type_bits_per_byte": "type_cost / (n_bytes + 1)",
    "type_bits_per_word": "type_cost / greatest(n_spelled, 1)",
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in eight-word windows repeated within the text.

    Log perplexity is measured in bits per byte and bits per word. The former is low for formulaic
    text; the latter is high for text padded with non-word content. Each has an acceptance band
    that extends ``deviations`` robust standard deviations either side of the language median on a
    log scale. The band extends by at least a factor of ``min_ratio``, so that many near duplicates
    cannot collapse it, and by at most ``max_ratio``, so that no large group of texts can widen it
    enough to admit junk. It is wider for texts shorter than ``steady_words``, whose averages are
    noisier. The model memorizes heavily duplicated text, so a text counts as below a band only if
    it is also below it under the model's lower orders, which duplicates do not affect.

    ``broadcast_grams`` limits the number of n-grams that are broadcast, at 16 bytes each. The
    rest are looked up with a join, so this setting does not affect the result.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    deviations: float = 4.0
    min_ratio: float = 1.22
    steady_words: int = 80
    order: int = 5
    broadcast_grams: int = 4_000_000
    max_ratio: float = 1.5


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Add counts, perplexities and pass/fail flags to documents. Requires a ``lang`` column.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. They
    are followed by ``base_failed``, ``kept``, ``bits_per_byte`` and ``bits_per_word``.

    The model is fitted on all of ``docs`` unless one is given. Bands are computed from the
    distinct texts that pass the base rules; a null language gets its own bands. Null and empty
    texts fail the base rules, long texts are not truncated, and band bounds are inclusive.
    Duplicate rows get the same result regardless of id. Other columns are preserved unless their
    name collides with an output column; empty input gives empty output.
    """
    return join_results(docs, document_key("lang"), _evaluate_rules(docs, rules, model))


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    rejected_keys = _evaluate_rules(docs, rules, model).filter("NOT kept").select("key")
    return unnest_columns(
        skew_aware_join(
            nest_columns(docs, document_key("lang")), rejected_keys, "key", "left_anti"
        )
    )


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, model: KneserNeyModel | None
) -> DataFrame:
    model = model or KneserNeyModel.fit(docs, rules.order, leave_one_out=True)
    counts_ddl = ", ".join(
        f"{name} bigint" for name in (*COUNT_COLUMNS, "n_bytes", "n_spelled")
    )
    metrics = map_texts(
        docs.select(document_key("lang"), kneser_ney.language(), text_bytes()),
        partial(_compute_text_metrics, grams=model.frequent(rules.broadcast_grams)),
        f"key struct<id bigint, content bigint>, language bigint, {counts_ddl}, "
        + kneser_ney.SCORE_COLUMNS,
    )
    scored = model.add_rare(store(metrics.distinct())).selectExpr(
        "*",
        f"n_words < {rules.min_words:d} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words AS base_failed",
        *(
            f"{cost} / {kneser_ney.UNITS_PER_BIT} AS {name}"
            for name, cost in _METRIC_EXPRESSIONS.items()
        ),
    )
    scored = store(scored)
    passes_rules = ~F.col("base_failed")
    for name in ("bits_per_byte", "bits_per_word"):
        deviation = _normalize_to_band(name, rules)
        type_deviation = _normalize_to_band(f"type_{name}", rules)
        passes_rules &= (deviation <= 1) & (F.greatest(deviation, type_deviation) >= -1)
    return skew_aware_join(
        scored, _quartiles(scored, rules), "language", "left"
    ).select(
        "key",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "bits_per_byte",
        "bits_per_word",
    )


def _quartiles(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute log-scale quartiles for each language and metric, excluding outliers.

    An initial median is computed over distinct texts. Values more than a factor of ``max_ratio``
    from it are excluded, so a distant cluster of junk or near duplicates cannot shift or widen
    the band.
    """
    # Rounding limits cardinality, which bounds the aggregation state for exact quartiles.
    log_metrics = (
        scored.filter("NOT base_failed")
        .select(
            "language",
            "key.content",
            *(F.round(_safe_log(m), 3).alias(m) for m in _METRIC_EXPRESSIONS),
        )
        .distinct()
    )
    median_exprs, quartile_exprs = [], []
    for name in _METRIC_EXPRESSIONS:
        # The discrete median is an observed value, so there is always at least one inlier.
        median_exprs.append(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name}) AS {name}_median"
        )
        is_inlier = F.abs(F.col(name) - F.col(f"{name}_median")) <= F.log(
            F.lit(rules.max_ratio)
        )
        quartile_exprs.append(
            F.percentile(F.when(is_inlier, F.col(name)), [0.25, 0.5, 0.75]).alias(
                f"{name}_quartiles"
            )
        )
    medians = log_metrics.groupBy("language").agg(*map(F.expr, median_exprs))
    return (
        skew_aware_join(log_metrics, medians, "language")
        .groupBy("language")
        .agg(*quartile_exprs)
    )


def _safe_log(metric: str) -> Column:
    return F.log(F.greatest(metric, F.lit(1e-6)))


def _normalize_to_band(metric: str, rules: QualityRules) -> Column:
    """Rescale a metric so that the language median is 0 and the band bounds are -1 and 1."""
    q1, median, q3 = (F.col(f"{metric}_quartiles")[i] for i in range(3))
    # Use the nearer quartile: a large cluster on one side of the median only stretches that side.
    robust_std = 2 * F.least(median - q1, q3 - median) / _NORMAL_IQR
    capped_half_width = F.least(
        rules.deviations * robust_std, F.log(F.lit(rules.max_ratio))
    )
    short_text_factor = F.greatest(
        rules.steady_words / F.greatest("n_words", F.lit(1)), F.lit(1.0)
    )
    half_width = F.greatest(capped_half_width, F.log(F.lit(rules.min_ratio))) * F.sqrt(
        short_text_factor
    )
    return (_safe_log(metric) - median) / half_width


def _compute_text_metrics(texts: pa.RecordBatch, grams: FrequentNgrams) -> Columns:
    """Compute ``COUNT_COLUMNS``, byte length, words with a letter or digit, and the model score."""
    words = Words(texts["bytes"])
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    is_continuation_byte = (data & 0xC0) == 0x80
    is_alphanumeric = (
        (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    )
    return (
        texts["key"],
        texts["language"],
        words.counts,
        words.total(words.ends - words.starts) - count_per_text(is_continuation_byte),
        count_per_text(np.logical_or.reduce([data == symbol for symbol in SYMBOLS])),
        _count_duplicate_lines(texts["bytes"]),
        _count_repeated_words(words),
        np.diff(words.text_bounds),
        words.total(np.logical_or.reduceat(is_alphanumeric, words.starts)),
        *grams.score(texts),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = pc.match_substring_regex(lines, r"[^ \t-\r]")
    text_indices = lines_by_text.value_parent_indices().filter(is_nonblank).to_numpy()
    line_ids = lines.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    keys = np.sort(text_indices << 32 | line_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, windows_per_text = words.windows(REPEAT_WINDOW)
    hashes = arrays.window_hashes(words.fingerprints(), REPEAT_WINDOW).take(
        window_starts, axis=1
    )
    hashes[0] += arrays.owners(windows_per_text).view(np.uint64)
    order, bounds = arrays.group_fingerprints(hashes)
    is_repeated = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    return words.total(words.covered(window_starts[order[is_repeated]], REPEAT_WINDOW))
