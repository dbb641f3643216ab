"""Document quality scoring that combines a text classifier with a site-level prior.

The classifier estimates the probability that each document is high quality. Documents are grouped
by path, and paths by host. Empirical Bayes estimates the variance between hosts, and between paths
within a host, from the whole corpus. Host means are then shrunk toward the corpus mean and path
means toward their host, with more shrinkage for smaller groups. The resulting posterior replaces
the classifier's base rate as the prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.llm import arrays
from shelfworth.llm.logistic import EXAMPLE_SCHEMA, SparseRows, calibrate
from shelfworth.llm.tables import (
    bounded_sample,
    nest_columns,
    store,
    text_bytes,
    unnest_columns,
    uniform,
)
from shelfworth.llm.tasks import Columns, map_texts, make_text_udf
from shelfworth.llm.words import Words
from shelfworth.sources.scratch import release

# Feature vector layout: hashed words, word shapes, text length buckets, repetition.
_WORD_HASH_BITS = 15
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
)
_SHAPE_FEATURE_OFFSET = 1 << _WORD_HASH_BITS
_LENGTH_FEATURE_OFFSET = _SHAPE_FEATURE_OFFSET + 8 * 8 * 4
_REPETITION_FEATURE_OFFSET = _LENGTH_FEATURE_OFFSET + 32
# Prior strength at each level of the hierarchy is clamped between one document and this many.
_MAX_PRIOR_STRENGTH = 1e9
_EXAMPLES_PER_TASK = 2_500


@dataclass(frozen=True)
class TextClassifier:
    """Calibrated linear text quality model. ``base_rate`` is the fraction of positive examples."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, texts: pa.Array) -> pa.Array:
        return pa.array(_extract_features(texts).times(self.weights) + self.intercept)


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, seed: int = 0
) -> TextClassifier:
    """Fit a classifier on at most ``max_examples`` documents with a ``quality`` label of 0 or 1.

    20% of the examples are held out for calibration. Multiple labels for one id are resolved by
    majority vote, with ties treated as positive; multiple texts by taking the bytewise minimum.
    If either class is missing from the training set, the classifier always predicts the base rate.
    """
    votes = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    votes = votes.agg(F.expr("double(avg(quality) >= 0.5) AS label"))
    sampled_labels = F.broadcast(bounded_sample(votes, max_examples, seed, "doc_id"))
    texts = docs.select("doc_id", text_bytes()).join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.expr("min(bytes) AS bytes"))
    texts = texts.withColumn("held", uniform(seed + 1, "doc_id") < 0.2)
    stored_examples = store(map_texts(texts, _featurize_examples, EXAMPLE_SCHEMA))
    examples = stored_examples.coalesce(math.ceil(max_examples / _EXAMPLES_PER_TASK))

    training = examples.filter("NOT held")
    n_positive, n_total = training.selectExpr("count_if(label = 1)", "count(*)").first()
    base_rate = (n_positive + 1) / (n_total + 2)
    weights = np.zeros(_REPETITION_FEATURE_OFFSET + 1)
    intercept = math.log(base_rate / (1 - base_rate))
    if 0 < n_positive < n_total:
        model = LogisticRegression(
            regParam=1e-4, standardization=False, maxIter=40
        ).fit(training)
        calibration = calibrate(model, examples.filter("held"))
        weights = calibration.slope * model.coefficients.toArray()
        intercept = calibration.log_odds(model.intercept)
    release(stored_examples)
    return TextClassifier(weights, intercept, base_rate)


def score_texts(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add ``text_quality``, the probability predicted from the text alone, without a shuffle.

    Rows are scored independently and without truncation, regardless of id. Null text is treated
    as empty.
    """
    log_odds_udf = make_text_udf(lambda: classifier.log_odds, "double")
    return docs.withColumn("text_quality", _sigmoid(log_odds_udf(text_bytes())))


def url_host(url: Column) -> Column:
    """Extract the lowercase host without a ``www.`` or ``m.`` prefix, or null if there is none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def url_path(url: Column) -> Column:
    """Extract the first path directory, such as ``/blog/``, or ``/`` for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+/(?=.))?", 0)


def pool_by_site(
    scored: DataFrame, base_rate: float, threshold: float = 0.5
) -> DataFrame:
    """Add ``host_quality``, ``path_quality``, ``quality`` and ``kept`` to scored documents.

    ``scored`` must have ``host``, ``path`` and the ``text_quality`` from a classifier with the
    given ``base_rate``. It is read twice, so pass a materialized DataFrame.

    Estimates are leave-one-out to avoid double counting: ``host_quality`` uses the host's other
    paths, and ``path_quality`` combines that with the path's other documents. A document without
    a host gets the corpus mean for both, and a null path forms its own group.

    ``kept`` is true when ``quality >= threshold``; a null score gives a null quality and is not
    kept. Duplicate rows are each counted. Other columns are preserved unless their name collides
    with an output column; empty input gives empty output.
    """
    nested = nest_columns(
        scored,
        F.struct("host", "path").alias("site"),
        F.col("text_quality").alias("own"),
    )
    path_stats = store(
        nested.filter("own IS NOT NULL")
        .groupBy("site")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("sum(own) AS total"),
            F.expr("sum(own * own) AS squares"),
        )
    )
    (corpus_mean,) = path_stats.selectExpr(
        f"coalesce(sum(total) / sum(n), {base_rate!r}D)"
    ).first()
    path_stats = path_stats.filter("site.host IS NOT NULL").withColumn(
        "host", F.col("site.host")
    )
    host_strength, path_strength = _estimate_prior_strengths(path_stats)

    # A path is a single draw from its host, so its effective sample size saturates as it grows.
    path_stats = path_stats.withColumn(
        "worth", F.col("n") * path_strength / (F.col("n") + path_strength)
    )
    host_stats = path_stats.groupBy("host").agg(
        F.expr("sum(worth) AS host_worth"),
        F.expr("sum(worth * total / n) AS host_total"),
    )
    sibling_weight = F.expr("host_worth - worth")
    sibling_total = F.expr("host_total - worth * total / n")
    host_mean = (host_strength * corpus_mean + sibling_total) / (
        host_strength + sibling_weight
    )
    site_stats = skew_aware_join(path_stats, host_stats, "host").select(
        "site", "n", "total", host_mean.alias("of_host")
    )

    path_mean = (path_strength * F.col("of_host") + F.expr("total - own")) / (
        path_strength + F.expr("n - 1")
    )
    prior = F.coalesce(path_mean, F.lit(corpus_mean))
    quality = _sigmoid(_logit(F.col("own")) - _logit(F.lit(base_rate)) + _logit(prior))
    return unnest_columns(
        skew_aware_join(nested, site_stats, "site", "left"),
        host_quality=F.coalesce("of_host", F.lit(corpus_mean)),
        path_quality=prior,
        quality=quality,
        kept=F.coalesce(quality >= threshold, F.lit(False)),
    )


def _estimate_prior_strengths(path_stats: DataFrame) -> tuple[float, float]:
    """Estimate the host-level and path-level prior strengths, as document pseudo-counts.

    Each is the within-path variance divided by the variance at that level. The three variance
    components are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    host_stats = path_stats.groupBy("host").agg(
        F.expr("count(*) AS paths"),
        F.expr("sum(n) AS docs"),
        F.expr("sum(total) AS score"),
        F.expr("sum(squares) AS squares"),
        F.expr("sum(total * total / n) AS by_path"),
        F.expr("sum(n * n) AS pairs"),
    )
    sums = host_stats.selectExpr(
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "count(*) AS hosts",
        "sum(score * score / docs) AS by_host",
        "sum(pairs / docs) AS path_sizes",
        "sum(docs * docs) AS host_pairs",
    ).first()
    if not sums.hosts:
        return _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH

    def safe_divide(numerator: float, denominator: float) -> float:
        return max(numerator, 0.0) / denominator if denominator > 1e-6 else 0.0

    path_sum_squares = sums.by_path - sums.by_host
    path_dof = sums.paths - sums.hosts
    if sums.docs > sums.paths:
        residual_var = safe_divide(sums.squares - sums.by_path, sums.docs - sums.paths)
    elif path_dof:
        residual_var = safe_divide(path_sum_squares, path_dof)
    else:
        return _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH
    path_var = safe_divide(
        path_sum_squares - path_dof * residual_var, sums.docs - sums.path_sizes
    )
    expected = (sums.hosts - 1) * residual_var + (
        sums.path_sizes - sums.pairs / sums.docs
    ) * path_var
    host_sum_squares = sums.by_host - sums.score**2 / sums.docs
    host_var = safe_divide(
        host_sum_squares - expected, sums.docs - sums.host_pairs / sums.docs
    )
    return tuple(
        (
            min(max(residual_var / variance, 1.0), _MAX_PRIOR_STRENGTH)
            if variance
            else _MAX_PRIOR_STRENGTH
        )
        for variance in (host_var, path_var)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log((probability + 1e-9) / (1 - probability + 1e-9))


def _featurize_examples(texts: pa.RecordBatch) -> Columns:
    return texts["label"], texts["held"], _extract_features(texts["bytes"]).vectors()


def _extract_features(texts: pa.Array) -> SparseRows:
    """Build sparse features from square-rooted relative frequencies and a one-hot length bucket.

    Frequencies are computed for hashed words, word shapes (the classes of the first and last
    byte, plus word length), and word trigrams that occurred earlier in the same text.
    """
    words = Words(texts)
    word_rows, (hashes,) = arrays.owners(words.counts), words.fingerprints(lanes=1)
    byte_classes = np.where(
        np.arange(256) < 0x80, len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1
    )
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_classes[list(members)] = class_id
    boundary_classes = (
        byte_classes[words.data[words.starts]] * 8
        + byte_classes[words.data[words.ends - 1]]
    )
    shape_cols = (
        _SHAPE_FEATURE_OFFSET
        + boundary_classes * 4
        + np.minimum((words.ends - words.starts + 2) // 4, 3)
    )

    window_starts, windows_per_text = words.windows(3)
    trigrams = (arrays.window_hashes(hashes, 3)[window_starts] >> 32).view(np.int64)
    trigrams = np.sort(arrays.owners(windows_per_text) << 32 | trigrams)
    repeat_rows = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 32
    length_cols = _LENGTH_FEATURE_OFFSET + np.log2(words.counts + 1).astype(np.int64)

    word_cols = (hashes >> 64 - _WORD_HASH_BITS).view(np.int64)
    counts = SparseRows.counting(
        np.concatenate([word_rows, word_rows, repeat_rows, np.arange(len(texts))]),
        np.concatenate(
            [
                word_cols,
                shape_cols,
                np.full(len(repeat_rows), _REPETITION_FEATURE_OFFSET),
                length_cols,
            ]
        ),
        (len(texts), _REPETITION_FEATURE_OFFSET + 1),
    )
    is_length = counts.columns == length_cols[counts.rows]
    frequencies = counts.values / np.where(is_length, 1, words.counts[counts.rows])
    return counts._replace(values=np.sqrt(frequencies))
