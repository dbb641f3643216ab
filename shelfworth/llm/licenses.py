"""Detect license statements with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression on word n-grams assigns each paragraph a license family or the
unknown class. Positive examples are family templates embedded in corpus text; negative examples
are plain corpus text and hard negatives. The unknown-class probability is calibrated on held-out
examples. Paragraphs not classified as unknown are matched against every family. A family is
confirmed if most bigrams of one of its templates occur outside the matches of other families.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.llm import arrays
from shelfworth.llm.license_templates import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    LicenseFamily,
)
from shelfworth.llm.logistic import EXAMPLE_SCHEMA, Calibration, SparseRows, calibrate
from shelfworth.llm.tables import bounded_sample, store, text_bytes
from shelfworth.llm.tasks import Columns, map_texts, make_text_udf
from shelfworth.llm.words import Words
from shelfworth.sources.scratch import release

_FINDING_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_match": pa.float64(),
    }
)
_FINDINGS_DDL = "array<struct<start int, end int, family string, probability double, template_match double>>"
_CONFIRMATION_THRESHOLD = 0.8
_EXAMPLES_PER_WORDING = 3
_CONTEXT_CHARACTERS = 600


def find_paragraph_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of each paragraph, followed by the end offset of the last.

    A newline ends a paragraph if it follows another newline, or if it follows ``.``, ``!`` or ``?``
    and the next line does not start with a lowercase letter or digit. Others are line wraps.
    """
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    prev_byte = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    next_byte = data[newlines + 1]
    is_continuation = (next_byte - ord("a") < 26) | (next_byte - ord("0") < 10)
    is_boundary = (prev_byte == ord("\n")) | (
        np.isin(prev_byte, list(b".!?")) & ~is_continuation
    )
    return np.union1d(newlines[is_boundary] + 1, text_bounds)


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    """Lowercase ASCII, replace its punctuation with spaces, respell "licence" and tokenize."""
    table = bytes(
        b if b >= 0x80 or bytes([b]).isalnum() else 0x20 for b in range(256)
    ).lower()
    data, bounds = arrays.unpack(texts)
    normalized = data.tobytes().translate(table).replace(b"licenc", b"licens")
    return Words(arrays.pack(np.frombuffer(normalized, np.uint8), bounds))


class NgramVectorizer:
    """Vectorize texts using the word unigrams, bigrams and trigrams of the given phrases."""

    def __init__(self, phrases: Sequence[str]):
        words = _normalize_and_tokenize(pa.array(phrases))
        self._vocabulary = words.strings().unique()
        self._base = len(self._vocabulary) + 1
        self._codes = np.unique(self._runs(words)[1])
        self.is_pair = (self._codes >= self._base) & (self._codes < self._base**2)

    def found_in(self, texts: pa.Array) -> SparseRows:
        """Return binary n-gram features, without frequency weighting or length normalization."""
        text_idx, columns, _ = self.occurrences(texts)
        counts = SparseRows.counting(text_idx, columns, (len(texts), len(self._codes)))
        return counts._replace(values=np.ones(len(counts.values)))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text, feature and last-word index, ordered by length, then position."""
        text_idx, codes, last_idx = self._runs(_normalize_and_tokenize(texts))
        columns = pc.index_in(codes, pa.array(self._codes)).fill_null(-1).to_numpy()
        is_known = columns >= 0
        return text_idx[is_known], columns[is_known], last_idx[is_known]

    def _runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, code and last-word index of each n-gram of in-vocabulary words.

        The code is an integer whose digits in base ``_base`` are the n-gram's token ids.
        """
        token_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        last_idx = np.flatnonzero(token_ids)
        text_idx = arrays.owners(words.counts)[last_idx]
        codes = token_ids[last_idx].astype(np.int64)
        ngrams = [(text_idx, codes, last_idx)]
        for _ in range(2):
            can_extend = (last_idx + 1 < words.bounds[text_idx + 1]) & (
                token_ids.take(last_idx + 1, mode="clip") > 0
            )
            last_idx = last_idx[can_extend] + 1
            text_idx = text_idx[can_extend]
            codes = codes[can_extend] * self._base + token_ids[last_idx]
            ngrams.append((text_idx, codes, last_idx))
        return tuple(np.concatenate(ngrams, axis=1))


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted paragraph classifier and the templates used to confirm its predictions.

    Row 0 of ``weights`` is the unknown class; the remaining rows follow the order of ``families``.
    Each row of ``templates`` sums to 1, split evenly over the template's bigrams, or assigned to
    the unigram of a single-word template. ``template_classes`` holds each template's class.
    """

    families: tuple[str, ...]
    ngrams: NgramVectorizer
    weights: np.ndarray
    intercepts: np.ndarray
    calibration: Calibration
    templates: np.ndarray
    template_classes: np.ndarray

    def findings(
        self, texts: pa.Array, max_unknown: float, min_match: float
    ) -> pa.Array:
        """Return each text's findings for paragraphs with P(unknown) below ``max_unknown``."""
        data, text_bounds = arrays.unpack(texts)
        bounds = find_paragraph_bounds(data, text_bounds)
        paragraphs = arrays.pack(data, bounds)
        features = self.ngrams.found_in(paragraphs)
        logits = (
            np.stack([features.times(row) for row in self.weights])
            + self.intercepts[:, None]
        )
        known_logits = np.logaddexp.reduce(logits[1:])
        unknown_probs = np.exp(
            -np.logaddexp(0, self.calibration.log_odds(known_logits - logits[0]))
        )

        hits = np.flatnonzero(unknown_probs < max_unknown)
        match_scores = self._matches(paragraphs.take(hits), min_match)
        report_mask = (match_scores >= min_match) & (match_scores > 0)
        report_mask[np.arange(len(hits)), logits[1:, hits].argmax(axis=0) + 1] = True
        rows, classes = np.nonzero(report_mask)
        hits = hits[rows]
        family_probs = (1 - unknown_probs[hits]) * np.exp(
            logits[classes, hits] - known_logits[hits]
        )
        text_idx = np.searchsorted(text_bounds, bounds[hits], "right") - 1
        starts = bounds[hits] - text_bounds[text_idx]
        ends = bounds[hits + 1] - text_bounds[text_idx]
        family_names = pa.array(self.families).take(classes - 1)
        findings = pa.StructArray.from_arrays(
            [starts, ends, family_names, family_probs, match_scores[report_mask]],
            _FINDING_ARROW_TYPE.names,
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, findings.cast(_FINDING_ARROW_TYPE))

    def _matches(self, paragraphs: pa.Array, min_match: float) -> np.ndarray:
        """Return the highest template coverage (see ``_own_shares``) per paragraph and class."""
        paragraph_idx, columns, positions = self.ngrams.occurrences(paragraphs)
        order = np.argsort(paragraph_idx, kind="stable")
        bounds = np.searchsorted(paragraph_idx[order], np.arange(len(paragraphs) + 1))
        match_scores = np.zeros((len(paragraphs), len(self.weights)))
        for row, entries in zip(match_scores, np.split(order, bounds[1:-1])):
            coverage = self._own_shares(columns[entries], positions[entries], min_match)
            np.maximum.at(row, self.template_classes, coverage)
        return match_scores

    def _own_shares(
        self, columns: np.ndarray, positions: np.ndarray, min_match: float
    ) -> np.ndarray:
        """Return each template's coverage in one paragraph, excluding other families' matches.

        Where matching templates overlap, a bigram is assigned to the one with the longest
        contiguous match containing it, with ties broken by coverage. So "CC BY-NC" does not count
        as "CC BY", but a separate "CC BY" elsewhere in the paragraph does.
        """
        unique_columns, feature_idx = np.unique(columns, return_inverse=True)
        templates = self.templates[:, unique_columns]
        coverage = templates.sum(axis=1).round(9)
        priorities = np.zeros((len(self.weights), len(columns)))
        for template_idx in np.flatnonzero((coverage >= min_match) & (coverage > 0)):
            matched = np.flatnonzero(templates[template_idx, feature_idx])
            run_lengths = np.diff(
                arrays.find_run_bounds(positions[matched] - np.arange(len(matched)))
            )
            priority = np.repeat(run_lengths, run_lengths) + coverage[template_idx]
            np.maximum.at(
                priorities[self.template_classes[template_idx]], matched, priority
            )
        classes, entries = np.nonzero(priorities == priorities.max(axis=0))
        is_assigned = np.zeros((len(self.weights), len(unique_columns)), bool)
        is_assigned[classes, feature_idx[entries]] = True
        return (templates * is_assigned[self.template_classes]).sum(axis=1).round(9)


def fit_license_classifier(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_documents: int = 1_000,
    seed: int = 0,
) -> LicenseClassifier:
    """Fit the classifier, using one line each from up to ``max_documents`` docs as background."""
    classes, template_texts = zip(
        *(
            (c, text)
            for c, f in enumerate(families.values(), 1)
            for text in f.names + f.passages
        )
    )
    ngrams = NgramVectorizer([*template_texts, *NOTICE_TEMPLATES, *HARD_NEGATIVES])
    templates = _to_dense(ngrams.found_in(pa.array(template_texts)))
    templates[(templates * ngrams.is_pair).any(axis=1)] *= ngrams.is_pair
    templates /= templates.sum(axis=1, keepdims=True)

    lines = _sample_lines(docs, max_documents, seed)
    is_negative = (_to_dense(ngrams.found_in(lines)) @ templates.T).max(
        axis=1
    ) < _CONFIRMATION_THRESHOLD
    paragraphs = _build_training_paragraphs(
        families, lines.filter(is_negative).to_pylist(), seed
    )
    texts = docs.sparkSession.createDataFrame(paragraphs).coalesce(1)
    examples = store(
        map_texts(texts, partial(_featurize_examples, ngrams=ngrams), EXAMPLE_SCHEMA)
    )

    estimator = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40)
    model = estimator.setStandardization(False).fit(examples.filter("NOT held"))
    calibration = calibrate(model, examples.filter("held"))
    release(examples)
    return LicenseClassifier(
        tuple(families),
        ngrams,
        np.ascontiguousarray(model.coefficientMatrix.toArray()),
        model.interceptVector.toArray(),
        calibration,
        templates,
        np.array(classes),
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    max_unknown: float = 0.5,
    min_template_match: float = _CONFIRMATION_THRESHOLD,
) -> DataFrame:
    """Add ``findings`` and ``licenses`` columns to every document, without a shuffle.

    A finding holds a paragraph's ``start`` and ``end`` byte offsets, a ``family``, that family's
    ``probability``, and ``template_match``: the highest fraction of a template's bigrams found
    outside the matches of other families. A detected paragraph gets one finding for its most likely
    family (the first on a tie) and one for every other confirmed family; their probabilities sum
    to at most 1. ``licenses`` lists the distinct families of the confirmed findings, sorted.

    Both arrays are empty, never null, when nothing is found, including for null text. Each row is
    scanned in full and independently, regardless of its id. Existing columns are preserved unless
    they use one of these two names. Empty input produces empty output.
    """
    detect = partial(
        classifier.findings, max_unknown=max_unknown, min_match=min_template_match
    )
    detect_udf = make_text_udf(lambda: detect, _FINDINGS_DDL)
    scanned = docs.withColumn("findings", detect_udf(text_bytes()))
    confirmed = F.filter(
        "findings", lambda finding: finding["template_match"] >= min_template_match
    )
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct(confirmed["family"]))
    )


def _to_dense(sparse: SparseRows) -> np.ndarray:
    matrix = np.zeros(sparse.shape)
    matrix[sparse.rows, sparse.columns] = sparse.values
    return matrix


def _sample_lines(docs: DataFrame, max_documents: int, seed: int) -> pa.Array:
    """Return one truncated line per document of a bounded sample, sorted for determinism."""
    sample = bounded_sample(
        docs.select("doc_id", "text"), max_documents, seed, "doc_id", "text"
    )
    doc_lines = sample.selectExpr(
        "split(make_valid_utf8(coalesce(text, '')), '\n') AS lines"
    )
    line_expr = (
        f"left(lines[pmod(hash(lines), size(lines))], {_CONTEXT_CHARACTERS}) AS line"
    )
    return (
        doc_lines.selectExpr(line_expr)
        .toArrow()
        .sort_by("line")["line"]
        .combine_chunks()
    )


def _build_training_paragraphs(
    families: Mapping[str, LicenseFamily], background_lines: list[str], seed: int
) -> pa.Table:
    """Build labeled examples from each phrase, both alone and augmented with background text.

    Background lines also serve as negatives. A random fraction of these and of the augmented
    examples is held out.
    """
    phrases = [(0, text) for text in HARD_NEGATIVES * 4]
    phrases += [(0, notice.format("usual terms")) for notice in NOTICE_TEMPLATES[1:-1]]
    for label, (names, passages) in enumerate(families.values(), 1):
        phrases += [
            (label, notice.format(name))
            for name in names
            for notice in NOTICE_TEMPLATES
        ]
        phrases += [(label, passage) for passage in passages * len(NOTICE_TEMPLATES)]

    rng = random.Random(seed)
    context = background_lines or [""]
    rows = [(0, rng.random() < 0.2, line) for line in ["", *background_lines]]
    for label, phrase in phrases:
        rows.append((label, False, phrase))
        for _ in range(_EXAMPLES_PER_WORDING - 1):
            prefix, suffix = (
                " ".join(rng.choices(context, k=rng.randrange(3))) for _ in "ab"
            )
            rows.append((label, rng.random() < 0.3, f"{prefix} {phrase} {suffix}"))
    labels, is_held_out, texts = zip(*rows)
    return pa.table(
        {
            "label": labels,
            "held": is_held_out,
            "bytes": [text.encode() for text in texts],
        }
    )


def _featurize_examples(texts: pa.RecordBatch, ngrams: NgramVectorizer) -> Columns:
    return texts["label"], texts["held"], ngrams.found_in(texts["bytes"]).vectors()
