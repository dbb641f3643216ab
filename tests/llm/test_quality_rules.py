"""Test quality counts and the Kneser-Ney model against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from shelfworth.llm.kneser_ney import UNITS_PER_BIT, KneserNeyModel
from shelfworth.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    words_of,
)


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def get_byte_ngrams(text, order):
    data = b"\xff" * (order - 1) + text.encode() + b"\xff"
    return [data[i : i + order] for i in range(len(data) - order + 1)]


def compute_reference_bits(training, text, order):
    counts = {
        order: Counter(ngram for t in training for ngram in get_byte_ngrams(t, order))
    }
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(ngram[1:] for ngram in counts[k + 1])
    totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    discounted = {}
    for ngrams in counts.values():
        n = Counter(ngrams.values())
        for ngram, count in ngrams.items():
            c = min(count, 3)
            estimate = (
                n[1]
                and n[c]
                and c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
            )
            discount = estimate if 0 < estimate < c else c / 2
            discounted[ngram] = count - discount
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount
    bits = 0
    for ngram in get_byte_ngrams(text, order):
        prob = 1 / 256
        for suffix in (ngram[-k:] for k in range(1, order + 1)):
            if totals[suffix[:-1]]:
                prob = (
                    discounted.get(suffix, 0) + backoff_mass[suffix[:-1]] * prob
                ) / totals[suffix[:-1]]
        bits -= math.log2(prob)
    return bits


def test_counts_match_reference_on_edge_cases(spark):
    rows = make_edge_case_rows()
    actual = evaluate_quality(create_documents_df(spark, rows, clashing=True)).collect()
    counts = sort_rows(
        (r.doc_id, *(r[name] for name in COUNT_COLUMNS), r.base_failed) for r in actual
    )
    assert counts == sort_rows(
        (row[0], *compute_expected_counts(row[1])) for row in rows
    )
    assert all(r.kept is False if r.base_failed else r.kept is not None for r in actual)
    assert all(
        row[name] == row.source
        for row in actual
        for name in set(CONFLICTING_COLUMNS) - {"kept"}
    )


def test_perplexity_matches_reference_regardless_of_broadcast_limit(spark):
    english = TextGenerator(4)
    other_lang = TextGenerator(5, "zu ki wo ße")
    training = {
        "en": [english.text(80) for _ in range(20)],
        None: [other_lang.text(30), ""],
    }
    rows = [(0, text, lang) for lang, texts in training.items() for text in texts]
    model = KneserNeyModel.fit(create_documents_df(spark, rows), order=4)
    eval_rows = [
        *rows[-4:],
        (1, english.text(40) + " unseen!", "en"),
        (2, "no model", "xx"),
    ]

    full_broadcast, partial_broadcast = (
        sort_rows(
            evaluate_quality(
                create_documents_df(spark, eval_rows),
                QualityRules(broadcast_grams=limit),
                model,
            ).collect()
        )
        for limit in (1_000_000, 40)
    )
    assert full_broadcast == partial_broadcast
    for _, text, lang, *_, bits_per_byte, _ in full_broadcast:
        expected = compute_reference_bits(training.get(lang, []), text, 4) / (
            len(text.encode()) + 1
        )
        assert bits_per_byte == pytest.approx(expected, abs=1e-4)

    context_ngrams = model.counts.limit(1).selectExpr(
        "language", "explode(sequence(gram & -256, gram | 255)) AS gram"
    )
    costs = model.costs(context_ngrams).collect()
    assert sum(2 ** (-row.cost / UNITS_PER_BIT) for row in costs) == pytest.approx(
        1, abs=1e-4
    )


def test_rejects_documents_above_or_below_per_language_bounds(spark):
    english = TextGenerator(6)
    german = TextGenerator(7, "zu ki wo ße pf ch")
    clean = [(english.text(30 + i), "en") for i in range(200)] + [
        (english.text(99), "en")
    ] * 150
    clean += [(german.text(30 + 2 * i), "de") for i in range(100)]
    noise = " ".join(
        "".join(english.random.choices("qwxyzjgf", k=5)) for _ in range(100)
    )
    outliers = [
        (noise, "en"),
        (german.text(100), "en"),
        (" ".join(f"{word}!!!!!!!!" for word in english.words(100)), "en"),
        (" ".join(english.random.choices(["ba", "ne", "lo", "mi", "ru"], k=100)), "en"),
    ]
    rows = [(i, *row) for i, row in enumerate(clean + outliers)]
    filtered = filter_by_quality(create_documents_df(spark, rows))
    assert filtered.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(len(clean)))


def test_bounds_are_robust_to_one_third_near_duplicates_or_gibberish(spark):
    generator = TextGenerator(9)

    # The gibberish, padded text and near-duplicates are synthetic test data.
    def make_gibberish():
        return " ".join(
            "".join(generator.random.choices("qwxyzjgf", k=5)) for _ in range(100)
        )

    def make_near_duplicate():
        words = original.split(" ")
        for word in generator.words(2):
            words[generator.random.randrange(len(words))] = word
        return " ".join(words)

    original = generator.text(200)
    clean = [generator.text(60 + i) for i in range(200)]
    outliers = [
        make_gibberish(),
        " ".join(f"{word}!!!!!!!!" for word in generator.words(100)),
    ]
    near_duplicates = [make_near_duplicate() for _ in range(150)]
    noise = [make_gibberish() for _ in range(150)]
    languages = {
        "copies": {"clean": clean + near_duplicates[:100], "junk": outliers},
        "noise": {"clean": clean, "junk": outliers + noise[:100]},
        "both": {"clean": clean + near_duplicates, "junk": outliers + noise},
    }
    rows = [
        (0, text, lang, source)
        for lang, sources in languages.items()
        for source, texts in sources.items()
        for text in texts
    ]
    counts = Counter(
        (row.lang, row.source)
        for row in filter_by_quality(create_documents_df(spark, rows)).collect()
    )
    assert counts == {
        (lang, "clean"): len(texts["clean"]) for lang, texts in languages.items()
    }
