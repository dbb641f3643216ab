"""Test suffix sorting against ``sorted`` and deduplication against brute-force substring counts."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworth.llm import suffix_dedup
from shelfworth.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from shelfworth.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
)

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xffa", b"abc" * 11]), st.integers(1, 60)
    ),
    max_size=8,
).map(lambda parts: b"".join(unit * times for unit, times in parts))


def brute_force_suffix_dedup(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        n_spans = sum(int(removed) for removed, _ in groupby(removed_mask))
        yield row[0], len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def outcome(rows):
    return sort_rows(
        (r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept_bytes)) for r in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(max_size=200), st.sampled_from([20, 200, 10_000]))
def test_concatenated_buckets_equal_suffix_array(text, size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), size
    )
    assert np.concatenate([*buckets]).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_bucket_size_is_bounded_when_all_bytes_are_equal():
    buckets = SuffixSorter(np.zeros(50_000, np.uint8)).buckets(np.arange(50_000), 2_000)
    assert max(map(len, buckets)) < 5_000


def test_edge_cases_match_brute_force_and_preserve_columns(spark):
    rows = make_edge_case_rows()
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows, clashing=True)
    ).collect()
    assert outcome(actual) == sort_rows(brute_force_suffix_dedup(rows, 200))
    assert all(
        row[name] == row.source for row in actual for name in CONFLICTING_COLUMNS
    )
    assert sum(row.text is None for row in actual) == 2


def test_match_boundaries_are_exact_when_skewed_anchors_are_resharded(
    spark, monkeypatch
):
    generator = TextGenerator(2, "ba ne lo mi ru sa te")
    base = generator.text(200)
    shared = generator.text(200)[:230]
    texts = [
        f"<{base[:199]}>",
        f"[{base[:199]}]",
        f"<{base[300:500]}>",
        f"[{base[300:500]}]",
    ]
    texts += [base[600:750], base[750:900], base[600:900], f"{shared}é", f"{shared}è"]
    texts += [
        generator.text(40) + shared[i % 50 :] + generator.text(40) for i in range(150)
    ]
    rows = list(enumerate(texts + texts[-3:]))

    levels = []
    original = suffix_dedup._shared_segments
    monkeypatch.setattr(
        suffix_dedup,
        "_shared_segments",
        lambda *args: levels.append(args[2]) or original(*args),
    )
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows, partitions=1), shard_bytes=2_000
    ).collect()
    assert outcome(actual) == sort_rows(brute_force_suffix_dedup(rows, 200))
    assert len(levels) > 1
    assert {row.text for row in actual if row.doc_id in (7, 8)} == {"�"}


def test_rejects_min_bytes_below_anchor_length(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_bytes(create_documents_df(spark, []), min_bytes=5)
