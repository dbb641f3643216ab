"""Test word window deduplication against a brute-force index of all windows."""

import math

import numpy as np
import pytest

from shelfworth.llm.window_dedup import (
    WindowDedupConfig,
    count_min_estimates,
    drop_repeated_windows,
    remove_repeated_windows,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    words_of,
)


def brute_force_window_dedup(rows, width):
    docs = [(math.inf if row[0] is None else row[0], words_of(row[1])) for row in rows]
    first_seen = {}
    for rank, words in sorted(docs):
        for i in range(len(words) - width + 1):
            first_seen.setdefault(tuple(words[i : i + width]), rank)
    for row, (rank, words) in zip(rows, docs):
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            i for i in starts if first_seen[tuple(words[i : i + width])] < rank
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(width)}
        yield row[0], len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize(
    "windows",
    [
        WindowDedupConfig(),
        WindowDedupConfig(block_bytes=9_000),
        WindowDedupConfig(
            width=3, block_bytes=30_000, depth=1, counters_per_window=0.01
        ),
    ],
    ids=["one block", "many blocks", "saturated sketch"],
)
def test_edge_cases_match_brute_force_and_preserve_columns(spark, windows):
    rows = make_edge_case_rows()
    actual = remove_repeated_windows(
        create_documents_df(spark, rows, clashing=True), windows
    ).collect()
    expected = brute_force_window_dedup(rows, windows.width)
    assert sort_rows(
        (r.doc_id, r.n_removed, words_of(r.text)) for r in actual
    ) == sort_rows(expected)
    assert {(r.doc_id, r.text) for r in actual if not r.n_removed} <= {
        row[:2] for row in rows
    }
    assert all(
        row[name] == row.source for row in actual for name in CONFLICTING_COLUMNS
    )


def test_keeps_twelve_word_overlap_and_drops_fully_duplicated_documents(spark):
    shared = " ".join(TextGenerator().words(13))
    overlap = "new " + shared.partition(" ")[2]
    rows = [
        (1, shared),
        (2, f"before\n{shared}\tafter\n"),
        (3, overlap),
        (4, f" {shared}"),
        (5, ""),
    ]
    deduped = drop_repeated_windows(create_documents_df(spark, rows))
    assert deduped.columns == ["doc_id", "text", "lang", "source"]
    expected = [(1, shared), (2, "before\nafter\n"), (3, overlap), (5, "")]
    assert sort_rows(deduped.select("doc_id", "text").collect()) == expected


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    hashes = np.random.default_rng(0).integers(1 << 32, size=50_000).astype(np.uint32)
    hashes = np.concatenate([hashes, hashes[:5_000], hashes[:100]])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(hashes, depth=3, width=4 * len(hashes))
    assert np.all(estimates >= counts[inverse])
    assert np.mean(estimates[counts[inverse] == 1] > 1) < 0.02
