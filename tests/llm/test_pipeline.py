"""Test that each pipeline stage transforms the output of the previous stage."""

import corpus_pipeline
from shelfworth.llm.plans import read_table
from shelfworth.llm.tables import store
from tests.llm import test_jaccard_join, test_window_dedup
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, words_of
from tests.llm.test_quality_rules import compute_expected_counts


def test_stages_handle_edge_cases_and_conflicting_columns(spark, awkward_corpus):
    docs = read_table(spark, awkward_corpus, "documents")
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, docs.source))
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, awkward_corpus))
        results.append(docs.collect())
    raw, filtered, deduped, trimmed, mixed, chunks = results

    assert set(filtered) < set(raw)
    assert not any(compute_expected_counts(row.text)[-1] for row in filtered)

    classes = list(test_jaccard_join.brute_force_jaccard_join(filtered))
    assert set(deduped) < set(filtered)
    assert len(deduped) == round(sum(1 / size for _, _, size, _ in classes))

    expected = [
        (i, words)
        for i, _, words in test_window_dedup.brute_force_window_dedup(deduped, 13)
        if words
    ]
    assert sort_rows((row.doc_id, words_of(row.text)) for row in trimmed) == sort_rows(
        expected
    )
    assert {row.text for row in trimmed} != {row.text for row in deduped}

    before, after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert abs(after - 1.5 * before) <= 3
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)

    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert sort_rows(chunk[:1] for chunk in first_chunks) == sort_rows(
        row[:1] for row in mixed
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
