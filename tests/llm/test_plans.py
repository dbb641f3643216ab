"""Test plans end to end against SQL or brute-force references, and on empty tables."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfworth.llm import plans, plans_sql
from tests.llm.corpora import sort_rows
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup

PLANS = (
    plans.repeated_bytes,
    plans.document_quality,
    plans.source_mix,
    plans.document_licenses,
    plans.rule_verdicts,
    plans.embedding_neighbours,
    plans.document_tokens,
    plans.packed_pieces,
    plans.repeated_words,
    plans.near_duplicate_classes,
)


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda plan: plan(spark, empty_corpus).collect(), PLANS)
    assert list(results) == [[]] * len(PLANS)


@pytest.mark.parametrize("plan", [plans.repeated_words, plans.near_duplicate_classes])
def test_plan_matches_reference_sql(spark, sample_crawl, plan):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_crawl}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(plans_sql, plan.__name__.upper()))
        actual = plan(spark, sample_crawl)
        assert actual.columns == expected.columns
        assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_repeated_bytes_match_brute_force(spark, sample_crawl):
    rows = plans.read_table(spark, sample_crawl, "documents").collect()
    assert sort_rows(plans.repeated_bytes(spark, sample_crawl).collect()) == sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, n_spans, kept_bytes in brute_force_suffix_dedup(rows, 200)
    )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, large_crawl):
    labels = plans.read_table(spark, large_crawl, "labels")
    results = plans.rule_verdicts(spark, large_crawl).join(labels, "doc_id").toPandas()
    assert results.kept[(results.quality == 1) & ~results.base_failed].mean() > 0.995
    assert results.kept[results.quality == 0].mean() < 0.05


def test_neighbour_recall_is_at_least_90_percent(spark, large_crawl):
    table = pq.read_table(f"{large_crawl}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 20 == 0
        for neighbour_id in ids[ids != query_id][
            np.argsort(-vectors[ids != query_id] @ vector)[:20]
        ]
    }
    actual = (
        plans.embedding_neighbours(spark, large_crawl)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(expected & set(map(tuple, actual))) >= 0.9 * len(expected)
