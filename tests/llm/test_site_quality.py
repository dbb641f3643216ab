"""Test the classifier's held-out accuracy and the improvement from pooling by site."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfworth.llm.plans import read_table
from shelfworth.llm.site_quality import (
    fit_text_classifier,
    pool_by_site,
    score_texts,
    url_host,
    url_path,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
)


def simulate_site_documents(spark, site_spread):
    """Simulate noisy quality scores with host and path effects, then pool them by site."""
    rng = np.random.default_rng(0)
    host = rng.integers(60, size=6_000)
    path = rng.integers(3, size=6_000)
    host[:2] = 60, 61
    site_effect = rng.normal(size=62)[host] + 0.6 * rng.normal(size=(62, 3))[host, path]
    is_good = rng.random(6_000) < 1 / (1 + np.exp(-site_spread * site_effect))
    logits = rng.normal(np.where(is_good, 1.125, -1.125), 1.5)
    probabilities = 1 / (1 + np.exp(-logits))
    columns = {
        "host": host,
        "path": path,
        "good": is_good,
        "text_quality": probabilities,
    }
    return pool_by_site(
        spark.createDataFrame(pa.table(columns)), base_rate=0.5
    ).toPandas()


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, large_crawl
):
    docs, labels = (
        read_table(spark, large_crawl, name) for name in ("documents", "labels")
    )
    classifier = fit_text_classifier(
        docs, labels.where("doc_id % 3 > 0"), max_examples=2_000
    )
    held_out = score_texts(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), classifier
    )
    rows = held_out.select("quality", "text_quality").toPandas()
    assert np.mean((rows.text_quality >= 0.5) == rows.quality) > 0.98
    assert rows.text_quality.mean() == pytest.approx(rows.quality.mean(), abs=0.02)


def test_pooling_improves_accuracy_and_shrinks_singleton_sites_to_mean(spark):
    rows = simulate_site_documents(spark, site_spread=2.0)
    baseline, pooled = (
        np.mean((p >= 0.5) == rows.good) for p in (rows.text_quality, rows.quality)
    )
    assert pooled > baseline + 0.03
    singletons = rows[rows.host >= 60]
    assert singletons.path_quality.tolist() == pytest.approx(
        [rows.text_quality.mean()] * 2
    )


def test_path_quality_is_nearly_constant_without_site_effects(spark):
    assert simulate_site_documents(spark, site_spread=0.0).path_quality.std() < 0.01


@pytest.mark.parametrize(
    "qualities", [[1, 0, None], [1], []], ids=["mixed", "one class", "none"]
)
def test_edge_case_rows_get_valid_probabilities(spark, qualities):
    rows = make_edge_case_rows()
    labels = [
        (row[0], qualities[i % len(qualities)])
        for i, row in enumerate(rows)
        if qualities
    ]
    docs = create_documents_df(spark, rows, clashing=True)
    classifier = fit_text_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored = score_texts(docs, classifier).withColumns(
        {"host": docs.source, "path": docs.lang}
    )
    actual = pool_by_site(scored, classifier.base_rate).collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5) for row in actual
    )
    assert all(
        row[name] == row.source
        for row in actual
        for name in set(CONFLICTING_COLUMNS) - {"kept"}
    )


def test_extracts_host_and_first_directory_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/2020/a?x=1",
        "http://m.example.org/about/",
        "::",
        None,
    ]
    parts = spark.createDataFrame(pa.table({"url": urls})).select(
        url_host(F.col("url")), url_path(F.col("url"))
    )
    expected = [
        ("example.org", "/blog/"),
        ("example.org", "/"),
        (None, None),
        (None, None),
    ]
    assert list(map(tuple, parts.collect())) == expected
