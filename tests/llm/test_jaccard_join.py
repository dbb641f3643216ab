"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfworth.llm import arrays, jaccard_join, minhash
from shelfworth.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    words_of,
)


def get_shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_jaccard_join(rows):
    shingles = [get_shingles(row[1]) for row in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if 5 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            if clusters[i] is not clusters[j]:
                clusters[i] |= clusters[j]
                for member in clusters[j]:
                    clusters[member] = clusters[i]
    for row, count, members in zip(rows, link_counts, clusters):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield row[0], min(ids, default=None), len(members), count


def make_near_duplicate_rows():
    """Build a large near-duplicate cluster, a chain, near-threshold texts and a shared passage."""
    generator = TextGenerator(3)
    base_text = generator.text(150)
    passage = generator.text(90)
    words = [f"w{i}" for i in range(400)]
    texts = [generator.edited(base_text, 1 + i % 3) for i in range(120)] + [
        base_text
    ] * 40
    texts += [" ".join(words[5 * i : 5 * i + 100]) for i in range(40)]
    texts += [f"{passage} {generator.text(10 + i % 40)}" for i in range(80)]
    texts += [" ".join(words[300 : 300 + size]) for size in (43, 44, 54)]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "rows, similarity",
    [
        (make_edge_case_rows(), SimilarityConfig()),
        (make_near_duplicate_rows(), SimilarityConfig(slice_size=16)),
    ],
    ids=["awkward", "tiled"],
)
def test_clusters_and_link_counts_match_brute_force(spark, rows, similarity):
    results = cluster_near_duplicates(
        create_documents_df(spark, rows, clashing=True), similarity
    ).collect()
    clusters = sort_rows(
        (r.doc_id, r.class_id, r.class_size, r.n_links) for r in results
    )
    assert clusters == sort_rows(brute_force_jaccard_join(rows))
    assert all(
        row[name] == row.source for row in results for name in CONFLICTING_COLUMNS
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    docs_df = create_documents_df(spark, rows, clashing=True)
    deduped = drop_near_duplicates(docs_df)
    assert deduped.columns == docs_df.columns
    deduped, clusters = [tuple(row[:4]) for row in deduped.collect()], dict(
        zip(rows, brute_force_jaccard_join(rows))
    )
    assert len(deduped) == round(sum(1 / clusters[row][2] for row in rows))
    assert all(clusters[row][1] == row[0] for row in deduped)


def test_deduplication_keeps_min_id_in_large_clusters(spark):
    rows = make_near_duplicate_rows()
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(slice_size=16)
    )
    expected_ids = {
        cluster_id for _, cluster_id, _, _ in brute_force_jaccard_join(rows)
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected_ids)


def test_near_duplicates_skip_pairwise_tiling(spark, monkeypatch):
    """All near-duplicate pairs are exactly at the threshold; the last text is just below it."""
    base_text = " ".join(f"w{i}" for i in range(84))
    texts = [
        base_text + "".join(f" t{t}e{i}" for i in range(10 + t // 320))
        for t in range(321)
    ]
    rows = list(enumerate(texts))
    tiled_row_count = spark.sparkContext.accumulator(0)
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(groups, kernel, schema):
        def count_and_run(tile):
            tiled_row_count.add(len(tile) if "high" in tile.column_names else 0)
            return kernel(tile)

        return original_map_groups(groups, count_and_run, schema)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    results = cluster_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(slice_size=16)
    ).collect()
    clusters = sort_rows(
        (r.doc_id, r.class_id, r.class_size, r.n_links) for r in results
    )
    assert clusters == sort_rows(brute_force_jaccard_join(rows))
    assert {row.n_links for row in results} == {0, 319}
    assert 0 < tiled_row_count.value < 2 * len(rows)


def test_posterior_test_keeps_threshold_pairs_and_prunes_dissimilar_pairs():
    def make_text_pairs(shift):
        words = [[f"t{t}w{i}" for i in range(200)] for t in range(500)]
        return [" ".join(w[start : start + 94]) for w in words for start in (0, shift)]

    posterior_test = minhash.PosteriorTest(224, 0.8, 1e-7)
    left = np.arange(0, 1_000, 2)
    for shift, jaccard, expected_count in [(10, 0.8, 500), (45, 1 / 3, 0)]:
        signatures = minhash.compute_signatures(
            pa.array(make_text_pairs(shift)), 5, 224
        )
        agreement = (signatures[left] == signatures[left + 1]).mean(axis=1)
        assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
        assert agreement.std() == pytest.approx(
            (jaccard * (1 - jaccard) / 224) ** 0.5, rel=0.15
        )
        steps = posterior_test.in_steps(
            arrays.pack(signatures.ravel(), np.arange(1_001) * 224)
        )
        assert len(posterior_test.survivors(steps, left, left + 1)[0]) == expected_count
