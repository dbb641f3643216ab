"""Tests for mixture targets (against iterative redistribution) and proportional scheduling."""

from collections import Counter

import pytest

from shelfworth.llm.mixing import DataMixture, MixtureConfig
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    words_of,
)

RECIPE = MixtureConfig(weights=(5, 2, 1), budget=1.5, block_words=16)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in sources if name not in capped)
        targets = {
            name: remaining_budget * weights[name] / total_weight
            for name in sources
            if name not in capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def sum_word_counts(pairs):
    totals = Counter()
    for key, word_count in pairs:
        totals[key] += word_count
    return totals


@pytest.fixture(scope="module")
def awkward_mix(spark):
    return DataMixture(
        create_documents_df(spark, make_edge_case_rows(), clashing=True), RECIPE
    )


def test_each_source_meets_its_target(awkward_mix):
    rows = make_edge_case_rows()
    usage = awkward_mix.usage().collect()
    expected_counts = sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, *_ in rows
    )
    assert sort_rows((row.doc_id, row.size) for row in usage) == expected_counts
    sizes = sum_word_counts((row.source, row.size) for row in usage)
    targets = compute_expected_targets(sizes)
    sampled_counts = sum_word_counts((r.source, r.taken) for r in usage)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= 2 * row.size


def test_documents_contain_sampled_words_and_preserve_columns(spark, awkward_mix):
    mixed = awkward_mix.documents()
    assert mixed.columns == create_documents_df(spark, [], clashing=True).columns
    mixed, texts = mixed.collect(), [row[1] or "" for row in make_edge_case_rows()]
    sampled_counts = sum_word_counts(
        (row.source, row.length) for row in awkward_mix.pieces.collect()
    )
    assert (
        sum_word_counts((row.source, len(words_of(row.text))) for row in mixed)
        == sampled_counts
    )
    truncated_texts = [row.text for row in mixed if row.text not in texts]
    assert len(truncated_texts) <= len(sampled_counts)
    assert all(
        any(text.startswith(prefix) for text in texts) for prefix in truncated_texts
    )


def test_schedule_is_independent_of_partitioning(spark, awkward_mix):
    repartitioned_mix = DataMixture(
        create_documents_df(
            spark, make_edge_case_rows()[::-1], partitions=1, clashing=True
        ),
        RECIPE,
    )
    assert sort_rows(repartitioned_mix.pieces.collect()) == sort_rows(
        awkward_mix.pieces.collect()
    )


def test_blocks_have_equal_size_and_every_prefix_matches_weights(spark):
    generator = TextGenerator()
    weights = {"a": 6, "b": 3, None: 1}
    rows = [
        (i, generator.text(20 + i % 50), None, [*weights, "unused"][i % 4])
        for i in range(400)
    ]
    mix = DataMixture(
        create_documents_df(spark, rows),
        MixtureConfig(weights, budget=0.6, block_words=16),
    )
    slot_sizes = sum_word_counts(
        ((row.slot, row.source), row.length) for row in mix.pieces.collect()
    )
    assert len({slot for slot, _ in slot_sizes}) == len(slot_sizes) > 600
    assert sum(size != 16 for size in slot_sizes.values()) <= len(weights)

    block_counts = Counter()
    for prefix_len, (_, source) in enumerate(sorted(slot_sizes), 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - prefix_len * weight / 10) < 4
            for name, weight in weights.items()
        )
    assert block_counts.keys() == weights.keys()


def test_corpus_without_words_has_zero_usage(spark):
    mix = DataMixture(create_documents_df(spark, [(1, None), (2, " ")]), RECIPE)
    assert sort_rows(mix.usage().collect()) == [
        (1, 0, 0, 0.0, 0, None),
        (2, 0, 0, 0.0, 0, None),
    ]
