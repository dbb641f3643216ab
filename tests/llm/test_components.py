"""Tests for connected components that take several iterations to converge."""

import random

from shelfworth.llm.components import label_connected_components


def test_long_chains_across_partitions_form_one_component_each(spark):
    edges = [
        (node, group)
        for group in range(900)
        if group % 300
        for node in (group - 1, group)
    ]
    random.Random(0).shuffle(edges)
    memberships_df = spark.createDataFrame(
        [*edges, (-1, -1)], "node bigint, group bigint"
    )
    labels = label_connected_components(
        memberships_df.coalesce(2), entries_at_once=500
    ).collect()
    assert sorted(node for node, _ in labels) == list(range(-1, 900))
    assert len({label for _, label in labels}) == 4
    assert len({(node // 300, label) for node, label in labels}) == 4
