"""Connected components of overlapping groups, without enumerating pairs within a group."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join
from shelfworth.llm import arrays
from shelfworth.llm.tables import store
from shelfworth.llm.tasks import Batches, Columns, map_partitions


def label_connected_components(
    memberships_df: DataFrame, entries_at_once: int = 1_000_000
) -> DataFrame:
    """Compute ``node, label`` from (node, group) rows, assuming few groups per node.

    Two nodes share a label if and only if a chain of overlapping groups connects them. A node in
    several groups forms a hyperedge between them. Each task runs union-find on its own hyperedges,
    and the groups become the nodes of the next iteration. Even on a path graph their number shrinks
    by a constant factor per iteration, until the remaining hyperedges fit in ``entries_at_once``.
    """
    iterations = []
    for seed in count():
        by_node = memberships_df.toDF("node", "group").groupBy("node")
        iterations.append(store(by_node.agg(F.expr("collect_set(group) AS groups"))))
        hyperedges_df = iterations[-1].filter("size(groups) > 1").select("groups")
        (num_entries,) = hyperedges_df.selectExpr(
            "coalesce(sum(size(groups)), 0)"
        ).first()
        is_last_iteration = num_entries <= entries_at_once
        memberships_df = map_partitions(
            hyperedges_df.coalesce(1) if is_last_iteration else hyperedges_df,
            partial(_union_find_partition, limit=entries_at_once, seed=seed),
            "node bigint, label bigint",
        )
        if is_last_iteration:
            break

    labels_df = memberships_df
    for nodes_df in reversed(iterations):
        first_group_df = nodes_df.selectExpr("node", "groups[0] AS group")
        joined_df = skew_aware_join(
            first_group_df, labels_df.toDF("group", "label"), "group", "left"
        )
        labels_df = joined_df.selectExpr("node", "coalesce(label, group) AS label")
    return labels_df


def _union_find_partition(batches: Batches, limit: int, seed: int) -> Iterator[Columns]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch["groups"])
        if (num_entries := num_entries + len(buffer[-1].flatten())) > limit:
            yield _union_find(pa.concat_arrays(buffer), seed)
            buffer, num_entries = [], 0
    if buffer:
        yield _union_find(pa.concat_arrays(buffer), seed)


def _union_find(hyperedges: pa.ListArray, seed: int) -> Columns:
    """Map each group to the group with the smallest hash in its connected component."""
    groups = hyperedges.flatten().to_numpy()
    hashes = arrays.mix64(arrays.mix64(groups.view(np.uint64)) ^ np.uint64(seed))
    _, first_indices, codes = np.unique(
        arrays.mix64(hashes), return_index=True, return_inverse=True
    )
    hyperedge_ids = hyperedges.value_parent_indices().to_numpy()
    pair_starts = np.flatnonzero(hyperedge_ids[1:] == hyperedge_ids[:-1])
    roots = np.arange(len(first_indices))
    arrays.union_sets(roots, codes[pair_starts], codes[pair_starts + 1])
    return groups[first_indices], groups[first_indices[roots]]
