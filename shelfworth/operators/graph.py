"""Graph algorithms for the friend network.

``edges`` is a stored or materialized edge list with ``a < b``, as built by ``build_friend_edges``.
Nodes are the edge endpoints. Iterative algorithms checkpoint their state to shared scratch tables,
which truncates lineage and limits recomputation after executor loss to the steps since the last
checkpoint. Each table is released as soon as it is superseded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.joins import explode_salts, join_small, skew_aware_join, salt_groups
from shelfworth.sources.scratch import materialize, release

_STEPS_PER_CHECK = 4
_WALK_LENGTH = 3
_FRONTIERS_PER_FOLD = 8


def build_friend_edges(friends: DataFrame) -> DataFrame:
    """Build a deduplicated, undirected edge list without self-loops."""
    pairs = friends.filter("steamid_a != steamid_b").selectExpr(
        "least(steamid_a, steamid_b) AS a", "greatest(steamid_a, steamid_b) AS b"
    )
    return pairs.distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two ``steamid, friend`` rows, one per direction."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (steamid, friend)")


def count_friends(edges: DataFrame) -> DataFrame:
    """Return each node's degree as ``steamid, friend_count``."""
    return (
        symmetrize_edges(edges)
        .groupBy("steamid")
        .agg(F.expr("count(*) AS friend_count"))
    )


def join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a node attribute to both edge endpoints as ``<column>_a`` and ``<column>_b``."""
    for endpoint in ("a", "b"):
        attributes = nodes.selectExpr(
            f"steamid AS {endpoint}", f"{column} AS {column}_{endpoint}"
        )
        edges = skew_aware_join(edges, attributes, endpoint, how)
    return edges


class AdjacencyLists:
    """Materialized adjacency lists for message passing along edges.

    A high-degree node's list is salted into slices, and its state is replicated to each slice.
    This limits list size and avoids join key skew.
    """

    def __init__(self, edges: DataFrame, slice_size: int = 4_096):
        self._slice_size = slice_size
        self._lists = materialize(
            salt_groups(symmetrize_edges(edges), ["steamid"], "friend", slice_size)
            .groupBy("steamid", "slice", F.expr("group_size AS friend_count"))
            .agg(F.expr("collect_list(friend) AS friends"))
        )
        self.nodes = self._lists.select("steamid", "friend_count").distinct()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each node's state to itself and its neighbors.

        ``state`` must include the columns of ``nodes``. In the result, ``steamid`` is the receiver,
        ``own`` flags its message to itself, and all other columns come from the sender. This lets
        a step reference its state only once, so several steps can be chained into one query plan.
        """
        self_sql = "if(slice = 0, array(steamid), array())"
        neighbors_sql = "coalesce(friends, array())"
        return (
            state.withColumn("slice", explode_salts("friend_count", self._slice_size))
            .join(self._lists.drop("friend_count"), ["steamid", "slice"], "left")
            .selectExpr(
                "* EXCEPT (slice, friends)",
                f"explode({self_sql} || {neighbors_sql}) AS receiver",
            )
            .selectExpr(
                "receiver AS steamid",
                "receiver = steamid AS own",
                "* EXCEPT (steamid, receiver)",
            )
        )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute each node's triangle count and clustering coefficient (null for degree 1).

    Edges are oriented toward the higher-degree endpoint. Intersecting the resulting adjacency
    lists finds each triangle once, and no list is longer than ``sqrt(2 * number of edges)``.
    """
    degrees = count_friends(edges)
    points_to_b = "friend_count_a <= friend_count_b"
    out_neighbors = materialize(
        join_node_attribute(edges, degrees, "friend_count")
        .groupBy(F.expr(f"if({points_to_b}, a, b) AS low"))
        .agg(F.expr(f"collect_list(if({points_to_b}, b, a)) AS above"))
    )
    oriented_edges = out_neighbors.filter("size(above) > 1").selectExpr(
        "*", "explode(above) AS middle"
    )
    triangles = (
        skew_aware_join(
            oriented_edges, out_neighbors.toDF("middle", "beyond"), "middle"
        )
        .selectExpr("low", "middle", "explode(array_intersect(above, beyond)) AS high")
        .selectExpr("explode(array(low, middle, high)) AS steamid")
        .groupBy("steamid")
        .agg(F.expr("count(*) AS triangles"))
    )
    max_triangles_sql = "friend_count * (friend_count - 1D) / 2"
    node_stats = degrees.join(triangles, "steamid", "left").fillna(0, ["triangles"])
    return node_stats.withColumn(
        "clustering", F.expr(f"try_divide(triangles, {max_triangles_sql})")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``steamid, label``, where ``label`` identifies the node's connected component.

    The graph is contracted repeatedly until no edges remain. Each step shrinks it by a constant
    factor, so even a long chain takes a logarithmic number of progressively cheaper steps.
    """
    label_mappings = []
    for step in count():
        label_mappings.append(materialize(_find_contraction_targets(edges, seed=step)))
        contracted = materialize(
            join_node_attribute(edges, label_mappings[-1], "label")
            .filter("label_a != label_b")
            .selectExpr(
                "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
            )
            .distinct()
        )
        if step:
            release(edges)
        if (edges := contracted).isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = skew_aware_join(
            mapping, labels.toDF("label", "final"), "label", "left"
        )
        labels = joined.selectExpr("steamid", "coalesce(final, label) AS label")
    return labels


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node using a short walk that always moves to the neighbor with the lowest hash.

    Such a walk eventually cycles between two nodes, so the label is whichever of its last two
    nodes has the lower hash.
    """
    min_hash_neighbor = F.expr(f"min_by(friend, xxhash64({seed:d}, friend)) AS next")
    next_hops = (
        symmetrize_edges(edges)
        .groupBy(F.expr("steamid AS node"))
        .agg(min_hash_neighbor)
    )
    walk = next_hops.selectExpr("node AS steamid", "node", "next")
    for _ in range(_WALK_LENGTH - 1):
        walk = skew_aware_join(
            walk.selectExpr("steamid", "next AS node"), next_hops, "node", "left"
        )
    label_sql = f"if(xxhash64({seed:d}, node) < xxhash64({seed:d}, next), node, next)"
    return walk.selectExpr("steamid", f"{label_sql} AS label")


def compute_page_rank(
    graph: AdjacencyLists, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute PageRank as ``influence``, scaled to mean 1, within a relative ``tolerance``."""
    if not (0 <= damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance at least 1e-9"
        )

    def apply_damping(contribution_sql: str) -> str:
        return f"{1 - damping!r}D + {damping!r}D * {contribution_sql}"

    (mean_degree,) = graph.nodes.selectExpr("coalesce(avg(friend_count), 1)").first()
    initial_rank = apply_damping(f"friend_count / {mean_degree!r}D")
    state = graph.nodes.selectExpr(
        "*", f"{initial_rank} AS value", f"{initial_rank} AS earlier"
    )
    weights = _generate_chebyshev_weights(damping)
    while True:
        checkpoint = state
        for weight in islice(weights, _STEPS_PER_CHECK):
            state = (
                graph.send(state)
                .groupBy("steamid")
                .agg(
                    F.expr("max(friend_count) FILTER (WHERE own) AS friend_count"),
                    F.expr("max(value) FILTER (WHERE own) AS current"),
                    F.expr("max(earlier) FILTER (WHERE own) AS previous"),
                    F.expr(
                        f"{apply_damping('sum(if(own, 0, value / friend_count))')} AS influence"
                    ),
                )
                .selectExpr(
                    "steamid",
                    "friend_count",
                    "influence",
                    f"previous + {weight!r}D * (influence - previous) AS value",
                    "current AS earlier",
                )
            )
        state = materialize(state)
        release(checkpoint)
        if _has_converged(state, tolerance * (1 - damping)):
            return state.select("steamid", "friend_count", "influence")


def _has_converged(state: DataFrame, residual_tolerance: float) -> bool:
    """Check whether the last step's residuals guarantee that every rank is within tolerance.

    Either of two residual bounds is sufficient: ``residual_tolerance``, or ``residual_tolerance``
    times the node's degree times the minimum influence per friend. High-degree nodes need the
    second bound. This check uses the mean of the two.
    """
    min_rank_per_degree = state.selectExpr("min(influence / friend_count)").scalar()
    max_residual = (
        residual_tolerance * (1 + F.col("friend_count") * min_rank_per_degree) / 2
    )
    return state.filter(F.expr("abs(influence - earlier)") > max_residual).isEmpty()


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield over-relaxation weights that reduce the iteration count to about a third.

    Requires an undirected graph.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def run_label_propagation(graph: AdjacencyLists, min_steps: int = 5) -> DataFrame:
    """Detect communities by label propagation and return ``steamid, label``.

    Each node repeatedly adopts the most frequent label in its neighborhood. Updates are
    synchronous and ties go to the smallest label, so the result is deterministic. Too many
    iterations merge distinct communities, so after ``min_steps`` propagation continues only while
    modularity increases, and the best labeling is returned.
    """
    state = checkpoint = graph.nodes.selectExpr("*", "steamid AS label")
    best_modularity = None
    for step in count():
        state = _update_labels(graph, state)
        if step < min_steps and (step + 1) % _STEPS_PER_CHECK:
            continue
        state = materialize(state)
        if step >= min_steps:
            modularity = _compute_previous_modularity(state)
            if best_modularity is not None and modularity <= best_modularity:
                release(state)
                return checkpoint.selectExpr("steamid", "earlier AS label")
            best_modularity = modularity
        release(checkpoint)
        checkpoint = state


def _update_labels(graph: AdjacencyLists, state: DataFrame) -> DataFrame:
    """Run one label propagation step.

    The result includes each node's previous label (``earlier``) and the number of neighbors that
    shared it (``alike``).
    """
    return (
        graph.send(state.select("steamid", "friend_count", "label"))
        .groupBy("steamid", "label")
        .agg(
            F.expr("count(*) AS votes"),
            F.expr("max(friend_count) FILTER (WHERE own) AS friends"),
        )
        .groupBy("steamid")
        .agg(
            F.expr("max(friends) AS friend_count"),
            F.expr("max(nvl2(friends, label, NULL)) AS earlier"),
            F.expr("max(nvl2(friends, votes - 1, NULL)) AS alike"),
            F.expr("min_by(label, struct(-votes, label)) AS label"),
        )
    )


def _compute_previous_modularity(state: DataFrame) -> int:
    """Compute the ``earlier`` labels' modularity, scaled by total degree squared to stay exact."""
    communities = state.groupBy("earlier").agg(
        F.expr("sum(alike) AS inside"),
        F.expr("CAST(sum(friend_count) AS DECIMAL(18)) AS ends"),
    )
    totals = communities.selectExpr(
        "sum(inside)", "sum(ends)", "sum(ends * ends)"
    ).first()
    internal_degree, total_degree, sum_of_squares = (
        int(total or 0) for total in totals
    )
    return internal_degree * total_degree - sum_of_squares


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, plain_steps: int = 16
) -> DataFrame:
    """Find each node's ``nearest`` source and its distance in ``hops``, or null if unreachable.

    Ties go to the smallest source id. Each step expands only the frontier: the nodes whose result
    just improved. While the frontier is small, edges are scanned but not shuffled. In breadth-first
    search a node's neighbors are at most one level back, so older levels are final and excluded
    from later steps. After ``plain_steps`` steps, the search is assumed to be following long
    chains and adds shortcut edges to skip over them.
    """
    weighted_edges = symmetrize_edges(edges).selectExpr(
        "steamid", "friend AS target", "1 AS length"
    )
    initial_paths = sources.selectExpr(
        "steamid", "0 AS hops", "steamid AS nearest"
    ).distinct()
    frontier = materialize(initial_paths)
    settled_levels, recent_levels = [], [frontier]
    for step in count(1):
        frontier_edges = join_small(weighted_edges, frontier, "steamid")
        candidates = frontier_edges.selectExpr(
            "target AS steamid", "hops + length AS hops", "nearest"
        )
        known_paths = reduce(DataFrame.union, recent_levels)
        if step > plain_steps:
            candidates = materialize(_select_shortest_paths(candidates))
            known_paths = join_small(known_paths, candidates, "steamid", "left_semi")
        frontier = materialize(_improvements(candidates, known_paths))
        release(candidates)
        if frontier.isEmpty():
            break

        if step <= plain_steps:
            settled_levels = settled_levels + recent_levels[:-1]
            recent_levels = recent_levels[-1:]
        elif len(recent_levels) > _FRONTIERS_PER_FOLD:
            compacted = materialize(
                _select_shortest_paths(reduce(DataFrame.union, recent_levels))
            )
            release(*recent_levels)
            recent_levels = [compacted]
        recent_levels.append(frontier)
        if step == plain_steps:
            visited = reduce(
                DataFrame.union, settled_levels + recent_levels
            ).selectExpr("steamid AS target")
            weighted_edges = materialize(
                skew_aware_join(
                    weighted_edges.union(_build_chain_shortcuts(edges)),
                    visited,
                    "target",
                    "anti",
                )
            )

    nodes = symmetrize_edges(edges).select("steamid").distinct()
    return nodes.join(
        _select_shortest_paths(reduce(DataFrame.union, settled_levels + recent_levels)),
        "steamid",
        "left",
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest_path = F.expr("min(struct(hops, nearest)) AS best")
    return paths.groupBy("steamid").agg(shortest_path).select("steamid", "best.*")


def _improvements(offers: DataFrame, known: DataFrame) -> DataFrame:
    """Return each node's best candidate path in ``offers`` if it improves on ``known``."""
    all_paths = offers.withColumn("new", F.lit(True)).union(
        known.withColumn("new", F.lit(False))
    )
    best_paths = all_paths.groupBy("steamid").agg(
        F.expr("min(struct(hops, nearest, new)) AS best")
    )
    return best_paths.filter("best.new").select("steamid", "best.hops", "best.nearest")


def _build_chain_shortcuts(edges: DataFrame) -> DataFrame:
    """Build shortcuts for paths of length 2, 4, 8, ... whose interior nodes all have degree 2.

    Returns ``steamid, target, length``. Each iteration doubles the path length with a self-join.
    """
    chain_nodes = materialize(
        count_friends(edges).filter("friend_count = 2").select("steamid")
    )
    max_length = min(chain_nodes.count() + 1, 1 << 30)
    paths = symmetrize_edges(edges).selectExpr(
        "steamid",
        "friend AS second",
        "steamid AS last_but_one",
        "friend AS target",
        "1 AS length",
    )
    shortcuts = paths.limit(0)
    for _ in range(max_length.bit_length() - 1):
        extensions = skew_aware_join(
            paths, chain_nodes, "steamid", "left_semi"
        ).selectExpr(
            "steamid AS target",
            "second AS exit",
            "last_but_one AS new_last",
            "target AS far",
        )
        paths = materialize(
            skew_aware_join(paths, extensions, "target")
            .filter("exit != last_but_one AND far != steamid")
            .selectExpr("steamid", "second", "new_last", "far", "2 * length")
            .toDF(*paths.columns)
        )
        if paths.isEmpty():
            break
        shortcuts = shortcuts.union(paths)
    return shortcuts.select("steamid", "target", "length")
