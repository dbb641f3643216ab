"""Tests for the iterative graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from shelfworth.operators import graph
from shelfworth.plans import common_sql, friends, friends_sql, spenders_sql
from shelfworth.sources.scratch import materialize, scratch_folder
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    fetch_sql_rows,
)
from tests.made_up import create_df


def build_adjacency(pairs):
    neighbors = defaultdict(set)
    for a, b in pairs:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return dict(neighbors)


def load_friend_graph(crawl):
    return build_adjacency(fetch_sql_rows(crawl, friends_sql.FRIEND_LINKS))


def worths(crawl):
    return {
        steamid: net_worth
        for steamid, _, net_worth in fetch_sql_rows(crawl, common_sql.WORTH)
    }


def nearest(neighbors, sources):
    visited = {source: (0, source) for source in sources if source in neighbors}
    frontier = visited
    while frontier:
        reached = {}
        for node, (hops, source) in frontier.items():
            for friend in neighbors[node] - visited.keys():
                reached[friend] = min(
                    reached.get(friend, (hops + 1, source)), (hops + 1, source)
                )
        visited, frontier = visited | reached, reached
    return visited


def components(neighbors):
    component_by_node = {}
    for node in neighbors:
        if node not in component_by_node:
            members = frozenset(nearest(neighbors, [node]))
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def page_rank(neighbors):
    ranks = dict.fromkeys(neighbors, 1.0)
    for _ in range(150):
        contribs = {
            node: ranks[node] / len(adjacent) for node, adjacent in neighbors.items()
        }
        ranks = {
            node: 0.15 + 0.85 * sum(map(contribs.get, neighbors[node]))
            for node in neighbors
        }
    return ranks


def propagate_labels(neighbors, steps):
    labels = {node: node for node in neighbors}
    for _ in range(steps):
        votes = {
            node: Counter(map(labels.get, {node, *neighbors[node]}))
            for node in neighbors
        }
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    return labels


def compute_modularity(neighbors, labels):
    total_degree = sum(map(len, neighbors.values()))
    degrees = Counter()
    internal_degree = sum(
        labels[a] == labels[b] for a, adjacent in neighbors.items() for b in adjacent
    )
    for node, adjacent in neighbors.items():
        degrees[labels[node]] += len(adjacent)
    return internal_degree / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees.values()
    )


@pytest.fixture(scope="module")
def hard_graph(spark):
    """Build a hub with a 600-node chain ending in a cycle, plus a separate cycle, with random IDs."""
    ids = random.Random(5).sample(range(10_000), 1000)
    pairs = [(0, leaf) for leaf in range(1, 300)] + [
        (i, i + 1) for i in range(299, 950)
    ]
    pairs += [(950, 900), *((i, i + 1) for i in range(951, 999)), (999, 951)]
    pairs = [(ids[a], ids[b]) for a, b in pairs]
    friendships = create_df(spark, "steamid_a bigint, steamid_b bigint", pairs)
    return (
        materialize(graph.build_friend_edges(friendships)),
        build_adjacency(pairs),
        ids,
    )


def test_components(spark, any_crawl):
    net_worths, totals = worths(any_crawl), {}
    component_by_node = components(load_friend_graph(any_crawl))
    for members in set(component_by_node.values()):
        member_worths = [
            net_worths[node] for node in members if net_worths.get(node) is not None
        ]
        totals[members] = (
            min(members),
            len(members),
            sum(member_worths) if member_worths else None,
        )
    expected = [(node, *totals[members]) for node, members in component_by_node.items()]
    assert_rows_equal(friends.friend_components(spark, any_crawl), expected)


def test_components_of_long_chains(hard_graph):
    edges, neighbors, _ = hard_graph
    nodes_by_label = defaultdict(set)
    for node, label in graph.find_connected_components(edges).collect():
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == set(
        components(neighbors).values()
    )


def test_influence(spark, any_crawl):
    neighbors = load_friend_graph(any_crawl)
    net_worths = worths(any_crawl)
    rows = friends.friend_influence(spark, any_crawl).collect()
    assert_rows_equal(
        [(row.steamid, row.friend_count, row.NetWorth) for row in rows],
        [
            (node, len(adjacent), net_worths.get(node))
            for node, adjacent in neighbors.items()
        ],
    )
    influence = {row.steamid: row.influence for row in rows}
    assert influence == pytest.approx(page_rank(neighbors), rel=0.009)


def test_page_rank_with_split_hub_adjacency_list(hard_graph):
    edges, neighbors, _ = hard_graph
    ranks = graph.compute_page_rank(graph.AdjacencyLists(edges, slice_size=16))
    influence = dict(ranks.select("steamid", "influence").collect())
    assert influence == pytest.approx(page_rank(neighbors), rel=0.009)


def test_hops_to_top_spender(spark, any_crawl):
    neighbors = load_friend_graph(any_crawl)
    top_spenders = [
        row[0] for row in fetch_sql_rows(any_crawl, spenders_sql.TOP_SPENDER_LIST)
    ]
    nearest_sources = nearest(neighbors, top_spenders)
    expected = [(node, *nearest_sources.get(node, (None, None))) for node in neighbors]
    assert_rows_equal(friends.hops_to_top_spender(spark, any_crawl), expected)


def test_finds_nearest_sources_on_long_chains(spark, hard_graph):
    edges, neighbors, ids = hard_graph
    sources = [ids[1], ids[2], ids[601], -1]
    sources_df = create_df(spark, "steamid bigint", zip(sources))
    actual = graph.find_nearest_sources(edges, sources_df, plain_steps=2)
    expected = nearest(neighbors, sources)
    assert max(hops for hops, _ in expected.values()) > 300
    assert_rows_equal(
        actual, [(node, *expected.get(node, (None, None))) for node in neighbors]
    )


def test_communities(spark, any_crawl):
    neighbors = load_friend_graph(any_crawl)
    rows = friends.friend_communities(spark, any_crawl).collect()
    assert sorted(row.steamid for row in rows) == sorted(neighbors)
    members = defaultdict(set)
    component_by_node = components(neighbors)
    for row in rows:
        members[row.community].add(row.steamid)
    for node, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert community in component_by_node[node]
    if rows:
        modularity = compute_modularity(
            neighbors, {row.steamid: row.community for row in rows}
        )
        assert (
            modularity
            >= compute_modularity(neighbors, propagate_labels(neighbors, 5)) - 1e-9
        )


def test_label_propagation_stops_at_peak_modularity(spark, sample_crawl):
    neighbors = load_friend_graph(sample_crawl)
    steps = 1
    scores = [
        compute_modularity(neighbors, propagate_labels(neighbors, n)) for n in range(12)
    ]
    while scores[steps + 1] > scores[steps]:
        steps += 1
    edges = materialize(create_df(spark, "a bigint, b bigint", _get_edges(neighbors)))
    labels = graph.run_label_propagation(graph.AdjacencyLists(edges), min_steps=1)
    assert steps > 1
    assert dict(labels.collect()) == propagate_labels(neighbors, steps)


def _get_edges(neighbors):
    return [(a, b) for a, adjacent in neighbors.items() for b in adjacent if a < b]


def test_late_bfs_iterations_shuffle_only_frontier_neighbors(spark, monkeypatch):
    pairs = [(0, leaf) for leaf in range(1, 3_000)] + [
        (i, i + 1) for i in range(2_999, 3_005)
    ]
    edges = materialize(create_df(spark, "a bigint, b bigint", pairs))
    iterations = []
    original_improvements = graph._improvements

    def spy_improvements(candidates, visited):
        iterations.append(
            (candidates.count() + visited.count(), get_executed_plan(candidates))
        )
        return original_improvements(candidates, visited)

    monkeypatch.setattr(graph, "_improvements", spy_improvements)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = graph.find_nearest_sources(
            edges, create_df(spark, "steamid bigint", [(0,)])
        )
    assert actual.filter("steamid = 3005").first().hops == 7
    assert all(
        num_rows <= 4 and "hashpartitioning" not in plan
        for num_rows, plan in iterations[3:]
    )


def test_page_rank_cleans_up_intermediate_state(spark, hard_graph):
    adjacency = graph.AdjacencyLists(hard_graph[0])
    scratch_root = Path(scratch_folder(spark)).parent
    existing_paths = set(scratch_root.iterdir())
    graph.compute_page_rank(adjacency)
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1
