"""Spending analysis over the friend graph.

``edges`` comes from ``graph.build_friend_edges`` and ``net_worth`` from
``players.player_net_worth``. Both may be read more than once, so pass stored or materialized
tables. A node without a valued library has a null net worth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import money_mean
from shelfworth.joins import skew_aware_join
from shelfworth.operators import graph
from shelfworth.operators.correlation import compute_correlations
from shelfworth.operators.frames import union_with_labels
from shelfworth.operators.spenders import filter_top_spenders
from shelfworth.sources.scratch import materialize


def _build_symmetric_worth_pairs(edges: DataFrame, net_worth: DataFrame) -> DataFrame:
    return graph.join_node_attribute(edges, net_worth, "NetWorth", "left").selectExpr(
        "stack(2, a, NetWorth_a, NetWorth_b, b, NetWorth_b, NetWorth_a) "
        "AS (steamid, NetWorth, friend_worth)"
    )


def _join_net_worth(nodes: DataFrame, net_worth: DataFrame) -> DataFrame:
    return nodes.join(net_worth.select("steamid", "NetWorth"), "steamid", "left")


def compare_friend_worth(edges: DataFrame, net_worth: DataFrame) -> DataFrame:
    """Compare each player's net worth with their friends' mean, and count their richer friends."""
    return (
        _build_symmetric_worth_pairs(edges, net_worth)
        .groupBy("steamid", "NetWorth")
        .agg(
            F.expr("count(*) AS friend_count"),
            F.expr("count(friend_worth) AS valued_friends"),
            money_mean(F.sum("friend_worth"), F.count("friend_worth")).alias(
                "mean_friend_worth"
            ),
            F.expr(
                "nvl2(NetWorth, count_if(friend_worth > NetWorth), NULL) AS richer_friends"
            ),
        )
    )


def compute_friend_worth_correlations(
    edges: DataFrame, net_worth: DataFrame
) -> DataFrame:
    """Correlate player net worth with each friend's net worth and with friend count."""
    samples = {
        "friend_worth": _build_symmetric_worth_pairs(edges, net_worth),
        "friend_count": _join_net_worth(graph.count_friends(edges), net_worth),
    }
    results = {
        name: compute_correlations(df, [("NetWorth", name)])
        for name, df in samples.items()
    }
    return union_with_labels("measure", results).drop("x", "y")


def find_friend_components(edges: DataFrame, net_worth: DataFrame) -> DataFrame:
    """Return each node's connected component, labeled by minimum ID, with its size and worth."""
    labels = materialize(graph.find_connected_components(edges))
    components = (
        _join_net_worth(labels, net_worth)
        .groupBy("label")
        .agg(
            F.expr("min(steamid) AS component"),
            F.expr("count(*) AS component_size"),
            F.expr("sum(NetWorth) AS component_worth"),
        )
    )
    return skew_aware_join(labels, components, "label").drop("label")


def detect_friend_communities(edges: DataFrame, min_iterations: int = 5) -> DataFrame:
    """Assign nodes to communities by label propagation, identifying each by its minimum ID."""
    labels = graph.run_label_propagation(graph.AdjacencyLists(edges), min_iterations)
    communities = labels.groupBy("label").agg(
        F.expr("min(steamid) AS community"), F.expr("count(*) AS community_size")
    )
    return skew_aware_join(labels, communities, "label").drop("label")


def compute_friend_influence(edges: DataFrame, net_worth: DataFrame) -> DataFrame:
    """Return each node's friend count, PageRank and net worth."""
    return _join_net_worth(
        graph.compute_page_rank(graph.AdjacencyLists(edges)), net_worth
    )


def compute_hops_to_top_spender(
    edges: DataFrame, net_worth: DataFrame, fraction: float = 0.99
) -> DataFrame:
    """Return each node's nearest top spender and the distance to them in hops."""
    return graph.find_nearest_sources(edges, filter_top_spenders(net_worth, fraction))
