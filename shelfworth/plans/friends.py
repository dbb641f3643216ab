"""Reports on spending across the friend graph. Edges are undirected and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import friends, graph
from shelfworth.plans import common
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl


def _load_friend_edges(crawl: Crawl) -> DataFrame:
    return materialize(graph.build_friend_edges(crawl.friends))


def friend_worth_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each player's net worth with that of their friends."""
    crawl = Crawl(spark, folder)
    edges = graph.build_friend_edges(crawl.friends)
    return cast_decimals_to_double(
        friends.compare_friend_worth(edges, materialize(common.worth(crawl)))
    )


def friend_worth_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate player net worth with friend net worth and with friend count."""
    crawl = Crawl(spark, folder)
    return friends.compute_friend_worth_correlations(
        _load_friend_edges(crawl), materialize(common.worth(crawl))
    )


def friend_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient."""
    return graph.count_triangles(_load_friend_edges(Crawl(spark, folder)))


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's connected component with its size and total net worth."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        friends.find_friend_components(_load_friend_edges(crawl), common.worth(crawl))
    )


def friend_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's PageRank in the friend graph (within 1%) and their net worth."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        friends.compute_friend_influence(_load_friend_edges(crawl), common.worth(crawl))
    )


def hops_to_top_spender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's shortest-path distance to the nearest top 1% spender."""
    crawl = Crawl(spark, folder)
    return friends.compute_hops_to_top_spender(
        _load_friend_edges(crawl), materialize(common.worth(crawl))
    )


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the friend graph as an alternative to explicit group memberships."""
    return friends.detect_friend_communities(_load_friend_edges(Crawl(spark, folder)))
