"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Every vector is projected onto several Hilbert curves. Spark sorts each curve by range partitioning
and splits it into blocks. A query probes the blocks in a window around its position on each curve,
and the candidates are merged and ranked by exact inner product.

The required window size depends on the data, so it is estimated: a bounded sample of the queries
is answered by brute force, and the smallest window that reaches the target recall is used.
Clustered vectors need only a few blocks. Unstructured vectors need a fixed fraction of the corpus,
in which case no index outperforms a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.joins import repartition_and_group, repartition_by_group_count
from shelfworth.llm import arrays
from shelfworth.llm.hilbert import compute_curve_keys
from shelfworth.llm.tables import bounded_sample, store
from shelfworth.llm.tasks import Batches, Columns, map_cogroups, map_partitions
from shelfworth.operators.ranking import with_running_totals
from shelfworth.sources.scratch import release

_CANDIDATES_DDL = "query_id bigint, ids array<bigint>, scores array<double>"
_MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for a top-``k`` search with an approximate target ``recall``, estimated on up to
    ``sample_queries`` queries. Setting ``window`` (blocks probed on each side) skips the estimate.
    """

    k: int = 20
    recall: float = 0.96
    curves: int = 8
    block_rows: int = 1024
    sample_queries: int = 200
    window: int | None = None
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.k < self.block_rows and 0 < self.recall <= 1 and self.curves > 0
        ):
            raise ValueError(
                "needs 0 < k < block_rows, a recall in (0, 1] and some curves"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return each query's approximate nearest neighbours as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, summed in component order. Rank 1 has the highest score, with
    ties broken by the smaller id. A query never matches its own id, and it gets ``k`` neighbours
    unless fewer exist. Vectors that share an id are deduplicated, keeping the best score.

    Rows are dropped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. The result is empty if there are
    no valid queries or no valid vectors.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dim_stats = vectors.groupBy(F.size("vector").alias("size"))
    dim_stats = dim_stats.agg(
        F.expr("count(*) AS rows"), F.expr("max(norm) AS longest")
    )
    dim, _, max_norm = dim_stats.orderBy(F.desc("rows"), "size").first() or (0, 0, 1.0)
    all_vectors = vectors.withColumn("asks", F.lit(False)).union(
        queries.withColumn("asks", F.lit(True))
    )
    all_vectors = all_vectors.filter(F.size("vector") == dim).drop("norm").distinct()
    all_vectors = store(all_vectors.withColumn("variant", F.xxhash64("vector")))

    index = _build_index(all_vectors, max_norm, search)
    (last_block,) = (
        index.filter("NOT asks").selectExpr("coalesce(max(block), 0)").first()
    )
    window = search.window
    if window is None:
        window = (
            _estimate_search_window(all_vectors, index, search) if last_block > 1 else 1
        )
    probe_range = f"sequence(greatest(block - {window:d}, 0), least(block + {window:d}, {last_block}))"
    index = index.join(all_vectors, ["id", "asks", "variant"])
    probes = index.filter("asks").withColumn("block", F.explode(F.expr(probe_range)))

    # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
    num_groups = search.curves * (last_block + 1)
    columns = [f"{name} AS {name}" for name in ("curve", "block", "id", "vector")]
    blocks, probes = (
        repartition_and_group(side.selectExpr(*columns), ["curve", "block"], num_groups)
        for side in (index.filter("NOT asks"), probes)
    )
    kernel = partial(_search_block, k=search.k)
    return _merge_candidates(
        map_cogroups(blocks.cogroup(probes), kernel, _CANDIDATES_DDL), search.k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm_expr = "aggregate(embedding, 0D, (so_far, x) -> hypot(so_far, x))"
    vectors = df.selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector", f"{norm_expr} AS norm"
    )
    return vectors.filter("id IS NOT NULL AND norm > 0 AND norm < double('Infinity')")


def _build_index(
    all_vectors: DataFrame, longest: float, search: CurveSearchConfig
) -> DataFrame:
    """Assign each row a ``block`` on every ``curve``. Queries do not count towards the block size.

    Only the keys are sorted, without their vectors.
    """
    curve_keys = map_partitions(
        all_vectors,
        partial(_project_onto_curves, longest=longest, search=search),
        "id bigint, asks boolean, variant bigint, curve int, key bigint",
    )
    # Sort queries first among equal keys, so they are next to the small ids that win ties.
    sort_cols = ["curve", "key", F.desc("asks"), "id", "variant"]
    partitioned = store(
        curve_keys.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    ranked = with_running_totals(
        partitioned, "curve", "range", sort_cols, F.expr("int(NOT asks)")
    )
    block_expr = f"greatest(before - int(asks), 0) DIV {search.block_rows:d} AS block"
    index = store(ranked.selectExpr("id", "asks", "variant", "curve", block_expr))
    release(partitioned)
    return index


def _estimate_search_window(
    all_vectors: DataFrame, index: DataFrame, search: CurveSearchConfig
) -> int:
    """Estimate the smallest window, in blocks, at which the curves jointly reach the target recall."""
    sample = bounded_sample(
        all_vectors.filter("asks"), search.sample_queries, search.seed, "id", "vector"
    )
    broadcast_queries = all_vectors.sparkSession.sparkContext.broadcast(
        sample.toArrow()
    )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        return (
            _search_block(batch, broadcast_queries.value, search.k) for batch in batches
        )

    ground_truth = _merge_candidates(
        map_partitions(
            all_vectors.filter("NOT asks"), search_partition, _CANDIDATES_DDL
        ),
        search.k,
    )
    query_blocks = index.filter("asks").selectExpr(
        "id AS query_id", "curve", "block AS home"
    )
    vector_blocks = index.filter("NOT asks").selectExpr(
        "id AS vec_id", "curve", "block"
    )
    distances = (
        query_blocks.join(F.broadcast(ground_truth), "query_id")
        .join(vector_blocks, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.expr("min(abs(block - home)) AS distance"))
    )
    (min_window,) = distances.select(F.percentile("distance", search.recall)).first()
    return max(math.ceil(min_window or 0), 1)


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Rank each query's top ``k`` candidates, after pre-aggregating the lists within each batch."""
    partitioned = repartition_by_group_count(
        candidates, ["query_id"]
    ).sortWithinPartitions("query_id")
    partial_top_k = map_partitions(
        partitioned,
        lambda batches: (_merge_top_k_lists(batch, k) for batch in batches),
        "query_id bigint, vec_id bigint, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial_top_k.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.expr("max(score) AS score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        arrays.whole(batch["vector"])
        .flatten()
        .to_numpy()
        .reshape(len(batch), -1)
        .astype(float)
    )


def _project_onto_curves(
    batches: Batches, longest: float, search: CurveSearchConfig
) -> Iterator[Columns]:
    """Compute each row's key on every curve. ``longest`` is the maximum corpus vector norm.

    An extra component, zero for queries, gives all vectors the same norm. Maximizing the inner
    product is then equivalent to minimizing the angle, which is what the curves preserve.
    """
    for batch in batches:
        vectors = _to_matrix(batch)
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        scales = np.where(is_query, norms, longest)
        extra_component = np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0))
        unit_vectors = np.column_stack([vectors / scales[:, None], extra_component])
        for curve in range(search.curves):
            keys = compute_curve_keys(unit_vectors, curve, search.seed)
            yield batch["id"], batch["asks"], batch["variant"], np.full(
                len(batch), curve
            ), keys


def _search_block(
    block: pa.Table | pa.RecordBatch, visitors: pa.Table, k: int
) -> Columns:
    """Return the block's top ``k`` ids and scores, as lists, for each query in ``visitors``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block):
        block = block.sort_by("id")
        ids, vectors = block["id"].to_numpy(), _to_matrix(block)
        for queries in visitors.to_batches(max(_MAX_SCORES_PER_BATCH // len(block), 1)):
            if len(queries):
                results.append(
                    _exact_top_k(
                        queries["id"].to_numpy(), _to_matrix(queries), ids, vectors, k
                    )
                )
    query_ids, ids, scores = map(np.concatenate, zip(*results))
    bounds = arrays.find_run_bounds(query_ids)
    return query_ids[bounds[:-1]], *(
        pa.ListArray.from_arrays(bounds, c) for c in (ids, scores)
    )


def _exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Columns:
    """Select candidates with a matrix product, then rescore them in a fixed summation order.

    Rounding in the matrix product depends on a row's position, so it cannot break ties reliably.
    """
    approx_scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
    num_candidates = min(k + np.count_nonzero(ids[1:] == ids[:-1]), len(ids))
    tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    threshold = (
        np.partition(approx_scores, -num_candidates, axis=1)[:, -num_candidates]
        - tolerance
    )
    query_idx, vector_idx = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_idx] * vector_component[vector_idx]
    return _select_top_k(query_ids[query_idx], ids[vector_idx], scores, k)


def _merge_top_k_lists(candidates: pa.RecordBatch, k: int) -> Columns:
    query_ids = np.repeat(
        candidates["query_id"].to_numpy(), candidates["ids"].value_lengths().to_numpy()
    )
    return _select_top_k(
        query_ids,
        *(candidates[name].flatten().to_numpy() for name in ("ids", "scores")),
        k,
    )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    """Return each query's top ``k`` distinct ids, ordered by descending score, then id."""
    pairs = pa.table({"query": query_ids, "id": ids, "score": scores})
    pairs = pairs.group_by(["query", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    sort_keys = [
        ("query", "ascending"),
        ("score_max", "descending"),
        ("id", "ascending"),
    ]
    pairs = pairs.sort_by(sort_keys)
    bounds = arrays.find_run_bounds(pairs["query"].to_numpy())
    top_k = pairs.take(
        arrays.concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))
    )
    return tuple(top_k[name].to_numpy() for name in ("query", "id", "score_max"))
