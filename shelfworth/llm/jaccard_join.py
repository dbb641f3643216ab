"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Deduplicate identical texts, so any number of exact duplicates is processed as one row.
2. Assign texts with a matching MinHash band to the same LSH *bucket*. Pairs in a bucket that pass
   the Bayesian test are merged into one *cluster*. Only connectivity is recorded, not the pairs.
3. Apply the Bayesian test to every pair in a cluster, then compute the exact similarity of the
   pairs that pass.

Large buckets and clusters are split into slices. Each pair of slices forms a *tile*, a bounded
unit of work for a task. A tile returns one row per text, never one per pair.

A large cluster usually consists of minor edits of one text. Each member is compared once with the
cluster's *centroid*, the shingles present in most members. Members close enough for this comparison
alone to prove their links form the *core* and need no pairwise comparison with each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.joins import (
    explode_salts,
    skew_aware_join,
    salt_groups,
    repartition_and_group,
    repartition_by_group_count,
)
from shelfworth.llm import arrays, minhash
from shelfworth.llm.components import label_connected_components
from shelfworth.llm.tables import (
    join_results,
    nest_columns,
    digest,
    store,
    text_bytes,
    unnest_columns,
)
from shelfworth.llm.tasks import Columns, map_cogroups, map_groups, map_texts
from shelfworth.sources.scratch import release

_BAND_WIDTH = 5
_SLICE_BYTES = 2 << 20
_SHINGLES_AT_ONCE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``threshold``.

    There are no false positives. ``tolerance`` is the posterior probability below which a pair is
    pruned, and also bounds the LSH false negative rate for a pair exactly at the threshold.
    ``slice_size`` is the number of texts on one side of a tile and affects only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    slice_size: int = 768

    def __post_init__(self):
        if not (
            0.4 <= self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "needs a threshold in [0.4, 1], a tolerance in (0, 1) and some words"
            )

    def signature_size(self) -> int:
        band_miss_prob = max(1 - self.threshold**_BAND_WIDTH, 1e-3)
        num_bands = math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))
        return (
            math.ceil(num_bands * _BAND_WIDTH / minhash.HASHES_PER_STEP)
            * minhash.HASHES_PER_STEP
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Annotate each document with its near-duplicate class and link count.

    ``n_links`` is the number of other rows linked to the document, including exact duplicates.
    A class is a connected component of the link graph. ``class_size`` is its row count and
    ``class_id`` is its minimum ``doc_id``, or null if all its IDs are null.

    The threshold is inclusive, and duplicate rows are linked. A text shorter than one shingle is
    linked only to texts with the same words, so all null and blank texts form one class. Texts
    are never truncated. Input columns are preserved unless they share a name with an output
    column. Empty input produces empty output.
    """
    classes = _cluster_distinct_texts(docs, config, count_links=True)
    results = classes.select("key", "class_id", "class_size", "n_links")
    return join_results(docs, digest(text_bytes()), results)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per class, as defined by ``cluster_near_duplicates``.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by row content.
    """
    classes = _cluster_distinct_texts(docs, config, count_links=False)
    representatives = classes.filter("leads").select("key", "class_id")
    rows = skew_aware_join(
        nest_columns(docs, digest(text_bytes()).alias("key")), representatives, "key"
    )
    tiebreak_window = Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    rows = rows.filter("row.doc_id <=> class_id").withColumn(
        "place", F.row_number().over(tiebreak_window)
    )
    return unnest_columns(rows.filter("place = 1"))


def _cluster_distinct_texts(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return the class of each distinct text by digest ``key``, optionally with ``n_links``."""
    signature_size = config.signature_size()
    posterior_test = minhash.PosteriorTest(
        signature_size, config.threshold, config.tolerance
    )
    kernels = _TileKernels(config, posterior_test)
    signatures = map_texts(
        docs.select("doc_id", digest(text_bytes()).alias("key"), text_bytes()),
        kernels.sign,
        "doc_id bigint, key binary, size bigint, signature binary",
        slice_bytes=1 << 19,
    )
    texts = store(
        signatures.groupBy("key", "size", "signature")
        .agg(F.expr("count(*) AS copies"), F.expr("min(doc_id) AS first_id"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    clusters = label_connected_components(_find_candidate_groups(texts, kernels)).toDF(
        "text_id", "label"
    )
    members = _attach_text_bytes(store(texts.join(clusters, "text_id")), docs)
    cores = _cores(members, kernels, all_linked=count_links)
    links = store(
        _verify_candidate_pairs(members, cores, kernels).union(_build_core_links(cores))
    )
    release(members, cores)

    tiled = links.filter("tiled").selectExpr("text_id", "leader AS label")
    cross_tile_labels = (
        tiled
        if tiled.isEmpty()
        else label_connected_components(tiled).toDF("text_id", "label")
    )
    link_totals = links.groupBy("text_id").agg(
        F.expr("min(leader) AS leader"), F.expr("sum(linked) AS linked")
    )
    labelled = store(
        texts.join(link_totals, "text_id", "left")
        .join(cross_tile_labels, "text_id", "left")
        .selectExpr(
            "key",
            "copies",
            "first_id",
            "coalesce(label, leader, text_id) AS label",
            "copies - 1 + coalesce(linked, 0) AS n_links",
        )
    )
    release(texts, links)
    classes = labelled.groupBy("label").agg(
        F.expr("min(first_id) AS class_id"),
        F.expr("sum(copies) AS class_size"),
        F.expr("min(struct(first_id IS NULL, first_id, key)).key AS leading_key"),
    )
    clustered = skew_aware_join(labelled, classes, "label").withColumn(
        "leads", F.expr("key = leading_key")
    )
    return clustered if count_links else clustered.drop("n_links")


def _find_candidate_groups(texts: DataFrame, kernels: _TileKernels) -> DataFrame:
    """Return (text, group) edges connecting texts that share a bucket and pass the Bayesian test.

    In a bucket full of near duplicates, each slice is internally connected. Such slices are merged
    into one group without being compared with each other, which keeps the cost linear.
    """
    slice_size = kernels.similarity.slice_size
    band_starts_sql = (
        f"sequence(1, {kernels.test.size - _BAND_WIDTH + 1}, {_BAND_WIDTH})"
    )
    buckets_sql = f"transform({band_starts_sql}, p -> xxhash64(p, substring(signature, p, {_BAND_WIDTH})))"
    banded = texts.selectExpr("text_id", f"explode({buckets_sql}) AS bucket")
    collisions = salt_groups(banded, ["bucket"], "text_id", slice_size).filter(
        "group_size > 1"
    )

    connect_udf = F.arrow_udf(lambda lists: kernels.connect(lists), "array<bigint>")
    slices = store(
        collisions.join(texts.select("text_id", "signature"), "text_id")
        .groupBy("bucket", "slice", "group_size")
        .agg(F.expr("collect_list(struct(text_id, signature)) AS members"))
        .withColumns(
            {"ids": F.col("members.text_id"), "leaders": connect_udf("members")}
        )
        .withColumn("members", F.expr(f"if(group_size > {slice_size}, members, NULL)"))
        .withColumn(
            "connected", F.expr("coalesce(forall(leaders, l -> l = leaders[0]), false)")
        )
    )
    hot_bucket_slices = slices.filter(f"group_size > {slice_size}")
    other_slices = hot_bucket_slices.selectExpr(
        "bucket", "slice AS other", "connected", "members AS more"
    )
    slice_pairs = (
        hot_bucket_slices.filter("NOT connected")
        .select(
            "bucket",
            "slice",
            "members",
            explode_salts("group_size", slice_size).alias("other"),
        )
        .join(other_slices, ["bucket", "other"])
        .filter("connected OR slice < other")
    )
    tile_members = F.concat("members", "more")
    cross_slice = repartition_by_group_count(
        slice_pairs, ["bucket", "slice", "other"]
    ).select(
        tile_members["text_id"].alias("ids"), connect_udf(tile_members).alias("leaders")
    )
    # Group IDs are non-negative text IDs, so bucket-level groups can safely use negative IDs.
    is_mergeable_sql = f"connected AND group_size > {slice_size}"
    bucket_labels_sql = "array_repeat(-1 - shiftrightunsigned(bucket, 1), size(ids))"
    within_slice = slices.selectExpr(
        "ids", f"if({is_mergeable_sql}, {bucket_labels_sql}, leaders) AS leaders"
    )
    return (
        within_slice.union(cross_slice)
        .selectExpr("inline(arrays_zip(ids, leaders))")
        .dropna()
    )


def _attach_text_bytes(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize ``members`` with each text's ``bytes`` and release the original table."""
    contents = docs.select(digest(text_bytes()).alias("key"), text_bytes())
    contents = skew_aware_join(
        contents, members.select("key"), "key", "left_semi"
    ).dropDuplicates(["key"])
    # Force a sort-merge join: near duplicates compress so well that Spark would broadcast them.
    enriched = store(
        members.join(contents.hint("merge"), "key").drop("key", "first_id")
    )
    release(members)
    return enriched


def _count_slices(condition: str, slice_size: int) -> Column:
    """Build an aggregate for the number of slices needed by the rows matching ``condition``."""
    count_sql = f"count_if({condition})"
    bytes_sql = f"sum(if({condition}, size, 0))"
    num_slices_sql = (
        f"ceil(greatest({count_sql} / {slice_size}, {bytes_sql} / {_SLICE_BYTES}))"
    )
    return F.expr(f"least({num_slices_sql}, {count_sql})")


def _cores(members: DataFrame, kernels: _TileKernels, all_linked: bool) -> DataFrame:
    """Materialize ``label, text_id, copies`` for the core members of each multi-slice cluster.

    The intersection of two texts is at least the centroid minus their ``missing`` shingles, and
    their union is at most the centroid plus their ``extra`` shingles. If ``all_linked`` is set,
    this lower bound on similarity guarantees that all pairs in the core are linked. Otherwise it
    guarantees only a link to the text nearest the centroid, which admits more members. The
    centroid is estimated from one slice; a poor estimate only makes the core smaller.
    """
    threshold = kernels.similarity.threshold
    slice_size = kernels.similarity.slice_size
    slice_counts = members.groupBy("label").agg(
        _count_slices("true", slice_size).alias("slices")
    )
    slice_counts = store(slice_counts.filter("slices > 1"))
    if slice_counts.isEmpty():
        return members.select("label", "text_id", "copies").limit(0)

    sliced = skew_aware_join(members, slice_counts, "label").withColumn(
        "slice", F.expr("pmod(xxhash64(text_id), slices)")
    )
    centroids = map_groups(
        sliced.filter("slice = 0").groupBy("label"),
        kernels.centre,
        "label bigint, slices bigint, centre binary",
    ).selectExpr("label", "explode(sequence(0, slices - 1)) AS slice", "centre")
    texts, centroids = (
        repartition_and_group(df, ["label", "slice"]) for df in (sliced, centroids)
    )
    deviations = store(
        map_cogroups(
            texts.cogroup(centroids),
            kernels.stray,
            "label bigint, text_id bigint, copies bigint, centre int, missing int, extra int",
        )
    )
    if all_linked:
        paired = deviations.withColumn("other", F.struct("missing", "extra"))
    else:
        distance = F.col("missing") + threshold * F.col("extra")
        nearest = F.min(F.struct(distance, "missing", "extra")).alias("other")
        paired = skew_aware_join(
            deviations, deviations.groupBy("label").agg(nearest), "label"
        )
    lower_bound = F.expr(
        "(centre - missing - other.missing) / (centre + extra + other.extra)"
    )
    cores = store(
        paired.filter(lower_bound >= threshold).select("label", "text_id", "copies")
    )
    release(slice_counts, deviations)
    return cores


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Build link rows by treating each core as an extra tile in which all pairs are linked."""
    totals = cores.groupBy("label").agg(
        F.expr("min(text_id) AS leader"), F.expr("sum(copies) AS rows")
    )
    return skew_aware_join(cores, totals, "label").selectExpr(
        "text_id", "true AS tiled", "leader", "rows - copies AS linked"
    )


def _verify_candidate_pairs(
    members: DataFrame, cores: DataFrame, kernels: _TileKernels
) -> DataFrame:
    """Run ``_TileKernels.verify`` on each tile, returning one row per tile and linked text.

    A cluster's first slices hold its non-core (``fringe``) members and are paired with every
    slice. Core slices are numbered after them.
    """
    slice_size = kernels.similarity.slice_size
    flagged = members.join(
        cores.selectExpr("text_id", "true AS core"), "text_id", "left"
    )
    flagged = flagged.fillna({"core": False})
    slice_counts = flagged.groupBy("label").agg(
        _count_slices("NOT core", slice_size).alias("fringe"),
        _count_slices("core", slice_size).alias("central"),
    )
    slice_id_sql = (
        "if(core, fringe, 0) + pmod(xxhash64(text_id), if(core, central, fringe))"
    )
    tile_rows = (
        skew_aware_join(flagged, slice_counts.filter("fringe > 0"), "label")
        .selectExpr("*", f"{slice_id_sql} AS slice")
        .selectExpr(
            "*", "explode(sequence(0, fringe + if(core, 0, central) - 1)) AS other"
        )
        .selectExpr(
            *("label", "text_id", "copies", "signature", "bytes", "slice"),
            "fringe + central > 1 AS tiled",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
        )
    )
    return map_groups(
        repartition_and_group(tile_rows, ["label", "low", "high"]),
        kernels.verify,
        "text_id bigint, tiled boolean, leader bigint, linked bigint",
    )


@dataclass(frozen=True)
class _TileKernels:
    """Vectorized kernels that run inside Spark tasks."""

    similarity: SimilarityConfig
    test: minhash.PosteriorTest

    def sign(self, docs: pa.RecordBatch) -> Columns:
        signatures = minhash.compute_signatures(
            docs["bytes"], self.similarity.shingle_words, self.test.size
        )
        packed = arrays.pack(
            signatures.ravel(), np.arange(len(docs) + 1) * self.test.size
        )
        return (
            docs["doc_id"],
            docs["key"],
            np.diff(arrays.unpack(docs["bytes"])[1]),
            packed,
        )

    def connect(self, lists: pa.ListArray) -> pa.ListArray:
        """Label each list member with the minimum text ID in its component, or null if isolated.

        Edges are the pairs that pass the Bayesian test. All lists are processed together,
        comparing members one position apart, then two, and so on. Pairs that are already connected
        and lists that already form a single component are skipped.
        """
        members = lists.flatten()
        sizes = lists.value_lengths().to_numpy()
        signature_chunks = self.test.in_steps(members.field("signature"))
        offsets = arrays.lengths_to_offsets(sizes)
        list_ids = arrays.owners(sizes)
        roots = np.arange(len(members))
        active = np.arange(len(members))
        distance_to_end = offsets[1:][list_ids] - active
        for gap in range(1, sizes.max(initial=0)):
            active = active[distance_to_end[active] > gap]
            unconnected = active[roots[active] != roots[active + gap]]
            left, right = self.test.survivors(
                signature_chunks, unconnected, unconnected + gap
            )
            if len(left):
                arrays.union_sets(roots, left, right)
                has_multiple_components = (
                    np.maximum.reduceat(roots, offsets[:-1]) > offsets[:-1]
                )
                active = active[has_multiple_components[list_ids[active]]]
            if not len(active):
                break
        min_ids = members.field("text_id").to_numpy().copy()
        np.minimum.at(min_ids, roots, min_ids.copy())
        is_singleton = np.bincount(roots)[roots] == 1
        return pa.ListArray.from_arrays(
            offsets, pa.array(min_ids[roots], mask=is_singleton)
        )

    def centre(self, texts: pa.Table) -> Columns:
        """Compute a slice's centroid: the fingerprints of shingles in a majority of its texts."""
        hashed_shingles = minhash.hash_shingles(
            texts["bytes"], self.similarity.shingle_words, lanes=2
        )
        distinct_shingles, shingle_idx, _ = _build_shingle_postings(*hashed_shingles)
        centroid = distinct_shingles[:, 2 * np.bincount(shingle_idx) > len(texts)]
        return texts["label"][:1], texts["slices"][:1], [centroid.tobytes()]

    def stray(self, texts: pa.Table, centroids: pa.Table) -> Columns:
        """Return the centroid size and the missing and extra shingle counts for each text."""
        if not (len(texts) and len(centroids)):
            return [()] * 6
        centroid = arrays.unpack(centroids["centre"], np.uint64)[0].reshape(2, -1)
        hashes, counts = minhash.hash_shingles(
            texts["bytes"], self.similarity.shingle_words, lanes=2
        )
        _, shingle_idx, text_idx = _build_shingle_postings(
            np.hstack([hashes, centroid]), np.append(counts, centroid.shape[1])
        )
        in_centroid = np.isin(
            shingle_idx, shingle_idx[text_idx == len(texts)], kind="table"
        )
        total, shared = (
            np.bincount(idx, minlength=len(texts))[: len(texts)]
            for idx in (text_idx, text_idx[in_centroid])
        )
        size = np.full(len(texts), centroid.shape[1])
        return (
            texts["label"],
            texts["text_id"],
            texts["copies"],
            size,
            size - shared,
            total - shared,
        )

    def verify(self, tile: pa.Table) -> Columns:
        """Return the component representative and linked row count for each text with a link."""
        in_high_slice = tile["slice"].to_numpy() == tile["high"].to_numpy()
        if tile["low"][0] == tile["high"][0]:
            pairs = np.triu_indices(len(tile), 1)
        else:
            pairs = np.nonzero(~in_high_slice[:, None] & in_high_slice)
        left, right = self.test.survivors(self.test.in_steps(tile["signature"]), *pairs)
        if len(left):
            overlaps = _count_shared_shingles(
                tile["bytes"], self.similarity.shingle_words
            )
            intersection = overlaps[left, right]
            jaccard = intersection / (
                overlaps[left, left] + overlaps[right, right] - intersection
            )
            left, right = (
                side[jaccard >= self.similarity.threshold] for side in (left, right)
            )

        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        arrays.union_sets(roots, left, right)
        copies = tile["copies"].to_numpy()
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        rows = np.flatnonzero(link_counts)
        ids = tile["text_id"].to_numpy()
        return ids[rows], tile["tiled"].take(rows), ids[roots[rows]], link_counts[rows]


def _build_shingle_postings(
    fingerprints: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles and their sorted, deduplicated (shingle, text) index pairs."""
    order, offsets = arrays.group_fingerprints(fingerprints)
    pair_keys = np.sort(
        arrays.owners(np.diff(offsets)) * len(counts) + arrays.owners(counts)[order]
    )
    shingle_idx, text_idx = np.divmod(
        pair_keys[arrays.find_run_bounds(pair_keys)[:-1]], len(counts)
    )
    return fingerprints[:, order[offsets[:-1]]], shingle_idx, text_idx


def _count_shared_shingles(texts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with the number of distinct shingles shared by each pair of texts."""
    _, shingle_idx, text_idx = _build_shingle_postings(
        *minhash.hash_shingles(texts, width, lanes=2)
    )
    set_sizes = np.bincount(text_idx)

    is_shared = np.bincount(shingle_idx) > 1
    col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    text_idx = text_idx[is_shared[shingle_idx]]
    overlaps = np.zeros((len(texts), len(texts)))
    chunk_offsets = arrays.find_run_bounds(col_idx // _SHINGLES_AT_ONCE)
    for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:]):
        chunk_cols = col_idx[start:end] - col_idx[start]
        incidence = np.zeros((len(texts), chunk_cols[-1] + 1), np.float32)
        incidence[text_idx[start:end], chunk_cols] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps
