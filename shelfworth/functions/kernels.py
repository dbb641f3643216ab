"""Numeric kernels that run in Python workers on data already partitioned by Spark.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations_with_replacement, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column

_HOLDINGS_PER_PACK = 1_000_000
_PAIRS_AT_ONCE = 100_000
_HOLDINGS_AT_ONCE = 8_192
_HOLDINGS_IN_CACHE = 512
_APPS_PER_SECTION = 128


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _list_offsets_and_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's offset into the flattened values and its length."""
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths


def _runs(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run.

    Values must be non-negative.
    """
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(payloads: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the record batches serialized in the ``pack`` column."""
    for payload in payloads["pack"]:
        yield from pa.ipc.open_stream(payload.as_py())


def hash_to_block(appid: Column | np.ndarray, num_blocks: int) -> Column | np.ndarray:
    """Hash 64-bit IDs into ``num_blocks`` blocks, with identical results in Spark and NumPy."""
    prime = 2**31 - 1
    return (appid % prime + prime) * 1_583_458_089 % prime % num_blocks


def build_tile_payloads(
    batches: Iterable[pa.RecordBatch], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Split libraries into ``block, other_block, shard, pack`` rows, many libraries per payload.

    Each input row has a ``shard`` and complete libraries as parallel ``steamid`` and ``appid``
    lists. Row order affects which libraries share a payload, but not their shard.
    """
    for batch in batches:
        for shard in pc.unique(batch["shard"]):
            rows = batch.filter(pc.equal(batch["shard"], shard))
            for start, end in pairwise(
                _runs(_list_offsets_and_lengths(rows["appid"])[0] // _HOLDINGS_PER_PACK)
            ):
                yield from _build_batch_payloads(rows[start:end], num_blocks)


def _build_batch_payloads(
    rows: pa.RecordBatch, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Serialize, per tile, the ``apps`` and ``other_apps`` of each library with a pair in it."""
    players = rows["steamid"].flatten().dictionary_encode()
    apps = rows["appid"].flatten()
    keys = (
        hash_to_block(apps.to_numpy(), num_blocks) * len(players.dictionary)
        + players.indices.to_numpy()
    )
    order = np.argsort(keys)
    offsets = _runs(keys[order])
    segments = pa.ListArray.from_arrays(offsets, apps.to_numpy()[order])
    block_ids, player_idx = np.divmod(
        keys[order[offsets[:-1]]], len(players.dictionary)
    )
    indices_by_block = np.split(np.arange(len(block_ids)), _runs(block_ids)[1:-1])
    for left_idx, right_idx in combinations_with_replacement(indices_by_block, 2):
        if left_idx is right_idx:
            left = right = left_idx[offsets[left_idx + 1] - offsets[left_idx] > 1]
        else:
            left = left_idx[
                np.isin(player_idx[left_idx], player_idx[right_idx], kind="table")
            ]
            right = right_idx[
                np.isin(player_idx[right_idx], player_idx[left_idx], kind="table")
            ]
        if len(left):
            lists = pa.record_batch(
                list(map(segments.take, (left, right))), ["apps", "other_apps"]
            )
            columns = [
                block_ids[left[:1]],
                block_ids[right[:1]],
                rows["shard"][:1],
                [_serialize_batch(lists)],
            ]
            yield pa.record_batch(columns, ["block", "other_block", "shard", "pack"])


class CoOwnershipTile:
    """Dense matrix that accumulates co-ownership counts between two blocks of apps.

    Initialized from a header row that lists both blocks' apps in ascending order, with their
    owner counts in ``owners`` and ``other_owners``.
    """

    def __init__(self, header: pa.RecordBatch):
        self.blocks = header["block"][0].as_py(), header["other_block"][0].as_py()
        names = ("apps", "other_apps", "owners", "other_owners")
        self._apps, self._others, *self._owners = (
            header[n].flatten().to_numpy() for n in names
        )
        self._cells = np.zeros((len(self._apps), len(self._others)), dtype=np.int64)

    def add(self, rows: pa.RecordBatch) -> None:
        """Count each row's pairs of ``apps`` and ``other_apps``, weighted by ``shared`` if present.

        Rows with a ``pack`` payload are deserialized first.
        """
        for batch in (
            _deserialize_batches(rows) if "pack" in rows.column_names else [rows]
        ):
            self._add_lists(batch)

    def _add_lists(self, rows: pa.RecordBatch) -> None:
        left, right = rows["apps"], rows["other_apps"]
        row_idx = pc.index_in(left.flatten(), pa.array(self._apps))
        # Update the matrix row by row for CPU cache locality.
        order = pc.sort_indices(row_idx).to_numpy().astype(np.int64)
        row_offsets = row_idx.to_numpy()[order] * np.int64(len(self._others))
        col_idx = pc.index_in(right.flatten(), pa.array(self._others)).to_numpy()
        counts = (
            rows["shared"].flatten().to_numpy()
            if "shared" in rows.column_names
            else None
        )
        starts, lengths = (
            np.repeat(arr, _list_offsets_and_lengths(left)[1])[order]
            for arr in _list_offsets_and_lengths(right)
        )
        splits = np.flatnonzero(np.diff(np.cumsum(lengths) // _PAIRS_AT_ONCE)) + 1
        for row_offset, start, length in zip(
            *(np.split(arr, splits) for arr in (row_offsets, starts, lengths))
        ):
            right_idx = _concat_ranges(start, length)
            flat_idx = np.repeat(row_offset, length) + col_idx[right_idx]
            np.add.at(
                self._cells.ravel(),
                flat_idx,
                1 if counts is None else counts[right_idx],
            )

    def partial_rows(self) -> pa.RecordBatch:
        """Return the partial counts as rows that another tile can merge with ``add``."""
        rows = _cells_to_app_lists(
            self._cells, self._apps, self._others, *np.nonzero(self._cells)
        )
        block_columns = [np.full(len(rows), block) for block in self.blocks]
        apps = pa.ListArray.from_arrays(np.arange(len(rows) + 1), rows["appid"])
        names = ["block", "other_block", "apps", "other_apps", "shared"]
        return pa.record_batch(
            [*block_columns, apps, rows["others"], rows["shared"]], names
        )

    def final_rows(self, min_shared: int, best: int | None) -> Iterator[pa.RecordBatch]:
        """Yield ``appid, others, shared`` rows for the apps in both blocks.

        Pairs need at least ``min_shared`` common owners. If ``best`` is set, keep only that many
        neighbors per app, ranked by Jaccard similarity.
        """
        sides = [(self._cells, self._apps, self._others, *self._owners)]
        if self.blocks[0] == self.blocks[1]:
            np.fill_diagonal(self._cells, 0)
        else:
            sides.append((self._cells.T, self._others, self._apps, *self._owners[::-1]))
        for cells, apps, other_apps, owners, other_owners in sides:
            i, j = np.nonzero(cells >= min_shared)
            if best is not None:
                jaccard = cells[i, j] / (owners[i] + other_owners[j] - cells[i, j])
                top_idx = np.lexsort((-jaccard, i))[
                    np.arange(len(i)) - np.searchsorted(i, i) < best
                ]
                i, j = i[top_idx], j[top_idx]
            yield _cells_to_app_lists(cells, apps, other_apps, i, j)


def _cells_to_app_lists(
    cells: np.ndarray,
    apps: np.ndarray,
    other_apps: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
) -> pa.RecordBatch:
    """Group ``cells[i, j]`` into ``others`` and ``shared`` lists per app. ``i`` must be sorted."""
    starts = np.flatnonzero(np.diff(i, prepend=-1))
    offsets = np.append(starts, len(i))
    lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (other_apps[j], cells[i, j])
    )
    return pa.record_batch([apps[i[starts]], *lists], ["appid", "others", "shared"])


def summed_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[CoOwnershipTile]:
    """Aggregate and yield one tile at a time. Rows must be sorted by tile, header row first."""
    tile = None
    for batch in batches:
        tile_keys = np.stack(
            [batch[name].to_numpy() for name in ("block", "other_block")]
        )
        starts = np.flatnonzero(np.diff(tile_keys, prepend=-1).any(axis=0))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            rows = batch[start:end]
            if tile is None or tile.blocks != tuple(tile_keys[:, start]):
                if tile:
                    yield tile
                tile = CoOwnershipTile(rows[:1])
            tile.add(rows.filter(_list_offsets_and_lengths(rows["owners"])[1] == 0))
    if tile:
        yield tile


def owner_bitmaps(owned: pa.Table) -> pa.Table:
    """One shard's ``steamid, appid`` rows as a bitmap of owners per app."""
    players, player_idx = np.unique(owned["steamid"].to_numpy(), return_inverse=True)
    apps, app_idx = np.unique(owned["appid"].to_numpy(), return_inverse=True)
    words = np.zeros((len(apps), len(players) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(
        words,
        (app_idx, player_idx // 64),
        np.uint64(1) << (player_idx % 64).astype(np.uint64),
    )
    bitmaps = [row.tobytes() for row in words]
    return pa.table(
        {"shard": owned["shard"][: len(apps)], "appid": apps, "bitmap": bitmaps}
    )


def grow_bundles(bitmaps: pa.Table, bundles: pa.Table) -> pa.Table:
    """Generate candidate itemsets and count their owners in one shard.

    Each candidate is the union of two bundles that differ only in their last app.
    """
    words = (
        np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps["bitmap"].to_pylist()
    )
    app_bitmaps = dict(zip(bitmaps["appid"].to_pylist(), words))
    shard_bundles = sorted(
        ids for ids in bundles["appids"].to_pylist() if app_bitmaps.keys() >= set(ids)
    )
    candidates, counts = [], []
    for prefix, group in groupby(shard_bundles, key=lambda ids: ids[:-1]):
        last_apps = [ids[-1] for ids in group]
        bundle_bitmaps = reduce(
            np.bitwise_and,
            map(app_bitmaps.get, prefix),
            np.array([*map(app_bitmaps.get, last_apps)]),
        )
        for i, app in enumerate(last_apps):
            support = np.bitwise_count(bundle_bitmaps[i] & bundle_bitmaps[i + 1 :]).sum(
                axis=1, dtype=np.int64
            )
            candidates += [
                [*prefix, app, other_app] for other_app in last_apps[i + 1 :]
            ]
            counts += support.tolist()
    return pa.table(
        {
            "appids": pa.array(candidates, pa.list_(pa.int64())),
            "owners": pa.array(counts, pa.int64()),
        }
    )


def build_matrix_rows(rules: pa.Table, chart: np.ndarray, dtype: np.dtype) -> pa.Table:
    """Convert sparse ``others, shared`` lists into one dense matrix row per app.

    The row index ``place`` and the columns both follow the app order in ``chart``.
    """
    other_apps, shared = (rules[name].combine_chunks() for name in ("others", "shared"))
    app_idx, row_idx = np.unique(
        pc.index_in(rules["appid"], pa.array(chart)), return_inverse=True
    )
    cells = np.zeros((len(app_idx), len(chart)), dtype)
    col_idx = pc.index_in(other_apps.flatten(), pa.array(chart)).to_numpy()
    cells[np.repeat(row_idx, _list_offsets_and_lengths(other_apps)[1]), col_idx] = (
        shared.flatten().to_numpy()
    )
    return pa.table({"place": app_idx, "cells": [row.tobytes() for row in cells]})


def build_shard_libraries(players: pa.Table, held: pa.Table) -> pa.Table:
    """Filter one shard's ownership rows to ``players`` and add a null-app row for each player."""
    matched = held.filter(
        pc.is_in(held["steamid"], players["steamid"].combine_chunks())
    )
    return pa.concat_tables(
        [players.select(["steamid"]), matched], promote_options="permissive"
    )


def compute_section_maxima(shared: np.ndarray) -> np.ndarray:
    """Return each matrix row's maximum within each section of ``_APPS_PER_SECTION`` columns."""
    return np.maximum.reduceat(
        shared, np.arange(0, len(shared), _APPS_PER_SECTION), axis=1
    )


def recommend_top_k(
    libraries: pa.Table,
    chart: np.ndarray,
    shared: np.ndarray,
    k: int,
    peaks: np.ndarray | None = None,
) -> pa.Table:
    """Return the top ``k`` unowned apps per player in one shard, breaking ties by ``chart`` order.

    ``libraries`` has ``steamid, appid, weight``, with a null app for an empty library. Each owned
    app adds to a candidate's score its weight times the pair's entry in ``shared``, the
    co-ownership matrix in ``chart`` order. Weights and matrix entries must be non-negative.
    ``peaks`` is an optional precomputed result of ``compute_section_maxima(shared)``.
    """
    peaks = compute_section_maxima(shared) if peaks is None else peaks
    players = np.sort(pc.unique(libraries["steamid"]).to_numpy())
    ownership = libraries.drop_null()
    owner_idx = (
        pc.index_in(ownership["steamid"], pa.array(players)).to_numpy().astype(np.int64)
    )
    app_idx = (
        pc.index_in(ownership["appid"], pa.array(chart)).to_numpy().astype(np.int64)
    )
    # Sum scores in app ID order so the result does not depend on input row order.
    order = np.argsort(owner_idx * len(chart) + chart.argsort().argsort()[app_idx])
    app_idx = app_idx[order]
    weights = ownership["weight"].to_numpy()[order]
    sizes = np.bincount(owner_idx, minlength=len(players))
    starts = np.cumsum(sizes) - sizes
    sections = _build_sections(shared, peaks, len(ownership))

    k = min(k, len(chart))
    top_apps = np.zeros((len(players), k), np.int64)
    scores = np.zeros((len(players), k))
    for size in np.unique(sizes):
        size_group = np.flatnonzero(sizes == size)
        batch_size = _HOLDINGS_AT_ONCE // (size + 1) + 1
        for batch in np.split(
            size_group, range(batch_size, len(size_group), batch_size)
        ):
            row_idx = starts[batch, None] + np.arange(size)
            top_apps[batch], scores[batch] = _search_top_k(
                app_idx[row_idx], weights[row_idx], sections, k
            )
    player_idx, position = np.nonzero(scores >= 0)
    return pa.table(
        {
            "steamid": players[player_idx],
            "position": (position + 1).astype(np.int32),
            "appid": chart[top_apps[player_idx, position]],
            "score": scores[player_idx, position],
        }
    )


def _build_sections(
    shared: np.ndarray, peaks: np.ndarray, num_owned: int
) -> list[tuple]:
    """Return ``(start index, matrix, section maxima, suffix maxima)`` for each section."""
    section_max = np.ascontiguousarray(peaks.T, np.float64)
    suffix_max = np.maximum.accumulate(section_max[::-1])[::-1]
    matrices = [shared] * len(section_max)
    if num_owned > len(shared):
        # The first section is read for every ownership row, so a compact copy is worth the cost.
        matrices[0] = shared[:, :_APPS_PER_SECTION].astype(np.float64)
    return list(
        zip(range(0, len(shared), _APPS_PER_SECTION), matrices, section_max, suffix_max)
    )


def _score_apps(
    owned: np.ndarray, weights: np.ndarray, shared: np.ndarray, apps: slice
) -> np.ndarray:
    """Score the candidate ``apps`` for a batch of equal-sized libraries."""
    batch_size = _HOLDINGS_IN_CACHE // (owned.shape[1] + 1) + 1
    batch_scores = []
    for start in range(0, len(owned), batch_size):
        cells = shared[owned[start : start + batch_size], apps].astype(
            np.float64, copy=False
        )
        batch_scores.append(
            np.einsum("pi,pij->pj", weights[start : start + batch_size], cells).round(9)
        )
    return np.concatenate(batch_scores)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    if 4 * k > scores.shape[1]:
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    remaining = scores.copy()
    row_idx = np.arange(len(scores))
    top_idx = []
    for _ in range(k):
        top_idx.append(remaining.argmax(axis=1))
        remaining[row_idx, top_idx[-1]] = -np.inf
    return np.stack(top_idx, axis=1)


def _search_top_k(
    owned: np.ndarray, weights: np.ndarray, sections: list[tuple], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` app indices and scores for equal-sized libraries; empty slots score -1.

    Sections are scanned in order, using their maxima as an upper bound on any app's score. A
    section, or all remaining sections, is pruned for a player when that bound does not exceed
    the player's current k-th best score.
    """
    top_apps, scores = np.zeros((len(owned), k), np.int64), np.full(
        (len(owned), k), -1.0
    )

    def filter_by_upper_bound(players: np.ndarray, peaks: np.ndarray) -> np.ndarray:
        upper_bounds = np.einsum(
            "pi,pi->p", weights.take(players, 0), peaks[owned.take(players, 0)]
        )
        # The tolerance covers floating-point error from a different summation order.
        return players[(upper_bounds * (1 + 1e-9)).round(9) > scores[players, -1]]

    active_players = section_players = np.arange(len(owned))
    for start, shared, section_max, suffix_max in sections if k else []:
        if start:
            active_players = filter_by_upper_bound(active_players, suffix_max)
            if not len(active_players):
                break
            section_players = filter_by_upper_bound(active_players, section_max)
            if not len(section_players):
                continue
        app_idx = owned[section_players]
        end = start + _APPS_PER_SECTION
        candidate_scores = _score_apps(
            app_idx, weights[section_players], shared, slice(start, end)
        )
        row_idx, col_idx = np.nonzero((start <= app_idx) & (app_idx < end))
        candidate_scores[row_idx, app_idx[row_idx, col_idx] - start] = -1

        if not start and k <= candidate_scores.shape[1]:
            top_apps = _top_k_indices(candidate_scores, k)
            scores = np.take_along_axis(candidate_scores, top_apps, axis=1)
            continue
        is_improved = candidate_scores.max(axis=1) > scores[section_players, -1]
        improved_players = section_players[is_improved]
        candidate_scores = np.hstack(
            [scores[improved_players], candidate_scores[is_improved]]
        )
        top_idx = _top_k_indices(candidate_scores, k)
        previous_apps = np.take_along_axis(
            top_apps[improved_players], np.minimum(top_idx, k - 1), axis=1
        )
        top_apps[improved_players] = np.where(
            top_idx < k, previous_apps, start + top_idx - k
        )
        scores[improved_players] = np.take_along_axis(candidate_scores, top_idx, axis=1)
    return top_apps, scores


def nearest_center(points: pa.ListArray, centers: np.ndarray) -> pa.Array:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    matrix = points.flatten().to_numpy().reshape(len(points), centers.shape[1])
    distances = [((matrix - center) ** 2).sum(axis=1) for center in centers]
    return pa.array(np.argmin(distances, axis=0), pa.int32())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
