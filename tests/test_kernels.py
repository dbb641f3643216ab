"""Tests for the NumPy kernels against pure Python reference implementations."""

import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from shelfworth.functions import kernels
from tests.comparing import assert_rows_equal


def test_tile_counts_accumulate_across_row_and_pair_batches():
    rng = random.Random(8)
    left, right = (
        [rng.sample(range(90), rng.randrange(80)) for _ in range(200)] for _ in "lr"
    )
    apps = list(range(90))
    owners = [[200] * 90] + [None] * 200
    table = {"apps": [apps, *left], "other_apps": [apps, *right], "owners": owners}
    table = pa.table(
        {"block": [0] * 201, "other_block": [1] * 201, "other_owners": owners} | table
    )
    (tile,) = kernels.summed_tiles(table.to_batches(150))
    expected = Counter(
        pair for app_lists in zip(left, right) for pair in product(*app_lists)
    )
    assert expected.total() > 250_000
    assert expected == {
        (*row["apps"], other): count
        for row in tile.partial_rows().to_pylist()
        for other, count in zip(row["other_apps"], row["shared"])
    }


@pytest.mark.parametrize("holdings_per_pack", [25, 10_000])
def test_tile_payloads_contain_each_pair_once_in_player_shard(
    monkeypatch, holdings_per_pack
):
    monkeypatch.setattr(kernels, "_HOLDINGS_PER_PACK", holdings_per_pack)
    rng = random.Random(5)
    libraries = [rng.sample(range(40), rng.randrange(1, 9)) for _ in range(120)]
    buckets = []
    for bucket in range(30):
        holdings = [(p, app) for p in range(bucket, 120, 30) for app in libraries[p]]
        columns = zip(*rng.sample(holdings, len(holdings)))
        buckets.append(dict(zip(("steamid", "appid"), columns), shard=bucket % 3))

    pair_counts = Counter()
    app_blocks = kernels.hash_to_block(np.arange(40), 4)
    payloads = kernels.build_tile_payloads(
        pa.Table.from_pylist(buckets).to_batches(11), 4
    )
    for tile in pa.Table.from_batches(payloads).to_pylist():
        for row in pa.ipc.open_stream(tile["pack"]).read_all().to_pylist():
            for a, b in product(row["apps"], row["other_apps"]):
                assert (app_blocks[a], app_blocks[b]) == (
                    tile["block"],
                    tile["other_block"],
                )
                pair_counts[tile["shard"], a, b] += a != b
    assert pair_counts == Counter(
        (player % 3, a, b)
        for player, library in enumerate(libraries)
        for a, b in permutations(library, 2)
        if app_blocks[a] <= app_blocks[b]
    )


def test_top_k_ranks_by_score_then_owner_count():
    rng = random.Random(9)
    apps = range(100, 125)
    owners = {app: rng.randrange(5) for app in apps}
    rules = {
        app: {other: rng.randrange(1, 4) / 4 for other in rng.sample(apps, 3)}
        for app in apps
    }
    rules[100] = {}
    libraries = {
        n: {app: rng.choice((1.0, 1.5)) for app in rng.sample(apps, n)}
        for n in range(26)
    }

    expected = []
    for player, library in libraries.items():
        scores = {
            app: sum(
                weight * rules[owned_app].get(app, 0)
                for owned_app, weight in library.items()
            )
            for app in set(apps) - set(library)
        }
        top_apps = sorted(scores, key=lambda app: (-scores[app], -owners[app], app))[:5]
        expected += [
            (player, i, app, scores[app]) for i, app in enumerate(top_apps, start=1)
        ]

    holdings = [
        {"steamid": player, "appid": app, "weight": weight}
        for player, library in libraries.items()
        for app, weight in (library or {None: 1.0}).items()
    ]
    ranked_apps = np.array(sorted(apps, key=lambda app: (-owners[app], app)))
    matrix = np.array(
        [[rules[app].get(other, 0) for other in ranked_apps] for app in ranked_apps]
    )
    actual = kernels.recommend_top_k(
        pa.Table.from_pylist(holdings), ranked_apps, matrix, 5
    )
    assert_rows_equal(zip(*actual.to_pydict().values()), expected)


@pytest.mark.parametrize("k", [0, 10, 60])
def test_top_k_for_full_shard_considers_all_popularity_ranks(k):
    rng, num_apps = np.random.default_rng(6), 400
    matrix = rng.poisson(40 / np.arange(1, num_apps + 1), (num_apps, num_apps))
    matrix[np.arange(0, num_apps, 5), rng.choice(num_apps, num_apps // 5)] += 30
    ranked_apps = rng.permutation(num_apps)
    expected = []
    holdings = []
    for player in range(900):
        library = rng.choice(num_apps, 1 + player % 3, replace=False)
        scores = matrix[library].sum(axis=0) / 2
        top_apps = sorted(
            set(range(num_apps)) - set(library), key=lambda app: (-scores[app], app)
        )[:k]
        expected += [
            (player, i, int(ranked_apps[a]), float(scores[a]))
            for i, a in enumerate(top_apps, 1)
        ]
        holdings += [
            dict(steamid=player, appid=ranked_apps[app], weight=0.5) for app in library
        ]
    actual = kernels.recommend_top_k(
        pa.Table.from_pylist(holdings[::-1]), ranked_apps, matrix, k
    )
    assert_rows_equal(zip(*actual.to_pydict().values()), expected)


class ReadCountingMatrix(np.ndarray):
    """A matrix that counts the elements read through indexing."""

    cells = 0

    def __getitem__(self, index):
        values = np.asarray(self)[index]
        self.cells += values.size
        return values


@pytest.mark.parametrize("strength", [1, 0], ids=["votes", "only ties"])
@pytest.mark.parametrize("k", [10, 150])
def test_top_k_is_exact_without_reading_full_matrix_rows(strength, k):
    rng, num_apps = np.random.default_rng(4), 3_000
    matrix = rng.poisson(2_000 / np.arange(1, num_apps + 1), (num_apps, num_apps))
    matrix[np.arange(num_apps), rng.permutation(num_apps)] += 900
    matrix *= strength
    libraries = [
        rng.choice(num_apps, 1 + player % 4, replace=False) for player in range(200)
    ]
    libraries.append(np.arange(140))

    expected, holdings = [], []
    for player, library in enumerate(libraries):
        weights = rng.integers(1, 5, len(library)) / 4
        scores = weights @ matrix[library]
        top_apps = sorted(
            set(range(num_apps)) - set(library), key=lambda app: (-scores[app], app)
        )[:k]
        expected += [
            (player, i, app, float(scores[app]))
            for i, app in enumerate(top_apps, start=1)
        ]
        holdings += [
            dict(steamid=player, appid=app, weight=w)
            for app, w in zip(library, weights)
        ]

    spy_matrix = matrix.view(ReadCountingMatrix)
    actual = kernels.recommend_top_k(
        pa.Table.from_pylist(holdings), np.arange(num_apps), spy_matrix, k
    )
    assert_rows_equal(zip(*actual.to_pydict().values()), expected)
    assert spy_matrix.cells < len(holdings) * num_apps / 2
