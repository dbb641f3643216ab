"""Test co-ownership, bundles, group overlap and library similarity against brute-force results."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, permutations

import pytest

from shelfworth import joins
from shelfworth.operators import co_ownership, overlap
from shelfworth.plans import common_sql, overlap_sql
from shelfworth.plans.overlap import frequent_game_bundles, similar_libraries
from shelfworth.sources.scratch import materialize
from tests.comparing import assert_rows_equal, count_shuffled_rows, fetch_sql_rows
from tests.made_up import create_df


def group_members_by_set(rows):
    members = defaultdict(set)
    for player, key, *_ in rows:
        members[key].add(player)
    return members


def make_skewed_rows(seed):
    """Return distinct (player ID, set ID) rows, skewed so two players are in nearly every set."""
    rng = random.Random(seed)
    rows = {(rng.randrange(2, 60), int(rng.triangular(0, 50, 0))) for _ in range(300)}
    return sorted(
        rows | {(player, key) for player in (0, 1) for key in range(player, 48)}
    )


def test_shared_owner_counts_sum_across_blocks_and_shards(spark):
    rows = make_skewed_rows(1)
    owners = group_members_by_set(rows)
    expected = [
        (a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b]))
        for a, b in permutations(owners, 2)
        if len(owners[a] & owners[b]) >= 3
    ]
    ownership_df = create_df(spark, "steamid bigint, appid bigint", rows)
    actual_df = co_ownership.shared_owners(
        ownership_df, 3, apps_per_block=20, holdings_per_shard=150
    )
    assert_rows_equal(actual_df, expected)


def test_co_ownership_packs_libraries_to_limit_shuffled_rows(spark):
    num_rows = 40_000
    ownership_df = materialize(
        spark.range(num_rows).selectExpr("id DIV 8 AS steamid", "id % 30 AS appid")
    )
    lists_df = co_ownership.build_co_ownership_lists(ownership_df, apps_per_block=10)
    # Without a broadcast, the app lookup shuffles each ownership row once.
    assert count_shuffled_rows(lists_df) < 1.5 * num_rows


def test_shared_owners_supports_full_bigint_app_id_range(spark):
    apps = [-(2**63), -(2**31) + 1, -5, 0, 10, 2**31 - 1, 2**63 - 1]
    ownership_df = create_df(
        spark, "steamid bigint, appid bigint", [(p, a) for p in (1, 2) for a in apps]
    )
    actual_df = co_ownership.shared_owners(ownership_df, apps_per_block=2)
    assert_rows_equal(actual_df, [(a, b, 2, 2, 2) for a, b in permutations(apps, 2)])


def test_co_ownership_ignores_null_ids(spark):
    rows = [(None, 7), (None, 8), (None, 9), (1, 7), (1, 8), (1, None), (2, 9)]
    lists_df = co_ownership.build_co_ownership_lists(
        create_df(spark, "steamid bigint, appid bigint", rows)
    )
    assert_rows_equal(lists_df, [(7, [8], [1]), (8, [7], [1])])


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_group_overlap_is_exact_despite_member_pruning(spark, min_shared):
    rows = make_skewed_rows(min_shared)
    members = group_members_by_set(rows)
    net_worth = {player: Decimal(player) for player in range(1, 60, 2)}
    expected = []
    for a, b in combinations(sorted(members), 2):
        shared, union = members[a] & members[b], members[a] | members[b]
        shared_worths = [net_worth[player] for player in shared & net_worth.keys()]
        if len(shared) >= min_shared:
            total = sum(shared_worths) if shared_worths else None
            expected.append((a, b, len(shared), len(shared) / len(union), total))
    actual_df = overlap.compute_group_overlap(
        create_df(spark, "steamid bigint, groupid bigint", rows * 2 + [(0, None)]),
        create_df(spark, "steamid bigint, NetWorth decimal(18,2)", net_worth.items()),
        min_shared,
    )
    assert_rows_equal(actual_df, expected)


def test_frequent_bundles_match_brute_force(spark, any_crawl):
    rows = fetch_sql_rows(any_crawl, common_sql.HOLDINGS)
    num_players = len({row[0] for row in rows})
    min_support = max(10, math.ceil(num_players / 200))
    owners = {
        app: players
        for app, players in group_members_by_set(rows).items()
        if len(players) >= min_support
    }
    expected, itemsets = [], {(app,): players for app, players in owners.items()}
    while itemsets:
        itemsets = {
            (*bundle, app): shared
            for bundle, players in itemsets.items()
            for app in owners
            if app > bundle[-1] and len(shared := players & owners[app]) >= min_support
        }
        expected += [
            (ids, len(ids), len(players), len(players) / num_players)
            for ids, players in itemsets.items()
        ]
    assert_rows_equal(frequent_game_bundles(spark, any_crawl), expected)


def test_frequent_bundles_match_with_and_without_broadcast(spark):
    ownership_df = create_df(spark, "steamid bigint, appid bigint", make_skewed_rows(1))
    with_broadcast, without_broadcast = (
        co_ownership.find_frequent_bundles(
            ownership_df, min_owners=6, broadcast_bundles=threshold
        ).collect()
        for threshold in (1_000, 0)
    )
    assert with_broadcast
    assert_rows_equal(without_broadcast, with_broadcast)


def assert_high_recall(actual, expected):
    actual, expected = [tuple(row) for row in actual.collect()], set(expected)
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    false_negatives = expected - set(actual)
    assert len(false_negatives) <= math.ceil(0.02 * len(expected))
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_similar_libraries_has_high_recall(spark, any_crawl):
    expected = fetch_sql_rows(any_crawl, overlap_sql.ALL_SIMILAR_LIBRARIES)
    assert_high_recall(similar_libraries(spark, any_crawl), expected)


def test_similar_libraries_at_threshold_and_with_many_duplicates(spark):
    rng = random.Random(2)
    libraries = [set(range(25))] * 60 + [set(range(24)), set(range(19)), set(range(19))]
    for _ in range(60):
        apps = rng.sample(range(5000), 26)
        libraries += [set(apps[:20]), set(apps[:25]), set(apps)]
    rng.shuffle(libraries)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(libraries), 2)
        if min(len(x), len(y)) >= 20 and 5 * len(x & y) >= 4 * len(x | y)
    ]
    rows = [
        (player, app) for player, library in enumerate(libraries) for app in library
    ]
    actual_df = overlap.find_similar_libraries(
        create_df(spark, "steamid bigint, appid bigint", rows)
    )
    assert_high_recall(actual_df, expected)


def test_popular_apps_do_not_inflate_candidate_pairs(spark, monkeypatch):
    rng = random.Random(4)
    libraries = [{*range(27), *rng.sample(range(100, 10**6), 9)} for _ in range(1500)]
    # Add near-duplicates that share just enough rare apps to reach the Jaccard threshold: 32/40.
    libraries += [
        {*sorted(apps)[:32], *rng.sample(range(-(10**6), 0), 4)}
        for apps in libraries[:50]
    ]
    candidate_counts = []

    def tiled_pairs_spy(*args):
        pairs_df = joins.tiled_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "tiled_pairs", tiled_pairs_spy)
    rows = [
        (player, app) for player, library in enumerate(libraries) for app in library
    ]
    actual_df = overlap.find_similar_libraries(
        create_df(spark, "steamid bigint, appid bigint", rows)
    )
    assert_high_recall(
        actual_df, [(player, 1500 + player, 32, 0.8) for player in range(50)]
    )
    assert sum(candidate_counts) < 5 * len(libraries)


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    # Two disjoint sets of apps whose hashes XOR to the same value.
    apps_a = [
        2,
        4,
        5,
        14,
        18,
        19,
        20,
        21,
        23,
        25,
        28,
        29,
        31,
        32,
        33,
        38,
        39,
        41,
        42,
        45,
        47,
        48,
    ]
    apps_a += [49, 50, 53, 55, 62, 63, 64, 65, 67]
    apps_b = [
        71,
        72,
        74,
        78,
        79,
        83,
        84,
        85,
        93,
        94,
        95,
        100,
        101,
        102,
        103,
        106,
        108,
        109,
        110,
    ]
    apps_b += [112, 113, 114, 115, 116, 117, 119, 120, 123, 125, 127, 129]
    rows = [
        (player, app)
        for player, apps in enumerate([apps_a, apps_b, apps_b])
        for app in apps
    ]
    actual_df = overlap.find_similar_libraries(
        create_df(spark, "steamid bigint, appid bigint", rows)
    )
    assert_rows_equal(actual_df, [(1, 2, 31, 1.0)])


def test_unrelated_libraries_do_not_affect_similar_pairs(spark):
    def find_pairs(libraries):
        rows = [(player, app) for player, apps in enumerate(libraries) for app in apps]
        ownership_df = create_df(spark, "steamid bigint, appid bigint", rows)
        return overlap.find_similar_libraries(ownership_df, miss_rate=0.5).collect()

    near_duplicates = [
        range(100 * pair, 100 * pair + size) for pair in range(40) for size in (20, 25)
    ]
    baseline = find_pairs(near_duplicates)
    assert 0 < len(baseline) < 40
    assert_rows_equal(
        find_pairs(
            near_duplicates + [range(-20 * n - 20, -20 * n) for n in range(1_000)]
        ),
        baseline,
    )
