"""Tests for join skew handling and the catalog broadcast threshold."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfworth import joins
from shelfworth.plans import players, players_sql
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    settings,
)
from tests.made_up import create_df

# Make Spark plan small test data the way it plans large data under the default settings.
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    skewed = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts = spark.range(60_000).groupBy(F.expr("abs(id) AS key")).count()

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(*map(F.max, joined.columns[1:]))

    with settings(spark, SKEW_JOIN_CONFIG):
        baseline = aggregate_by_key(skewed.join(key_counts, "key", how))
        skew_aware = aggregate_by_key(
            joins.skew_aware_join(skewed, key_counts, "key", how)
        )
        assert "skew=true" not in get_executed_plan(baseline)
        assert "skew=true" in get_executed_plan(skew_aware)
        assert_rows_equal(skew_aware, baseline)


@pytest.mark.parametrize(("limit", "broadcast"), [(32 << 20, True), (1_000, False)])
def test_catalog_is_broadcast_only_below_threshold(
    spark, sample_crawl, limit, broadcast
):
    with settings(
        spark, {**SKEW_JOIN_CONFIG, joins.CATALOG_BROADCAST_SETTING: str(limit)}
    ):
        accounts = players.player_accounts(spark, sample_crawl)
        assert ("BroadcastHashJoin" in get_executed_plan(accounts)) == broadcast
        assert_matches_sql(accounts, sample_crawl, players_sql.PLAYER_ACCOUNTS)


def test_tiled_pairs_emits_each_pair_once(spark):
    groups = {"crowded": range(40), "pair": range(2), "alone": range(1)}
    df = create_df(
        spark, "key string, id int", [(k, i) for k, ids in groups.items() for i in ids]
    )
    pairs = joins.tiled_pairs(df, ["key"], "id", slice_size=7).select(
        "key", "id_a", "id_b"
    )
    assert_rows_equal(
        pairs,
        [(k, *pair) for k, ids in groups.items() for pair in combinations(ids, 2)],
    )


def test_undersized_key_filter_preserves_rows_without_false_negatives(spark):
    rows = [(key,) for key in [*range(500), 10, None]]
    keys = create_df(spark, "key int", zip(range(0, 500, 10)))
    splits = joins.split_by_keys(
        create_df(spark, "key bigint", rows), keys, ["key"], words=2
    )
    candidates, unmatched = (split.collect() for split in splits)
    assert_rows_equal(candidates + unmatched, rows)
    assert unmatched and not set(unmatched) & set(keys.collect())
