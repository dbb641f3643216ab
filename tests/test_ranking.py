"""Test exact ranking and the concentration reports built on it."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfworth.operators import concentration, ranking
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.made_up import create_df


@pytest.fixture(scope="module")
def tied_accounts(spark):
    net_worths = [*map(Decimal, (0, 0, 0, 10, 10, 20, 30, 40, 90, 800)), None]
    return create_df(
        spark, "steamid bigint, NetWorth decimal(18,2)", enumerate(net_worths)
    )


def sizes(report_df):
    return [(row.NumberOfUsers, row.TotalNetWorth) for row in report_df.collect()]


def test_top_and_bottom_shares_exclude_boundary_values(tied_accounts):
    expected_bottom = [(0, None), (3, 0), (7, 70), (8, 110)] + [(9, 200)] * 5
    expected_top = [(7, 1000), (5, 980), (2, 890), (1, 800)] + [(0, None)] * 5
    assert sizes(concentration.compute_bottom_shares(tied_accounts)) == expected_bottom
    assert sizes(concentration.compute_top_shares(tied_accounts)) == expected_top


def test_deciles_overlap_at_boundaries(tied_accounts):
    user_counts, net_worths = zip(*sizes(concentration.decile_shares(tied_accounts)))
    assert user_counts == (3, 3, 3, 5, 2, 3, 2, 2, 2, 1)
    assert net_worths == (0, 0, 0, 20, 20, 40, 50, 70, 130, 800)


def test_disjoint_deciles_may_be_empty(tied_accounts):
    user_counts, net_worths = zip(
        *sizes(concentration.decile_shares_disjoint(tied_accounts))
    )
    assert user_counts == (3, 0, 0, 2, 0, 1, 1, 1, 1, 1)
    assert net_worths == (0, None, None, 20, None, 20, 30, 40, 90, 800)


def test_distinct_value_ranks_match_brute_force_across_magnitudes(spark):
    rng = random.Random(3)
    values = [
        Decimal(rng.randrange(-999, 999) * 10 ** rng.randrange(12)) / 100
        for _ in range(400)
    ]
    rows = [
        (rng.choice(["a", "b", None]), v) for v in values + [Decimal(0), None] * 100
    ]
    expected = []
    for group, value in set(rows):
        non_null = [v for g, v in rows if g == group and v is not None]
        if value is not None:
            at_or_below = [v for v in non_null if v <= value]
            num_below = len(at_or_below) - at_or_below.count(value)
            expected.append(
                (
                    group,
                    num_below,
                    len(at_or_below),
                    len(non_null),
                    value,
                    sum(at_or_below),
                    sum(non_null),
                )
            )
    df = create_df(spark, "g string, v decimal(18,2)", rows)
    ranked_df = ranking.rank_distinct_values(df, "v", ["g"], money=True).filter(
        "upto IS NOT NULL"
    )
    assert_rows_equal(
        ranked_df.select("g", "below", "upto", "n", "value", "sum_upto", "total"),
        expected,
    )


def test_quantile_ranks_are_free_of_floating_point_error(spark):
    probabilities = [0.07, 0.28, 0.55, 0.999, 1]
    expected = [math.ceil(Fraction(str(prob)) * 100) for prob in probabilities]
    assert (
        ranking.compute_exact_quantiles(spark.range(1, 101), "id", probabilities)
        == expected
    )


def test_approximate_quantiles_stay_within_relative_error(spark):
    quantiles_df = ranking.quantile_breaks(
        spark.range(200_000), "id", [0.25, 0.99], relative_error=1e-3
    )
    assert all(
        abs(value - prob * 200_000) <= 201 for prob, value in quantiles_df.collect()
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = ranking.get_top_k(
        spark.range(99).withColumn("g", F.expr("id % 2")), ["g"], ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)
    assert_rows_equal(top_k_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
