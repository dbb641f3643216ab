"""Test that plans with reference SQL match its results and use scalable physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfworth.plans.index import get_all_plans, get_plan_sql
from tests.comparing import assert_matches_sql, get_executed_plan

PLANS = get_all_plans()


def compared_with_sql(spark, crawl, name):
    result_df = PLANS[name](spark, crawl)
    assert_matches_sql(result_df, crawl, get_plan_sql(PLANS[name]))
    return result_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected SQL comparisons concurrently, as each mostly waits on Spark's planner."""
    selected_cases = [
        (item.callspec.params["crawl"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (crawl, name): pool.submit(
            compared_with_sql, spark, request.getfixturevalue(crawl), name
        )
        for crawl, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("crawl", ["sample_crawl", "awkward_crawl", "empty_crawl"])
@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if get_plan_sql(plan)]
)
def test_plan_matches_reference_sql(comparisons, name, crawl):
    physical_plan = comparisons[crawl, name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan
    )
    unpartitioned_window = (
        r"windowspecdefinition\(([^,]* (ASC|DESC)|specifiedwindowframe)"
    )
    assert not re.search(unpartitioned_window, physical_plan)


@pytest.mark.parametrize(
    "name",
    [
        "player_accounts",
        "player_library",
        "player_games_and_genres",
        "player_group_counts",
        "group_statistics",
        "top_groups",
        "net_worth_concentration",
        "decile_shares",
        "decile_shares_disjoint",
        "quantile_breaks",
        "lorenz_curve",
        "country_concentration",
        "library_value_cube",
    ],
)
def test_ownership_is_scanned_once(spark, sample_crawl, name):
    plan = get_executed_plan(PLANS[name](spark, sample_crawl))
    assert len(re.findall(r"FileScan parquet \[steamid#\d+L,appid#", plan)) == 1


def test_valuation_prunes_unused_columns(spark, sample_crawl):
    plan = get_executed_plan(PLANS["player_net_worth"](spark, sample_crawl))
    assert "ReadSchema: struct<steamid:bigint,appid:bigint>" in plan
    assert "ReadSchema: struct<appid:bigint,price:string>" in plan


def test_lookup_uses_predicate_pushdown(spark, sample_crawl):
    assert "EqualTo(steamid," in get_executed_plan(
        PLANS["lookup_player"](spark, sample_crawl)
    )


def test_every_plan_has_a_docstring():
    assert [name for name, plan in PLANS.items() if not plan.__doc__] == []
