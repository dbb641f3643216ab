"""Tests that sketch-based plans stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shelfworth.plans import apps, common_sql, distribution, genres, genres_sql, players
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["large_crawl", "awkward_crawl", "empty_crawl"])
def crawl(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(sorted_values, value, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "not an actual value"
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_genre_audience(spark, crawl):
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(crawl, genres_sql.EXACT_GENRE_AUDIENCE)
    }
    estimated = genres.approx_genre_audience(spark, crawl).collect()
    assert len(estimated) == len(exact)
    for genre, country, copies, owners in estimated:
        exact_copies, exact_owners = exact[genre, country]
        assert copies == exact_copies
        assert abs(owners - exact_owners) <= 2 + 0.03 * exact_owners


def test_app_playtime(spark, crawl):
    playtime_sql = """
    SELECT appid, list_sort(list(playtime_forever)) FROM games
    WHERE appid IS NOT NULL AND playtime_forever > 0 GROUP BY appid"""
    minutes_by_app = dict(fetch_sql_rows(crawl, playtime_sql))
    estimated = apps.approx_app_playtime(spark, crawl).collect()
    assert len(estimated) == len(minutes_by_app)
    for appid, n, *percentiles, max_minutes in estimated:
        assert (n, max_minutes) == (
            len(minutes_by_app[appid]),
            minutes_by_app[appid][-1],
        )
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_near_rank(minutes_by_app[appid], value, quantile, 0.001)


def test_summary_percentiles(spark, large_crawl):
    net_worth_sql = (
        f"SELECT NetWorth::DOUBLE FROM ({common_sql.WORTH}) WHERE NetWorth IS NOT NULL"
    )
    net_worths = sorted(
        net_worth for (net_worth,) in fetch_sql_rows(large_crawl, net_worth_sql)
    )
    for row in players.player_net_worth_summary(spark, large_crawl).collect()[5:]:
        assert_near_rank(
            net_worths, row.NetWorth, float(row.summary[:-1]) / 100, 0.0001
        )


def test_percentiles_of_every_measure(spark, large_crawl):
    datasets = {
        "accounts": common_sql.ACCOUNTS,
        "complete_accounts": common_sql.COMPLETE_ACCOUNTS,
        "groups": common_sql.GROUPS,
        "users": common_sql.USERS,
    }
    for row in distribution.report_summaries(spark, large_crawl).collect():
        column = fetch_sql_rows(
            large_crawl, f"SELECT {row.measure} FROM ({datasets[row.dataset]})"
        )
        values = sorted(float(value) for (value,) in column if value is not None)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for value, quantile in zip(
            row[-8:], (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)
        ):
            assert_near_rank(values, value, quantile, 0.0001)
