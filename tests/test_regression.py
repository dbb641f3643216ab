"""Test correlations and least-squares regression against known results, NumPy and MLlib."""

import hashlib
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from shelfworth import schemas
from shelfworth.jobs.statistics import report_regression
from shelfworth.operators import correlation, regression
from shelfworth.plans import common, common_sql, models, models_sql
from shelfworth.sources.files import read_csv
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl, ResultStore
from tests.comparing import assert_rows_equal, get_executed_plan, fetch_sql_rows
from tests.made_up import create_df


def make_linear_rows(features):
    return [
        (i, groups, games, minutes, 5 + 2 * groups + 3 * games + Decimal(minutes) / 2)
        for i, (groups, games, minutes) in enumerate(features)
    ]


PLANE = [(i % 7, i % 11, i) for i in range(1, 101)]


def test_correlation_zero_fills_or_drops_nulls(spark):
    ddl = "NumberOfGamesOwned int, TotalPlayTime int, NetWorth double"
    accounts_df = create_df(
        spark, ddl, [(1, 2, 0.1), (2, None, 0.1), (3, 7, 0.1), (4, 8, 0.1)]
    )
    for null_strategy, n, expected in (
        ("zero", 4, 0.835658),
        ("pairwise", 3, 0.984324),
    ):
        games_row, constant_row = correlation.compute_playtime_correlations(
            accounts_df, null_strategy
        ).collect()
        assert (games_row.n, games_row.corr) == (n, pytest.approx(expected, abs=1e-6))
        assert constant_row.corr is None


def test_split_uses_key_hash_regardless_of_partitioning(spark):
    def hash_to_bucket(key):
        return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100

    train_df, test_df = regression.train_test_split(
        spark.range(1500).repartition(5), key="id"
    )
    assert_rows_equal(
        train_df, [(key,) for key in range(1500) if hash_to_bucket(key) < 70]
    )
    assert_rows_equal(
        test_df, [(key,) for key in range(1500) if hash_to_bucket(key) >= 70]
    )


@pytest.mark.parametrize("outliers", [[], [(10**3, 10**4, 10**6)] * 50])
def test_multiple_regression_recovers_known_coefficients(spark, outliers):
    users_df = create_df(spark, schemas.USERS.ddl, make_linear_rows(PLANE + outliers))
    model = regression.fit_multiple_regression(users_df)
    weights = [*model.coefficients.values(), model.intercept]
    assert weights == pytest.approx([2, 3, 0.5, 5], rel=1e-5 if outliers else 1e-11)


def test_simple_regression_skips_null_labels_and_predicts_scenarios(spark):
    rows = [(i, i, None, None, Decimal(10 + 4 * i)) for i in range(5)] + [
        (9, 9, 1, 1, None)
    ]
    model = regression.fit_simple_regression(create_df(spark, schemas.USERS.ddl, rows))
    expected = [
        (groups, 10.0 + 4 * groups, 4.0, 10.0) for groups in regression.GROUP_SCENARIOS
    ]
    assert_rows_equal(regression.predict_scenarios(spark, model), expected)


def test_groups_are_fitted_independently_and_collinear_features_yield_nulls(spark):
    samples = {
        "fine": PLANE,
        "constant": [(1, games, minutes) for _, games, minutes in PLANE],
        "dependent": [
            (groups, games, groups + 2 * games + 1) for groups, games, _ in PLANE
        ],
        "few": PLANE[:9],
    }
    rows = [
        (name, *row)
        for name, features in samples.items()
        for row in make_linear_rows(features)
    ]
    users_df = create_df(spark, f"sample string, {schemas.USERS.ddl}", rows)
    assert_rows_equal(
        regression.fit_by_group(
            users_df, ["sample"], regression.ACTIVITY_FEATURES, min_rows=10
        ),
        [
            ("fine", 100, 2.0, 3.0, 0.5, 5.0),
            ("constant", 100, None, None, None, None),
            ("dependent", 100, None, None, None, None),
        ],
    )


def test_regression_supports_integer_decimal_and_double_features(spark):
    rows = [
        (a, Decimal(b) / 8, c / 7, a + b / 4 + 3 * c / 7 + 0.1) for a, b, c in PLANE
    ]
    df = create_df(spark, "a int, b decimal(9,3), c double, y double", rows)
    model = regression.fit_linear(df, ["a", "b", "c"], label="y")
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        [1, 2, 3, 0.1]
    )
    assert regression.fit_line(df.filter("a = 1"), "a", label="y").intercept is None


def test_closed_form_fit_matches_mllib_without_explode_or_python_udfs(
    spark, sample_crawl
):
    users_df = materialize(common.get_complete_users(Crawl(spark, sample_crawl)))
    fit_df = regression.fit_by_group(users_df, [], regression.ACTIVITY_FEATURES)
    mllib_model = LinearRegression(labelCol="NetWorth").fit(
        regression.assemble_features(users_df)
    )
    assert fit_df.first()[1:] == pytest.approx(
        (*mllib_model.coefficients, mllib_model.intercept), rel=1e-8
    )
    assert not re.search("Generate|Python", get_executed_plan(fit_df))


def test_regression_job_writes_all_test_set_predictions(spark, sample_crawl, tmp_path):
    results = ResultStore(spark, str(tmp_path))
    predictions_path = str(tmp_path / "predictions")
    results.write(schemas.USERS, common.users(Crawl(spark, sample_crawl)))
    report_regression(spark, results.path(schemas.USERS), predictions=predictions_path)
    expected = fetch_sql_rows(sample_crawl, models_sql.NET_WORTH_REGRESSION)
    assert_rows_equal(read_csv(spark, predictions_path), expected)


def test_genre_ridge_regression_matches_numpy(spark, any_crawl):
    players_sql = f"""
    SELECT * EXCLUDE (steamid, NumberOfGamesOwned, Games, NumberOfGames)
    FROM ({common_sql.GAMES_AND_GENRES}) JOIN ({common_sql.WORTH}) USING (steamid)
    WHERE NetWorth IS NOT NULL"""
    data = np.array(fetch_sql_rows(any_crawl, players_sql), dtype=float)
    weights = [None] * 23
    if len(data):
        design_matrix = np.vstack(
            [np.column_stack([data[:, :22], np.ones(len(data))]), np.eye(22, 23)]
        )
        weights = np.linalg.lstsq(design_matrix, np.append(data[:, 22], np.zeros(22)))[
            0
        ].tolist()
    terms = (*schemas.GENRE_COLUMNS, "intercept")
    expected = [(term, weight, len(data)) for term, weight in zip(terms, weights)]
    assert_rows_equal(models.genre_worth_regression(spark, any_crawl), expected)
