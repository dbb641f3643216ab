"""Purchase drivers and spend forecasts, based on apps acquired between two crawls.

``spending`` is the stored or materialized output of ``crawls.compute_spending_between_crawls``,
which covers the players present in both crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.joins import join_catalog, skew_aware_join
from shelfworth.operators.catalog import get_highest_prices
from shelfworth.operators.graph import symmetrize_edges
from shelfworth.operators.players import deduplicate_holdings, with_social_counts
from shelfworth.operators.regression import fit_line, fit_linear, is_training_row
from shelfworth.sources.scratch import materialize

# These features are log-transformed so that a single outlier cannot dominate the forecast.
_SPEND_FEATURES = ("apps", "cents", "minutes", "groups", "friends")


def compute_friend_purchase_lift(
    earlier_games: DataFrame,
    later_games: DataFrame,
    spending: DataFrame,
    edges: DataFrame,
    apps: DataFrame,
) -> DataFrame:
    """Compute purchase rate and lift over each app's base rate, by number of friends owning it.

    A candidate pairs a player present in both crawls with a listed app they did not yet own. Only
    candidates with an owning friend are generated as rows; the much larger remainder is counted by
    subtraction.
    """
    join_keys = ["steamid", "appid"]
    listed_apps = apps.select("appid").distinct()
    holdings = materialize(
        join_catalog(
            earlier_games.select(*join_keys), listed_apps, "left_semi"
        ).distinct()
    )
    owned_before = skew_aware_join(holdings, spending, "steamid", "left_semi")
    owned_after = skew_aware_join(
        later_games.select(*join_keys).distinct(), spending, "steamid", "left_semi"
    )
    purchases = materialize(
        owned_after.join(owned_before, join_keys, "left_anti").withColumn(
            "bought", F.lit(True)
        )
    )

    friend_edges = skew_aware_join(
        symmetrize_edges(edges), spending, "steamid", "left_semi"
    )
    exposed_counts = materialize(
        skew_aware_join(friend_edges, holdings.toDF("friend", "appid"), "friend")
        .groupBy(*join_keys)
        .agg(F.expr("count(*) AS owning_friends"))
        .join(owned_before, join_keys, "left_anti")
        .join(purchases, join_keys, "left")
        .groupBy("appid", "owning_friends")
        .agg(F.expr("count(*) AS candidates"), F.expr("count(bought) AS purchases"))
    )
    app_totals = materialize(
        listed_apps.join(
            owned_before.groupBy("appid").agg(F.expr("count(*) AS owners")),
            "appid",
            "left",
        )
        .join(
            purchases.groupBy("appid").agg(F.expr("count(*) AS purchases")),
            "appid",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "appid", f"{spending.count():d}L - owners AS candidates", "purchases"
        )
    )
    partial_counts = exposed_counts.union(
        app_totals.selectExpr("appid", "0L", "candidates", "purchases")
    ).union(exposed_counts.selectExpr("appid", "0L", "-candidates", "-purchases"))
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("candidates", "purchases")
    ]
    base_rates = app_totals.selectExpr(
        "appid", "try_divide(purchases, candidates) AS rate"
    )
    return (
        join_catalog(
            partial_counts.groupBy("appid", "owning_friends").agg(*sum_exprs),
            base_rates,
        )
        .filter("candidates > 0")
        .groupBy("owning_friends")
        .agg(*sum_exprs, F.expr("sum(candidates * rate) AS expected_purchases"))
        .selectExpr(
            "* EXCEPT (expected_purchases)",
            "purchases / candidates AS purchase_rate",
            "expected_purchases",
            "try_divide(purchases, expected_purchases) AS lift",
        )
    )


def spend_forecast(
    games: DataFrame,
    apps: DataFrame,
    memberships: DataFrame,
    friends: DataFrame,
    spending: DataFrame,
    penalty: float = 100,
) -> DataFrame:
    """Return ``split, spend, predicted_spend`` and a ``baseline`` prediction for every player.

    The baseline is a simple linear regression on library size. The model is a ridge regression
    that also uses player activity features. Both are fitted on the training split only, and
    predict null if it is empty.
    """
    library_totals = (
        join_catalog(deduplicate_holdings(games), get_highest_prices(apps), "left")
        .groupBy("steamid")
        .agg(
            *map(
                F.expr,
                ["count(*) AS apps", "sum(cents) AS cents", "sum(minutes) AS minutes"],
            )
        )
    )
    all_players = (
        games.select("steamid")
        .distinct()
        .join(library_totals, "steamid", "left")
        .fillna(0)
    )
    log_features = {
        f"log_{name}": F.expr(f"log1p(greatest({name}, 0))") for name in _SPEND_FEATURES
    }
    split = F.when(F.isnull("spend"), "unlabeled").when(is_training_row(), "train")
    player_features = materialize(
        with_social_counts(all_players, memberships, friends)
        .join(spending.select("steamid", "spend"), "steamid", "left")
        .withColumns(log_features | {"split": split.otherwise("test")})
    )
    train_df = player_features.filter("split = 'train'")
    model = fit_linear(train_df, ["apps", *log_features], "spend", penalty)
    (mean_spend,) = train_df.selectExpr("avg(double(spend))").first()
    baseline = F.coalesce(
        fit_line(train_df, "apps", "spend").prediction(), F.lit(mean_spend)
    )
    prediction_cols = model.prediction().alias("predicted_spend"), baseline.alias(
        "baseline"
    )
    return player_features.select("steamid", "split", "spend", *prediction_cols)


def compute_forecast_rmse(forecast: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the model and the baseline on the test split."""
    return forecast.filter("split = 'test'").selectExpr(
        "count(*) AS test_players",
        "sqrt(avg(pow(spend - predicted_spend, 2))) AS model_rmse",
        "sqrt(avg(pow(spend - baseline, 2))) AS baseline_rmse",
    )
