"""Query plans relating spending to activity: correlations, regressions and ML models.

``shelfworth.jobs.statistics`` runs the correlations and regressions on stored result tables.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import correlation, learning, recommendations, regression
from shelfworth.operators.genres import count_player_games_by_genre
from shelfworth.operators.groups import group_statistics
from shelfworth.operators.players import with_country
from shelfworth.plans import common
from shelfworth.schemas import GENRE_COLUMNS, GROUP_STATISTICS
from shelfworth.sources.scratch import materialize, scratch_folder
from shelfworth.sources.tables import Crawl, ResultStore


def group_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate group size with mean member net worth, game count and playtime."""
    return correlation.compute_group_correlations(
        common.group_statistics(Crawl(spark, folder))
    )


def playtime_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate account game count and net worth with playtime, treating nulls as zero."""
    return correlation.compute_playtime_correlations(
        common.accounts(Crawl(spark, folder))
    )


def all_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the group and playtime correlations."""
    crawl = Crawl(spark, folder)
    accounts = materialize(common.accounts(crawl))
    return correlation.compute_all_correlations(
        group_statistics(crawl.memberships, accounts), accounts
    )


def net_worth_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate user net worth with group count, game count and playtime."""
    return correlation.compute_net_worth_correlations(
        common.users(Crawl(spark, folder))
    )


def rank_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate game count, net worth and playtime (Pearson and Spearman), excluding nulls."""
    return correlation.compute_rank_correlations(
        materialize(common.accounts(Crawl(spark, folder)))
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return net worth and a feature vector (groups, games, playtime) for users with no nulls."""
    assembled = regression.assemble_features(
        common.get_complete_users(Crawl(spark, folder))
    )
    features = vector_to_array("features").alias("features")
    return cast_decimals_to_double(assembled.select("steamid", "NetWorth", features))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign feature vectors to a deterministic, roughly 70/30 train/test split by player."""
    split_label = F.when(regression.is_training_row(), "train").otherwise("test")
    return assemble_features(spark, folder).withColumn("split", split_label)


def fit_simple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of net worth on group count and return its coefficients."""
    return regression.fit_simple_regression(common.users(Crawl(spark, folder))).terms(
        spark
    )


def predict_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Predict net worth for 11 hypothetical group counts using the simple regression."""
    model = regression.fit_simple_regression(common.users(Crawl(spark, folder)))
    return regression.predict_scenarios(spark, model)


def fit_multiple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress net worth on group count, game count and minutes played, using the training set."""
    train_df, _ = regression.train_test_split(
        common.get_complete_users(Crawl(spark, folder))
    )
    return regression.fit_multiple_regression(materialize(train_df)).terms(spark)


def net_worth_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted net worth for test users, using the three-feature regression."""
    users = materialize(common.get_complete_users(Crawl(spark, folder)))
    train_df, test_df = regression.train_test_split(users)
    model = regression.fit_multiple_regression(train_df)
    return cast_decimals_to_double(regression.predict_holdout(model, test_df))


def group_worth_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted mean member net worth for groups in the test set.

    The features are group size, mean game count and mean playtime.
    """
    store = ResultStore(spark, scratch_folder(spark), cap_files=False)
    store.write(GROUP_STATISTICS, common.group_statistics(Crawl(spark, folder)))
    return regression.fit_group_worth_regression(store.read(GROUP_STATISTICS))[1]


def regression_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the simple and multiple regressions with five-fold cross-validation by player."""
    return regression.cross_validate(
        materialize(common.get_complete_users(Crawl(spark, folder)))
    )


def regression_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three-feature regression separately for each country with at least 10 users."""
    crawl = Crawl(spark, folder)
    users = with_country(common.get_complete_users(crawl), crawl.profiles)
    coefficients = regression.fit_by_group(
        users, ["country"], regression.ACTIVITY_FEATURES, min_rows=10
    )
    return coefficients.toDF(
        "country", "n", "per_group", "per_game", "per_minute", "intercept"
    )


def genre_worth_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge regression of net worth on per-genre game counts and return its coefficients."""
    crawl = Crawl(spark, folder)
    genre_counts = count_player_games_by_genre(crawl.games, crawl.apps, crawl.genres)
    players = materialize(genre_counts.join(common.worth(crawl), "steamid"))
    return regression.fit_linear(players, GENRE_COLUMNS, penalty=1).terms(spark)


def top_spender_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test player's probability of being a top 10% spender from activity features."""
    crawl = Crawl(spark, folder)
    net_worth = common.worth(crawl)
    return learning.predict_top_spenders(
        net_worth, crawl.games, crawl.memberships, crawl.friends
    )


def genre_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster players into eight segments by library genre mix and join each player's net worth."""
    crawl = Crawl(spark, folder)
    clusters = learning.cluster_by_genre_mix(
        count_player_games_by_genre(crawl.games, crawl.apps, crawl.genres)
    )
    return cast_decimals_to_double(
        clusters.join(common.worth(crawl).drop("NumberOfGames"), "steamid")
    )


def game_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top 10 catalog apps that each player does not already own."""
    crawl = Crawl(spark, folder)
    holdings = materialize(recommendations.get_listed_holdings(crawl.games, crawl.apps))
    players = crawl.games.select("steamid").distinct()
    rules = recommendations.build_co_ownership_rules(holdings, crawl.apps)
    return recommendations.recommend_apps(holdings, players, rules)


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the recommendation hit rate on held-out apps against a best-seller baseline."""
    crawl = Crawl(spark, folder)
    holdings = materialize(recommendations.get_listed_holdings(crawl.games, crawl.apps))
    return recommendations.evaluate_hit_rate(holdings, crawl.apps)
