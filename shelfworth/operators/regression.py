"""Linear models of net worth. Features and label may be of any numeric type.

Single models are fitted with Spark's ``regr_`` aggregates or MLlib. Per-country and per-fold
models are solved in closed form from covariances computed in one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfworth.functions.sampling import SEED, TRAIN_PERCENT, hash_bucket
from shelfworth.operators.frames import drop_incomplete
from shelfworth.sources.scratch import materialize

LABEL = "NetWorth"
ACTIVITY_FEATURES = ("NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime")
MODEL_FEATURES = {"groups_only": ACTIVITY_FEATURES[:1], "all_three": ACTIVITY_FEATURES}
# Group counts for the simple model's what-if predictions.
GROUP_SCENARIOS = (1, 5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000)
GROUP_LABEL = "AverageMemberNetWorth"
GROUP_FEATURES = ("NumberOfMembers", "AverageNumberOfGames", "AverageTotalPlayTime")

# If the correlation matrix determinant is below this, features are collinear at double precision.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Its weights are None if they could not be estimated from the data."""

    coefficients: Mapping[str, float | None]
    intercept: float | None
    training_rows: int

    def prediction(self) -> Column:
        """Return a column expression that applies the model to the feature columns."""
        terms = [
            f"{_format_double_literal(weight)} * `{name}`"
            for name, weight in self.coefficients.items()
        ]
        return F.expr(" + ".join([_format_double_literal(self.intercept), *terms]))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return ``term, estimate, training_rows`` for each feature and the intercept."""
        weights = {**self.coefficients, "intercept": self.intercept}
        estimates = F.expr(
            f"array({', '.join(map(_format_double_literal, weights.values()))})"
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(F.map_from_arrays(F.lit(list(weights)), estimates)).alias(
                "term", "estimate"
            ),
            F.expr(f"{self.training_rows:d}L AS training_rows"),
        )


def _format_double_literal(number: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if number is None else f"{number!r}D"


def assemble_features(
    df: DataFrame, columns: Sequence[str] = ACTIVITY_FEATURES
) -> DataFrame:
    """Add the MLlib vector column ``features``. A null in any input column causes an error."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def is_training_row(
    key: str = "steamid", percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Return whether a row's key hashes into the deterministic training split."""
    return hash_bucket(key, seed) < percent


def train_test_split(
    df: DataFrame, key: str = "steamid", percent: int = TRAIN_PERCENT, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets. Rows with the same key go to the same set."""
    is_training = is_training_row(key, percent, seed)
    return df.filter(is_training), df.filter(~is_training)


def _select_as_doubles(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns to doubles named ``x0, x1, ...`` and drop rows where any of them is null."""
    double_cols = (
        df[name].cast("double").alias(f"x{i}") for i, name in enumerate(columns)
    )
    numeric_df = df.select(*group_cols, *double_cols)
    return numeric_df.dropna(subset=numeric_df.columns[len(group_cols) :])


def fit_line(df: DataFrame, feature: str, label: str = LABEL) -> LinearModel:
    """Fit single-feature least squares in one pass. Needs at least two distinct feature values."""
    slope, intercept, row_count, has_variance = (
        _select_as_doubles(df, [feature, label])
        .selectExpr(
            "regr_slope(x1, x0)",
            "regr_intercept(x1, x0)",
            "count(*)",
            "min(x0) < max(x0)",
        )
        .first()
    )
    return LinearModel(
        {feature: slope if has_variance else None},
        intercept if has_variance else None,
        row_count,
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str = LABEL, penalty: float = 0
) -> LinearModel:
    """Fit least squares with an intercept, ignoring rows with a missing label or feature.

    ``penalty`` is the L2 regularization strength: it multiplies the sum of squared coefficients
    added to the squared errors. Constant features get a coefficient of 0, and MLlib picks one
    solution if it is not unique. Reads ``df`` more than once, so pass a stored table.
    """
    numeric_df = _select_as_doubles(df, [label, *features])
    feature_aliases = dict(zip(features, numeric_df.columns[1:]))
    row_count, label_mean, label_stddev, *has_variance = numeric_df.selectExpr(
        "count(*)",
        "avg(x0)",
        "stddev_pop(x0)",
        *(f"min({x}) < max({x})" for x in feature_aliases.values()),
    ).first()
    weights = dict.fromkeys(features, 0.0 if row_count else None)
    # Exclude constant features, or MLlib would fall back from its direct solver to a less exact one.
    if not (varying_features := list(compress(features, has_variance))):
        return LinearModel(weights, label_mean, row_count)
    # MLlib averages the squared errors and divides its penalty by the label's standard deviation.
    estimator = LinearRegression(
        labelCol="x0",
        solver="normal",
        standardization=False,
        regParam=penalty * label_stddev / row_count,
    )
    feature_vector = array_to_vector(
        F.array(*map(feature_aliases.get, varying_features))
    )
    model = estimator.fit(numeric_df.withColumn("features", feature_vector))
    return LinearModel(
        weights | dict(zip(varying_features, model.coefficients.tolist())),
        model.intercept,
        row_count,
    )


def fit_simple_regression(users: DataFrame) -> LinearModel:
    """Regress net worth on the number of groups."""
    return fit_line(users, "NumberOfGroups")


def fit_multiple_regression(train_df: DataFrame) -> LinearModel:
    """Regress net worth on the number of groups, the number of games and playtime."""
    return fit_linear(train_df, ACTIVITY_FEATURES)


def predict_holdout(model: LinearModel, holdout_df: DataFrame) -> DataFrame:
    """Return the actual net worth and the model's ``prediction`` for each holdout row."""
    return holdout_df.select("steamid", LABEL, model.prediction().alias("prediction"))


def fit_group_worth_regression(group_stats: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Regress mean member net worth on group size and member averages.

    Returns the model and its holdout predictions. Groups with nulls are dropped, and the rest are
    weighted equally regardless of size.
    """
    train_df, holdout_df = train_test_split(drop_incomplete(group_stats), key="groupid")
    model = fit_linear(train_df, GROUP_FEATURES, GROUP_LABEL)
    return model, holdout_df.select(
        "groupid", GROUP_LABEL, model.prediction().alias("prediction")
    )


def predict_scenarios(
    spark: SparkSession,
    model: LinearModel,
    group_counts: Sequence[int] = GROUP_SCENARIOS,
) -> DataFrame:
    """Return the simple model's prediction for each group count, with its slope and intercept."""
    counts = F.lit(list(group_counts)).cast("array<bigint>")
    scenarios = spark.range(1, numPartitions=1).select(
        F.explode(counts).alias("NumberOfGroups")
    )
    return scenarios.select(
        "NumberOfGroups",
        model.prediction().alias("prediction"),
        F.expr(
            f"{_format_double_literal(model.coefficients['NumberOfGroups'])} AS slope"
        ),
        F.expr(f"{_format_double_literal(model.intercept)} AS intercept"),
    )


def fit_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    min_rows: int = 1,
    label: str = LABEL,
) -> DataFrame:
    """Fit a model per group, returning ``n``, a coefficient named per feature, and ``intercept``.

    Estimates are null for groups with constant or collinear features. Intended for a few features
    only, since the closed-form expression grows factorially with the feature count.
    """
    moments = _compute_moments(df, [*features, label], group_cols).filter(
        f"n >= {min_rows:d}"
    )
    estimates = _solve_normal_equations(
        moments, group_cols, range(len(features)), label=len(features)
    )
    return estimates.toDF(*group_cols, "n", *features, "intercept")


def _compute_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-group ``n``, plus ``mean``, ``low``, ``high`` and ``cov`` by column index."""
    indices = range(len(columns))
    agg_funcs = {"mean": "avg", "low": "min", "high": "max"}
    aggregates = [
        f"{func}(x{i}) AS {name}{i}"
        for name, func in agg_funcs.items()
        for i in indices
    ]
    pairs = combinations_with_replacement(indices, 2)
    aggregates += [f"covar_pop(x{i}, x{j}) AS cov{i}_{j}" for i, j in pairs]
    return (
        _select_as_doubles(df, columns, group_cols)
        .groupBy(*group_cols)
        .agg(*map(F.expr, ["count(*) AS n", *aggregates]))
    )


def _pool_moments(moments: DataFrame, group_col: str, num_columns: int) -> DataFrame:
    """Merge subgroup results from ``_compute_moments`` into pooled moments per ``group_col``."""
    window = Window.partitionBy(group_col)
    indices = range(num_columns)
    pooled_means = {
        i: F.expr(f"sum(n * mean{i})").over(window) / F.sum("n").over(window)
        for i in indices
    }
    deviations = moments.withColumns(
        {f"off{i}": F.col(f"mean{i}") - pooled_means[i] for i in indices}
    )
    aggregates = [f"sum(n * mean{i}) / sum(n) AS mean{i}" for i in indices]
    aggregates += [f"min(low{i}) AS low{i}" for i in indices]
    aggregates += [f"max(high{i}) AS high{i}" for i in indices]
    aggregates += [
        f"sum(n * (cov{i}_{j} + off{i} * off{j})) / sum(n) AS cov{i}_{j}"
        for i, j in combinations_with_replacement(indices, 2)
    ]
    return deviations.groupBy(group_col).agg(*map(F.expr, [*aggregates, "sum(n) AS n"]))


def _solve_normal_equations(
    moments: DataFrame,
    group_cols: Sequence[str],
    feature_indices: Sequence[int],
    label: int,
) -> DataFrame:
    """Solve by Cramer's rule, returning the group keys, ``n``, coefficients and intercept."""

    def build_determinant_expr(rows: Sequence[int], columns: Sequence[int]) -> str:
        terms = (
            f"{(-1) ** position} * cov{min(rows[0], column)}_{max(rows[0], column)} * "
            + build_determinant_expr(
                rows[1:], [other for other in columns if other != column]
            )
            for position, column in enumerate(columns)
        )
        return f"({' + '.join(terms)})" if rows else "1"

    determinant = build_determinant_expr(feature_indices, feature_indices)
    has_variance = " AND ".join(f"low{i} < high{i}" for i in feature_indices)
    variance_product = " * ".join(f"cov{i}_{i}" for i in feature_indices)
    divisor = f"if({has_variance} AND {determinant} > {_COLLINEARITY_TOLERANCE} * {variance_product}, {determinant}, NULL)"
    weights = {
        f"weight{i}": F.expr(
            build_determinant_expr(
                feature_indices, [label if j == i else j for j in feature_indices]
            )
        )
        / F.col("divisor")
        for i in feature_indices
    }
    intercept = " - ".join(
        [f"mean{label}", *(f"weight{i} * mean{i}" for i in feature_indices)]
    )
    estimates = moments.withColumn("divisor", F.expr(divisor)).withColumns(weights)
    return estimates.select(
        *group_cols, "n", *weights, F.expr(intercept).alias("intercept")
    )


def cross_validate(
    users: DataFrame,
    model_features: Mapping[str, Sequence[str]] = MODEL_FEATURES,
    num_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation and return metrics per model and fold. Reads ``users`` twice.

    Folds are assigned by player. Rows missing a value required by any model are excluded from all.
    """
    columns = [
        *dict.fromkeys(
            name for features in model_features.values() for name in features
        ),
        LABEL,
    ]
    users_with_fold = users.dropna(subset=columns).withColumn(
        "fold", hash_bucket("steamid") % num_folds
    )
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    )
    moments = _compute_moments(users_with_fold, columns, ["fold"]).withColumn(
        "held_out", other_folds
    )
    train_moments = materialize(_pool_moments(moments, "held_out", len(columns)))

    predictions = []
    for name, features in model_features.items():
        fold_models = [LinearModel(dict.fromkeys(features), None, 0)] * num_folds
        *feature_indices, label_index = map(columns.index, (*features, LABEL))
        estimates = _solve_normal_equations(
            train_moments, ["held_out"], feature_indices, label_index
        )
        for fold, row_count, *weights, intercept in estimates.collect():
            fold_models[fold] = LinearModel(
                dict(zip(features, weights)), intercept, row_count
            )
        predictions.append(
            F.array(*(model.prediction() for model in fold_models))[
                F.col("fold")
            ].alias(name)
        )

    unexplained_variance_ratio = "try_divide(avg(error * error), var_pop(actual))"
    return (
        users_with_fold.select(
            "fold", F.expr(f"CAST({LABEL} AS DOUBLE) AS actual"), *predictions
        )
        .unpivot(["fold", "actual"], list(model_features), "model", "prediction")
        .withColumn("error", F.expr("actual - prediction"))
        .groupBy("model", "fold")
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr(
                f"if(min(actual) < max(actual), 1 - {unexplained_variance_ratio}, NULL) AS r2"
            ),
        )
    )
