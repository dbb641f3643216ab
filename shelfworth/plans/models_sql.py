"""DuckDB SQL equivalents of the ``models`` plans."""

from itertools import combinations

from shelfworth.plans import common_sql as common
from shelfworth.plans.common_sql import pearson, with_country

_FEATURES = ("NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime")
_BUCKET = "('0x' || left(md5('42:' || steamid), 8))::BIGINT % 100"
_PREDICTION = """
intercept + per_group * NumberOfGroups + per_game * NumberOfGamesOwned
+ per_minute * TotalPlayTime"""


def _build_correlation_query(
    source_sql: str, column_pairs: list[tuple[str, str]]
) -> str:
    return f"WITH sample AS ({source_sql}) " + " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, count(*) AS n, {pearson(x, y)} AS corr FROM sample"
        for x, y in column_pairs
    )


def _build_regression_query(source_sql: str, group_key: str = "NULL") -> str:
    """Build a query returning ``n``, the three slopes and the intercept for each group.

    Coefficients are null if the features are linearly dependent. Uses Gram-Schmidt
    orthogonalization, which, unlike solving the normal equations in double precision, remains
    numerically stable when an outlier makes the features nearly collinear.
    """
    window = f"OVER (PARTITION BY {group_key})"

    def build_slope_expr(y: str, x: str, original_x: str) -> str:
        sum_of_squares = f"sum({x} * {x}) {window}"
        is_independent = (
            f"{sum_of_squares} > 1e-20 * sum({original_x} * {original_x}) {window}"
        )
        return f"if({is_independent}, sum({x} * {y}) {window} / {sum_of_squares}, NULL)"

    centered_columns = ", ".join(
        f"{column} - avg({column}) {window} AS {alias}"
        for column, alias in zip((*_FEATURES, "NetWorth"), ("a", "b", "c", "y"))
    )
    return f"""
    WITH centered AS (SELECT *, {centered_columns} FROM ({source_sql})),
    without_a AS (
        SELECT *, {build_slope_expr("b", "a", "a")} AS b_on_a, {build_slope_expr("c", "a", "a")} AS c_on_a,
               {build_slope_expr("y", "a", "a")} AS y_on_a,
               b - b_on_a * a AS b1, c - c_on_a * a AS c1, y - y_on_a * a AS y1
        FROM centered),
    without_b AS (
        SELECT *, {build_slope_expr("c1", "b1", "b")} AS c_on_b, {build_slope_expr("y1", "b1", "b")} AS y_on_b,
               c1 - c_on_b * b1 AS c2, y1 - y_on_b * b1 AS y2
        FROM without_a)
    SELECT {group_key} AS grouped_by, count(*) AS n, max(y_on_c) AS per_minute,
           max(y_on_b) - max(c_on_b) * per_minute AS per_game,
           max(y_on_a) - max(b_on_a) * per_game - max(c_on_a) * per_minute AS per_group,
           avg(NetWorth) - per_group * avg(NumberOfGroups) - per_game * avg(NumberOfGamesOwned)
               - per_minute * avg(TotalPlayTime) AS intercept
    FROM (SELECT *, {build_slope_expr("y2", "c2", "c")} AS y_on_c FROM without_b)
    {"" if group_key == "NULL" else "GROUP BY grouped_by"}"""


def _mean_rank(column: str) -> str:
    return f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2"


GROUP_CORRELATIONS = _build_correlation_query(
    f"SELECT * FROM ({common.GROUPS}) WHERE COLUMNS(*) IS NOT NULL",
    [
        ("NumberOfMembers", metric)
        for metric in (
            "AverageMemberNetWorth",
            "AverageNumberOfGames",
            "AverageTotalPlayTime",
        )
    ],
)

PLAYTIME_CORRELATIONS = _build_correlation_query(
    f"""SELECT NumberOfGamesOwned, coalesce(NetWorth, 0) AS NetWorth,
               coalesce(TotalPlayTime, 0) AS TotalPlayTime FROM ({common.ACCOUNTS})""",
    [("NumberOfGamesOwned", "TotalPlayTime"), ("NetWorth", "TotalPlayTime")],
)

ALL_CORRELATIONS = f"""
SELECT 'groups' AS dataset, * FROM ({GROUP_CORRELATIONS})
UNION ALL SELECT 'accounts', * FROM ({PLAYTIME_CORRELATIONS})"""

NET_WORTH_CORRELATIONS = _build_correlation_query(
    common.COMPLETE_USERS, [("NetWorth", y) for y in _FEATURES]
)

RANK_CORRELATIONS = f"WITH accounts AS ({common.ACCOUNTS}) " + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS x, '{y}' AS y, count(*) AS n, {pearson(x, y)} AS pearson,
           {pearson("x_rank", "y_rank")} AS spearman
    FROM (
        SELECT *, {_mean_rank(x)} AS x_rank, {_mean_rank(y)} AS y_rank
        FROM accounts WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""
    for x, y in combinations(("NumberOfGamesOwned", "NetWorth", "TotalPlayTime"), 2)
)

ASSEMBLE_FEATURES = f"""
SELECT steamid, NetWorth::DOUBLE AS NetWorth, [{", ".join(_FEATURES)}]::DOUBLE[] AS features
FROM ({common.COMPLETE_USERS})"""

TRAIN_TEST_SPLIT = f"""
SELECT *, if({_BUCKET} < 70, 'train', 'test') AS split FROM ({ASSEMBLE_FEATURES})"""

_SLOPE = (
    "if(count(DISTINCT NumberOfGroups) > 1, regr_slope(NetWorth, NumberOfGroups), NULL)"
)
_SIMPLE_REGRESSION_MODEL = f"""
SELECT count(*) AS n, {_SLOPE} AS slope, avg(NetWorth) - slope * avg(NumberOfGroups) AS intercept
FROM ({common.USERS}) WHERE NetWorth IS NOT NULL"""
_MULTIPLE_REGRESSION_MODEL = _build_regression_query(
    f"SELECT * FROM ({common.COMPLETE_USERS}) WHERE {_BUCKET} < 70"
)

FIT_SIMPLE_REGRESSION = f"""
SELECT unnest(['NumberOfGroups', 'intercept']) AS term, unnest([slope, intercept]) AS estimate,
       n AS training_rows
FROM ({_SIMPLE_REGRESSION_MODEL})"""

PREDICT_SCENARIOS = f"""
SELECT NumberOfGroups, intercept + slope * NumberOfGroups AS prediction, slope, intercept
FROM (
    SELECT *, unnest([1, 5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000])::BIGINT AS NumberOfGroups
    FROM ({_SIMPLE_REGRESSION_MODEL}))"""

FIT_MULTIPLE_REGRESSION = f"""
SELECT unnest({[*_FEATURES, "intercept"]}) AS term,
       unnest([per_group, per_game, per_minute, intercept]) AS estimate, n AS training_rows
FROM ({_MULTIPLE_REGRESSION_MODEL})"""

NET_WORTH_REGRESSION = f"""
WITH model AS MATERIALIZED ({_MULTIPLE_REGRESSION_MODEL})
SELECT steamid, NetWorth::DOUBLE AS NetWorth, (SELECT {_PREDICTION} FROM model) AS prediction
FROM ({common.COMPLETE_USERS}) WHERE {_BUCKET} >= 70"""

# Alias the group columns to the user column names to reuse the same regression query.
_GROUPS_AS_USERS = f"""
SELECT groupid AS steamid, NumberOfMembers AS NumberOfGroups, AverageMemberNetWorth AS NetWorth,
       AverageNumberOfGames AS NumberOfGamesOwned, AverageTotalPlayTime AS TotalPlayTime
FROM (SELECT * FROM ({common.GROUPS}) WHERE COLUMNS(*) IS NOT NULL)"""

GROUP_WORTH_REGRESSION = f"""
WITH model AS MATERIALIZED ({_build_regression_query(f"SELECT * FROM ({_GROUPS_AS_USERS}) WHERE {_BUCKET} < 70")})
SELECT steamid AS groupid, NetWorth AS AverageMemberNetWorth,
       (SELECT {_PREDICTION} FROM model) AS prediction
FROM ({_GROUPS_AS_USERS}) WHERE {_BUCKET} >= 70"""

REGRESSION_CROSS_VALIDATION = f"""
WITH folded AS (SELECT *, ({_BUCKET} % 5)::INT AS fold FROM ({common.COMPLETE_USERS})),
training AS (
    SELECT * FROM (SELECT *, unnest(range(5)) AS held_out FROM folded) WHERE held_out <> fold),
models AS (
    SELECT 'all_three' AS model, * FROM ({_build_regression_query("SELECT * FROM training", "held_out")})
    UNION ALL
    SELECT 'groups_only', held_out, count(*), 0, 0, {_SLOPE} AS slope,
           avg(NetWorth) - slope * avg(NumberOfGroups)
    FROM training GROUP BY held_out)
SELECT model, fold, count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       if(count(DISTINCT NetWorth) > 1, 1 - avg(miss * miss) / var_pop(NetWorth), NULL) AS r2
FROM (
    SELECT *, NetWorth - ({_PREDICTION}) AS miss
    FROM (SELECT *, fold AS grouped_by, unnest(['groups_only', 'all_three']) AS model FROM folded)
    LEFT JOIN models USING (model, grouped_by))
GROUP BY model, fold"""

REGRESSION_BY_COUNTRY = f"""
SELECT grouped_by AS country, n, per_group, per_game, per_minute, intercept
FROM ({_build_regression_query(with_country(common.COMPLETE_USERS), "country")}) WHERE n >= 10"""
