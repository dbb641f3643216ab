"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_value(
    df: DataFrame,
    column: str,
    low: float | Decimal | None = None,
    high: float | Decimal | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Keep rows where ``column`` is non-null and between the optional ``low`` and ``high``."""
    value = F.col(column)
    predicate = value.isNotNull()
    if low is not None:
        predicate &= value >= low if inclusive else value > low
    if high is not None:
        predicate &= value <= high if inclusive else value < high
    return df.filter(predicate)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, even one the analysis does not use."""
    return df.dropna(how="any")


def strip_column_spaces(df: DataFrame) -> DataFrame:
    """Remove spaces from column names, raising ``ValueError`` if the new names collide."""
    names = [name.replace(" ", "") for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"columns differ only in their spaces: {duplicates}")
    return df.toDF(*names)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's label as ``label_column``."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def collect_repeated_list(item_sql: str, count_sql: str) -> Column:
    """Aggregate items into an ascending array, repeating each ``count_sql`` times after sorting."""
    runs_sql = (
        f"sort_array(collect_list(struct({item_sql} AS item, {count_sql} AS times)))"
    )
    return F.expr(
        f"flatten(transform({runs_sql}, run -> array_repeat(run.item, run.times)))"
    )


def collect_sorted_lists(
    df: DataFrame, key: str, id_column: str, output_column: str
) -> DataFrame:
    """Collect each key's non-null IDs into an ascending array, keeping duplicates.

    ID ranges are collected and sorted in separate tasks, so the final task for a key only has to
    concatenate its sorted ranges.
    """
    ranges = df.groupBy(key, F.shiftright(id_column, 16)).agg(
        F.expr(f"sort_array(collect_list({id_column})) AS ids")
    )
    return ranges.groupBy(key).agg(
        F.expr(f"flatten(sort_array(collect_list(ids))) AS {output_column}")
    )
