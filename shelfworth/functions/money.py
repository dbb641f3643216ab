"""Exact arithmetic for monetary amounts.

Floating-point sums depend on the order of addition, so equal net worths could compare unequal.
Ownership rows are therefore summed per player as integer cents, the fastest exact type, and
aggregations across players use decimals to avoid overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.text import DECIMAL_NUMBER, WHITE_SPACE

PRICE_TYPE = "decimal(12,2)"
MONEY_TYPE = "decimal(18,2)"


def parse_price(column: str) -> Column:
    """Parse a price as a decimal rounded half up to cents; null if non-numeric or out of range."""
    pattern = rf"\A{WHITE_SPACE}({DECIMAL_NUMBER}){WHITE_SPACE}\z"
    number = F.regexp_extract(F.col(column).cast("string"), pattern, 1)
    # Even try_cast raises on an exponent such as 1e-999999999, so check the magnitude first.
    magnitude = F.abs(number.try_cast("double"))
    return F.when(magnitude < 0.001, 0).when(
        magnitude < 1e10, number.try_cast(PRICE_TYPE)
    )


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.expr("0.01BD")).cast(MONEY_TYPE)


def money_mean(total: Column, count: Column) -> Column:
    """Average a decimal total with a single division, so equal means yield identical doubles."""
    return F.try_divide((total * 100).cast("double"), count * 100)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply this last, after all sums are computed."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
