"""Test price and date parsing, country code normalization, strict casts and monetary means."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfworth.functions.money import money_mean, parse_price
from shelfworth.functions.text import (
    normalize_country_code,
    parse_creation_date,
    try_cast_strict,
)
from tests.made_up import create_df


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(df.select("text", expression).collect())


def test_prices_are_rounded_half_up_to_cents(spark):
    expected = {
        "9.99": "9.99",
        " \t9.99\r\n": "9.99",
        "12.495": "12.50",
        "1.005": "1.01",
        "-0.005": "-0.01",
        "0.0049": "0",
        "+.5": "0.50",
        "5.": "5",
        "1E2": "100",
        "0e999": "0",
        "1e-999999999": "0",
        "9999999999.99": "9999999999.99",
    }
    prices = evaluate_expression(spark, parse_price("text"), expected)
    assert prices == {text: Decimal(price) for text, price in expected.items()}


def test_invalid_prices_parse_to_null(spark):
    invalid = [
        None,
        "",
        "NULL",
        "Free",
        "4,99",
        "$9",
        "NaN",
        "Infinity",
        "1d",
        "１２",
        "\x0b1",
        "1 2",
    ]
    too_large = ["9999999999.995", "1e10", "1e99999999999"]
    assert set(
        evaluate_expression(spark, parse_price("text"), invalid + too_large).values()
    ) == {None}


def test_creation_date_requires_valid_date_prefix(spark):
    valid = ["2012-02-29", " 2012-02-29 10:00:00 ", "2012-02-29T25:61"]
    invalid = [
        None,
        "NULL",
        "2013-02-29",
        "0000-00-00",
        "0000-01-01",
        "2012-2-9",
        "\t2012-02-29",
    ]
    dates = evaluate_expression(spark, parse_creation_date("text"), valid + invalid)
    assert dates == dict.fromkeys(valid, date(2012, 2, 29)) | dict.fromkeys(invalid)


def test_country_codes_are_trimmed_and_uppercased(spark):
    expected = {" us ": "US", "Åx": "ÅX", "é": "É", "\tde": "\tDE", " ": "", None: None}
    assert (
        evaluate_expression(spark, normalize_country_code("text"), expected) == expected
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("int", {"-7": -7, "007": 7}, ["2147483648", "+1", " 1", "1\n", "1.0", ""]),
        (
            "bigint",
            {"70000000000000001": 70000000000000001},
            ["9223372036854775808", "n/a"],
        ),
        ("double", {"2.5": 2.5, "-3": -3.0}, ["NaN", "1d", "2.5 "]),
        (
            "timestamp_ntz",
            {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)},
            [
                "2021-03-14",
                "0000-00-00 00:00:00",
                "2021-02-30 00:00:00",
                "2021-01-01 24:00:00",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_valid_literals(spark, kind, valid, invalid):
    values = evaluate_expression(
        spark, try_cast_strict(F.col("text"), kind), [*valid, *invalid]
    )
    assert values == valid | dict.fromkeys(invalid)


def test_money_mean_returns_identical_doubles_for_equal_means(spark):
    rows = [(Decimal("9.99") * n, n) for n in range(99)]
    totals_df = create_df(spark, "total decimal(18,2), n bigint", rows)
    means_df = totals_df.select(money_mean(F.col("total"), F.col("n")))
    assert {mean for (mean,) in means_df.collect()} == {None, 9.99}
