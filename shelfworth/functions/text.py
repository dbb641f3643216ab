"""Strict parsing and normalization of the crawl's free-text fields."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t\r\n]*+"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"-?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Spark's casts accept padding, fractions and partial dates, so text must also match these patterns.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": DECIMAL_NUMBER,
    "decimal": r"[+-]?[0-9]++(?:\.[0-9]*+)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_TIME}",
}


def try_cast_strict(text: Column, kind: str) -> Column:
    """Cast text to the SQL type ``kind``; null unless it is a valid value in the exact format."""
    if kind == "string":
        return text
    pattern = _TYPE_PATTERNS.get(kind.partition("(")[0])
    if pattern is None:
        raise ValueError(
            f"cannot read text as {kind}; use string or one of {sorted(_TYPE_PATTERNS)}"
        )
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))


def typed_csv(text: Column, kind: str) -> Column:
    """Cast like ``try_cast_strict``, also accepting ISO ``T`` separators and fractional seconds."""
    if kind != "timestamp_ntz":
        return try_cast_strict(text, kind)
    return F.when(
        text.rlike(rf"\A{_DATE}[ T]{_TIME}(?:\.[0-9]++)?\z"), text.try_cast(kind)
    )


def parse_creation_date(column: str) -> Column:
    """Parse the date prefix of an account creation timestamp; null if it is not a valid date."""
    return try_cast_strict(
        F.expr(f"left(trim(CAST(`{column}` AS STRING)), 10)"), "date"
    )


def normalize_country_code(column: str) -> Column:
    """Trim and uppercase a country code."""
    code = F.trim(column)
    # Spark's upper takes a second or more on first use to load case tables ASCII does not need.
    is_ascii = F.octet_length(code) == F.length(code)
    uppercased = F.translate(code, ascii_lowercase, ascii_uppercase)
    return F.when(is_ascii, uppercased).otherwise(F.upper(code))


def genre_label(column: str) -> Column:
    """Convert a genre to a column name by removing spaces; a missing genre becomes ``"null"``."""
    return F.expr(f"coalesce(replace(`{column}`, ' ', ''), 'null')")


def normalize_studio_name(column: str) -> Column:
    """Trim a developer or publisher name and lowercase its ASCII letters."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)
