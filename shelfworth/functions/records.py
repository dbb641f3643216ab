"""Column expressions for parsing SQL ``INSERT`` lines and their records.

A record is a comma-separated list of fields. A field is either unquoted or a single-quoted string
in which quotes are doubled or backslash-escaped. The patterns never backtrack, so matching takes
linear time and constant stack space on lines of any length.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfworth.functions.text import WHITE_SPACE

# Java runs a greedy class inside an atomic group about twice as fast as a possessive class.
_FIELD = r"(?>[^',()]+|'(?>[^'\\]*)(?:(?:\\(?s:.)|'')[^'\\]*)*+')"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_INSERT_PREFIX = r"\AINSERT INTO `[^`]*+` VALUES "
_CONTROL_CHARACTERS = {"n": "\n", "r": "\r", "t": "\t"}


def is_insert_start(line: Column) -> Column:
    """Check whether the line starts an ``INSERT`` statement, even a malformed one."""
    return line.startswith("INSERT INTO")


def is_complete_insert(line: Column) -> Column:
    """Check whether the line is one complete ``INSERT`` with well-formed tuples."""
    return line.rlike(
        rf"{_INSERT_PREFIX}\({_RECORD}\)(?:,\({_RECORD}\))*+;{WHITE_SPACE}\z"
    )


def extract_records(line: Column) -> Column:
    """Extract the text inside each tuple of a complete ``INSERT`` statement."""
    return F.regexp_extract_all(
        line, F.lit(rf"(?:{_INSERT_PREFIX}|\G,)\(({_RECORD})\)"), 1
    )


def first_field(record: Column) -> Column:
    """Extract a record's first field without decoding it."""
    return F.regexp_extract(record, rf"\A{_FIELD}", 0)


def fits(record: Column, num_fields: int) -> Column:
    """Check that a record has ``num_fields`` fields and starts with an unquoted numeric ID."""
    return record.rlike(rf"\A[0-9]{{1,18}}(?:,{_FIELD}){{{num_fields - 1}}}+\z")


def may_contain_line_break(record: Column) -> Column:
    """Check whether ``decode_fields`` could yield a line break; false positives are possible."""
    return reduce(or_, map(record.contains, ("\n", "\r", "\\n", "\\r")))


def decode_fields(record: Column) -> Column:
    """Split a record into unquoted, unescaped strings, mapping an unquoted ``NULL`` to null."""
    return F.transform(F.regexp_extract_all(record, F.lit(_FIELD), 0), _decode_field)


def _decode_field(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(~field.startswith("'"), F.when(field != "NULL", field))
        .when(field.contains("\\") | field.contains("''"), _unescape(unquoted))
        .otherwise(unquoted)
    )


def _unescape(text: Column) -> Column:
    for letter, character in _CONTROL_CHARACTERS.items():
        # A letter is escaped only when preceded by an odd number of backslashes.
        text = F.regexp_replace(
            text, rf"(?<!\\)((?:\\\\)*+)\\{letter}", "$1" + character
        )
    return F.regexp_replace(text, r"(?s)\\(.)|'(')", "$1$2")
