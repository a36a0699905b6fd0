"""Strict parsing of numbers and years that arrive as text.

Deliveries carry every value as text. A value counts as a number only when,
after trimming surrounding white space, it reads as a finite decimal (an
exponent is allowed). Comma decimals, empty text, ``NaN`` and ``Infinity`` are
not numbers. Everything here is a built-in Column expression, so parsing stays
inside whole-stage code generation and never raises on malformed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.sqltext import literal, name

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_sql(column_sql: str) -> str:
    """SQL text of :func:`parse_decimal` for a column given by name or expression."""
    value = f"try_cast({column_sql} AS DOUBLE)"
    return (
        f"CASE WHEN {column_sql} RLIKE {literal(DECIMAL_TEXT)} "
        f"AND abs({value}) < double('infinity') THEN {value} END"
    )


def parse_decimal(c: str | Column) -> Column:
    """The text read as a finite double, or null when it is not a number.

    The cast trims surrounding white space itself; the pattern rules out the
    other spellings it would accept (``1.5d``, hexadecimal, ``NaN``, ...).
    """
    if isinstance(c, str):
        return F.expr(decimal_sql(name(c)))
    value = c.try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(c.rlike(DECIMAL_TEXT) & finite, value)


def is_decimal(c: str | Column) -> Column:
    """True when the text is a finite decimal number, false otherwise (never null)."""
    return F.coalesce(parse_decimal(c).isNotNull(), F.lit(False))


def year_sql(column_sql: str) -> str:
    """SQL text of :func:`parse_year` for a column given by name or expression."""
    return f"CASE WHEN {column_sql} RLIKE {literal(FOUR_DIGIT_YEAR)} THEN CAST({column_sql} AS INT) END"


def parse_year(c: str | Column) -> Column:
    """A four-digit year as an integer, else null."""
    if isinstance(c, str):
        return F.expr(year_sql(name(c)))
    return F.when(c.rlike(FOUR_DIGIT_YEAR), c.cast("int"))


def check_year(year: int | str) -> int:
    """Validate a year argument before any data is read."""
    text = str(year)
    if len(text) != 4 or not text.isdigit():
        raise ValueError(f"year must have four digits, got {year!r}")
    return int(text)


def check_year_pair(base_year: int | str, next_year: int | str) -> tuple[int, int]:
    """Validate the two years of a change report: four digits each, base first."""
    base, nxt = check_year(base_year), check_year(next_year)
    if base >= nxt:
        raise ValueError(f"base year {base} must come before next year {nxt}")
    return base, nxt
