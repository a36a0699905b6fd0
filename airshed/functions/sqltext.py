"""Helpers for writing column expressions as Spark SQL text.

Large expressions with nested lambda functions are cheaper to hand to Spark
as one SQL string than to assemble call by call from Python.
"""

from __future__ import annotations


def literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name(column: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + column.replace("`", "``") + "`"
