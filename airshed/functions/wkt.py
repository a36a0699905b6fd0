"""WKT text to nested coordinate arrays, with built-in Spark expressions only.

A boundary becomes ``array<array<array<array<double>>>>``: a list of polygons,
each a list of rings (outer ring first, then holes), each a list of ``[x, y]``
vertices in text order with the closing vertex kept. ``POLYGON`` gives one
polygon and ``MULTIPOLYGON`` keeps its parts in order. Spacing around brackets
and commas is free and the type word is case-insensitive.

Parsing checks the bracket skeleton, splits the text into polygons and rings,
and reads each ring as one flat array of numbers with a single array cast.
Every step is a plain regular expression over a piece of text or a cast, so
boundaries of tens of kilobytes need no backtracking across the whole string
and no expression runs per number. The expressions are written as SQL text
(see :mod:`airshed.functions.sqltext`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.numbers import DECIMAL_TEXT
from airshed.functions.sqltext import literal, name

# Characters a ring's coordinate list may contain.
RING_CHARACTERS = r"^[0-9eE+\-.\s,]+$"
# Bracket skeletons of the two supported types once all other characters are removed.
POLYGON_SKELETON = r"^\((?:\(\))+\)$"
MULTIPOLYGON_SKELETON = r"^\((?:\((?:\(\))+\))+\)$"
# Any geometry text: a type word followed by a bracketed body.
GENERIC_WKT = r"(?s)^\s*[A-Za-z]+\s*\(.*\)\s*$"
TYPE_WORD = r"^\s*([A-Za-z]+)"
BODY = r"(?s)^\s*[A-Za-z]+\s*(\(.*\))\s*$"
# Inside of a MULTIPOLYGON body and of a POLYGON body, without their enclosing brackets.
MULTI_CORE = r"(?s)^\(\s*\(\s*\((.*)\)\s*\)\s*\)$"
SINGLE_CORE = r"(?s)^\(\s*\((.*)\)\s*\)$"
POLYGON_SEPARATOR = r"\)\s*\)\s*,\s*\(\s*\("
RING_SEPARATOR = r"\)\s*,\s*\("
TRIM = r"^\s+|\s+$"
COORDINATE_PAIR = r"^\s*+\S++\s++\S++\s*+$"
NUMBER_SEPARATOR = r"\s*,\s*|\s+"

SUPPORTED_TYPES = ("POLYGON", "MULTIPOLYGON")

GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def _type_sql(w: str) -> str:
    return f"upper(regexp_extract({w}, {literal(TYPE_WORD)}, 1))"


def _body_sql(w: str) -> str:
    return f"regexp_extract({w}, {literal(BODY)}, 1)"


def _skeleton_sql(w: str) -> str:
    return f"regexp_replace({_body_sql(w)}, '[^()]', '')"


def _parts_sql(w: str) -> str:
    """array<array<struct<chars_ok, pairs, nums>>>: each ring read as one flat number array.

    ``chars_ok``: only digits, signs, points, exponents, white space and
    commas; ``pairs``: two tokens between commas throughout; ``nums``: every
    number in order, null where a token is not a number.
    """
    body = _body_sql(w)
    polygons = (
        f"CASE WHEN {_type_sql(w)} = 'MULTIPOLYGON' "
        f"THEN split(regexp_extract({body}, {literal(MULTI_CORE)}, 1), {literal(POLYGON_SEPARATOR)}) "
        f"ELSE array(regexp_extract({body}, {literal(SINGLE_CORE)}, 1)) END"
    )
    tokens = f"split(regexp_replace(r, {literal(TRIM)}, ''), {literal(NUMBER_SEPARATOR)})"
    ring = (
        f"named_struct('chars_ok', r RLIKE {literal(RING_CHARACTERS)}, "
        f"'pairs', forall(split(r, ','), v -> v RLIKE {literal(COORDINATE_PAIR)}), 'nums', try_cast({tokens} AS ARRAY<DOUBLE>))"
    )
    return f"transform({polygons}, p -> transform(split(p, {literal(RING_SEPARATOR)}), r -> {ring}))"


def _geometry_sql(parts: str) -> str:
    pairs = (
        "CASE WHEN size(r.nums) >= 2 THEN transform(sequence(0, CAST(size(r.nums) / 2 AS INT) - 1), "
        "i -> slice(r.nums, i * 2 + 1, 2)) ELSE CAST(array() AS ARRAY<ARRAY<DOUBLE>>) END"
    )
    return f"transform({parts}, p -> transform(p, r -> {pairs}))"


def _problem_sql(w: str, kind: str, skeleton: str, parts: str, geometry: str) -> str:
    shape_ok = (
        f"CASE WHEN {kind} = 'POLYGON' THEN {skeleton} RLIKE {literal(POLYGON_SKELETON)} "
        f"WHEN {kind} = 'MULTIPOLYGON' THEN {skeleton} RLIKE {literal(MULTIPOLYGON_SKELETON)} END"
    )
    ring_ok = (
        "r.chars_ok AND r.pairs AND size(array_compact(r.nums)) = size(r.nums) "
        "AND array_max(r.nums) < double('infinity') AND array_min(r.nums) > double('-infinity')"
    )
    numbers_ok = f"forall(flatten({parts}), r -> {ring_ok})"
    rings = f"flatten({geometry})"
    unclosed = f"exists({rings}, r -> NOT (get(r, 0) <=> get(r, size(r) - 1)))"
    short = f"exists({rings}, r -> size(r) < 4)"
    types = ", ".join(literal(t) for t in SUPPORTED_TYPES)
    return (
        f"CASE WHEN {w} IS NULL OR NOT {w} RLIKE {literal(GENERIC_WKT)} THEN 'syntax' "
        f"WHEN NOT {kind} IN ({types}) THEN 'type' "
        f"WHEN NOT coalesce({shape_ok}, false) OR NOT coalesce({numbers_ok}, false) THEN 'syntax' "
        f"WHEN {unclosed} THEN 'unclosed' "
        f"WHEN {short} THEN 'short' END"
    )


def wkt_type(wkt: str) -> Column:
    """Upper-case geometry type word of a WKT column, or empty text when there is none."""
    return F.expr(_type_sql(name(wkt)))


def parse_geometry(wkt: str) -> Column:
    """Nested polygon arrays of a WKT column holding POLYGON/MULTIPOLYGON text.

    The result is only meaningful where :func:`wkt_problem` is null; callers
    either fail on a problem (see ``operators.regions``) or report it.
    """
    return F.expr(_geometry_sql(_parts_sql(name(wkt))))


def wkt_problem(wkt: str) -> Column:
    """First reason the text cannot serve as a region boundary, or null.

    Reasons, checked in this order: ``syntax`` (not well-formed geometry text
    with numeric pairs), ``type`` (well-formed text of a type other than
    POLYGON or MULTIPOLYGON), ``unclosed`` (a ring whose last vertex differs
    from its first) and ``short`` (a ring of fewer than four vertices,
    counting the closing one).
    """
    w = name(wkt)
    parts = _parts_sql(w)
    return F.expr(_problem_sql(w, _type_sql(w), _skeleton_sql(w), parts, _geometry_sql(parts)))


def parse_checked(df: DataFrame, wkt_col: str = "WKT") -> DataFrame:
    """Add ``geometry`` and ``wkt_problem`` columns, parsing each boundary once.

    The text is split in one projection and typed in the next, so the costly
    splitting is not repeated for each check.
    """
    w = name(wkt_col)
    staged = df.select(
        "*",
        F.expr(_type_sql(w)).alias("_wkt_kind"),
        F.expr(_skeleton_sql(w)).alias("_wkt_skeleton"),
        F.expr(_parts_sql(w)).alias("_wkt_parts"),
    )
    typed = staged.select("*", F.expr(_geometry_sql("_wkt_parts")).alias("geometry"))
    checked = typed.select(
        "*", F.expr(_problem_sql(w, "_wkt_kind", "_wkt_skeleton", "_wkt_parts", "geometry")).alias("wkt_problem")
    )
    return checked.drop("_wkt_kind", "_wkt_skeleton", "_wkt_parts")


def parse_point(wkt: str | Column) -> Column:
    """``struct<x double, y double>`` from ``POINT (x y)`` text, null otherwise."""
    w = F.col(wkt) if isinstance(wkt, str) else wkt
    m = r"(?i)^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"
    x_txt = F.regexp_extract(w, m, 1)
    y_txt = F.regexp_extract(w, m, 2)
    ok = x_txt.rlike(DECIMAL_TEXT) & y_txt.rlike(DECIMAL_TEXT)
    return F.when(
        ok, F.struct(x_txt.cast("double").alias("x"), y_txt.cast("double").alias("y"))
    )
