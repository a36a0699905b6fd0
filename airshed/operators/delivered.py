"""Delivered statistics CSV files, held as one row per text line, parsed by header.

Every file's first line is its header; its column order differs between
files, some files carry extra columns and a few lack one. Fields are
comma-separated with double-quote quoting (``""`` inside quotes is one
quote). A byte-order mark and a trailing carriage return are removed from
every line. A data line that is empty is skipped; one that leaves a quote
open or whose field count differs from the header's is malformed and goes to
quarantine instead of the parsed table.

Data lines meet their file's header through an equi-join on the file name.
Header rows are one per file; a very large file becomes a hot key that
adaptive execution splits, so no file is ever parsed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.numbers import parse_decimal, parse_year

# Columns the jobs need, in the order files are checked for them.
REQUIRED_COLUMNS = [
    "CountryOrTerritory",
    "ReportingYear",
    "SamplingPoint_Latitude",
    "SamplingPoint_Longitude",
    "Pollutant",
    "Validity",
    "Verification",
    "DataCoverage",
    "AQValue",
]

# Stretches without quotes or commas and stretches in quotes, which may hold commas, in any order.
# Possessive repeats never step back, so a line's length is not limited by the matcher's stack.
FIELD = r'(?:[^,"]++|"[^"]*+")*+'
QUOTED_FIELD = r'^"(?:[^"]++|"")*+"\z'
WELL_FORMED_LINE = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+$"
_FIELD_AFTER_COMMA = rf",({FIELD})"

def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """array<string> of raw field texts (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field text, for a field in quotes without them and with doubled quotes undone; empty is null.

    A field with quotes only around a part of it is text as it stands.
    """
    inner = F.when(
        field.rlike(QUOTED_FIELD), F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    ).otherwise(field)
    return F.when(inner != F.lit(""), inner)


def _lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", F.col("line"), clean_line(F.col("line")).alias("_text"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names in file order."""
    return (
        _lines(lines)
        .where(F.col("line_no") == 1)
        .select("file_name", F.transform(split_fields(F.col("_text")), lambda f: F.coalesce(unquote(f), F.lit(""))).alias("_header"))
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every data line that isn't empty, with its file's header and what is wrong with it (``problem``), if anything."""
    data = _lines(lines).where((F.col("line_no") > 1) & (F.col("_text") != F.lit("")))
    with_header = data.join(headers(lines), "file_name", "left")
    fields = split_fields(F.col("_text"))
    problem = (
        F.when(F.col("_header").isNull(), F.lit("no_header"))
        .when(~F.col("_text").rlike(WELL_FORMED_LINE), F.lit("open_quote"))
        .when(F.size(fields) != F.size("_header"), F.lit("field_count"))
    )
    return with_header.select("file_name", "line_no", "line", "_header", problem.alias("problem"))


def parse_report_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Well-formed data lines as text columns found by header name (missing column: null)."""
    return parse_judged(judge_lines(lines), columns)


def parse_judged(judged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """:func:`parse_report_lines` for lines that are judged already."""
    wanted = columns or REQUIRED_COLUMNS
    with_fields = judged.where(F.col("problem").isNull()).select(
        "file_name", "line_no", "_header", F.transform(split_fields(clean_line(F.col("line"))), unquote).alias("_fields")
    )

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        return F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int"))).alias(name)

    return with_fields.select("file_name", "line_no", *[field(c) for c in wanted])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: data lines that cannot be parsed, with file, line number, text and reason."""
    return malformed_judged(judge_lines(lines))


def malformed_judged(judged: DataFrame) -> DataFrame:
    """:func:`malformed_lines` for lines that are judged already."""
    return judged.where(F.col("problem").isNotNull()).select(
        "file_name", "line_no", "line", F.col("problem").alias("reason")
    )


def report_file_validation(lines: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Per file: required columns its header lacks, non-empty data lines and malformed ones.

    ``judged`` is the result of :func:`judge_lines`, where it is there already.
    """
    counts = (judge_lines(lines) if judged is None else judged).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("problem").isNotNull(), 1)).alias("bad_lines"),
    )
    files = lines.select("file_name").distinct()
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.coalesce(F.array_contains(F.col("_header"), c), F.lit(False)))
    return (
        files.join(headers(lines), "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            missing.alias("missing_columns"),
            F.coalesce(F.col("data_lines"), F.lit(0)).alias("data_lines"),
            F.coalesce(F.col("bad_lines"), F.lit(0)).alias("bad_lines"),
        )
    )


def typed_deliveries(parsed: DataFrame) -> DataFrame:
    """Parsed text typed for storage; malformed values become null, no row is dropped."""
    return parsed.select(
        "file_name",
        "line_no",
        "CountryOrTerritory",
        parse_year("ReportingYear").alias("ReportingYear"),
        parse_decimal("SamplingPoint_Longitude").alias("x"),
        parse_decimal("SamplingPoint_Latitude").alias("y"),
        "Pollutant",
        "Validity",
        "Verification",
        parse_decimal("DataCoverage").alias("DataCoverage"),
        parse_decimal("AQValue").alias("AQValue"),
    )
