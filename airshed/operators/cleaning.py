"""Cleaning of raw statistics rows into readings with a point location.

Each rule is a ``DataFrame -> DataFrame`` filter over the raw text columns.
Comparisons of labels are exact (case and white space matter) and a null in a
tested column drops the row. Numbers are judged by the strict rule of
:mod:`airshed.functions.numbers`, so malformed text drops a row instead of
raising. Nothing here de-duplicates: repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.numbers import (
    check_year,
    check_year_pair,
    decimal_sql,
    is_decimal,
    parse_decimal,
    parse_year,
    year_sql,
)
from airshed.functions.sqltext import literal

CARBON_MONOXIDE = "Carbon monoxide (air)"
MIN_COVERAGE = 90.0

CLEAN_COLUMNS = ["x", "y", "CountryOrTerritory", "ReportingYear", "Pollutant", "AQValue"]
REJECTED_COLUMNS = [
    "CountryOrTerritory",
    "ReportingYear",
    "SamplingPointLocalId",
    "Pollutant",
    "AggregationType",
    "DataCoverage",
    "AQValue",
]
# All that clean readings and rejected rows are made of.
RAW_COLUMNS = [*REJECTED_COLUMNS, "Validity", "Verification", "SamplingPoint_Longitude", "SamplingPoint_Latitude"]

def coverage_ok(min_coverage: float = MIN_COVERAGE) -> Column:
    cov = parse_decimal("DataCoverage")
    return F.coalesce(cov >= F.lit(float(min_coverage)), F.lit(False))


def quality_ok() -> Column:
    return F.coalesce(
        (F.col("Validity") == F.lit("Valid")) & (F.col("Verification") == F.lit("Verified")),
        F.lit(False),
    )


def pollutant_ok(pollutant: str | None = CARBON_MONOXIDE) -> Column:
    """Exact label match; ``None`` keeps every non-null label."""
    if pollutant is None:
        return F.col("Pollutant").isNotNull()
    return F.coalesce(F.col("Pollutant") == F.lit(pollutant), F.lit(False))


def value_ok() -> Column:
    return F.coalesce(parse_decimal("AQValue") > F.lit(0.0), F.lit(False))


def location_ok() -> Column:
    return is_decimal("SamplingPoint_Longitude") & is_decimal("SamplingPoint_Latitude")


def year_ok() -> Column:
    return parse_year("ReportingYear").isNotNull()


def filter_coverage(df: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Rows whose DataCoverage is a number of at least ``min_coverage`` (90 is kept)."""
    return df.where(coverage_ok(min_coverage))


def filter_quality(df: DataFrame) -> DataFrame:
    """Rows that are exactly ``Valid`` and exactly ``Verified``."""
    return df.where((F.col("Validity") == F.lit("Valid")) & (F.col("Verification") == F.lit("Verified")))


def filter_pollutant(df: DataFrame, pollutant: str = CARBON_MONOXIDE) -> DataFrame:
    """Rows of one pollutant label, compared exactly."""
    return df.where(F.col("Pollutant") == F.lit(pollutant))


def filter_positive(df: DataFrame) -> DataFrame:
    """Rows whose AQValue is a finite number greater than zero."""
    return df.where(value_ok())


def with_point(df: DataFrame, lon: str = "SamplingPoint_Longitude", lat: str = "SamplingPoint_Latitude") -> DataFrame:
    """Add ``x`` (longitude) and ``y`` (latitude) as doubles; malformed text gives null."""
    return df.withColumn("x", parse_decimal(lon)).withColumn("y", parse_decimal(lat))


def project_points(df: DataFrame) -> DataFrame:
    """Every row as a typed reading: point, country, year, pollutant and value.

    Malformed numbers and years become null; no row is dropped.
    """
    return df.select(
        parse_decimal("SamplingPoint_Longitude").alias("x"),
        parse_decimal("SamplingPoint_Latitude").alias("y"),
        F.col("CountryOrTerritory"),
        parse_year("ReportingYear").alias("ReportingYear"),
        F.col("Pollutant"),
        parse_decimal("AQValue").alias("AQValue"),
    )


def rejection_reason(pollutant: str | None = CARBON_MONOXIDE, min_coverage: float = MIN_COVERAGE) -> Column:
    """The first cleaning rule a raw row fails, or null when the row is kept."""
    return (
        F.when(~coverage_ok(min_coverage), F.lit("coverage"))
        .when(~quality_ok(), F.lit("quality"))
        .when(~pollutant_ok(pollutant), F.lit("pollutant"))
        .when(~value_ok(), F.lit("value"))
        .when(~location_ok(), F.lit("location"))
        .when(~year_ok(), F.lit("year"))
    )


def keep_condition(pollutant: str | None = CARBON_MONOXIDE, min_coverage: float = MIN_COVERAGE) -> Column:
    """All cleaning rules as a filter condition.

    Exact label comparisons come first so most rows skip the number checks,
    and they are plain equalities (a null drops the row in a filter anyway),
    so they reach the Parquet reader as pushed filters.
    """
    label = "Pollutant IS NOT NULL" if pollutant is None else f"Pollutant = {literal(pollutant)}"
    rules = [
        label,
        "Validity = 'Valid'",
        "Verification = 'Verified'",
        f"({year_sql('ReportingYear')}) IS NOT NULL",
        f"({decimal_sql('DataCoverage')}) >= {float(min_coverage)!r}",
        f"({decimal_sql('AQValue')}) > 0",
        f"({decimal_sql('SamplingPoint_Longitude')}) IS NOT NULL",
        f"({decimal_sql('SamplingPoint_Latitude')}) IS NOT NULL",
    ]
    return F.expr(" AND ".join(rules))


def clean_measurements(
    df: DataFrame,
    pollutant: str | None = CARBON_MONOXIDE,
    min_coverage: float = MIN_COVERAGE,
    extra_columns: list[str] | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Valid, verified, well-covered positive readings of one pollutant with a point.

    Output columns: ``x, y, CountryOrTerritory, ReportingYear (int), Pollutant,
    AQValue (double)`` plus any ``extra_columns`` copied unchanged.
    ``pollutant=None`` keeps every label, each reading keeping its own.
    ``years`` keeps only those reporting years, compared on the raw text (a
    year is four digits, so its text is exact), which lets the scan skip data.
    """
    extra = [F.col(c) for c in (extra_columns or [])]
    if years:
        df = df.where(F.col("ReportingYear").isin([str(check_year(y)) for y in years]))
    return df.where(keep_condition(pollutant, min_coverage)).select(
        parse_decimal("SamplingPoint_Longitude").alias("x"),
        parse_decimal("SamplingPoint_Latitude").alias("y"),
        F.col("CountryOrTerritory"),
        parse_year("ReportingYear").alias("ReportingYear"),
        F.col("Pollutant"),
        parse_decimal("AQValue").alias("AQValue"),
        *extra,
    )


def rejected_measurements(
    df: DataFrame,
    pollutant: str | None = CARBON_MONOXIDE,
    min_coverage: float = MIN_COVERAGE,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows that cleaning drops, with the first rule each one fails as ``reason``."""
    reason = rejection_reason(pollutant, min_coverage)
    return df.select(*(columns or REJECTED_COLUMNS), reason.alias("reason")).where(F.col("reason").isNotNull())


def cleaning_summary(
    df: DataFrame, pollutant: str | None = CARBON_MONOXIDE, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Row counts per country, raw year text and outcome (``kept`` or the rejection reason)."""
    outcome = F.coalesce(rejection_reason(pollutant, min_coverage), F.lit("kept"))
    return (
        df.select("CountryOrTerritory", "ReportingYear", outcome.alias("reason"))
        .groupBy("CountryOrTerritory", "ReportingYear", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def for_year(clean: DataFrame, year: int | str) -> DataFrame:
    """Clean readings of one reporting year; the year must have four digits."""
    y = check_year(year)
    return clean.where(F.col("ReportingYear") == F.lit(y))


def for_years(clean: DataFrame, base_year: int | str, next_year: int | str) -> DataFrame:
    """Clean readings of a base year and a later year."""
    base, nxt = check_year_pair(base_year, next_year)
    return clean.where(F.col("ReportingYear").isin(base, nxt))
