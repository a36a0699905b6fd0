"""Readers for the measurement and boundary inputs.

Inputs are read by column name, never by position: CSV exports carry a header
whose column order differs between deliveries, so every column is read as
text and typed later by the cleaning step. Parquet inputs are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEASUREMENTS = "aq_statistics"
REPORT_LINES = "aq_report_lines"
STATION_REGISTER = "aq_station_register"
REGIONS = "nuts_regions"
FEATURES = "nuts_features"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line; every column is text, found by name.

    Quoted fields may hold commas (WKT boundaries do) and doubled quotes.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a job input by its format: Parquet for ``.parquet`` paths, else CSV with header."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv_with_header(spark, path)


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Raw air-quality statistics (all columns as delivered)."""
    return read_input(spark, path)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Region boundaries with at least ``NUTS_ID`` and ``WKT`` columns."""
    return read_input(spark, path)
