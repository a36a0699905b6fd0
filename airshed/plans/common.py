"""Shared steps of the named queries: loading the tables and building joined readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import CARBON_MONOXIDE, MIN_COVERAGE, clean_measurements
from airshed.operators.containment import RegionIndex, build_region_index, containment_join
from airshed.sources.tables import FEATURES, MEASUREMENTS, REGIONS, REPORT_LINES, read_table


def statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw air-quality statistics table of the folder."""
    return read_table(spark, data_dir, MEASUREMENTS)


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region boundaries (WKT) table of the folder."""
    return read_table(spark, data_dir, REGIONS)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region boundaries as GeoJSON feature strings."""
    return read_table(spark, data_dir, FEATURES)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV files of the folder, one row per text line."""
    return read_table(spark, data_dir, REPORT_LINES)


def clean(spark: SparkSession, data_dir: str, pollutant: str | None = CARBON_MONOXIDE,
          min_coverage: float = MIN_COVERAGE, extra_columns: list[str] | None = None,
          years: list[int] | None = None) -> DataFrame:
    """Clean readings of the folder's statistics (see ``operators.cleaning.clean_measurements``)."""
    return clean_measurements(statistics(spark, data_dir), pollutant, min_coverage, extra_columns, years)


_INDEXES: dict[tuple, RegionIndex] = {}


def _file_identity(df: DataFrame) -> tuple:
    """Paths, sizes and modification times of the files behind a file-based DataFrame."""
    files = df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    ).distinct()
    return tuple(sorted((r["path"], r["size"], str(r["modified"])) for r in files.collect()))


def region_index(spark: SparkSession, data_dir: str, region_columns: tuple[str, ...] = ("NUTS_ID",)) -> RegionIndex:
    """The region index of the folder's boundaries, built once per session and boundary files.

    Boundaries change rarely while many reports run over them, so a built
    (checkpointed) index is reused by later queries of the same application
    as long as the boundary files keep their size and modification time.
    """
    table = regions(spark, data_dir)
    key = (spark.sparkContext.applicationId, _file_identity(table), tuple(region_columns))
    if key not in _INDEXES:
        _INDEXES[key] = build_region_index(table, region_columns=region_columns)
    return _INDEXES[key]


def joined(spark: SparkSession, data_dir: str, pollutant: str | None = CARBON_MONOXIDE,
           extra_columns: list[str] | None = None) -> DataFrame:
    """Clean readings of all years matched to the regions containing them."""
    return containment_join(clean(spark, data_dir, pollutant, extra_columns=extra_columns),
                            region_index(spark, data_dir))
