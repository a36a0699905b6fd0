"""Named queries over the raw statistics table: filters, cleaning and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import cleaning as cl
from airshed.operators import deliveries as dl
from airshed.operators.deliveries import SNAPSHOT_COLUMNS
from airshed.operators.containment import containment_join
from airshed.operators.regions import point_cells as grid_counts
from airshed.operators.reports import region_stats
from airshed.jobs.tables import write_latest_snapshot
from airshed.plans import common
from airshed.session import scratch_path

RAW_FILTER_COLUMNS = ["CountryOrTerritory", "ReportingYear", "SamplingPointLocalId", "Pollutant", "AggregationType"]


def filter_coverage(spark: SparkSession, data_dir: str, min_coverage: float = cl.MIN_COVERAGE) -> DataFrame:
    """Statistics rows whose data coverage is a number of at least 90."""
    return cl.filter_coverage(common.statistics(spark, data_dir), min_coverage).select(
        *RAW_FILTER_COLUMNS, "DataCoverage", "AQValue"
    )


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows that are exactly valid and verified."""
    return cl.filter_quality(common.statistics(spark, data_dir)).select(
        *RAW_FILTER_COLUMNS, "Validity", "Verification", "AQValue"
    )


def filter_pollutant(spark: SparkSession, data_dir: str, pollutant: str = cl.CARBON_MONOXIDE) -> DataFrame:
    """Statistics rows of one pollutant label, carbon monoxide by default."""
    return cl.filter_pollutant(common.statistics(spark, data_dir), pollutant).select(*RAW_FILTER_COLUMNS, "AQValue")


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows whose value is a finite positive number."""
    return cl.filter_positive(common.statistics(spark, data_dir)).select(*RAW_FILTER_COLUMNS, "AQValue")


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statistics row as a typed reading with its point."""
    return cl.project_points(common.statistics(spark, data_dir))


def clean_measurements(spark: SparkSession, data_dir: str, pollutant: str = cl.CARBON_MONOXIDE,
                       min_coverage: float = cl.MIN_COVERAGE) -> DataFrame:
    """Clean readings of one pollutant with a point location."""
    return common.clean(spark, data_dir, pollutant, min_coverage)


def filter_year(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Clean readings of one reporting year."""
    return cl.for_year(common.clean(spark, data_dir), year)


def filter_years(spark: SparkSession, data_dir: str, base_year: int | str = 2018, next_year: int | str = 2019) -> DataFrame:
    """Clean readings of a base year and a later year."""
    return cl.for_years(common.clean(spark, data_dir), base_year, next_year)


REJECTED_COLUMNS = [*RAW_FILTER_COLUMNS, "DataCoverage", "AQValue", "reason"]


def rejected_measurements(spark: SparkSession, data_dir: str, pollutant: str = cl.CARBON_MONOXIDE,
                          min_coverage: float = cl.MIN_COVERAGE) -> DataFrame:
    """Rows that cleaning drops, written to a quarantine table (one folder per reason) and read back."""
    path = scratch_path(spark, "quarantine")
    rejected = cl.rejected_measurements(common.statistics(spark, data_dir), pollutant, min_coverage)
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*REJECTED_COLUMNS)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected row counts per country, year and reason."""
    return cl.cleaning_summary(common.statistics(spark, data_dir))


def point_cells(spark: SparkSession, data_dir: str, cell_size: float = 4.0) -> DataFrame:
    """Clean reading counts per square grid cell."""
    return grid_counts(common.clean(spark, data_dir), cell_size)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once with identical content, with their copies."""
    return dl.exact_duplicate_rows(common.statistics(spark, data_dir))


def latest_delivery_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every statistic, stored as a table clustered by the statistic key and read back."""
    path = scratch_path(spark, "snapshot")
    snapshot = dl.latest_delivery_snapshot(common.statistics(spark, data_dir))
    write_latest_snapshot(snapshot, path)
    return spark.read.schema(snapshot.schema).parquet(path).select(*SNAPSHOT_COLUMNS)


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics delivered again with a different value, and how many days later."""
    return dl.late_corrections(common.statistics(spark, data_dir))


def region_stats_current(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Region statistics on the latest delivery of each statistic only."""
    current = dl.latest_delivery_snapshot(common.statistics(spark, data_dir))
    readings = cl.for_year(cl.clean_measurements(current), year)
    return region_stats(containment_join(readings, common.region_index(spark, data_dir)))
