"""Table-writing jobs run over the tables of a data folder.

Each function writes into fresh folders under the session's shared
checkpoint folder and returns what the job stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import history as history_jobs
from airshed.jobs import maps as map_jobs
from airshed.jobs import reports as report_jobs
from airshed.jobs import tables as table_jobs
from airshed.plans import reports as report_plans
from airshed.session import scratch_path
from airshed.sources.sinks import read_report_csv, show_report, write_report_csv
from airshed.sources.tables import FEATURES, MEASUREMENTS, REGIONS, REPORT_LINES, table_path


def write_report_csv_roundtrip(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Region statistics written as a CSV report folder and read back by header."""
    out = scratch_path(spark, "report")
    write_report_csv(report_plans.region_stats(spark, data_dir, year), out)
    return read_report_csv(spark, out, report_jobs.STATS_SCHEMA)


def geojson_region_stats_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Region statistics with boundaries read from GeoJSON features, written as CSV and read back."""
    return report_jobs.run_geojson_region_stats(
        spark, table_path(data_dir, FEATURES), table_path(data_dir, MEASUREMENTS), scratch_path(spark, "geojson-stats"), year
    )


def region_stats_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region statistics of every year, stored as a table partitioned by year."""
    return table_jobs.run_region_stats_history(
        spark, table_path(data_dir, REGIONS), table_path(data_dir, MEASUREMENTS), scratch_path(spark, "history")
    )


def region_stats_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's yearly average and its change against the year before, stored beside the yearly statistics."""
    base = scratch_path(spark, "history-changes")
    return history_jobs.run_history_changes(
        spark, table_path(data_dir, REGIONS), table_path(data_dir, MEASUREMENTS), f"{base}/history", f"{base}/changes"
    )


def region_map_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """A year's statistics as GeoJSON files, each region's boundary carrying its figures."""
    return map_jobs.run_region_map(
        spark, table_path(data_dir, FEATURES), table_path(data_dir, MEASUREMENTS), scratch_path(spark, "region-map"), year
    )


def ingest_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines as a typed table, with malformed lines in quarantine and a report on each file."""
    base = scratch_path(spark, "ingest")
    lines = table_path(data_dir, REPORT_LINES)
    return table_jobs.run_ingest_deliveries(spark, lines, f"{base}/table", f"{base}/quarantine", f"{base}/files")


def delivered_files_region_stats_job(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Region statistics straight from delivered CSV lines, written as CSV and read back."""
    base = scratch_path(spark, "delivered-stats")
    return table_jobs.run_delivered_files_region_stats(
        spark, table_path(data_dir, REPORT_LINES), table_path(data_dir, REGIONS), f"{base}/report", year,
        quarantine=f"{base}/quarantine",
    )


def show_report_console(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Show the region statistics of a year on the console (1000 rows, untruncated)."""
    stats = report_plans.region_stats(spark, data_dir, year)
    show_report(stats, 1000, sort_by=["CountryOrTerritory", "NUTS_ID"])
    return stats
