"""Batch jobs that maintain tables and can be rerun safely.

* ``region_stats_history``: region statistics of every reporting year in a
  year-partitioned table. Each run replaces exactly the partitions it
  computes (dynamic partition overwrite), so a rerun or a restart after a
  stop leaves the same table as one clean run.
* ``ingest_deliveries``: delivered CSV lines parsed by header into a typed
  table partitioned by year, malformed lines into a quarantine table and a
  per-file report of missing columns. Lines already present (by file name and
  line number) are skipped, so rerunning over the same files, or restarting
  after a stop, adds no line twice. Each run's append is one atomic job commit.
* ``delivered_files_region_stats``: region statistics straight from delivered
  CSV lines: parse by header, clean, match to regions, aggregate, write CSV.
* ``latest_snapshot``: the current row of every statistic, written as a new
  table clustered and sorted by the statistic key.
* ``clean``: clean readings and quarantined rejects of a raw statistics table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numbers import check_year
from airshed.operators import delivered
from airshed.operators import reports as rep
from airshed.operators.cleaning import clean_measurements, for_year, rejected_measurements
from airshed.operators.containment import build_region_index, containment_join
from airshed.operators.deliveries import STATISTIC_KEY, latest_delivery_snapshot
from airshed.sources.sinks import append_new, read_report_csv, write_partitioned, write_report_csv
from airshed.sources.tables import read_measurements, read_regions

HISTORY_COLUMNS = ["ReportingYear", "CountryOrTerritory", "NUTS_ID", "avg_pollution", "min_pollution", "max_pollution"]
LINE_KEY = ["file_name", "line_no"]
INGESTED_SCHEMA = (
    "file_name string, line_no bigint, CountryOrTerritory string, ReportingYear int, x double, y double, "
    "Pollutant string, Validity string, Verification string, DataCoverage double, AQValue double"
)


def region_stats_history(regions: DataFrame, measurements: DataFrame) -> DataFrame:
    """Region statistics of every year present among clean readings."""
    joined = containment_join(clean_measurements(measurements), build_region_index(regions.select("NUTS_ID", "WKT")))
    return rep.region_stats_by(joined, "ReportingYear", "CountryOrTerritory", "NUTS_ID").select(*HISTORY_COLUMNS)


def run_region_stats_history(spark: SparkSession, regions_path: str, measurements_path: str, table: str) -> DataFrame:
    """Recompute all years and replace their partitions of ``table``; return the table."""
    stats = region_stats_history(read_regions(spark, regions_path), read_measurements(spark, measurements_path))
    write_partitioned(stats, table, ["ReportingYear"], mode="overwrite")
    # A row without a region marks a year that has no statistics any more.
    return spark.read.schema(stats.schema).parquet(table).where("NUTS_ID is not null").select(*HISTORY_COLUMNS)


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, file_report: str | None = None) -> None:
    """Parse delivered lines into ``table`` and ``quarantine``; skip lines already stored."""
    typed = delivered.typed_deliveries(delivered.parse_report_lines(lines))
    append_new(spark, typed, table, LINE_KEY, ["ReportingYear"])
    append_new(spark, delivered.malformed_lines(lines), quarantine, LINE_KEY, [])
    if file_report is not None:
        # One report per run, appended with the run's time, so earlier reports stay.
        report = delivered.report_file_validation(lines).withColumn("checked_at", F.current_timestamp())
        report.write.mode("append").parquet(file_report)


def run_ingest_deliveries(spark: SparkSession, lines_path: str, table: str, quarantine: str,
                          file_report: str | None = None) -> DataFrame:
    """Ingest a table of delivered CSV lines (``file_name, line_no, line``); return the typed table."""
    ingest_lines(spark, spark.read.parquet(lines_path), table, quarantine, file_report)
    return read_ingested(spark, table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed table; it has no rows while no line could be parsed."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table).select(
        "file_name", "line_no", "CountryOrTerritory", "ReportingYear", "x", "y", "Pollutant",
        "Validity", "Verification", "DataCoverage", "AQValue",
    )


def delivered_files_region_stats(lines: DataFrame, regions: DataFrame, year: int = 2019) -> DataFrame:
    """Region statistics of one year computed straight from delivered CSV lines."""
    y = check_year(year)
    parsed = delivered.parse_report_lines(lines)
    readings = for_year(clean_measurements(parsed), y)
    return rep.region_stats(containment_join(readings, build_region_index(regions.select("NUTS_ID", "WKT"))))


def run_delivered_files_region_stats(spark: SparkSession, lines_path: str, regions_path: str, output: str,
                                     year: int = 2019, quarantine: str | None = None) -> DataFrame:
    lines = spark.read.parquet(lines_path)
    if quarantine is not None:
        append_new(spark, delivered.malformed_lines(lines), quarantine, LINE_KEY, [])
    write_report_csv(delivered_files_region_stats(lines, read_regions(spark, regions_path), year), output)
    return read_report_csv(
        spark, output,
        "CountryOrTerritory string, NUTS_ID string, avg_pollution double, min_pollution double, max_pollution double",
    )


def write_latest_snapshot(snapshot: DataFrame, path: str) -> None:
    """Store the snapshot as a table keyed by the statistic: hash-clustered and sorted by the key.

    Rows of one statistic share a file and files are sorted by the key, so
    lookups and later merges by statistic read little. The number of files
    follows the session's shuffle partitions (coalesced when small). The
    table is new: an existing folder at ``path`` is an error and stays as it is.
    """
    (
        snapshot.repartition(*STATISTIC_KEY)
        .sortWithinPartitions(*STATISTIC_KEY)
        .write.mode("errorifexists")
        .parquet(path)
    )


def run_latest_snapshot(spark: SparkSession, measurements_path: str, path: str) -> DataFrame:
    write_latest_snapshot(latest_delivery_snapshot(read_measurements(spark, measurements_path)), path)
    return spark.read.parquet(path)


def run_clean(spark: SparkSession, measurements_path: str, clean_path: str, quarantine_path: str) -> None:
    """Write clean readings partitioned by year, and the rejected rows with their reason."""
    raw = read_measurements(spark, measurements_path)
    write_partitioned(clean_measurements(raw), clean_path, ["ReportingYear"], mode="errorifexists")
    rejected_measurements(raw).write.mode("errorifexists").partitionBy("reason").parquet(quarantine_path)


if __name__ == "__main__":
    session = SparkSession.builder.appName("airshed").getOrCreate()
    jobs = {
        "region_stats_history": (run_region_stats_history, 3),
        "ingest_deliveries": (run_ingest_deliveries, 3),
        "delivered_files_region_stats": (run_delivered_files_region_stats, 3),
        "latest_snapshot": (run_latest_snapshot, 2),
        "clean": (run_clean, 3),
    }
    if len(sys.argv) < 2 or sys.argv[1] not in jobs:
        raise SystemExit(f"usage: python -m airshed.jobs.tables {{{','.join(jobs)}}} ARGS...")
    job, arity = jobs[sys.argv[1]]
    if len(sys.argv) - 2 < arity:
        raise SystemExit(f"{sys.argv[1]} needs {arity} paths")
    job(session, *sys.argv[2:])
