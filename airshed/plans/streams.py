"""Streaming jobs run over the tables of a data folder until all files have arrived.

The table's files are read as a file stream (``availableNow``), so the query
processes what has arrived and stops; the stored result is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs.tables import read_ingested
from airshed.operators.cleaning import CLEAN_COLUMNS
from airshed.plans import common
from airshed.plans.measurements import SNAPSHOT_COLUMNS
from airshed.session import scratch_path
from airshed.sources.tables import MEASUREMENTS, REPORT_LINES, table_path
from airshed.streaming import pipelines as sp


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    pattern = f"{data_dir.rstrip('/')}/{name}[.]parquet"
    return sp.stream_files(spark, pattern, schema, base_path=data_dir)


def stream_clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the statistics as a file stream, writing clean and rejected rows per batch."""
    base = scratch_path(spark, "clean-stream")
    raw = _table_stream(spark, data_dir, MEASUREMENTS)
    sp.start_clean_stream(raw, f"{base}/clean", f"{base}/rejected", f"{base}/checkpoint",
                          available_now=True).awaitTermination()
    return spark.read.parquet(f"{base}/clean").select(*CLEAN_COLUMNS)


def stream_region_stats(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Keep a year's region statistics current while statistics arrive as a file stream."""
    base = scratch_path(spark, "stats-stream")
    raw = _table_stream(spark, data_dir, MEASUREMENTS)
    q = sp.start_region_stats_stream(raw, common.region_index(spark, data_dir), f"{base}/stats", f"{base}/checkpoint",
                                     year, available_now=True)
    q.awaitTermination()
    return sp.read_latest_stats(spark, f"{base}/stats")


def merge_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving statistics into a current table keyed by statistic, latest delivery winning."""
    base = scratch_path(spark, "merge-stream")
    raw = _table_stream(spark, data_dir, MEASUREMENTS)
    sp.start_merge_stream(raw, f"{base}/current", f"{base}/checkpoint", available_now=True).awaitTermination()
    return sp.read_current(spark, f"{base}/current").select(*SNAPSHOT_COLUMNS)


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered CSV lines as they arrive, into the typed table and the quarantine."""
    base = scratch_path(spark, "ingest-stream")
    lines = _table_stream(spark, data_dir, REPORT_LINES)
    sp.start_ingest_stream(lines, f"{base}/staging", f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint",
                           available_now=True).awaitTermination()
    sp.quarantine_headless_files(spark, f"{base}/staging", f"{base}/quarantine")
    return read_ingested(spark, f"{base}/table")
