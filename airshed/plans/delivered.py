"""Named queries over delivered CSV files held as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import delivered
from airshed.plans import common
from airshed.session import scratch_path


def scan_measurements_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines parsed by header; malformed lines and per-file checks are written aside.

    Lines are judged once and stored; all three results start from there.
    """
    lines = common.report_lines(spark, data_dir)
    base = scratch_path(spark, "scan-csv")
    judged = delivered.judge_lines(lines)
    judged.write.parquet(f"{base}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{base}/judged")
    delivered.malformed_judged(judged).write.parquet(f"{base}/quarantine")
    delivered.report_file_validation(lines, judged).write.parquet(f"{base}/files")
    return delivered.parse_judged(judged)


def malformed_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered data lines that cannot be parsed, with the reason."""
    return delivered.malformed_lines(common.report_lines(spark, data_dir))


def report_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: missing required columns, data lines and malformed lines."""
    return delivered.report_file_validation(common.report_lines(spark, data_dir))
