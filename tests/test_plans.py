"""Physical plans: filters reach the Parquet scan, only used columns are read, no Python runs per row."""

from __future__ import annotations

import contextlib
import io
import re

from airshed.operators.cleaning import for_year
from airshed.operators.deliveries import STATISTIC_KEY, latest_delivery_snapshot
from airshed.plans import common, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_filters_are_pushed_to_the_scan(spark, small_dir):
    plan = _plan(for_year(common.clean(spark, small_dir), 2019))
    assert "EqualTo(Pollutant,Carbon monoxide (air))" in plan
    assert "EqualTo(Validity,Valid)" in plan and "EqualTo(Verification,Verified)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("Namespace", "AirQualityNetwork", "StationLocalId", "DataCapture", "TimeCoverage", "Unit"):
        assert unused not in scan


def test_region_report_plan_has_no_python_and_no_nested_loop(spark, small_dir):
    plan = _plan(reports.region_stats(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_snapshot_shuffles_whole_rows_once(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        snapshot = latest_delivery_snapshot(common.statistics(spark, small_dir)).repartition(*STATISTIC_KEY)
        plan = _plan(snapshot)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    details = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.M)
    assert len([columns for columns in details if "AQValue" in columns]) == 1
