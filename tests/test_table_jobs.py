"""Table-writing jobs and GeoJSON collection files on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException

from airshed.jobs import tables as table_jobs
from airshed.sources.geojson import read_regions_geojson
from tests.helpers import RAW_COLUMNS, raw_row, regions_frame, square


def _stats_parquet(spark, path, rows):
    cols = RAW_COLUMNS + ["UpdateTime"]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", UpdateTime timestamp"
    spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema).write.parquet(path)
    return path


T0 = dt.datetime(2021, 5, 1)


def test_clean_job_writes_clean_and_rejected_tables(spark, workdir):
    rows = [raw_row(1, 11, UpdateTime=T0), raw_row("abc", 11, UpdateTime=T0), raw_row(2, 12, year=2018, UpdateTime=T0)]
    src = _stats_parquet(spark, f"{workdir}/stats.parquet", rows)
    table_jobs.run_clean(spark, src, f"{workdir}/clean", f"{workdir}/rejected")
    clean = sorted((r["ReportingYear"], r["AQValue"]) for r in spark.read.parquet(f"{workdir}/clean").collect())
    assert clean == [(2018, 2.0), (2019, 1.0)]
    assert [r["reason"] for r in spark.read.parquet(f"{workdir}/rejected").collect()] == ["value"]
    with pytest.raises(PySparkException):
        table_jobs.run_clean(spark, src, f"{workdir}/clean", f"{workdir}/rejected")


def test_snapshot_job_writes_a_new_table(spark, workdir):
    a = raw_row(1, 11, SamplingPointLocalId="A")
    rows = [dict(a, UpdateTime=T0), dict(a, UpdateTime=T0), dict(a, AQValue="3", UpdateTime=T0 + dt.timedelta(days=2))]
    src = _stats_parquet(spark, f"{workdir}/stats.parquet", rows)
    assert [r["AQValue"] for r in table_jobs.run_latest_snapshot(spark, src, f"{workdir}/snap").collect()] == ["3"]
    before = sorted(os.listdir(f"{workdir}/snap"))
    with pytest.raises(PySparkException):
        table_jobs.run_latest_snapshot(spark, src, f"{workdir}/snap")
    assert sorted(os.listdir(f"{workdir}/snap")) == before


def test_feature_collection_files(spark, workdir):
    # A made-up FeatureCollection file with escaped and unescaped names.
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"NUTS_ID": "A1", "NUTS_NAME": "Værn"},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 0]]]}},
            {"type": "Feature", "properties": {"NUTS_ID": "B1", "NUTS_NAME": "Lund"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
        ],
    }
    os.makedirs(f"{workdir}/geo")
    with open(f"{workdir}/geo/regions.geojson", "w", encoding="utf-8") as fh:
        json.dump(collection, fh, ensure_ascii=True)
    got = {r["NUTS_ID"]: r for r in read_regions_geojson(spark, f"{workdir}/geo").collect()}
    assert got["A1"]["NUTS_NAME"] == "Værn"
    assert got["A1"]["geometry"] == [[[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 0.0]]]]
    assert len(got["B1"]["geometry"]) == 1


def test_jobs_without_result_rows_give_empty_tables(spark, workdir):
    src = _stats_parquet(spark, f"{workdir}/stats.parquet", [raw_row("abc", 11, UpdateTime=T0)])
    regions_frame(spark, [("R1", square(10, 14))]).write.parquet(f"{workdir}/regions.parquet")
    history = table_jobs.run_region_stats_history(spark, f"{workdir}/regions.parquet", src, f"{workdir}/history")
    assert (history.columns, history.count()) == (table_jobs.HISTORY_COLUMNS, 0)
    lines = spark.createDataFrame([("a.csv", 1, ",".join(RAW_COLUMNS))], "file_name string, line_no bigint, line string")
    lines.write.parquet(f"{workdir}/lines.parquet")
    for _ in range(2):
        typed = table_jobs.run_ingest_deliveries(spark, f"{workdir}/lines.parquet", f"{workdir}/typed", f"{workdir}/bad")
        assert typed.count() == 0
