"""Stored yearly changes under partial reruns, and map layers read back, on made-up readings."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.errors import PySparkException

from airshed.jobs import history, maps
from airshed.plans import jobs, reference_sql as ref
from airshed.plans.reports import region_stats_pooled
from airshed.sources.geojson import read_feature_collection
from tests.compare import assert_same_rows, duckdb_frame
from tests.helpers import RAW_COLUMNS, reading, shaped


@pytest.fixture()
def inputs(spark, workdir):
    """Boundaries and two deliveries: the second has other values, no 2017 any more and a new 2020."""
    spark.createDataFrame(shaped("KA", "KB"), "NUTS_ID string, WKT string").write.parquet(f"{workdir}/regions.parquet")
    first = [reading(v, code, year=year) for year, code, v in [(2016, "KA", 4), (2017, "KA", 2), (2017, "KB", 1), (2018, "KA", 3), (2018, "KB", 5)]]
    second = [reading(v, code, year=year) for year, code, v in [(2016, "KA", 6), (2018, "KA", 1), (2018, "KB", 5), (2019, "KB", 9), (2020, "KB", 8)]]
    for name, rows in (("first", first), ("second", second)):
        frame = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
        frame.write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def run(spark, base, delivery, name, years=None):
    tables = f"{base}/{name}-history", f"{base}/{name}-changes"
    rows = history.run_history_changes(spark, f"{base}/regions.parquet", f"{base}/{delivery}.parquet", *tables, years).collect()
    return sorted(map(tuple, rows), key=str), sorted(map(tuple, spark.read.parquet(tables[0]).where("NUTS_ID is not null").collect()), key=str)


def test_partial_runs_end_in_the_tables_of_one_full_run(spark, inputs):
    full = run(spark, inputs, "second", "full")
    assert full[0] == sorted([
        (2016, "KA", 6.0, None, None), (2018, "KA", 1.0, None, None), (2018, "KB", 5.0, None, None),
        (2019, "KB", 9.0, 5.0, 4.0), (2020, "KB", 8.0, 9.0, -1.0)], key=str)
    before = run(spark, inputs, "first", "parts")
    assert (2018, "KA", 3.0, 2.0, 1.0) in before[0]
    for years in ([2019], [2017], [2020, 2016], [2018], [2018]):
        last = run(spark, inputs, "second", "parts", years)
    assert last == full
    assert run(spark, inputs, "first", "full") == before


def test_changes_match_reference_sql(spark, small_dir):
    assert_same_rows(jobs.region_stats_history_changes(spark, small_dir), duckdb_frame(small_dir, ref.REGION_STATS_HISTORY_CHANGES_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_map_keeps_features_and_adds_figures(spark, data_root, workdir, folder):
    data_dir = f"{data_root}/{folder}"
    layer = maps.run_region_map(spark, f"{data_dir}/nuts_features.parquet", f"{data_dir}/aq_statistics.parquet", f"{workdir}/map")
    originals = {r["feature_id"]: json.loads(r["feature"]) for r in spark.read.parquet(f"{data_dir}/nuts_features.parquet").collect()}
    figures = {r["NUTS_ID"]: r for r in region_stats_pooled(spark, data_dir).collect()}
    rows = layer.collect()
    assert {r["NUTS_ID"] for r in rows} == set(figures) and len({r["feature_id"] for r in rows}) == len(rows)
    for row in rows:
        feature, original = json.loads(row["feature"]), originals[row["feature_id"]]
        for name in maps.FIGURES:
            assert feature["properties"].pop(name) == row[name] == pytest.approx(figures[row["NUTS_ID"]][name])
        assert feature == original
    files = glob.glob(f"{workdir}/map/country=*/*.txt")
    assert sum(len(json.load(open(f))["features"]) for f in files) == len(rows)
    assert read_feature_collection(spark, f"{workdir}/map").count() == len(rows)


def test_map_replaces_properties_and_names_a_broken_feature(spark, inputs):
    # Made-up features: one already has a property of the same name, and odd members.
    ring = [[0, 0], [6, 0], [3, 5], [0, 0]]
    good = {"type": "Feature", "id": 1e-7, "x": None, "properties": {"NUTS_ID": "KA", "readings": "old", "note": {"a": [1, "é\n"]}},
            "geometry": {"type": "Polygon", "coordinates": [ring]}}
    broken = {**good, "geometry": {"type": "Polygon", "coordinates": [ring[:-1]]}}
    measurements = spark.read.parquet(f"{inputs}/second.parquet")
    features = spark.createDataFrame([(1, json.dumps(good)), (2, json.dumps(good))], "feature_id long, feature string")
    for row in maps.region_map(features, measurements, 2018).collect():
        added = {"avg_pollution": 1, "min_pollution": 1, "max_pollution": 1, "readings": row["readings"]}
        assert json.loads(row["feature"]) == {**good, "properties": {**good["properties"], **added}}
    features = features.union(spark.createDataFrame([(77, json.dumps(broken))], features.schema))
    with pytest.raises(PySparkException, match="feature 77"):
        maps.region_map(features, measurements, 2018).collect()
