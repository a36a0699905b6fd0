"""Distances to boundaries and the jobs built on them, on drawn shapes and against reference SQL."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.operators.proximity import near_own_border, nearest_regions
from airshed.plans import places
from tests.compare import assert_same_rows, duckdb_frame

SHAPES = {
    "A1": [[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]],
    "A2": [[(4, 0), (9, 0.5), (8, 4), (4, 4), (4, 0)]],
    "B1": [[(70, -40), (70, -39), (71, -40), (70, -40)]],
}


def distance(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    share = max(0, min(1, ((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy)))
    return round(math.hypot(x - a[0] - share * dx, y - a[1] - share * dy), 9)


def distances(x, y):
    return {code: min(distance(x, y, a, b) for ring in rings for a, b in zip(ring, ring[1:])) for code, rings in SHAPES.items()}


@pytest.fixture(scope="module")
def regions(spark):
    wkt = [(code, "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings) + ")") for code, rings in SHAPES.items()]
    return spark.createDataFrame(wkt, "NUTS_ID string, WKT string")


@pytest.fixture(scope="module")
def points():
    rng = random.Random(2)
    near = [(round(rng.uniform(-3, 12), 3), round(rng.uniform(-3, 7), 3)) for _ in range(200)]
    far = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(100)]
    return [*near, *far, (4.0, 2.0), (2.0, 2.0), (0.0, 0.0), (-0.1, 2.0), (1e6, -1e6), (2.0, 2.0)]


def test_nearest_region_equals_a_search_of_all_edges(spark, regions, points):
    found = nearest_regions(spark.createDataFrame(points, "x double, y double"), regions).collect()
    assert len(found) == len(set(points))
    for row in found:
        expected = min((d, code) for code, d in distances(row["x"], row["y"]).items())
        assert row["NUTS_ID"] == expected[1]
        assert row["distance"] == pytest.approx(expected[0], abs=2e-9)


def test_without_regions_nothing_is_near(spark, regions, points):
    assert nearest_regions(spark.createDataFrame(points, "x double, y double"), regions.where("false")).count() == 0


@pytest.mark.parametrize("width", [0.0, 0.1, 3.0])
def test_near_own_border(spark, regions, points, width):
    frame = spark.createDataFrame(points, "x double, y double").withColumn("own", F.when(F.col("y") > 2, "A1").otherwise("A2"))
    for row in near_own_border(frame, regions, width, "own").collect():
        assert row["near_border"] == (distances(row["x"], row["y"])[row["own"]] <= width)


CASES = {
    "nearest_region_job": places.NEAREST_REGION_JOB_SQL,
    "official_region_agreement_job": places.OFFICIAL_REGION_AGREEMENT_JOB_SQL,
    "misplaced_readings_job": places.MISPLACED_READINGS_JOB_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(places, name)(spark, data_dir), duckdb_frame(data_dir, CASES[name]))
