"""Strict point-in-region containment: boundaries, holes, parts, overlaps, plans and grid independence."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airshed.operators.containment import build_region_index, containment_join
from airshed.operators.regions import parse_regions, prepare_regions, validate_region_boundaries
from tests.helpers import regions_frame, square

# Made-up boundaries: a holed square, a two-part region, a concave shape and two overlapping squares.
SHAPES = [
    ("HOLE", "POLYGON((0 0, 8 0, 8 6, 0 6, 0 0), (2 2, 6 2, 6 4, 2 4, 2 2))"),
    ("MULTI", "MULTIPOLYGON (((10 0, 13 0, 13 6, 10 6, 10 0)), ((15 0, 18 0, 18 6, 15 0)))"),
    ("CONCAVE", "POLYGON ((20 0, 28 0, 28 6, 24 2, 20 6, 20 0))"),
    ("LEFT", "POLYGON ((30 0, 39 0, 39 6, 30 6, 30 0))"),
    ("RIGHT", "MULTIPOLYGON(((38 0,46 0,46 6,38 6,38 0)))"),
]


def regions_of(spark, points, shapes=SHAPES, **index_args):
    pts = spark.createDataFrame(points, "id string, x double, y double")
    index = build_region_index(regions_frame(spark, shapes), **index_args)
    return sorted((r["id"], r["NUTS_ID"]) for r in containment_join(pts, index).collect())


def test_boundary_points_match_nothing(spark):
    points = [
        ("edge", 4.0, 0.0), ("vertex", 8.0, 6.0), ("hole_edge", 4.0, 2.0), ("hole_vertex", 6.0, 4.0),
        ("in_hole", 4.0, 3.0), ("shared_border", 13.0, 3.0), ("concave_notch", 24.0, 2.0),
        ("left_edge_of_right", 38.0, 3.0),
    ]
    assert regions_of(spark, points) == [("left_edge_of_right", "LEFT")]


def test_interior_points(spark):
    points = [("holed", 1.0, 1.0), ("second_part", 16.0, 0.5), ("first_part", 11.0, 5.0),
              ("level_with_vertex", 22.0, 2.0), ("in_notch", 24.0, 5.0), ("outside", 50.0, 50.0)]
    assert regions_of(spark, points) == [("first_part", "MULTI"), ("holed", "HOLE"), ("level_with_vertex", "CONCAVE"),
                                         ("second_part", "MULTI")]


def test_overlap_gives_one_row_per_region(spark):
    assert regions_of(spark, [("both", 38.5, 3.0)]) == [("both", "LEFT"), ("both", "RIGHT")]


def test_overlapping_parts_of_one_region_match_once(spark):
    shape = "MULTIPOLYGON (((0 0, 6 0, 6 6, 0 6, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((4 0, 9 0, 9 6, 4 6, 4 0)))"
    points = [("both", 5.0, 3.0), ("first", 3.0, 3.0), ("second", 8.0, 3.0), ("hole", 1.5, 1.5), ("edge_inside_other", 6.0, 3.0),
              ("between", 9.5, 3.0)]
    for cells in ({}, {"cell_width": 3.0, "cell_height": 2.0}, {"cell_width": 40.0, "cell_height": 40.0}):
        found = regions_of(spark, points, [("TWO", shape)], **cells)
        assert found == [("both", "TWO"), ("edge_inside_other", "TWO"), ("first", "TWO"), ("second", "TWO")]


def test_null_coordinates_match_nothing(spark):
    pts = spark.createDataFrame([("a", None, 1.0), ("b", 1.0, None)], "id string, x double, y double")
    index = build_region_index(regions_frame(spark, SHAPES))
    assert containment_join(pts, index).count() == 0


def _brute_force(points, shapes):
    """Independent check: even-odd rule over every edge, evaluated in plain Python."""
    def edges(wkt):
        body = wkt[wkt.index("("):]
        for ring in body.replace("(", "").replace(")", "|").split("|"):
            pts = [tuple(float(n) for n in v.split()) for v in ring.strip(" ,").split(",") if v.strip()]
            yield from zip(pts, pts[1:])

    out = []
    for pid, x, y in points:
        for name, wkt in shapes:
            inside, boundary = False, False
            for (x1, y1), (x2, y2) in edges(wkt):
                o = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if o == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    boundary = True
                if (y1 > y) != (y2 > y) and (o > 0) == (y2 > y1):
                    inside = not inside
            if inside and not boundary:
                out.append((pid, name))
    return sorted(out)


@pytest.mark.parametrize("cells", [(1.0, 0.25), (4.0, 4.0), (0.5, 3.0), (100.0, 100.0), (0.125, 0.125)])
def test_result_does_not_depend_on_the_grid(spark, cells):
    rng = random.Random(7)
    points = [(f"p{i}", rng.choice([rng.uniform(-2, 48), float(rng.randint(-2, 48))]),
               rng.choice([rng.uniform(-1, 7), float(rng.randint(-1, 7))])) for i in range(400)]
    got = regions_of(spark, points, cell_width=cells[0], cell_height=cells[1])
    assert got == _brute_force(points, SHAPES)


def test_shuffle_fallback_gives_the_same_rows(spark):
    points = [(f"p{i}", i * 0.37 % 48, i * 0.11 % 7) for i in range(300)]
    assert regions_of(spark, points, max_broadcast_bytes=0) == regions_of(spark, points)


def test_ring_direction_does_not_matter(spark):
    clockwise = [("R", "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0))")]
    counter = [("R", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))")]
    points = [("in", 1.0, 1.0), ("edge", 0.0, 2.0)]
    assert regions_of(spark, points, clockwise) == regions_of(spark, points, counter) == [("in", "R")]


@pytest.mark.parametrize(
    "wkt, problem",
    [
        ("POLYGON ((0 0, 1 0, 1 1, 0 1))", "unclosed"),
        ("LINESTRING (0 0, 1 1)", "type"),
        ("POLYGON ((0 0, 1 0, 1 1, 0 0", "syntax"),
        ("POLYGON ((0 0, 1 x, 1 1, 0 0))", "syntax"),
        ("POLYGON ((0 0, 1 0, 0 0))", "short"),
        ("not a shape", "syntax"),
    ],
)
def test_malformed_boundaries_are_named(spark, wkt, problem):
    regions = regions_frame(spark, [("GOOD", square(0, 1)), ("BAD", wkt)])
    found = [(r["NUTS_ID"], r["problem"]) for r in validate_region_boundaries(regions).collect()]
    assert found == [("BAD", problem)]
    with pytest.raises(PySparkException, match="BAD"):
        prepare_regions(regions).collect()


def test_duplicate_codes_are_listed(spark):
    regions = regions_frame(spark, [("A", square(0, 1)), ("A", square(2, 3)), ("B", square(4, 5))])
    assert sorted(r["problem"] for r in validate_region_boundaries(regions).collect()) == ["duplicate_id", "duplicate_id"]


def test_wkt_spacing_and_number_forms(spark):
    regions = regions_frame(spark, [("S", "polygon((0 0,2 0,  2 2 ,0 2,0 0))"),
                                    ("N", "POLYGON ((.5 +1, 2.5E0 1, 2.5 3., .5 3, .5 +1))")])
    shapes = {r["NUTS_ID"]: r["geometry"] for r in parse_regions(regions).collect()}
    assert shapes["S"] == [[[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]]
    assert shapes["N"][0][0][0] == [0.5, 1.0] and shapes["N"][0][0][1] == [2.5, 1.0]


def test_join_plan_is_an_equi_join_without_python(spark):
    pts = spark.range(10).select(F.col("id").cast("double").alias("x"), F.col("id").cast("double").alias("y"))
    plan = containment_join(pts, build_region_index(regions_frame(spark, SHAPES)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
