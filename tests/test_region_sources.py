"""Comparison of WKT and GeoJSON boundary sources, shape by shape."""

from __future__ import annotations

import json

from airshed.operators.regions import parse_regions, shape_differences
from airshed.sources.geojson import features_to_regions
from tests.helpers import regions_frame


def _feature(code, kind, coords):
    return json.dumps({"type": "Feature", "properties": {"NUTS_ID": code}, "geometry": {"type": kind, "coordinates": coords}})


def _diff(spark, wkt_rows, feature_rows):
    feats = spark.createDataFrame(list(enumerate(feature_rows)), "feature_id bigint, feature string")
    out = shape_differences(parse_regions(regions_frame(spark, wkt_rows)), features_to_regions(feats))
    return sorted((r["NUTS_ID"], r["status"]) for r in out.collect())


def test_same_shapes_in_any_direction_start_or_part_order(spark):
    # Made-up boundaries written twice in different but equivalent ways.
    wkt = [
        ("SAME", "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1)), ((10 0, 11 0, 11 1, 10 0)))"),
        ("MOVED", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"),
        ("WKTONLY", "POLYGON ((0 0, 1 0, 1 1, 0 0))"),
    ]
    features = [
        _feature("SAME", "MultiPolygon", [
            [[[11, 1], [11, 0], [10, 0], [11, 1]]],
            [[[4, 4], [4, 0], [0, 0], [0, 4], [4, 4]], [[2, 2], [2, 1], [1, 1], [2, 2]]],
        ]),
        _feature("MOVED", "Polygon", [[[0, 0], [4, 0], [4, 5], [0, 4], [0, 0]]]),
        _feature("GEOONLY", "Polygon", [[[0, 0], [1, 0], [1, 1], [0, 0]]]),
    ]
    assert _diff(spark, wkt, features) == [("GEOONLY", "only_geojson"), ("MOVED", "shape_differs"),
                                           ("WKTONLY", "only_wkt")]
