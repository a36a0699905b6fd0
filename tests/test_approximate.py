"""Approximate quantiles and distinct counts checked against exact ranks and counts."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airshed.plans import common, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_values_at_nearly_the_exact_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {(r[0], r[1]): r for r in reports.approx_region_quantiles(spark, data_dir).collect()}
    values = defaultdict(list)
    joined = common.joined(spark, data_dir).where(F.col("ReportingYear") == 2019)
    for r in joined.select("CountryOrTerritory", "NUTS_ID", "AQValue").collect():
        values[(r[0], r[1])].append(r[2])
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[key]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == approx[key][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (key, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sampling_points_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {(r[0], r[1]): r[2] for r in reports.approx_region_sampling_points(spark, data_dir).collect()}
    exact_df = (
        common.joined(spark, data_dir, extra_columns=["SamplingPointLocalId"])
        .groupBy("ReportingYear", "NUTS_ID")
        .agg(F.count_distinct("SamplingPointLocalId").alias("n"))
    )
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 10:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key
