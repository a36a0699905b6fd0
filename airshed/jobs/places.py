"""Batch jobs on the places of sampling points.

* ``nearest_region``: the nearest region for places whose readings fall in none.
* ``official_agreement``: how often the region that holds a sampling point is
  the one its country's authority registered, with lists of all points that
  disagree or have no usable code.
* ``misplaced``: sampling points reported at more than one place.

Every job writes Parquet tables into a new folder.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import places
from airshed.operators.cleaning import clean_measurements
from airshed.operators.containment import build_region_index
from airshed.session import scratch_path
from airshed.sources.tables import read_input, read_measurements, read_regions


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_nearest_region(spark: SparkSession, regions_path: str, measurements_path: str, output: str) -> DataFrame:
    """Write and return the nearest region of every place with carbon monoxide readings in no region."""
    regions = read_regions(spark, regions_path).select("NUTS_ID", "WKT")
    clean = clean_measurements(read_measurements(spark, measurements_path))
    return _written(places.nearest_regions_of_unmatched(clean, regions, build_region_index(regions)), output)


def run_official_agreement(spark: SparkSession, regions_path: str, measurements_path: str, register_path: str, output: str,
                           border_width: float = places.DEFAULT_BORDER_WIDTH) -> DataFrame:
    """Write ``summary``, ``disagreements`` and ``unassigned`` under the output folder; return the summary."""
    regions = read_regions(spark, regions_path).select("NUTS_ID", "WKT")
    locations = places.official_regions(read_measurements(spark, measurements_path), read_input(spark, register_path), regions)
    judged = places.judge_official_regions(locations, regions, build_region_index(regions), float(border_width))
    judged = _written(judged, scratch_path(spark, "judged-locations"))
    _written(judged.where("outcome <> 'agree'"), f"{output}/disagreements")
    _written(locations.where("official is null").drop("official"), f"{output}/unassigned")
    return _written(places.agreement_by_region(judged), f"{output}/summary")


def run_misplaced(spark: SparkSession, regions_path: str, measurements_path: str, output: str) -> DataFrame:
    """Write and return the places of sampling points away from their usual one."""
    index = build_region_index(read_regions(spark, regions_path).select("NUTS_ID", "WKT"))
    return _written(places.misplaced_readings(read_measurements(spark, measurements_path), index), output)


if __name__ == "__main__":
    jobs = {"nearest_region": (run_nearest_region, 3), "official_agreement": (run_official_agreement, 4), "misplaced": (run_misplaced, 3)}
    if len(sys.argv) < 2 or sys.argv[1] not in jobs:
        raise SystemExit(f"usage: python -m airshed.jobs.places {{{','.join(jobs)}}} REGIONS STATISTICS [REGISTER] OUTPUT")
    job, arity = jobs[sys.argv[1]]
    if len(sys.argv) - 2 < arity:
        raise SystemExit(f"{sys.argv[1]} needs {arity} paths")
    job(SparkSession.builder.appName("airshed").getOrCreate(), *sys.argv[2:])
