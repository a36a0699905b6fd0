"""Publish region statistics as GeoJSON map layers.

    python -m airshed.jobs.maps FEATURES STATISTICS OUTPUT [YEAR]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numbers import check_year
from airshed.operators import reports as rep
from airshed.operators.cleaning import clean_measurements
from airshed.operators.containment import build_region_index, containment_join
from airshed.operators.regions import with_bounds
from airshed.sources.geojson import features_to_regions, read_feature_table, with_properties, write_feature_collections
from airshed.sources.tables import read_measurements

FIGURES = ["avg_pollution", "min_pollution", "max_pollution", "readings"]


def region_map(features: DataFrame, measurements: DataFrame, year: int = 2019) -> DataFrame:
    """Every feature (``feature_id``, ``feature``) whose region has readings in the year, with the region's figures.

    The figures are columns and also properties of the feature; everything
    else in it stays as it is. A broken geometry stops the job with an error
    that names its feature.
    """
    year = check_year(year)
    index = build_region_index(features_to_regions(features).select("NUTS_ID", "geometry").transform(with_bounds), prepared=True)
    stats = rep.region_stats_pooled(containment_join(clean_measurements(measurements, years=[year]), index))
    named = features.select("feature_id", F.get_json_object("feature", "$.properties.NUTS_ID").alias("NUTS_ID"), "feature")
    return with_properties(named.join(stats, "NUTS_ID"), FIGURES).select("feature_id", "NUTS_ID", *FIGURES, "feature")


def run_region_map(spark: SparkSession, features_path: str, measurements_path: str, output: str, year: int = 2019) -> DataFrame:
    """Write a GeoJSON file for each country into a new folder; return the features with their figures."""
    layer = region_map(read_feature_table(spark, features_path), read_measurements(spark, measurements_path), year)
    country = F.coalesce(F.get_json_object("feature", "$.properties.CNTR_CODE"), F.lit("none"))
    write_feature_collections(layer.withColumn("country", country), output, "country")
    return layer


if __name__ == "__main__":
    if len(sys.argv) not in (4, 5):
        raise SystemExit("usage: python -m airshed.jobs.maps FEATURES STATISTICS OUTPUT [YEAR]")
    run_region_map(SparkSession.builder.appName("airshed").getOrCreate(), *sys.argv[1:])
