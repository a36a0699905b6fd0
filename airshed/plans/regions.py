"""Named queries over the boundary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import regions as rg
from airshed.plans import common
from airshed.sources.geojson import features_to_regions


def parse_region_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's WKT boundary as nested polygons, rings and [x, y] vertices."""
    return rg.parse_regions(common.regions(spark, data_dir))


def prepare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region code, parsed shape and bounding box: the input of the containment join."""
    return rg.prepare_regions(common.regions(spark, data_dir))


def region_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each region."""
    return rg.region_bounds(common.regions(spark, data_dir))


def regions_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall bounding box and count of the boundary table."""
    return rg.regions_extent(common.regions(spark, data_dir))


def region_cells(spark: SparkSession, data_dir: str, cell_size: float = 4.0) -> DataFrame:
    """Each region's square grid cells (default 4 degrees) touched by its bounding box."""
    return rg.region_cells(common.regions(spark, data_dir), cell_size)


def region_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts, holes, vertices and WKT length of each boundary."""
    return rg.region_shape_summary(common.regions(spark, data_dir))


def validate_region_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary rows the jobs cannot use, each with its first failing check."""
    return rg.validate_region_boundaries(common.regions(spark, data_dir))


def scan_regions_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON boundary features as region codes with parsed shapes."""
    return features_to_regions(common.features(spark, data_dir)).select("NUTS_ID", "geometry")


def region_sources_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions whose WKT and GeoJSON shapes differ, or that only one source has."""
    return rg.shape_differences(
        rg.parse_regions(common.regions(spark, data_dir)), scan_regions_geojson(spark, data_dir)
    )
