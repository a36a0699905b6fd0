"""Where sampling points lie, and how that agrees with what else is known of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.cleaning import location_ok, with_point
from airshed.operators.containment import RegionIndex, containment_join
from airshed.operators.proximity import near_own_border, nearest_regions, regions_at

DEFAULT_BORDER_WIDTH = 0.1


def located_rows(statistics: DataFrame) -> DataFrame:
    """``SamplingPointLocalId, x, y`` of the statistics whose coordinates are numbers, whatever their quality."""
    return with_point(statistics.where(location_ok())).select("SamplingPointLocalId", "x", "y")


def nearest_regions_of_unmatched(clean: DataFrame, regions: DataFrame, index: RegionIndex) -> DataFrame:
    """For every place with clean readings in no region: its ``readings``, the nearest region and the distance to it."""
    outside = containment_join(clean, index, how="left_anti").groupBy("x", "y").agg(F.count("*").alias("readings"))
    return outside.join(nearest_regions(outside, regions), ["x", "y"]).select("x", "y", "readings", "NUTS_ID", "distance")


def official_regions(statistics: DataFrame, register: DataFrame, regions: DataFrame) -> DataFrame:
    """Every distinct location of a sampling point with the region it is registered in.

    ``official`` is null where the point isn't registered, has no code or one
    that no boundary has; ``registered`` keeps the code as it is.
    """
    codes = register.select("SamplingPointLocalId", F.col("NUTS_ID").alias("registered"))
    known = regions.select(F.col("NUTS_ID").alias("official")).distinct()
    locations = located_rows(statistics).distinct().join(codes, "SamplingPointLocalId", "left")
    return locations.join(known, F.col("registered") == F.col("official"), "left")


def judge_official_regions(locations: DataFrame, regions: DataFrame, index: RegionIndex,
                           border_width: float = DEFAULT_BORDER_WIDTH) -> DataFrame:
    """Locations with an ``official`` region, compared with the ``regions`` that hold them.

    ``outcome`` is ``agree`` if the official region is one of them,
    ``elsewhere`` if only others are, and ``nowhere`` if there are none.
    """
    assigned = locations.where("official is not null").select("SamplingPointLocalId", "x", "y", "official")
    held = near_own_border(assigned, regions, border_width, "official").join(regions_at(assigned, index), ["x", "y"], "left")
    outcome = F.when(F.col("regions").isNull(), "nowhere").when(F.array_contains("regions", F.col("official")), "agree").otherwise("elsewhere")
    return held.select("SamplingPointLocalId", "x", "y", "official", "near_border", _or_empty("regions"), outcome.alias("outcome"))


def agreement_by_region(judged: DataFrame) -> DataFrame:
    """How many locations of each official region lie in it, in others only, or in none, near its border and away from it."""
    counts = [F.count_if(F.col("outcome") == kind).alias(kind) for kind in ("agree", "elsewhere", "nowhere")]
    return judged.groupBy(F.col("official").alias("NUTS_ID"), "near_border").agg(F.count("*").alias("locations"), *counts)


def misplaced_readings(statistics: DataFrame, index: RegionIndex) -> DataFrame:
    """Locations of sampling points away from their home, the place that most of their rows give.

    Of places with equally many rows, the one with the smaller ``x``, then
    the smaller ``y`` is home. ``swapped`` marks exchanged coordinates.
    """
    places = located_rows(statistics).groupBy("SamplingPointLocalId", "x", "y").agg(F.count("*").alias("rows"))
    most = F.max_by(F.struct("x", "y"), F.struct(F.col("rows"), -F.col("x"), -F.col("y")))
    homes = places.groupBy("SamplingPointLocalId").agg(most.alias("home"), F.count("*").alias("_places")).where("_places > 1")
    away = places.join(homes, "SamplingPointLocalId").select("*", F.col("home.x").alias("home_x"), F.col("home.y").alias("home_y"))
    away = away.where("x <> home_x OR y <> home_y")
    both = away.select("x", "y").unionByName(away.select(F.col("home_x").alias("x"), F.col("home_y").alias("y")))
    held = regions_at(both, index)
    home_held = held.select(F.col("x").alias("home_x"), F.col("y").alias("home_y"), F.col("regions").alias("home_regions"))
    return away.join(held, ["x", "y"], "left").join(home_held, ["home_x", "home_y"], "left").select(
        "SamplingPointLocalId", "x", "y", "rows", "home_x", "home_y",
        ((F.col("x") == F.col("home_y")) & (F.col("y") == F.col("home_x"))).alias("swapped"),
        _or_empty("regions"), _or_empty("home_regions"),
    )


def _or_empty(column: str):
    return F.coalesce(column, F.array().cast("array<string>")).alias(column)
