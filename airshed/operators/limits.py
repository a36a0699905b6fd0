"""Sampling points above legal limits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.cleaning import CARBON_MONOXIDE, clean_measurements
from airshed.operators.containment import RegionIndex, containment_join
from airshed.operators.deliveries import SNAPSHOT_COLUMNS, latest_delivery_snapshot


class Limit(NamedTuple):
    """A value that a statistic of a pollutant may reach but not exceed."""

    pollutant: str
    aggregation: str
    unit: str
    value: float


ANNUAL_MEAN = "Annual mean / 1 calendar year"
LEGAL_LIMITS = (
    Limit(CARBON_MONOXIDE, "Maximum daily 8-hour mean / 1 calendar year", "mg.m-3", 10),
    Limit("Nitrogen dioxide (air)", ANNUAL_MEAN, "µg.m-3", 40),
    Limit("Particulate matter < 10 µm (aerosol)", ANNUAL_MEAN, "µg.m-3", 40),
    Limit("Particulate matter < 2.5 µm (aerosol)", ANNUAL_MEAN, "µg.m-3", 25),
    Limit("Benzene (air)", ANNUAL_MEAN, "µg.m-3", 5),
)


def limited_readings(statistics: DataFrame, limits: tuple[Limit, ...] = LEGAL_LIMITS) -> DataFrame:
    """Clean readings that a limit applies to, each with ``above``; only the latest delivery of a statistic counts."""
    if not limits:
        raise ValueError("no limits given")
    regulated = statistics.where(F.col("Pollutant").isin(*{limit.pollutant for limit in limits}))
    latest = latest_delivery_snapshot(regulated, [*SNAPSHOT_COLUMNS, "Unit"])
    clean = clean_measurements(latest, None, extra_columns=["SamplingPointLocalId", "AggregationType", "Unit"])
    above = F.lit(None).cast("boolean")
    for limit in limits:
        applies = (F.col("Pollutant") == limit.pollutant) & (F.col("AggregationType") == limit.aggregation) & (F.col("Unit") == limit.unit)
        above = F.when(applies, F.col("AQValue") > float(limit.value)).otherwise(above)
    return clean.withColumn("above", above).where("above is not null")


def limit_exceedance(statistics: DataFrame, index: RegionIndex, limits: tuple[Limit, ...] = LEGAL_LIMITS) -> DataFrame:
    """Per pollutant, year and region: how many sampling points report, and how many of them are above the limit."""
    # One row for each sampling point first, so that counting them needs no distinct set for a region.
    points = containment_join(limited_readings(statistics, limits), index).groupBy(
        "Pollutant", "ReportingYear", "NUTS_ID", "SamplingPointLocalId"
    ).agg(F.bool_or("above").alias("above"))
    return points.groupBy("Pollutant", "ReportingYear", "NUTS_ID").agg(
        F.count("*").alias("sampling_points"), F.count_if("above").alias("above")
    )
