"""Named region reports over the measurement and boundary tables of a data folder.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
a lazy DataFrame; the year filter is applied to the readings before the join
so only that year's points are tested against the boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numbers import check_year, check_year_pair
from airshed.operators import reports as rep
from airshed.operators.cleaning import CARBON_MONOXIDE, for_year, for_years, location_ok, with_point
from airshed.operators.containment import containment_join
from airshed.operators.limits import LEGAL_LIMITS, Limit, limit_exceedance
from airshed.plans import common


def _joined_year(spark: SparkSession, data_dir: str, year: int | str, extra_columns: list[str] | None = None,
                 pollutant: str | None = CARBON_MONOXIDE) -> DataFrame:
    y = check_year(year)
    readings = for_year(common.clean(spark, data_dir, pollutant, extra_columns=extra_columns, years=[y]), y)
    return containment_join(readings, common.region_index(spark, data_dir))


def _joined_years(spark: SparkSession, data_dir: str, base_year: int | str, next_year: int | str) -> DataFrame:
    base, nxt = check_year_pair(base_year, next_year)
    readings = for_years(common.clean(spark, data_dir, years=[base, nxt]), base, nxt)
    return containment_join(readings, common.region_index(spark, data_dir))


def containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean carbon monoxide readings of all years, one row per containing region."""
    return common.joined(spark, data_dir)


def region_stats(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Mean, least and greatest carbon monoxide per reporting country and region for one year."""
    return rep.region_stats(_joined_year(spark, data_dir, year))


def region_country_average(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Mean carbon monoxide per reporting country and region for one year."""
    return rep.region_country_average(_joined_year(spark, data_dir, year))


def region_ranks(spark: SparkSession, data_dir: str, year: int | str = 2019, descending: bool = False) -> DataFrame:
    """Dense rank of each region within its country by average for one year."""
    return rep.region_ranks(rep.region_country_average(_joined_year(spark, data_dir, year)), descending)


def fifth_lowest_region(spark: SparkSession, data_dir: str, year: int | str = 2019, n: int = 5) -> DataFrame:
    """Per country, the regions at dense rank ``n`` by ascending average."""
    return rep.nth_region(rep.region_country_average(_joined_year(spark, data_dir, year)), n, descending=False)


def fifth_highest_region(spark: SparkSession, data_dir: str, year: int | str = 2019, n: int = 5) -> DataFrame:
    """Per country, the regions with the ``n``-th greatest distinct average."""
    return rep.nth_region(rep.region_country_average(_joined_year(spark, data_dir, year)), n, descending=True)


def region_stats_pooled(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Statistics per region for one year with reporting countries pooled."""
    return rep.region_stats_pooled(_joined_year(spark, data_dir, year))


def region_stats_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per year, reporting country and region in one pass."""
    return rep.region_stats_by(common.joined(spark, data_dir), "ReportingYear", "CountryOrTerritory", "NUTS_ID")


def region_stats_by_pollutant(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Statistics per pollutant label: cleaning keeps each label apart, so units never mix."""
    joined = _joined_year(spark, data_dir, year, pollutant=None)
    return rep.region_stats_by(joined, "Pollutant", "CountryOrTerritory", "NUTS_ID")


def region_year_average(spark: SparkSession, data_dir: str, base_year: int | str = 2018,
                        next_year: int | str = 2019) -> DataFrame:
    """Mean per region and year for a base year and a later year, countries pooled."""
    return rep.region_year_average(_joined_years(spark, data_dir, base_year, next_year))


def yearly_change(spark: SparkSession, data_dir: str, base_year: int | str = 2018,
                  next_year: int | str = 2019) -> DataFrame:
    """Change of each region's average from the base year to the later year."""
    averages = rep.region_year_average(_joined_years(spark, data_dir, base_year, next_year))
    return rep.yearly_change(averages, int(base_year), int(next_year))


def top_reduction(spark: SparkSession, data_dir: str, base_year: int | str = 2018,
                  next_year: int | str = 2019) -> DataFrame:
    """The region whose average fell the most between the two years."""
    return rep.top_reduction(yearly_change(spark, data_dir, base_year, next_year))


def reduction_ranking(spark: SparkSession, data_dir: str, base_year: int | str = 2018,
                      next_year: int | str = 2019) -> DataFrame:
    """All regions by change between the two years, largest fall first."""
    return rep.reduction_ranking(yearly_change(spark, data_dir, base_year, next_year))


def yearly_change_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each region's average between consecutive years."""
    return rep.yearly_change_all_years(rep.region_year_average(common.joined(spark, data_dir)))


def regions_without_data(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Regions left out of a year's reports because no clean reading lies inside them."""
    present = _joined_year(spark, data_dir, year).select("NUTS_ID").distinct()
    return (
        common.regions(spark, data_dir)
        .select("NUTS_ID", "CNTR_CODE")
        .join(present, "NUTS_ID", "left_anti")
        .dropDuplicates(["NUTS_ID"])
    )


def region_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, distinct locations and distinct reporting countries per region and year."""
    return common.joined(spark, data_dir).groupBy("ReportingYear", "NUTS_ID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("x", "y").alias("locations"),
        F.count_distinct("CountryOrTerritory").alias("countries"),
    )


def cross_border_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per reporting country and region, with the region's own country code."""
    index = common.region_index(spark, data_dir, region_columns=("NUTS_ID", "CNTR_CODE"))
    joined = containment_join(common.clean(spark, data_dir), index)
    pairs = joined.groupBy("CountryOrTerritory", "NUTS_ID", "CNTR_CODE").agg(F.count(F.lit(1)).alias("readings"))
    totals = pairs.groupBy("NUTS_ID").agg(F.sum("readings").alias("_region_total"))
    return pairs.join(totals, "NUTS_ID").select(
        "CountryOrTerritory", "NUTS_ID", "CNTR_CODE", "readings",
        (F.col("readings") / F.col("_region_total")).alias("share"),
    )


def unmatched_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings inside no region (on a border, in a hole, at sea or abroad)."""
    return containment_join(common.clean(spark, data_dir), common.region_index(spark, data_dir), how="left_anti")


def multi_region_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings counted in two or more regions where boundaries overlap.

    Containment depends only on the location, so it is decided once per
    distinct location and the few overlapping locations are joined back.
    """
    clean = common.clean(spark, data_dir)
    locations = clean.select("x", "y").distinct()
    located = containment_join(locations, common.region_index(spark, data_dir))
    overlapping = (
        located.groupBy("x", "y")
        .agg(F.array_sort(F.collect_set("NUTS_ID")).alias("regions"))
        .where(F.size("regions") >= 2)
    )
    return clean.join(overlapping, ["x", "y"]).select(
        "x", "y", "CountryOrTerritory", "ReportingYear", "AQValue", "regions"
    )


def sampling_point_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup from each distinct sampling-point location to the regions containing it."""
    points = (
        with_point(common.statistics(spark, data_dir).where(location_ok()))
        .select("SamplingPointLocalId", "x", "y")
        .distinct()
    )
    return containment_join(points, common.region_index(spark, data_dir))


def approx_region_quantiles(spark: SparkSession, data_dir: str, year: int | str = 2019,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per country and region (rank error 1/accuracy)."""
    q = F.percentile_approx("AQValue", [0.5, 0.9], accuracy)
    return (
        _joined_year(spark, data_dir, year)
        .groupBy("CountryOrTerritory", "NUTS_ID")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("CountryOrTerritory", "NUTS_ID", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_region_sampling_points(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sampling points per region and year with mergeable HLL sketches.

    Small counts are exact (the sketch keeps the values themselves until it
    fills), large ones carry a relative error of about 1% at the default size.
    """
    joined = common.joined(spark, data_dir, extra_columns=["SamplingPointLocalId"])
    return joined.groupBy("ReportingYear", "NUTS_ID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("SamplingPointLocalId", lg_config_k)).alias("sampling_points")
    )


def station_type_region_stats(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    """Region statistics of one year split by station type (background, traffic, industrial).

    Traffic stations read higher than background ones, so a region's figure
    depends on its mix of stations; this report shows the mix's effect.
    """
    joined = _joined_year(spark, data_dir, year, extra_columns=["AirQualityStationType"])
    return rep.region_stats_by(joined, "AirQualityStationType", "CountryOrTerritory", "NUTS_ID")


def like_for_like_change_job(spark: SparkSession, data_dir: str, base_year: int | str = 2018,
                             next_year: int | str = 2019) -> DataFrame:
    """Change of each region's average over sampling points that report in both years."""
    years = list(check_year_pair(base_year, next_year))
    clean = common.clean(spark, data_dir, extra_columns=["SamplingPointLocalId", "AggregationType"], years=years)
    return rep.like_for_like_change(containment_join(clean, common.region_index(spark, data_dir)), *years)


def limit_exceedance_job(spark: SparkSession, data_dir: str, limits: tuple[Limit, ...] = LEGAL_LIMITS) -> DataFrame:
    """How many sampling points of each region and year are above the legal limit of a pollutant."""
    return limit_exceedance(common.statistics(spark, data_dir), common.region_index(spark, data_dir), limits)
