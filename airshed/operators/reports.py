"""Reports over readings joined to regions.

Every average is the unweighted mean of joined reading rows: repeated rows
count each time. Statistics compare numbers, never text. The grouped tables
(one row per country and region, or per region and year) are small, so the
window steps after the aggregation run over a handful of rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.numbers import check_year_pair


def _stats(value: str = "AQValue") -> list:
    return [
        F.avg(value).alias("avg_pollution"),
        F.min(value).alias("min_pollution"),
        F.max(value).alias("max_pollution"),
    ]


def region_stats(joined: DataFrame) -> DataFrame:
    """Mean, least and greatest value per reporting country and region."""
    return joined.groupBy("CountryOrTerritory", "NUTS_ID").agg(*_stats())


def region_stats_by(joined: DataFrame, *keys: str) -> DataFrame:
    """Mean, least and greatest value per the given keys."""
    return joined.groupBy(*keys).agg(*_stats())


def region_stats_pooled(joined: DataFrame) -> DataFrame:
    """Statistics per region with every reporting country pooled, plus the row count."""
    return joined.groupBy("NUTS_ID").agg(*_stats(), F.count(F.lit(1)).alias("readings"))


def region_totals(joined: DataFrame) -> DataFrame:
    """Sum, count, least and greatest value per year, country and region: enough for every average over them."""
    return joined.groupBy("ReportingYear", "CountryOrTerritory", "NUTS_ID").agg(
        F.sum("AQValue").alias("total"), F.count("AQValue").alias("readings"),
        F.min("AQValue").alias("min_pollution"), F.max("AQValue").alias("max_pollution"),
    )


def region_country_average(joined: DataFrame) -> DataFrame:
    """Mean value per reporting country and region."""
    return joined.groupBy("CountryOrTerritory", "NUTS_ID").agg(F.avg("AQValue").alias("avg_pollution"))


def region_ranks(averages: DataFrame, descending: bool = False) -> DataFrame:
    """Dense rank of each region within its country by average (1 = lowest unless descending).

    Equal averages share a rank; there is deliberately no tie-break. The input
    is already aggregated to one row per country and region.
    """
    order = F.col("avg_pollution").desc() if descending else F.col("avg_pollution").asc()
    w = Window.partitionBy("CountryOrTerritory").orderBy(order)
    return averages.withColumn("rnk", F.dense_rank().over(w))


def nth_region(averages: DataFrame, n: int = 5, descending: bool = False) -> DataFrame:
    """Regions at dense rank ``n`` of their country; ties all appear, short countries give none."""
    if n < 1:
        raise ValueError("rank must be at least 1")
    return region_ranks(averages, descending).where(F.col("rnk") == F.lit(n)).drop("rnk")


def region_year_average(joined: DataFrame) -> DataFrame:
    """Mean value per region and year, reporting countries pooled."""
    return joined.groupBy("NUTS_ID", "ReportingYear").agg(F.avg("AQValue").alias("avg_pollution"))


def yearly_change(year_averages: DataFrame, base_year: int, next_year: int) -> DataFrame:
    """Per region present in both years: the later average and its change (later minus base)."""
    base, nxt = check_year_pair(base_year, next_year)
    later = year_averages.where(F.col("ReportingYear") == nxt)
    earlier = year_averages.where(F.col("ReportingYear") == base).select(
        "NUTS_ID", F.col("avg_pollution").alias("_base_avg")
    )
    return later.join(earlier, "NUTS_ID").select(
        "NUTS_ID",
        "ReportingYear",
        "avg_pollution",
        (F.col("avg_pollution") - F.col("_base_avg")).alias("diff"),
    )


def yearly_change_all_years(year_averages: DataFrame) -> DataFrame:
    """Change of each region's average between every pair of consecutive years.

    A gap year breaks the chain: year Y is compared only with Y - 1.
    """
    prev = year_averages.select(
        "NUTS_ID", (F.col("ReportingYear") + 1).alias("ReportingYear"), F.col("avg_pollution").alias("_prev_avg")
    )
    return year_averages.join(prev, ["NUTS_ID", "ReportingYear"]).select(
        "NUTS_ID", "ReportingYear", "avg_pollution", (F.col("avg_pollution") - F.col("_prev_avg")).alias("diff")
    )


def like_for_like_change(joined: DataFrame, base_year: int, next_year: int) -> DataFrame:
    """Change of each region's average between two years over the series that report in both.

    A series is one statistic of one sampling point (``SamplingPointLocalId``,
    ``AggregationType``) in a region; each counts once, with the mean of its
    readings of a year. Stations that opened or closed in between change nothing.
    """
    base, nxt = check_year_pair(base_year, next_year)
    of_year = [F.avg(F.when(F.col("ReportingYear") == year, F.col("AQValue"))).alias(name) for year, name in ((base, "_base"), (nxt, "_next"))]
    series = joined.groupBy("SamplingPointLocalId", "AggregationType", "NUTS_ID").agg(*of_year)
    averages = series.where("_base is not null and _next is not null").groupBy("NUTS_ID").agg(
        F.count(F.lit(1)).alias("series"), F.avg("_base").alias("base_avg"), F.avg("_next").alias("next_avg")
    )
    return averages.withColumn("diff", F.col("next_avg") - F.col("base_avg"))


def reduction_ranking(changes: DataFrame) -> DataFrame:
    """All regions ordered by change, largest fall first; ties ordered by region code.

    The input holds one row per region, so the single ordered window that
    numbers the positions runs over a table bounded by the boundary set.
    """
    w = Window.orderBy(F.col("diff").asc(), F.col("NUTS_ID").asc())
    return changes.select(F.row_number().over(w).alias("position"), "NUTS_ID", "diff")


def top_reduction(changes: DataFrame) -> DataFrame:
    """Zero or one row: the region with the smallest change (lowest code on ties)."""
    return changes.orderBy(F.col("diff").asc(), F.col("NUTS_ID").asc()).limit(1).select("NUTS_ID", "diff")
