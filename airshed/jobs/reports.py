"""Batch jobs of the carbon monoxide reports, each runnable with ``spark-submit``.

* ``co_report``: region statistics and fifth-ranked regions for 2019 shown on
  the console, and the region with the largest fall from 2018 to 2019.
* ``region_stats``: region statistics for one year written as CSV.
* ``fifth_region``: fifth-ranked region of each country written as CSV.
* ``top_reduction``: prints the region with the largest fall; exit status 1
  when no region has readings in both years.
* ``geojson_region_stats``: region statistics with GeoJSON boundaries.

Inputs are read by column name: CSV files with a header, or Parquet when the
path ends in ``.parquet``. Each ``run_*`` function is the job's body and
returns a DataFrame; ``main`` parses arguments and performs the output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numbers import check_year, check_year_pair
from airshed.operators import reports as rep
from airshed.operators.cleaning import clean_measurements, for_year
from airshed.operators.containment import RegionIndex, build_region_index, containment_join
from airshed.operators.regions import with_bounds
from airshed.session import scratch_path
from airshed.sources.geojson import read_regions_geojson
from airshed.sources.sinks import read_report_csv, show_report, write_report_csv
from airshed.sources.tables import read_measurements, read_regions

STATS_SCHEMA = "CountryOrTerritory string, NUTS_ID string, avg_pollution double, min_pollution double, max_pollution double"
FIFTH_SCHEMA = "CountryOrTerritory string, NUTS_ID string, avg_pollution double"
REPORT_LINE_COLUMNS = ["report", "CountryOrTerritory", "NUTS_ID", "avg_pollution", "min_pollution", "max_pollution", "diff"]


def _inputs(spark: SparkSession, regions_path: str, measurements_path: str,
            years: list[int]) -> tuple[RegionIndex, DataFrame]:
    index = build_region_index(read_regions(spark, regions_path).select("NUTS_ID", "WKT"))
    return index, clean_measurements(read_measurements(spark, measurements_path), years=years)


def joined_for_years(index: RegionIndex, clean: DataFrame, *years: int) -> DataFrame:
    """Clean readings of the given years matched to regions, in one join."""
    return containment_join(clean.where(F.col("ReportingYear").isin(*years)), index)


def report_lines(totals: DataFrame, year: int, base_year: int, next_year: int, n: int = 5) -> DataFrame:
    """The three reports of the combined job as one table, ``report`` naming each.

    All are derived from ``totals`` (see ``operators.reports.region_totals``).
    """
    average = F.col("total") / F.col("readings")
    of_year = totals.where(F.col("ReportingYear") == year).withColumn("avg_pollution", average)
    stats = of_year.select(F.lit("region_stats").alias("report"), "*", F.lit(None).cast("double").alias("diff"))
    fifth = rep.nth_region(of_year, n, descending=False).select(
        F.lit("fifth_region").alias("report"),
        "CountryOrTerritory",
        "NUTS_ID",
        "avg_pollution",
        F.lit(None).cast("double").alias("min_pollution"),
        F.lit(None).cast("double").alias("max_pollution"),
        F.lit(None).cast("double").alias("diff"),
    )
    pooled = totals.groupBy("NUTS_ID", "ReportingYear").agg((F.sum("total") / F.sum("readings")).alias("avg_pollution"))
    top = rep.top_reduction(rep.yearly_change(pooled, base_year, next_year)).select(
        F.lit("top_reduction").alias("report"),
        F.lit(None).cast("string").alias("CountryOrTerritory"),
        "NUTS_ID",
        F.lit(None).cast("double").alias("avg_pollution"),
        F.lit(None).cast("double").alias("min_pollution"),
        F.lit(None).cast("double").alias("max_pollution"),
        "diff",
    )
    return stats.select(*REPORT_LINE_COLUMNS).unionByName(fifth).unionByName(top)


def run_co_report(spark: SparkSession, regions_path: str, measurements_path: str, year: int = 2019,
                  base_year: int = 2018, next_year: int = 2019) -> DataFrame:
    """All report lines of the combined job.

    Readings are read and matched to regions once; their totals, a few rows
    for each region and year, are stored for the three reports.
    """
    y = check_year(year)
    base, nxt = check_year_pair(base_year, next_year)
    index, clean = _inputs(spark, regions_path, measurements_path, [y, base, nxt])
    totals = rep.region_totals(joined_for_years(index, clean, y, base, nxt))
    path = scratch_path(spark, "region-totals")
    totals.write.parquet(path)
    return report_lines(spark.read.schema(totals.schema).parquet(path), y, base, nxt)


def run_region_stats(spark: SparkSession, regions_path: str, measurements_path: str, output: str,
                     year: int = 2019) -> DataFrame:
    """Write region statistics of one year as CSV into a new folder; return it read back."""
    y = check_year(year)
    index, clean = _inputs(spark, regions_path, measurements_path, [y])
    write_report_csv(rep.region_stats(containment_join(for_year(clean, y), index)), output)
    return read_report_csv(spark, output, STATS_SCHEMA)


def run_fifth_region(spark: SparkSession, regions_path: str, measurements_path: str, output: str,
                     year: int = 2019, n: int = 5) -> DataFrame:
    """Write each country's regions at ascending dense rank ``n`` as CSV; return it read back."""
    y = check_year(year)
    index, clean = _inputs(spark, regions_path, measurements_path, [y])
    averages = rep.region_country_average(containment_join(for_year(clean, y), index))
    write_report_csv(rep.nth_region(averages, n, descending=False), output)
    return read_report_csv(spark, output, FIFTH_SCHEMA)


def run_top_reduction(spark: SparkSession, regions_path: str, measurements_path: str,
                      base_year: int = 2018, next_year: int = 2019) -> DataFrame:
    """Zero or one row: the region whose average fell most (``NUTS_ID``)."""
    base, nxt = check_year_pair(base_year, next_year)
    index, clean = _inputs(spark, regions_path, measurements_path, [base, nxt])
    averages = rep.region_year_average(joined_for_years(index, clean, base, nxt))
    return rep.top_reduction(rep.yearly_change(averages, base, nxt)).select("NUTS_ID")


def run_geojson_region_stats(spark: SparkSession, features_path: str, measurements_path: str, output: str,
                             year: int = 2019) -> DataFrame:
    """Region statistics with GeoJSON boundaries, written as CSV; return it read back."""
    y = check_year(year)
    index = build_region_index(read_regions_geojson(spark, features_path).select("NUTS_ID", "geometry")
                               .transform(with_bounds), prepared=True)
    clean = clean_measurements(read_measurements(spark, measurements_path), years=[y])
    write_report_csv(rep.region_stats(containment_join(for_year(clean, y), index)), output)
    return read_report_csv(spark, output, STATS_SCHEMA)


def _session() -> SparkSession:
    return SparkSession.builder.appName("airshed").getOrCreate()


def _usage(argv: list[str], names: list[str], optional: list[str] | None = None) -> list[str]:
    extra = optional or []
    if not (len(names) <= len(argv) <= len(names) + len(extra)):
        wanted = " ".join(names + [f"[{o}]" for o in extra])
        raise SystemExit(f"usage: {wanted}")
    return argv


def main_co_report(argv: list[str] | None = None) -> None:
    regions_path, measurements_path = _usage(list(sys.argv[1:] if argv is None else argv), ["regions", "measurements"])
    lines = run_co_report(_session(), regions_path, measurements_path)
    show_report(lines.where(F.col("report") == "region_stats").drop("report", "diff"), sort_by=["CountryOrTerritory", "NUTS_ID"])
    show_report(lines.where(F.col("report") == "fifth_region").select("CountryOrTerritory", "NUTS_ID", "avg_pollution"),
                sort_by=["CountryOrTerritory", "NUTS_ID"])
    top = lines.where(F.col("report") == "top_reduction").select("NUTS_ID").first()
    if top is None:
        print("No region has carbon monoxide readings in both 2018 and 2019")
    else:
        print(f"Highest CO reduction in: {top['NUTS_ID']}")


def main_region_stats(argv: list[str] | None = None) -> None:
    args = _usage(list(sys.argv[1:] if argv is None else argv), ["regions", "measurements", "output"], ["year"])
    run_region_stats(_session(), args[0], args[1], args[2], *(args[3:4]))


def main_fifth_region(argv: list[str] | None = None) -> None:
    args = _usage(list(sys.argv[1:] if argv is None else argv), ["regions", "measurements", "output"], ["year"])
    run_fifth_region(_session(), args[0], args[1], args[2], *(args[3:4]))


def main_top_reduction(argv: list[str] | None = None) -> int:
    regions_path, measurements_path = _usage(list(sys.argv[1:] if argv is None else argv), ["regions", "measurements"])
    top = run_top_reduction(_session(), regions_path, measurements_path).first()
    if top is None:
        print("No region has carbon monoxide readings in both 2018 and 2019", file=sys.stderr)
        return 1
    print(f"Highest CO reduction in: {top['NUTS_ID']}")
    return 0


def main_geojson_region_stats(argv: list[str] | None = None) -> None:
    args = _usage(list(sys.argv[1:] if argv is None else argv), ["features", "measurements", "output"], ["year"])
    run_geojson_region_stats(_session(), args[0], args[1], args[2], *(args[3:4]))


if __name__ == "__main__":
    jobs = {
        "co_report": main_co_report,
        "region_stats": main_region_stats,
        "fifth_region": main_fifth_region,
        "top_reduction": main_top_reduction,
        "geojson_region_stats": main_geojson_region_stats,
    }
    if len(sys.argv) < 2 or sys.argv[1] not in jobs:
        raise SystemExit(f"usage: python -m airshed.jobs.reports {{{','.join(jobs)}}} ARGS...")
    status = jobs[sys.argv[1]](sys.argv[2:])
    sys.exit(status or 0)
