"""Yearly region statistics with each region's change against the year before, kept in two tables.

Both tables are split by year. A run for some years replaces them in both;
the year after each of them is compared with it, so its changes are replaced
too. Averages of other years come from the changes table itself, which is
why runs for single years, in any order or repeated after a stop, end in the
tables that one run over all years would write.

    python -m airshed.jobs.history REGIONS STATISTICS HISTORY CHANGES [YEAR...]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numbers import check_year
from airshed.jobs.tables import HISTORY_COLUMNS
from airshed.operators import reports as rep
from airshed.operators.cleaning import clean_measurements
from airshed.operators.containment import build_region_index, containment_join
from airshed.session import scratch_path
from airshed.sources.sinks import table_exists, write_partitioned
from airshed.sources.tables import read_measurements, read_regions

AVERAGES = "ReportingYear int, NUTS_ID string, avg_pollution double"
CHANGES = f"{AVERAGES}, previous_avg double, diff double"


def changes_by_year(averages: DataFrame) -> DataFrame:
    """``averages`` (one per region and year) with that of the calendar year before, if there is one, and the difference."""
    before = averages.select((F.col("ReportingYear") + 1).alias("ReportingYear"), "NUTS_ID", F.col("avg_pollution").alias("previous_avg"))
    return averages.join(before, ["ReportingYear", "NUTS_ID"], "left").select(
        "ReportingYear", "NUTS_ID", "avg_pollution", "previous_avg", (F.col("avg_pollution") - F.col("previous_avg")).alias("diff")
    )


def _replace_years(rows: DataFrame, table: str, years: list[int]) -> None:
    """Replace the given years of a table. A year without rows gets one without a region, so that its old rows go."""
    spark = rows.sparkSession
    emptied = spark.createDataFrame([(y,) for y in years], "ReportingYear int").join(rows.select("ReportingYear").distinct(), "ReportingYear", "left_anti")
    write_partitioned(rows.unionByName(emptied, allowMissingColumns=True), table, ["ReportingYear"])


def read_years(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table written here, without those that mark an emptied year."""
    rows = spark.read.schema(schema).parquet(table).where("NUTS_ID is not null")
    return rows.select(*[column.split()[0] for column in schema.split(", ")])


def _years_of(rows: DataFrame) -> set[int]:
    """The reporting years of a table; years have four digits, so there are few."""
    return {r["ReportingYear"] for r in rows.select("ReportingYear").distinct().collect()}


def run_history_changes(spark: SparkSession, regions_path: str, measurements_path: str, history: str, changes: str,
                        years: list[int] | None = None) -> DataFrame:
    """Compute the given years, or all, and replace them in ``history`` and ``changes``; return the changes."""
    wanted = [check_year(y) for y in years or []]
    index = build_region_index(read_regions(spark, regions_path).select("NUTS_ID", "WKT"))
    readings = clean_measurements(read_measurements(spark, measurements_path), years=wanted or None)
    path = scratch_path(spark, "year-totals")
    rep.region_totals(containment_join(readings, index)).write.parquet(path)
    totals = spark.read.parquet(path)
    averages = totals.groupBy("ReportingYear", "NUTS_ID").agg((F.sum("total") / F.sum("readings")).alias("avg_pollution"))

    stored = read_years(spark, changes, AVERAGES) if table_exists(spark, changes) else spark.createDataFrame([], AVERAGES)
    known = _years_of(stored)
    replaced = set(wanted) or _years_of(averages) | known
    stats = totals.withColumn("avg_pollution", F.col("total") / F.col("readings")).select(*HISTORY_COLUMNS)
    _replace_years(stats, history, sorted(replaced))

    affected = replaced | {y + 1 for y in replaced if y + 1 in known}
    every = averages.unionByName(stored.where(~F.col("ReportingYear").isin(*replaced))) if replaced else averages
    # Written aside first, as the table is read for it.
    path = scratch_path(spark, "year-changes")
    changes_by_year(every).where(F.col("ReportingYear").isin(*affected)).write.parquet(path)
    _replace_years(spark.read.schema(CHANGES).parquet(path), changes, sorted(affected))
    return read_years(spark, changes, CHANGES)


if __name__ == "__main__":
    if len(sys.argv) < 5:
        raise SystemExit("usage: python -m airshed.jobs.history REGIONS STATISTICS HISTORY CHANGES [YEAR...]")
    run_history_changes(SparkSession.builder.appName("airshed").getOrCreate(), *sys.argv[1:5], years=[int(y) for y in sys.argv[5:]])
