"""Repeated rows and re-deliveries of statistics.

A *statistic* is identified by sampling point, pollutant, aggregation type
and reporting year. Deliveries repeat rows verbatim and re-deliver corrected
statistics later with a newer ``UpdateTime``; nothing marks which delivery is
current, so the latest one wins.

Most steps are aggregations with map-side combining, or joins on the
statistic key that read a statistic's rows one by one, however many it has.
The one window, of a snapshot in one pass, holds only the rows that share
their statistic's latest time; older ones are dropped before they reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATISTIC_KEY = ["SamplingPointLocalId", "Pollutant", "AggregationType", "ReportingYear"]
# Columns of the current-delivery table: the statistic, its delivery time, and what the reports use.
SNAPSHOT_COLUMNS = [
    *STATISTIC_KEY,
    "UpdateTime",
    "CountryOrTerritory",
    "SamplingPoint_Latitude",
    "SamplingPoint_Longitude",
    "Validity",
    "Verification",
    "DataCoverage",
    "AQValue",
]


def compact_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row, with a digest in place of all other texts.

    Rows are equal here exactly if they are equal in ``df``, and telling them
    apart takes a fraction of the memory. Each text goes into the digest with
    its length, so that neither nulls nor shifted borders make rows alike.
    Columns of other types stay as they are.
    """
    digested = [c for c, kind in df.dtypes if kind == "string" and c not in columns]
    others = [c for c in df.columns if c not in digested and c not in columns]
    marked = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in digested]
    return df.select(*columns, *others, F.unhex(F.sha2(F.concat(F.lit(""), *marked), 256)).alias("_others"))


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (nulls equal to nulls), with their count."""
    rows = compact_rows(df, [*STATISTIC_KEY, "UpdateTime"])
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("SamplingPointLocalId", "Pollutant", "AggregationType", "ReportingYear", "UpdateTime", "copies")
    )


def latest_delivery_snapshot(df: DataFrame, columns: list[str] | None = None, key: list[str] | None = None,
                             one_pass: bool = False) -> DataFrame:
    """One current row per statistic: the rows with its greatest ``UpdateTime``.

    Rows are reduced to ``columns`` (by default :data:`SNAPSHOT_COLUMNS`)
    first. A null time is older than any time; when every time is null, all
    rows count as latest. Identical rows are kept once; different rows
    sharing the latest time are each kept. Applying it to its own output
    changes nothing.

    The time is no join key, so one shuffle of the rows by statistic serves
    the join, the removal of repeats and a table clustered by statistic.

    The join reads ``df`` twice, but lets later filters reach the rows before
    they are shuffled. ``one_pass`` ranks the rows instead and reads ``df``
    once, which is cheaper when the whole snapshot is kept.
    """
    k = key or STATISTIC_KEY
    rows = df.select(*(columns or SNAPSHOT_COLUMNS))
    if one_pass:
        for c in k:
            rows = rows.where(F.col(c).isNotNull())
        rank = F.rank().over(Window.partitionBy(*k).orderBy(F.col("UpdateTime").desc_nulls_last()))
        # Shuffled first, the rows are sorted once; else each map task would sort its rows as well.
        return rows.repartition(*k).withColumn("_rank", rank).where("_rank = 1").drop("_rank").dropDuplicates()
    latest = rows.groupBy(*k).agg(F.max("UpdateTime").alias("_latest"))
    is_latest = latest["_latest"].isNull() | (rows["UpdateTime"] >= latest["_latest"])
    return rows.join(latest, [*[rows[c] == latest[c] for c in k], is_latest], "left_semi").dropDuplicates()


def late_corrections(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Statistics re-delivered with a different value, and how many days later.

    Different values that all came at one and the same time are no correction,
    and a missing value is no different one. Values differ if the least and the
    greatest text do; counting distinct ones would shuffle all rows once more.
    """
    k = key or STATISTIC_KEY
    timed = compact_rows(df.where(F.col("UpdateTime").isNotNull()), [*k, "UpdateTime", "AQValue"]).dropDuplicates()
    valued = F.when(F.col("AQValue").isNotNull(), F.col("UpdateTime"))
    span = F.unix_micros(F.col("last_update")) - F.unix_micros(F.col("first_update"))
    return (
        timed.groupBy(*k)
        .agg(
            (F.min("AQValue") < F.max("AQValue")).alias("_differ"),
            (F.min(valued) < F.max(valued)).alias("_apart"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("UpdateTime").alias("first_update"),
            F.max("UpdateTime").alias("last_update"),
        )
        .where(F.col("_differ") & F.col("_apart"))
        .select(*k, "deliveries", "first_update", "last_update", F.floor(span / F.lit(86_400_000_000)).alias("days_late"))
    )
