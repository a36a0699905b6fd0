"""Report sinks: CSV folders with a header, partitioned tables, and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with one header line each into a folder that must not exist.

    Writing into an existing folder fails and leaves it unchanged.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report folder back by its header, with the given column types."""
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    columns = [c.strip().split(" ", 1) for c in schema.split(",")]
    return raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def show_report(df: DataFrame, rows: int = 1000, sort_by: list[str] | None = None) -> None:
    """Print up to ``rows`` rows with values untruncated, optionally sorted for reading."""
    shown = df.orderBy(*sort_by) if sort_by else df
    shown.show(rows, truncate=False)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by the given columns.

    With ``spark.sql.sources.partitionOverwriteMode=dynamic`` an overwrite
    replaces only the partitions present in ``df``.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str], partition_by: list[str],
               stored_filter=None) -> None:
    """Append the rows whose key is not yet stored at ``path`` (one atomic job commit).

    Rerunning with the same rows, or after a stop, adds nothing twice.
    ``stored_filter`` restricts the stored keys compared against (for example
    to the partitions the new rows can fall in), so the check reads only those.
    """
    fresh = rows
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        if stored_filter is not None:
            stored = stored.where(stored_filter)
        fresh = rows.join(stored.select(*key), key, "left_anti")
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to this folder came to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
