"""Structured Streaming versions of cleaning, region statistics, merging and ingest.

Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off. Exactly-once results come from ``foreachBatch``
bodies that are idempotent for a replayed batch: they overwrite what that
batch wrote, rewrite only the partitions it touches, or skip keys already
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.jobs.tables import LINE_KEY
from airshed.operators import delivered
from airshed.operators.cleaning import RAW_COLUMNS, clean_measurements, for_year, rejected_measurements
from airshed.operators.containment import RegionIndex, containment_join
from airshed.operators.deliveries import SNAPSHOT_COLUMNS, STATISTIC_KEY, latest_delivery_snapshot
from airshed.sources.sinks import append_new, table_exists, write_finished


def stream_files(spark: SparkSession, pattern: str, schema, base_path: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files matching ``pattern`` (a folder or a glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def write_cleaned_batch(batch: DataFrame, epoch_id: int, target: str, quarantine: str) -> None:
    """Write one batch's clean readings and rejected rows into folders of that batch.

    A replayed batch overwrites its own folders, so each row lands exactly
    once. The columns used are cached while both outputs are written, so the
    source files are read once.
    """
    raw = batch.select(*RAW_COLUMNS).persist()
    try:
        clean_measurements(raw).write.mode("overwrite").parquet(f"{target}/batch={epoch_id}")
        rejected_measurements(raw).write.mode("overwrite").parquet(f"{quarantine}/batch={epoch_id}")
    finally:
        raw.unpersist()


def start_clean_stream(raw: DataFrame, target: str, quarantine: str, checkpoint: str,
                       available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Append clean readings to ``target`` and rejected rows (with reason) to ``quarantine``."""
    writer = raw.writeStream.foreachBatch(
        lambda batch, epoch_id: write_cleaned_batch(batch, epoch_id, target, quarantine)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_region_stats_stream(raw: DataFrame, index: RegionIndex, target: str, checkpoint: str, year: int = 2019,
                              available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep per country-and-region statistics of one year current in ``target``.

    The running aggregate lives in the query's state store (one entry per
    country and region, so it stays small); there is no watermark, so a
    reading of the year counts however late it arrives. Each batch publishes
    the whole small result into its own folder ``batch=N`` under ``target``;
    :func:`read_latest_stats` reads the newest one.
    """
    joined = containment_join(for_year(clean_measurements(raw, years=[year]), year), index)
    running = joined.groupBy("CountryOrTerritory", "NUTS_ID").agg(
        F.avg("AQValue").alias("avg_pollution"),
        F.min("AQValue").alias("min_pollution"),
        F.max("AQValue").alias("max_pollution"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={epoch_id}")

    writer = running.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_latest_stats(spark: SparkSession, target: str) -> DataFrame:
    """The newest published result of :func:`start_region_stats_stream`."""
    published = spark.read.parquet(target)
    newest = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == newest).drop("batch")


def merge_into_current(spark: SparkSession, batch: DataFrame, target: str, epoch_id: int, buckets: int = 16,
                       query_id: str = "none") -> None:
    """Merge arriving statistics into the keyed current table, the latest delivery winning.

    The table is split into ``buckets`` partitions by a hash of the statistic
    key; only the partitions a batch touches are read, merged and replaced.
    The merge keeps, per statistic, the rows with the greatest time, so it is
    order-independent and a replayed batch changes nothing. Partition names
    end with the number of buckets; a table split into another number is
    refused, as its rows would be looked for in the wrong partitions. Batches
    are told apart by ``query_id`` and ``epoch_id``, as a stream with a new
    checkpoint counts from 0 again.
    """
    bucket = F.concat(F.pmod(F.xxhash64(*STATISTIC_KEY), F.lit(buckets)), F.lit(f"-of-{buckets}")).alias("_bucket")
    combined = arrived = batch.select(*SNAPSHOT_COLUMNS)
    if table_exists(spark, target):
        touched = [r["_bucket"] for r in arrived.select(bucket).distinct().collect()]
        if not touched:
            return
        current = spark.read.parquet(target)
        stored = current.select("_bucket").first()
        if stored is not None and not str(stored["_bucket"]).endswith(f"-of-{buckets}"):
            raise ValueError(f"{target} is not split into {buckets} buckets: it has a partition {stored['_bucket']}")
        combined = current.where(F.col("_bucket").isin(touched)).select(*SNAPSHOT_COLUMNS).unionByName(arrived)
    elif arrived.isEmpty():
        return
    staging = f"{target.rstrip('/')}.staging/query={query_id}/epoch={epoch_id}"
    # A batch that stopped while replacing buckets left the merged rows complete in staging, and perhaps only there.
    if not write_finished(spark, staging):
        merged = latest_delivery_snapshot(combined, one_pass=True)
        merged.select("*", bucket).write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket").parquet(target)
    )


def start_merge_stream(raw: DataFrame, target: str, checkpoint: str, buckets: int = 16,
                       available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    spark = raw.sparkSession

    def merge(batch: DataFrame, epoch_id: int) -> None:
        # The id is stored in the checkpoint, so it stays the same when the stream is started again from there.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError("the batch does not name its streaming query")
        merge_into_current(spark, batch, target, epoch_id, buckets, query_id)

    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("_bucket")


FILE_BUCKETS = 64


def _file_bucket(buckets: int = FILE_BUCKETS):
    return F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")


def ingest_arrived_lines(spark: SparkSession, batch: DataFrame, epoch_id: int, staging: str, table: str,
                         quarantine: str, buckets: int = FILE_BUCKETS) -> None:
    """Stage a batch of delivered lines, then ingest every file the batch touched.

    Lines may arrive before their file's header; they wait in the staging
    table and are parsed once the header has arrived. Staging and target are
    split into buckets by a hash of the file name, and a batch reads only the
    buckets of the files it touched, so the work per batch does not grow with
    everything ingested before. Stored lines are skipped, so a replayed batch
    adds nothing.
    """
    arrived = batch.select("file_name", "line_no", "line").withColumn("_file_bucket", _file_bucket(buckets))
    arrived.write.mode("overwrite").partitionBy("_file_bucket").parquet(f"{staging}/epoch={epoch_id}")
    touched = [r["_file_bucket"] for r in arrived.select("_file_bucket").distinct().collect()]
    if not touched:
        return
    in_touched = F.col("_file_bucket").isin(touched)
    files = arrived.select("file_name").distinct()
    staged = (
        spark.read.parquet(staging).where(in_touched).select("file_name", "line_no", "line")
        .join(files, "file_name", "left_semi").dropDuplicates(LINE_KEY)
    )
    with_header = staged.join(staged.where(F.col("line_no") == 1).select("file_name"), "file_name", "left_semi")
    typed = delivered.typed_deliveries(delivered.parse_report_lines(with_header)).withColumn(
        "_file_bucket", _file_bucket(buckets)
    )
    append_new(spark, typed, table, LINE_KEY, ["ReportingYear", "_file_bucket"], stored_filter=in_touched)
    rejected = delivered.malformed_lines(with_header).withColumn("_file_bucket", _file_bucket(buckets))
    append_new(spark, rejected, quarantine, LINE_KEY, ["_file_bucket"], stored_filter=in_touched)


def quarantine_headless_files(spark: SparkSession, staging: str, quarantine: str, buckets: int = FILE_BUCKETS) -> None:
    """Quarantine the staged lines of files without a header, once no more files will arrive.

    While a stream runs, such lines wait for their header. Running this again adds nothing.
    """
    staged = spark.read.parquet(staging).select("file_name", "line_no", "line").dropDuplicates(LINE_KEY)
    headed = staged.where(F.col("line_no") == 1).select("file_name")
    waiting = delivered.malformed_lines(staged.join(headed, "file_name", "left_anti"))
    append_new(spark, waiting.withColumn("_file_bucket", _file_bucket(buckets)), quarantine, LINE_KEY, ["_file_bucket"])


def start_ingest_stream(lines: DataFrame, staging: str, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    spark = lines.sparkSession
    writer = lines.writeStream.foreachBatch(
        lambda batch, epoch_id: ingest_arrived_lines(spark, batch, epoch_id, staging, table, quarantine)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
