"""Find identical texts as documents arrive, remembering every text ever seen.

A stream over document fingerprints keeps one state entry for each digest in a
disk-backed store: how many documents had it, the greatest id among them and
where that document's content lies. Entries never expire, so a copy is found
however late it comes. Digests only propose copies: texts behind a digest
seen twice are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.llm.corpus import documents, small_table, stored, texts
from airshed.session import scratch_path

FINGERPRINTS = "id long, digest string, location string"
SEEN = "digest string, keep struct<id: long, location: string>, n long"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Files would be allotted megabytes ahead for each of many partitions.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def start_seen_stream(fingerprints: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Update the table of seen digests with the fingerprints that have arrived, then stop.

    ``fingerprints`` is a stream of ``id``, ``digest``, ``location``. Each batch
    writes the entries it changed to its own folder of ``target``, and writes
    them again if it is repeated after a failure. Starting again with the same
    ``checkpoint`` continues from the stored state.
    """
    spark = fingerprints.sparkSession
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    seen = fingerprints.groupBy("digest").agg(F.max(F.struct("id", "location")).alias("keep"), F.count("*").alias("n"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={epoch_id}")

    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return (
            seen.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_seen(spark: SparkSession, target: str) -> DataFrame:
    """The newest entry of each digest: its greatest id and its count only ever grow."""
    changed = spark.read.schema(SEEN).option("recursiveFileLookup", "true").parquet(target)
    return changed.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("n").alias("n"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each document of ``id`` and ``text``: ``keep_id``, ``group_size`` and ``digest``.

    Of equal texts the greatest id is kept; empty texts are equal to each
    other. Rows that repeat an id count in the group and share its decision;
    a null id is kept only where all ids of its text are null.
    """
    spark = docs.sparkSession
    arrived, target, checkpoint = (scratch_path(spark, name) for name in ("fingerprints", "seen", "seen-state"))
    marked = docs.withColumn("digest", digest(F.col("text")))
    marked.select("id", "digest", F.input_file_name().alias("location")).write.parquet(arrived)
    small_table(spark, [], SEEN).write.parquet(f"{target}/batch=none")
    start_seen_stream(spark.readStream.schema(FINGERPRINTS).parquet(arrived), target, checkpoint).awaitTermination()

    seen = stored(read_seen(spark, target), "groups")
    hits = marked.join(seen.where("n > 1").select("digest"), "digest", "left_semi")
    compared = hits.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
    differing = stored(compared.where("least <> greatest").select("digest"), "differing")
    fingerprints = spark.read.schema(FINGERPRINTS).parquet(arrived)
    groups = seen.select("digest", F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"))
    if differing.isEmpty():
        return fingerprints.join(groups, "digest").select("id", "keep_id", "group_size", "digest")

    same = fingerprints.join(differing, "digest", "left_anti").join(groups, "digest")
    split = marked.join(differing, "digest", "left_semi")
    by_text = split.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    columns = ["id", "keep_id", "group_size", "digest"]
    return same.select(columns).unionByName(split.join(by_text, ["digest", "text"]).select(columns))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those whose text is identical to that of a document with a greater id.

    Where rows repeat an id, each goes or stays for its own text; of rows that
    repeat both id and text, one stays.
    """
    found = find_copies(texts(docs))
    others = found.where("id <> keep_id").select(F.col("id").alias("_other"), F.col("digest").alias("_other_digest")).distinct()
    repeated = found.where("id = keep_id").groupBy(F.col("id").alias("_other"), F.col("digest").alias("_other_digest")).count()
    repeated = stored(repeated.where("count > 1").drop("count"), "repeated-rows")
    same = (docs["doc_id"] == F.col("_other")) & (sha256(F.coalesce(docs["text"], F.lit(""))) == F.col("_other_digest"))
    if repeated.isEmpty():
        return docs.join(others, same, "left_anti")
    return docs.join(others.unionByName(repeated), same, "left_anti").unionByName(
        docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text, kept for audits of removed rows."""
    found = find_copies(texts(documents(spark, data_dir)))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
