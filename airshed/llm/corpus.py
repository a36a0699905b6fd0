"""Steps the corpus operators share: picking the id and text columns, and storing intermediate tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.session import scratch_path

WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``id`` and ``text`` of the documents, a null text counting as empty.

    Every operator works on these two columns alone, so further columns of
    the input can have any names.
    """
    return docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder of the session and read it back.

    Later steps start from the written files: they neither compute it again
    nor depend on the executors that did. The shuffle files behind it are
    of no more use and are removed at once. Texts are long, so Python gets
    them in smaller batches than usual.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    for key, value in WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows of plain values as a constant of the query.

    ``createDataFrame`` would have every executor start further Python
    processes to read such rows, and these stay in memory for a while.
    """
    named = [dict(zip(StructType.fromDDL(schema).names, row, strict=True)) for row in rows]
    constant = F.from_json(F.lit(json.dumps(named)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(constant))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
