"""Clean a document corpus for language-model training and pack it into sequences.

The stages run in order, each on what the one before has kept: insulting
documents go, then exact copies, then near copies; secrets are masked; the rest
is tokenized and packed. Every stage is written as Parquet into the session's
shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import exact_dedup, packing, secret_scan, toxicity, weighted_minhash
from airshed.llm.corpus import stored, texts
from airshed.llm.word_encoding import tokenizer_json


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored under the threshold by a machine trained on the folder's labels."""
    ids = texts(docs)
    machine = toxicity.trained_machine(spark, ids, data_dir)
    return toxicity.keep_harmless(docs, machine)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those whose text one with a greater id has too."""
    return exact_dedup.keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that are near copies of one with a smaller id."""
    return weighted_minhash.keep_one_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their texts masked."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(texts(docs), tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
