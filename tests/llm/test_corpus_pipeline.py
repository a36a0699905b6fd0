"""All stages in a row, over made-up documents with repeated ids, missing values and columns that stages use themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ["river", "stone", "cloud", "bridge", "winter", "garden", "letter", "morning", "village", "harbour", "lantern", "meadow"]
INSULTS = ["idiot", "moron", "worthless fool"]


def prose(rng, words):
    return " ".join("".join(rng.sample(WORDS, 2)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    clean = [prose(rng, 80) for _ in range(40)]
    toxic = [f"{prose(rng, 15)} you {rng.choice(INSULTS)} {prose(rng, 15)} you {rng.choice(INSULTS)}" for _ in range(40)]
    rows = list(enumerate(clean)) + list(enumerate(toxic, start=100))
    near = clean[3].split()
    near[40] = "changed"
    rows += [(200, clean[0]), (201, " ".join(near)), (5, clean[6]), (5, prose(rng, 90)), (202, None), (203, ""), (None, prose(rng, 70))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("id", F.lit("x")).withColumn("score", F.lit(None).cast("int"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i, _ in rows[:80]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_decisions_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), name)
        kept[name] = sorted(r["doc_id"] or -1 for r in docs.select("doc_id").distinct().collect())
        assert name == "packing" or docs.columns == columns
    assert sum(i < 40 for i in kept["toxicity"]) >= 39 and sum(100 <= i < 140 for i in kept["toxicity"]) <= 4
    assert 0 not in kept["exact_dedup"] and {200, 3, 201, 5} <= set(kept["exact_dedup"])
    assert 201 not in kept["near_dedup"] and 3 in kept["near_dedup"]
    assert kept["packing"] == kept["secrets"] == kept["near_dedup"]


def test_no_documents(spark, corpus, workdir):
    spark.read.parquet(f"{corpus}/documents.parquet").where("false").write.parquet(f"{workdir}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
