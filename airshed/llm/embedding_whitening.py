"""Whiten embeddings: uncorrelated leading components of equal variance.

Each pass over the vectors adds up a few numbers for each task: sums, products
of centred entries, and at last those of the whitened values, to measure how
well it worked. Only a matrix as wide as one vector ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.eigen import leading_eigenpairs

COMPONENTS = 8
# Entries become whole numbers, so that sums and deviations are exact.
STEPS_PER_UNIT, OFFSET = 1024, 100_000
MAX_LONG = 2.0**63


def fixed_point(batch: pa.RecordBatch, dimensions: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number vectors of a batch, without rows that hold anything but finite numbers."""
    ids, lists = batch.columns
    right = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
    ids, lists = ids.filter(right), lists.filter(right)
    entries = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(entries).all(axis=1)
    return ids.filter(pa.array(finite)), np.floor(STEPS_PER_UNIT * entries[finite]).astype(np.int64) + OFFSET


def _totals(vectors: DataFrame, dimensions: int, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of what ``measure`` makes of one: first within each task, then in Spark."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(fixed_point(batch, dimensions)[1]).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "part"])

    parts = vectors.mapInArrow(add_up, f"place int, part {kind}")
    sums = parts.groupBy("place").agg(F.sum("part").alias("total")).collect()
    return np.array([row["total"] for row in sorted(sums)])


def vector_length(vectors: DataFrame) -> int:
    """The most common length of a vector, the greater of equally common ones; 0 where there are none."""
    lengths = vectors.select(F.size("vector").alias("length")).where("length > 0").groupBy("length").count()
    row = lengths.agg(F.max_by("length", F.struct("count", "length")).alias("length")).first()
    return row["length"] or 0


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and leading component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Entries are turned into whole numbers first. ``n`` counts the usable
    vectors; ``deviation`` is the squared distance of ``n`` times the vector
    from the sum of all vectors, null where it exceeds a long; ``whitened`` is
    the centred vector along the component in units of its standard
    deviation, ``explained`` the component's share of the variance;
    ``identity_error`` tells how far the covariance of the whitened values is
    from the identity.

    Vectors that are null, hold null or non-finite entries or have another
    length than most are left out. Repeated rows count and are returned each
    time. There are fewer components where the vectors vary in fewer
    directions, and no rows where they don't vary at all.
    """
    vectors = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    dimensions = vector_length(vectors)
    sums = _totals(vectors, dimensions, "long", lambda x: np.append(len(x), x.sum(axis=0))) if dimensions else np.zeros(1)
    n, sums = int(sums[0]) if len(sums) else 0, sums[1:]
    if n == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - centre
        return centred.T @ centred

    covariance = _totals(vectors, dimensions, "double", products).reshape(dimensions, dimensions) / n
    covariance = (covariance + covariance.T) / 2
    values, axes = leading_eigenpairs(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    project = axes.T / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - centre) @ project
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    measured = _totals(vectors, dimensions, "double", whitened_products) / n
    means, squares = measured[: len(values)], measured[len(values):].reshape(len(values), -1)
    identity_error = float(np.abs(squares - np.outer(means, means) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(values)
        for batch in batches:
            ids, x = fixed_point(batch, dimensions)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < MAX_LONG * (1 - 1e-12)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)), deviation.take(each), pa.array(((x - centre) @ project).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), identity_error)),
                ],
                [field.split()[0] for field in schema.split(", ")],
            )

    return vectors.mapInArrow(describe, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened leading components of all embeddings, for searches that weigh every direction alike."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
