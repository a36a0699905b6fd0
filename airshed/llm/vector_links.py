"""Find nearly parallel vectors by counting collisions in sorted one-dimensional projections.

Two similar vectors lie close together in most projections, two unrelated ones
only in some. To avoid looking at all pairs, vectors first gather in caps: a
cap holds the vectors that reach furthest along one random direction. Within
a cap, vectors are sorted along a few dozen further directions, and each one
collides with those in the window around it. Pairs with enough collisions
are verified with their exact cosine.

Number and width of caps and windows follow from the normal distribution, so
that a pair at the threshold is found with a chance of ``RECALL``; closer
pairs are found more surely.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.corpus import stored

COSINE = 0.9
RECALL = 0.98
PROJECTIONS = 32
#: Vectors expected in one cap, and most vectors that meet in one task.
CAP_VECTORS = 400
TOGETHER = 2_000
NORMAL = NormalDist()


def shared_cap_chance(reach: float, cosine: float) -> float:
    """Chance that both of two unit vectors reach ``reach`` along a random normal direction."""
    x = np.linspace(reach, reach + 8, 4001)
    density = np.exp(-x * x / 2) / np.sqrt(2 * np.pi)
    other = np.array([1 - NORMAL.cdf((reach - cosine * v) / np.sqrt(1 - cosine**2)) for v in x])
    return float(np.sum(density * other) * (x[1] - x[0]))


def collision_rule(cosine: float, recall: float, projections: int = PROJECTIONS) -> tuple[float, int]:
    """Half width of the windows, and the collisions that a pair at ``cosine`` reaches with chance ``recall``."""
    half_width = 1.5 * np.sqrt(2 - 2 * cosine)
    hit = 2 * NORMAL.cdf(1.5) - 1
    chances = [1.0]
    for _ in range(projections):  # chance of each number of collisions
        chances = [a * (1 - hit) + b * hit for a, b in zip([*chances, 0.0], [0.0, *chances])]
    at_least = np.cumsum(chances[::-1])[::-1]
    return half_width, int(np.flatnonzero(at_least >= recall)[-1])


def colliding_pairs(vectors: np.ndarray, cosine: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs (first before second) that collide often and whose cosine is high enough."""
    directions = np.random.default_rng(2).standard_normal((vectors.shape[1], PROJECTIONS))
    half_width, enough = collision_rule(cosine, recall)
    projected = vectors @ directions
    pairs = []
    for begin in range(0, len(vectors), 256):
        queries = projected[begin:begin + 256]
        collisions = np.zeros((len(queries), len(vectors)), dtype=np.uint8)
        for k in range(PROJECTIONS):
            order = np.argsort(projected[:, k])
            ranked = projected[order, k]
            first = np.searchsorted(ranked, queries[:, k] - half_width)
            behind = np.searchsorted(ranked, queries[:, k] + half_width, side="right")
            for row, (a, b) in enumerate(zip(first, behind)):
                collisions[row, order[a:b]] += 1
        a, b = np.nonzero(collisions >= enough)
        a, b = a[a + begin < b] + begin, b[a + begin < b]
        linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
        pairs.append((a[linked], b[linked]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number reachable from each of ``n`` rows over links ``a``-``b``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def unit_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of length 1; vectors that are null, zero or hold null or infinite parts are left out."""
    vector = F.col(vector_column).cast("array<double>")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    raw = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).withColumn("length", length)
    usable = raw.where("length > 0 and length < double('Infinity')")
    return usable.select("id", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Link counts and components of unit vectors (``id``, ``vector``), all of the same dimension.

    Returns ``id``, ``n_links`` and ``component``, the smallest id reachable over
    links, for every vector. Equal vectors are looked at once and
    count as linked to each other.
    """
    equal = vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(equal.select("id", "vector", "copies"), "vectors")
    reach = NORMAL.inv_cdf(1 - min(0.5, CAP_VECTORS / max(1, distinct.count())))
    caps = int(np.ceil(-np.log(1 - recall) / shared_cap_chance(reach, cosine)))

    def enter(batches):
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"].to_numpy())
                directions = np.random.default_rng(1).standard_normal((points.shape[1], caps))
                yield batch.assign(caps=[np.flatnonzero(p >= reach) for p in points @ directions])

    entered = stored(
        distinct.repartition(F.col("id")).mapInPandas(enter, "id long, vector array<double>, copies long, caps array<int>"), "caps")
    # A cap around many similar vectors is cut into blocks, and each pair of blocks meets in a task of its own.
    members = entered.withColumn("cap", F.explode("caps"))
    blocks = members.groupBy("cap").agg((F.floor(F.count("*") / TOGETHER) + 1).alias("blocks"))
    own = members.join(F.broadcast(blocks), "cap").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def link(key, group: pd.DataFrame) -> pd.DataFrame:
        cap, low, high = key
        group = group.sort_values("id", ignore_index=True)
        a, b = colliding_pairs(np.stack(group["vector"].to_numpy()), cosine, recall)
        block = group["block"].to_numpy()
        # Each pair counts once: in the first cap that both are in, and there where their blocks meet.
        held = [set(c) for c in group["caps"]]
        once = (np.minimum(block[a], block[b]) == low) & (np.maximum(block[a], block[b]) == high)
        once &= np.array([min(held[i] & held[j]) == cap for i, j in zip(a, b)], dtype=bool)
        a, b = a[once], b[once]
        copies, ids = group["copies"].to_numpy(), group["id"].to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        found = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "least": ids[local_components(len(ids), a, b)]})
        return found[links > 0]

    found = stored(met.groupBy("cap", "low", "high").applyInPandas(link, "id long, links long, least long"), "vector-links")
    others = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    whole = distinct.join(others, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return vectors.join(whole, "vector").select("id", "n_links", "component")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's near copies and the one that stands for all connected ones."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    linked = link_vectors(stored(unit_vectors(table), "unit-vectors"))
    all_ids = table.select(F.col("vec_id").cast("long").alias("id"))
    component = F.coalesce("component", "id")
    return all_ids.join(linked, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )
