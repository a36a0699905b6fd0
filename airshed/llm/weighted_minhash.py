"""Find near copies of documents by consistent weighted sampling over TF-IDF shingles.

A document is the set of its five-word shingles, each weighted by how often it
occurs there and how rare its words are in the corpus. Improved consistent
weighted sampling draws one shingle per hash function so that two documents
draw the same one with the probability of their weighted Jaccard similarity.
Draws are joined into bands; documents that agree in two bands form a group,
and are compared by their exact similarity with one member of it: the most
typical one at first, then others in the smaller groups that further bands
give. Most near copies are connected by then. Every two texts of a group that
are still in different components are compared at last, so no similar pair is
left out; pairs inside a component need no comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.corpus import documents, stored, texts
from airshed.llm.repeated_windows import whole_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Ten bands of three draws: a pair at the threshold agrees in two of them with a chance of 99 %.
BANDS, ROWS = 10, 3
#: Bands that documents have to share to be grouped, in the first and in later rounds.
SHARED_BANDS = (2, 3, 4)
#: The weight of a text's shingles is kept in so many sums by hash; they bound how similar two texts can be.
WEIGHT_SUMS = 64
#: Texts outside a group's largest component, and members they are compared with, that meet in one task at most on average.
TOGETHER = 1000
#: Words are counted in so many hashed classes, which bounds the table of weights.
WORD_CLASSES = 1 << 18
#: Words whose hashes each task keeps in memory.
REMEMBERED = 100_000
NOT_A_WORD = re.compile(r"[\W_]+")
PRIME = np.uint64(0x9E3779B97F4A7C15)
DRAWS = 1 << 16
_rng = np.random.default_rng(5)
STEP = _rng.gamma(2, 1, DRAWS).astype(np.float32)
LOG_COST = np.log(_rng.gamma(2, 1, DRAWS)).astype(np.float32)
SHIFT = _rng.random(DRAWS).astype(np.float32)


class WordHashes(dict):
    """Hashes of words as written, equal for words that differ in case or punctuation; 0 for punctuation alone."""

    def __missing__(self, written: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        word = NOT_A_WORD.sub("", written.lower())
        self[written] = value = xxhash.xxh3_64_intdigest(word) | 1 if word else 0
        return value

    def of(self, text: str) -> np.ndarray:
        words = text.split()
        hashes = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        return hashes[hashes > 0]


def word_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each word class: 1 for one that all documents hold, up to 2 for one that a single document holds."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen, n = WordHashes(), np.zeros(WORD_CLASSES, dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                seen[np.unique(hashes.of(text) % np.uint64(WORD_CLASSES)).astype(np.int64)] += 1
        held = np.flatnonzero(seen)
        yield pd.DataFrame({"word": np.append(held, -1), "n": np.append(seen[held], n)})

    counted = docs.select("text").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = max(2, int(counted["n"][counted["word"] < 0].sum()))
    weights = np.full(WORD_CLASSES, 2.0, dtype=np.float32)
    held = counted[counted["word"] >= 0]
    weights[held["word"]] = 1 + np.log(total / held["n"]) / np.log(total)
    return weights


def shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of word hashes in ascending order, and their TF-IDF weights; a short text is one shingle."""
    if not len(words):
        return words, np.zeros(0, dtype=np.float32)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    size = min(len(words), SHINGLE_WORDS)
    rarity = weights[(words % np.uint64(WORD_CLASSES)).astype(np.int64)]
    mixed, weight = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.float32)
    for i in range(size):
        mixed = (mixed ^ words[i:i + n]) * PRIME
        mixed ^= mixed >> np.uint64(29)
        weight += rarity[i:i + n]
    order = np.argsort(mixed)
    mixed, weight = mixed[order], weight[order]
    first = np.flatnonzero(np.append(True, mixed[1:] != mixed[:-1]))
    return mixed[first], np.add.reduceat(weight, first) / size


def sampled_bands(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row for each set of weighted shingles with a value for every band."""
    starts = np.cumsum([0, *(len(s) for s, _ in sets[:-1])])
    shingle, log_weight = np.concatenate([s for s, _ in sets]), np.log(np.concatenate([w for _, w in sets]))
    bits = np.uint64(DRAWS - 1)
    bands = []
    for band in range(BANDS):
        key = np.full(len(sets), band, dtype=np.uint64)
        for row in range(ROWS):
            mixed = (shingle ^ np.uint64(band * ROWS + row + 1)) * PRIME
            mixed ^= mixed >> np.uint64(32)
            step, shift = STEP[mixed & bits], SHIFT[(mixed >> np.uint64(16)) & bits]
            level = np.floor(log_weight / step + shift)
            cost = LOG_COST[(mixed * PRIME) >> np.uint64(48)] - step * (level - shift + 1)
            # Positive floats sort like their bits, so one minimum finds the cheapest shingle and names it.
            ranked = np.maximum(cost + np.float32(200), np.float32(0)).view(np.uint32).astype(np.uint64) << np.uint64(32)
            drawn = np.minimum.reduceat(ranked | (shingle >> np.uint64(32)), starts) << np.uint64(32)
            key = (key ^ drawn) * PRIME
            key ^= key >> np.uint64(31)
        bands.append(key)
    return np.stack(bands, axis=1).view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    return both / max(1e-9, float(a[1].sum()) + float(b[1].sum()) - both)


def similarities_to(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The weighted Jaccard similarity of one text with each of several others."""
    shingle, weight = (np.concatenate(parts) for parts in zip(*others))
    starts = np.cumsum([0, *(len(s) for s, _ in others[:-1])])
    at = np.minimum(np.searchsorted(one[0], shingle), len(one[0]) - 1)
    shared = np.where(one[0][at] == shingle, np.minimum(one[1][at], weight), 0)
    both = np.add.reduceat(shared, starts, dtype=np.float64)
    return both / np.maximum(1e-9, one[1].sum(dtype=np.float64) + np.add.reduceat(weight, starts, dtype=np.float64) - both)


def weight_sums(shingle: np.ndarray, weight: np.ndarray) -> bytes:
    sums = np.bincount((shingle % np.uint64(WEIGHT_SUMS)).astype(np.int64), weights=weight, minlength=WEIGHT_SUMS)
    return sums.astype(np.float32).tobytes()


def similarity_bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of weight sums, what the weighted Jaccard similarity of the texts cannot exceed."""
    both = np.minimum(a, b).sum(axis=1, dtype=np.float64)
    return both / np.maximum(1e-9, a.sum(axis=1, dtype=np.float64) + b.sum(axis=1, dtype=np.float64) - both)


def sketches(keyed: DataFrame, weights) -> DataFrame:
    """``id``, ``key``, the ``bands`` and the weight ``sums`` of each text, null for one without words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for begin in range(0, len(batch), 200):
                part = batch.iloc[begin:begin + 200]
                words = [hashes.of(t) for t in part["text"]]
                bands: list = [None] * len(part)
                sums: list = [None] * len(part)
                held = [i for i, w in enumerate(words) if len(w)]
                if held:
                    sets = [shingles(words[i], weights.value) for i in held]
                    for i, weighted, sampled in zip(held, sets, sampled_bands(sets)):
                        bands[i], sums[i] = sampled, weight_sums(*weighted)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "key": part["key"].to_numpy(), "bands": bands, "sums": sums})

    return keyed.select("id", "key", "text").mapInPandas(sketch, "id long, key binary, bands array<long>, sums binary")


def similarities(pairs: DataFrame, candidates: DataFrame, weights) -> DataFrame:
    """The pairs ``a``, ``b`` of keys with the ``similarity`` of their texts."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, last, other = WordHashes(), None, None
        for batch in batches:
            found = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, other = b, shingles(hashes.of(text_b), weights.value)
                found.append(weighted_jaccard(shingles(hashes.of(text_a), weights.value), other))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": found})

    first = candidates.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    second = candidates.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInPandas(compare, "a binary, b binary, similarity double")


def groups(sketched: DataFrame, shared: int) -> DataFrame:
    """``group``, ``key`` and ``size`` of the groups of texts that agree in so many bands, without groups of one.

    ``next`` is the place behind the last of these bands.
    """
    member = sketched.select("key", "bands", F.lit(0).alias("next"), F.lit(0).cast("long").alias("group"))
    for _ in range(shared):  # one more band from those behind the last one chosen
        member = member.select("key", "bands", "next", "group", F.posexplode(F.slice("bands", F.col("next") + 1, F.lit(BANDS))).alias("skipped", "band"))
        place = F.col("next") + F.col("skipped") + 1
        member = member.select("key", "bands", place.alias("next"), F.xxhash64("group", place, "band").alias("group"))
    member = member.select("key", "group", "next")
    sizes = member.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    return stored(member.join(sizes, "group"), "groups")


def open_groups(member: DataFrame, components: DataFrame) -> DataFrame:
    """The members of groups that are not all connected yet, with their ``component``."""
    known = member.join(components.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    known = stored(known, "members")
    several = known.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("greatest")).where("least < greatest")
    return stored(known.join(several.select("group"), "group", "left_semi"), "open-groups")


def open_cells(member: DataFrame, components: DataFrame) -> DataFrame:
    """Groups that are not all connected yet, dealt into ``cell``s of bounded size, in which their texts are compared.

    Of two texts in different components at least one is ``outside`` the
    group's largest component. A cell holds some of those texts and some of
    all members, and every such pair of a group meets in one. A text that is
    in the largest component is ``inside``.
    """
    known = open_groups(member, components)
    counted = known.groupBy("group", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("others"))
    known = known.join(largest, "group").withColumn("inside", F.col("component") == F.col("largest"))

    def dealt(rows: DataFrame, outside: bool) -> DataFrame:
        parts = {True: F.ceil(F.col("others") / TOGETHER), False: F.ceil(F.col("size") / TOGETHER)}
        own, other = F.pmod(F.xxhash64("key"), parts[outside]), F.explode(F.sequence(F.lit(0).cast("long"), parts[not outside] - 1))
        rows = rows.select("group", "next", "key", "component", "inside", F.lit(outside).alias("outside"), own.alias("own"), other.alias("other"))
        return rows.withColumn("cell", F.xxhash64("group", *(("own", "other") if outside else ("other", "own")))).drop("group", "own", "other")

    return dealt(known.where("not inside"), True).unionByName(dealt(known, False))


def apart(frame: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each text outside its group's largest component, with the members of its cell that it has to be compared with.

    Both are places in ``frame``, which holds whole cells. Two texts outside
    are compared once, in the order of their components.
    """
    cells, outside, inside = (frame[c].to_numpy() for c in ("cell", "outside", "inside"))
    component = pd.factorize(frame["component"], sort=True)[0]
    begins = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])).tolist()
    for begin, end in zip(begins, [*begins[1:], len(frame)]):
        members = begin + np.flatnonzero(~outside[begin:end])
        for text in begin + np.flatnonzero(outside[begin:end]):
            yield text, members[inside[members] | (component[members] > component[text])]


def open_links(member: DataFrame, components: DataFrame, sketched: DataFrame, candidates: DataFrame, weights, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all components with similar texts in a common group.

    Every two texts that share a group and are in different components are
    compared, in one of the groups they share. Bands and weight sums tell first
    which texts have a partner that may be similar, and only those are moved.
    Pairs never leave the task that compares them: what comes out are links
    between components, fewer than there are texts.
    """

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "cell", TOGETHER):
            bands, place = np.stack(frame["bands"]), frame["next"].to_numpy()
            sums = np.frombuffer(b"".join(frame["sums"]), dtype=np.float32).reshape(-1, WEIGHT_SUMS)
            keep = np.zeros(len(frame), dtype=bool)
            for text, others in apart(frame):
                # Texts may share several groups; the one of the first bands they share compares them.
                first = bands[others, :place[text]] == bands[text, :place[text]]
                others = others[first.sum(axis=1) == SHARED_BANDS[0]]
                others = others[similarity_bounds(sums[text:text + 1], sums[others]) >= similarity - 0.001]  # sums are rounded
                keep[others] = True
                keep[text] |= len(others) > 0
            yield frame.loc[keep, ["cell", "key", "component", "inside", "outside"]]

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in whole_groups(batches, "cell", TOGETHER):
            sets = [shingles(hashes.of(text), weights.value) for text in frame["text"]]
            component, names = pd.factorize(frame["component"])
            joined, links = component.copy(), []
            for text, others in apart(frame):
                others = others[joined[others] != joined[text]]
                if len(others):
                    for other in others[similarities_to(sets[text], [sets[i] for i in others]) >= similarity]:
                        if joined[other] != joined[text]:
                            links.append((names[component[text]], names[component[other]]))
                            joined[joined == joined[other]] = joined[text]
            yield pd.DataFrame(links, columns=["a", "b"])

    def by_cell(rows: DataFrame) -> DataFrame:
        return rows.repartition(F.col("cell")).sortWithinPartitions("cell")

    columns = "cell long, key binary, component binary, inside boolean, outside boolean"
    cells = open_cells(member, components).join(sketched.select("key", "bands", "sums"), "key")
    left = stored(by_cell(cells).mapInPandas(possible, columns), "open-texts")
    return stored(by_cell(left.join(candidates, "key")).mapInPandas(connect, "a binary, b binary"), "open-links")


def text_key(text: Column) -> Column:
    """What stands for a text: equal for equal texts alone."""
    return F.unhex(F.md5(text))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``id``, ``key`` of the text, ``class_id`` and ``kept`` for every row of ``id`` and ``text``.

    ``class_id`` is the smallest id reachable over similar pairs; that
    document alone is kept. Equal texts count as one. In each group of texts
    that agree in two bands, all are compared with the member that has most
    partners: copies of one original are less like each other than like the
    original, and that is the member it finds. Texts of groups that stay
    unconnected are grouped again by more bands and compared with a member
    chosen at random there, unless they are in its component. What is still
    apart in the first groups after that is compared pair by pair.

    Rows that repeat an id are judged each by its own text. Texts without
    words, and rows with a null id, are like no other and kept.
    """
    keyed = docs.select("id", text_key(F.col("text")).alias("key"), "text").where("id is not null")
    weights = docs.sparkSession.sparkContext.broadcast(word_weights(keyed))
    rows = stored(sketches(keyed, weights), "sketches")
    sketched = rows.where("bands is not null").groupBy("key").agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.min_by("sums", "id").alias("sums"))
    sketched = stored(sketched, "distinct-texts")

    grouped = member = groups(sketched, SHARED_BANDS[0])
    first = sketched.join(member.select("key").distinct(), "key", "left_semi").select("id", "key")
    candidates = stored(keyed.join(first, ["id", "key"], "left_semi").dropDuplicates(["key"]).select("key", "text"), "candidates")
    partners = member.groupBy("key").agg(F.sum("size").alias("partners"))
    typical = member.join(partners, "key").groupBy("group").agg(F.max_by("key", F.struct("partners", "key")).alias("b"))
    pairs = member.join(typical, "group").where("key <> b").select(F.col("key").alias("a"), "b").distinct()
    judged = stored(similarities(pairs, candidates, weights), "judged")
    similar = F.col("similarity") >= similarity
    components = connected_components(judged.where(similar).select("a", "b"))

    def connected(found: DataFrame) -> DataFrame:
        links = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        return connected_components(links.unionByName(found))

    for shared in SHARED_BANDS[1:]:
        left = open_groups(member, components).select("key").distinct()
        member = groups(sketched.join(left, "key", "left_semi"), shared)
        several = open_groups(member, components)
        chosen = several.groupBy("group").agg(F.min_by(F.struct("key", "component"), F.xxhash64("group", "key")).alias("chosen"))
        pairs = several.join(chosen, "group").where("component <> chosen.component")
        pairs = pairs.select(F.col("key").alias("a"), F.col("chosen.key").alias("b")).distinct()
        found = stored(similarities(pairs.join(judged, ["a", "b"], "left_anti"), candidates, weights), "judged")
        judged = judged.unionByName(found)
        components = connected(found.where(similar).select("a", "b"))

    components = connected(open_links(grouped, components, sketched, candidates, weights, similarity))

    # A text without words is a component of its own in each row; others belong to that of their text.
    placed = rows.select("id", "key", F.col("bands").isNotNull().alias("_worded")).join(
        components.select(F.col("id").alias("key"), "component"), "key", "left"
    ).withColumn("component", F.coalesce("component", "key"))
    smallest = placed.where("_worded").groupBy("component").agg(F.min(F.struct("id", "key")).alias("smallest"))
    own = F.struct("id", "key")
    classed = placed.join(smallest, "component", "left").withColumn("smallest", F.when(F.col("_worded"), F.col("smallest")).otherwise(own))
    nameless = docs.where("id is null").select("id", text_key(F.col("text")).alias("key"), F.col("id").alias("class_id"), F.lit(True).alias("kept"))
    return classed.select("id", "key", F.col("smallest.id").alias("class_id"), (F.col("smallest") == own).alias("kept")).unionByName(nameless)


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Where rows repeat an id, each goes or stays for its own text.
    """
    others = near_copies(texts(docs)).where("not kept").select(F.col("id").alias("_other"), F.col("key").alias("_other_key")).distinct()
    own_key = text_key(F.coalesce(docs["text"], F.lit("")))
    return docs.join(others, (docs["doc_id"] == F.col("_other")) & (own_key == F.col("_other_key")), "left_anti")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_copies(texts(documents(spark, data_dir))).select(F.col("id").alias("doc_id"), "class_id", "kept")
