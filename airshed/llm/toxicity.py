"""Score texts for insults with a string kernel that forgives gaps and inserted characters.

Two words are alike if they share letter triples in the same order, also with
other letters between, where wider gaps count less. A support vector machine
over this kernel learns from labelled documents which words insult. Its
landmarks (Nyström method) are a few hundred telling words; as the kernel is a
sum over letter triples, the trained machine folds into one weight for each
triple, and scoring a word only adds up its triples.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.corpus import documents, texts

DECAY = 0.6
GAPS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1)]
CODES = 1 << 18
#: Letters scored at once; longer words are read in parts of this length that overlap by half.
PART = 16
LANDMARKS = 300
#: Labelled documents of each class that a machine is trained on, at most.
TRAINING_DOCUMENTS = 3_000
THRESHOLD = 0.3


def _word_weights(length: int) -> np.ndarray:
    """Kernel weights of the triples of a word of so many letters, in the order of :func:`triples`."""
    inside = [DECAY ** (a + b - 2) * (i + a + b < length) for a, b in GAPS for i in range(PART)]
    return np.array(inside) / max(1e-9, np.sqrt(np.square(inside).sum()))


WORD_WEIGHTS = np.array([_word_weights(n) for n in range(PART + 1)], dtype=np.float32)
LETTERS = re.compile(r"[^\W\d_]+")
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_][^\w\n]{1,3}){3,}[^\W\d_](?!\w)")
#: Words whose margins are kept in memory, by each task that scores texts and while a machine is trained.
REMEMBERED, REMEMBERED_IN_TRAINING = 100_000, 500_000


class Machine(NamedTuple):
    """``weights`` of letter triples, and what turns a text's two highest word margins into a probability."""

    weights: np.ndarray
    first: float
    second: float
    bias: float


def insult_words(text: str) -> set[str]:
    """Distinct words of a text as written between white space, and words spelled out letter by letter."""
    return {*text.split(), *SPELLED_OUT.findall(text)}


def parts(word: str) -> list[str]:
    """The word's letters in lower case with its ends marked, so that ``i.d-i*o t`` reads ``idiot``."""
    letters = "<" + "".join(LETTERS.findall(word.lower())) + ">"
    return [letters[i:i + PART] for i in range(0, max(1, len(letters) - PART // 2), PART // 2)] if len(letters) > PART else [letters]


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and kernel weights of each word's letter triples, one row for each word; rows have length 1."""
    width = PART + 4
    text = "".join([w.ljust(width, "\0") for w in words])
    letters = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").reshape(len(words), width).astype(np.int32) % 8191
    codes = np.concatenate([
        (letters[:, :PART] * 961 + letters[:, a:a + PART] * 3131 + letters[:, a + b:a + b + PART] * 31) % CODES for a, b in GAPS
    ], axis=1)
    return codes, WORD_WEIGHTS[np.count_nonzero(letters, axis=1)]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word to each landmark, from 0 to about 1."""
    codes, weights = triples(words)
    out = np.empty((len(words), len(landmarks)))
    row = np.zeros(CODES)
    for j, (c, w) in enumerate(zip(*triples(landmarks))):
        np.add.at(row, c, w)
        out[:, j] = (row[codes] * weights).sum(axis=1)
        row[c] = 0
    return out


def fit_linear(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xs, cs = x[inside], cost[inside, None]
        new = np.linalg.solve(xs.T @ (xs * cs) + ridge * np.eye(x.shape[1]), xs.T @ (cs[:, 0] * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(labelled: pd.DataFrame, landmarks: int = LANDMARKS) -> Machine:
    """Fit a machine to documents with ``text`` and ``toxic``.

    A toxic document does not say which of its words insult. Words that
    several toxic and no clean documents hold start as examples; then each
    toxic document adds the word that the machine finds worst, and clean
    documents add the words that it wrongly suspects.
    """
    bags = [sorted({p for word in insult_words(t) for p in parts(word) if len(p) > 4}) for t in labelled["text"]]
    # Near copies would pass chance words off as common: of texts with the same lowest word checksums one is used.
    first = {tuple(sorted(zlib.crc32(w.encode()) for w in bag)[:3]): i for i, bag in reversed(list(enumerate(bags)))}
    bags = [bags[i] for i in sorted(first.values())]
    toxic = labelled["toxic"].to_numpy()[sorted(first.values())] == 1
    if not toxic.any() or toxic.all():
        return Machine(np.zeros(CODES), 0.0, 0.0, 5.0 if toxic.any() else -5.0)
    in_toxic = Counter(w for bag, t in zip(bags, toxic) if t for w in bag)
    in_clean = Counter(w for bag, t in zip(bags, toxic) if not t for w in bag)
    # So many toxic documents in a row, and no clean one, would hold a harmless word once in a million times.
    enough = max(2.0, np.log(1e-6) / np.log(toxic.mean()))
    suspects = [w for w, n in in_toxic.most_common() if w not in in_clean]
    bad = [w for w in suspects if in_toxic[w] >= enough][:landmarks] or suspects[:10]
    rng = np.random.default_rng(3)
    clean = sorted(in_clean)
    good = [w for w, _ in in_clean.most_common(5 * landmarks)] + [clean[i] for i in rng.permutation(len(clean))[:10 * landmarks]]
    good = sorted(set(good))
    for _ in range(3):
        chosen = bad[:landmarks * 2 // 3] + good[-(landmarks // 3):]
        values, vectors = np.linalg.eigh(kernel(chosen, chosen))
        kept = values > 1e-4 * values.max()
        to_features = vectors[:, kept] / np.sqrt(values[kept])
        y = np.repeat([1.0, -1.0], [len(bad), len(good)])
        cost = np.where(y > 0, len(good) / len(bad), 1.0) / 10
        w = fit_linear(kernel(bad + good, chosen) @ to_features, y, cost)
        weights = np.zeros(CODES, dtype=np.float32)
        for share, c, v in zip(to_features @ w[:-1], *triples(chosen)):
            np.add.at(weights, c, share * v)
        scores = Scorer(Machine(weights, 1.0, 0.0, 0.0), REMEMBERED_IN_TRAINING)
        worst = [max(bag, key=scores.margin, default="") for bag in bags if not scores.learn(bag)]
        found = {word for word, t in zip(worst, toxic) if t and word not in in_clean and scores.margin(word) > -w[-1]}
        bad = list(dict.fromkeys([*bad, *sorted(found)]))
        wrong = {word for word, t in zip(worst, toxic) if not t and word and scores.margin(word) > -w[-1] - 1}
        good = [g for g in good if g not in wrong] + sorted(wrong)

    top = np.array([scores.highest(bag) for bag in bags])
    line = np.zeros(3)
    x = np.column_stack([top, np.ones(len(top))])
    for _ in range(50):  # logistic regression, kept from certainty by the ridge
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * line
        line += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(3), slope)
    return Machine(weights, *map(float, line))


class Scorer:
    """Applies a machine, remembering the margins of words between texts."""

    def __init__(self, machine: Machine, remembered: int = REMEMBERED):
        self.machine, self.remembered = machine, remembered
        self.margins: dict[str, float] = {}

    def learn(self, words) -> None:
        new = [w for w in words if w not in self.margins]
        if len(self.margins) + len(new) > self.remembered:
            self.margins = {}
            new = list(words)
        pieces = [(w, p) for w in new for p in parts(w)]
        for begin in range(0, len(pieces), 4096):
            block = pieces[begin:begin + 4096]
            codes, weights = triples([p for _, p in block])
            for (w, _), margin in zip(block, (self.machine.weights[codes] * weights).sum(axis=1).tolist()):
                self.margins[w] = max(margin, self.margins.get(w, -9.0))

    def margin(self, word: str) -> float:
        return self.margins.get(word, -9.0)

    def highest(self, words) -> list[float]:
        """The two highest margins; 0, which is like no insult, stands for missing words."""
        self.learn(words)
        return sorted([0.0, 0.0, *(self.margins[w] for w in words)])[:-3:-1]

    def score(self, text: str) -> float:
        first, second = self.highest(insult_words(text))
        m = self.machine
        return float(1 / (1 + np.exp(-np.clip(m.first * first + m.second * second + m.bias, -30, 30))))


def training_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Up to ``most`` labelled documents of each class, chosen by a hash of their id."""
    usable = labels.select(F.col("doc_id").cast("long").alias("id"), "toxic").where("id is not null")
    order = F.xxhash64("id")
    chosen = [usable.where(F.col("toxic") == c).orderBy(order, "id").limit(most) for c in (0, 1)]
    return docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "text", "toxic").toPandas().sort_values("id")


def score_documents(docs: DataFrame, machine: Machine) -> DataFrame:
    """``id`` and ``score`` from 0 to 1 of each text; an empty text scores like one without insults."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [scorer.score(t) for t in batch["text"]]})

    return docs.select("id", "text").mapInPandas(score, "id long, score double")


def keep_harmless(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(t or "") for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents, by checksum of the id, whose labels no machine may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def trained_machine(spark: SparkSession, docs: DataFrame, data_dir: str) -> Machine:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return train(training_documents(docs, labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document insults someone, with the held-out quarter marked for evaluation."""
    docs = texts(documents(spark, data_dir))
    scored = score_documents(docs, trained_machine(spark, docs, data_dir))
    return scored.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
