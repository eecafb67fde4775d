"""Score documents for quality from pooled word vectors.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of those of the words around it. A
document is the mean of its words' vectors. A network of two layers turns it
into a probability, sharpened or softened by one temperature so that it holds
on documents the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import spread
from martlake.llm.latent_leaks import summed
from martlake.llm.words import SPACES, run_hashes

ROWS = 1 << 16
WIDTH = 64
NONZERO = 4
MORE = 4
HIDDEN = 32
AROUND = (1, 2)
PIECE = 1 << 19

# Letters and digits are one kind of run, marks another; bytes above 127 count as letters.
KIND = np.where(SPACES, 0, 2)
KIND[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
      *range(128, 256)]] = 1


def tokens(text: str) -> np.ndarray:
    """The row of each run of letters or of marks, in order."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    kind = KIND[data]
    edges = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1], [True]]))
    word = kind[edges[:-1]] > 0
    hashes = run_hashes(data.astype(np.uint64) + np.uint64(1), edges[:-1][word], edges[1:][word])
    return (hashes % np.uint64(ROWS)).astype(np.int64)


def _index_vectors() -> np.ndarray:
    """The few places of each word's index vector, which is 1 in the first half of them and -1 in the others."""
    return np.random.default_rng(3).integers(0, WIDTH, (ROWS, NONZERO))


def _read(texts: pa.Array) -> Iterator[np.ndarray]:
    """The words of some texts at a time, with gaps that keep documents apart."""
    held, size = [], 0
    for text in texts:
        held += [tokens(text.as_py()), np.full(max(AROUND), -1)]
        size += len(held[-2])
        if size >= PIECE:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Sum the index vectors around each word over all of ``texts`` (text), its own included once, and scale to length 1."""
    places = _index_vectors()

    def add(rows: np.ndarray, total: np.ndarray) -> None:
        for begin in range(0, len(rows), PIECE):
            own, pairs = rows[begin:begin + PIECE + max(AROUND)], []
            for lag in AROUND:
                one, other = own[:-lag][:PIECE], own[lag:][:PIECE]
                met = (one >= 0) & (other >= 0)
                pairs += [(one[met], other[met]), (other[met], one[met])]
            word, neighbour = (np.concatenate(side) for side in zip(*pairs, strict=True))
            at = word[:, None] * WIDTH + places[neighbour]
            total += np.bincount(at[:, :NONZERO // 2].ravel(), minlength=len(total))
            total -= np.bincount(at[:, NONZERO // 2:].ravel(), minlength=len(total))

    vectors = summed(texts, add, ROWS * WIDTH, _read).reshape(ROWS, WIDTH)
    for i, place in enumerate(places.T):
        vectors[np.arange(ROWS), place] += 1 if i < NONZERO // 2 else -1
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


@dataclass
class Model:
    words: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Mean word vector, log length, log count of different words, and how much the words repeat."""
        if not len(rows):
            return np.zeros(WIDTH + MORE)
        total = sum(self.words[rows[i:i + 8192]].sum(axis=0, dtype=np.float64) for i in range(0, len(rows), 8192))
        return np.concatenate([total / len(rows), [
            np.log1p(len(rows)), np.log1p(len(np.unique(rows))),
            np.count_nonzero(rows[1:] == rows[:-1]) / len(rows), np.count_nonzero(rows[2:] == rows[:-2]) / len(rows)]])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((pooled - self.mean) / self.spread @ first + bias) @ second + last[0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _train(model: Model, x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int, rate: float = 0.01) -> None:
    """Adam on the weighted log loss, over the whole sample at each step."""
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.layers]
    z = (x - model.mean) / model.spread
    for step in range(1, steps + 1):
        first, bias, second, last = model.layers
        hidden = np.tanh(z @ first + bias)
        error = weight * (1 / (1 + np.exp(-(hidden @ second + last[0]))) - y)
        back = np.outer(error, second) * (1 - hidden**2)
        slopes = [z.T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error + 1e-4 * second, np.array([error.sum()])]
        for value, slope, (m, v) in zip(model.layers, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        samples: int = 3000, steps: int = 500) -> Model | None:
    """Learn from at most ``samples`` documents of either label (0 and 1), chosen by a hash of their ids.

    Word vectors come from all documents, labelled or not. Of the chosen ones
    only the pooled vectors are collected.
    Probabilities are weighted back to the labels' true shares. Rows without an id, a
    label or a text teach nothing; without rows of both labels there is no model.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("id is not null and y in (0, 1)")
    counts = {r["y"]: r["count"] for r in marked.groupBy("y").count().collect()}
    if len(counts) < 2:
        return None
    chosen = None
    for y in counts:
        some = marked.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(samples)
        chosen = some if chosen is None else chosen.union(some)
    spread.small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, WIDTH**-0.5, (WIDTH + MORE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    model = Model(word_vectors(texts.select("text")), np.zeros(WIDTH + MORE), np.ones(WIDTH + MORE), layers)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"place": batch["place"], "other": batch["other"], "y": batch["y"],
                                "pooled": [held.value.pooled(tokens(x)) for x in batch["text"]]})

    rows = (texts.join(F.broadcast(chosen), "id")
            .select(F.xxhash64("id").alias("place"), F.xxhash64("text").alias("other"), "y", "text")
            .mapInPandas(pool, "place long, other long, y int, pooled array<double>").orderBy("place", "other").collect())
    y = np.array([r["y"] for r in rows], np.float64)
    if len(set(y)) < 2:
        return None
    weight = np.where(y == 1, counts[1] / max(1, (y == 1).sum()), counts[0] / max(1, (y == 0).sum()))
    weight /= weight.sum()
    test = np.arange(len(rows)) % 5 == 0
    x = np.array([r["pooled"] for r in rows])
    model.mean, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    _train(model, x[~test], y[~test], weight[~test] / weight[~test].sum(), steps)
    if test.any():
        logits, sign = model.logits(x[test]), 1 - 2 * y[test]
        heat = np.geomspace(0.25, 8, 61)
        model.temperature = float(min(heat, key=lambda t: weight[test] @ np.logaddexp(0, sign * logits / t)))
    return model


def score(docs: DataFrame, model: Model | None, least: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted): the chance that a document has label 1, from its whole text, and whether it reaches ``least``.

    A null text counts as empty; an empty text gets the score of a document
    without words. Without a model every score is 0.5.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = held.value
        for batch in batches:
            if model is None:
                yield pd.DataFrame({"id": batch["id"], "score": 0.5})
            elif len(batch):
                yield pd.DataFrame({"id": batch["id"],
                                    "score": model.scores(np.array([model.pooled(tokens(x)) for x in batch["text"]]))})

    spread.small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = rows.mapInPandas(run, f"id {dict(docs.dtypes)[id_col]}, score double")
    return found.select(F.col("id").alias(id_col), "score", (F.col("score") >= least).cast("int").alias("predicted"))
