"""Find benchmark items in documents, word for word or paraphrased.

Passages become TF-IDF vectors over hashed words. A randomised singular value
decomposition, whose sums are gathered over the whole corpus, gives a small
latent space. Passages near a part of an item there are candidates; a
candidate counts if it has most of the item's words in the same order, or
fewer of them together with the item's answer.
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
from martlake.llm.words import MARKS, Words, chunks, column, give_back

COLUMNS = 1 << 15
RANK = 64
STEP = 8
BLOCKS = 16
ITEMS = 2000
PASSAGES = 2048
ANSWER = 5
# Every word weighs at least this much: those of an item that very many documents hold are frequent because of it.
LEAST_WEIGHT = 2.0
BITS = np.zeros(66, np.uint64)
BITS[1:65] = np.uint64(1) << np.arange(64, dtype=np.uint64)


def columns(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(COLUMNS)).astype(np.int64)


def steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of 8 words within a document, and whether the next run is in the same one."""
    sizes = np.diff(words.first)
    runs = -(-sizes // STEP)
    doc = np.repeat(np.arange(len(sizes)), runs)
    starts = words.first[doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs))
    return starts, np.append(doc[1:] == doc[:-1], False)[:len(doc)]


def pairs(words: Words, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages of 16 words, one every 8, and the sums of their words' vectors; the last vector is zero."""
    starts, more = steps(words)
    at = np.append(columns(words), np.full(STEP, COLUMNS))
    ends = np.minimum(starts + STEP, words.first[np.searchsorted(words.first, starts, side="right")]) if len(starts) else starts
    sums = np.zeros((len(starts), vectors.shape[1]), np.float32)
    for i in range(STEP):
        sums += vectors[np.where(starts + i < ends, at[starts + i], COLUMNS)]
    both = sums.copy()
    both[:-1][more[:-1]] += sums[1:][more[:-1]]
    return starts, both


def _words(texts: pa.Array) -> Iterator[Words]:
    return (words for _, _, words in chunks(texts, MARKS))


def summed(texts: DataFrame, add, size: int, read=_words) -> np.ndarray:
    """An array of ``size`` numbers to which ``add(words, array)`` has added its share for all texts.

    ``read`` turns an array of texts into what ``add`` is given, piece by piece.

    A task adds up its own texts, and there are only a few tasks per core, so
    what they send does not grow with the corpus; blocks of the array are then
    summed side by side.
    """
    block = size // BLOCKS

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for words in read(column(batch, "text")):
                add(words, total)
        parts = [total[i * block:(i + 1) * block].astype("<f4").tobytes() for i in range(BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "sums"])
        del total, parts
        give_back()

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(batch["block"], batch["sums"], strict=True):
                totals[at] = totals.get(at, 0) + np.frombuffer(sums, "<f4").astype(float)
        yield pd.DataFrame({"block": list(totals), "sums": [x.astype("<f4").tobytes() for x in totals.values()]})

    tasks = 3 * texts.sparkSession.sparkContext.defaultParallelism
    kinds = "block int, sums binary"
    rows = texts.coalesce(tasks).mapInArrow(own, kinds).repartition(BLOCKS, "block").mapInPandas(merged, kinds).collect()
    found = np.zeros(size)
    for row in rows:
        found[row["block"] * block:(row["block"] + 1) * block] = np.frombuffer(row["sums"], "<f4")
    return found


def latent_space(texts: DataFrame) -> np.ndarray:
    """For each column of hashed words its weighted place in the latent space of all passages of ``texts`` (text)."""
    def seen(words: Words, total: np.ndarray) -> None:  # a word hardly ever comes twice in a passage
        total[:COLUMNS] += np.bincount(columns(words), minlength=COLUMNS)
        total[COLUMNS] += len(steps(words)[0]) / 2

    counts = summed(texts, seen, COLUMNS + BLOCKS)
    passages, counts = counts[COLUMNS], counts[:COLUMNS]
    weight = np.log((2 + passages) / (1 + np.minimum(counts, passages))).astype(np.float32)
    weight = np.where(counts > 0, np.maximum(weight, np.float32(LEAST_WEIGHT)), np.float32(0))
    probe = np.random.default_rng(17).normal(size=(COLUMNS + 1, RANK)).astype(np.float32)
    probe *= np.append(weight, 0)[:, None]

    def sketch(words: Words, total: np.ndarray) -> None:
        """Add each passage's projection to the columns of its words: a power step of the decomposition."""
        starts, sums = pairs(words, probe)
        at = columns(words)
        some = np.flatnonzero(weight[at])
        own, at = np.searchsorted(starts, some, side="right") - 1, at[some]
        for side, row in zip(np.ascontiguousarray(_unit(sums).T), total.reshape(RANK, COLUMNS), strict=True):
            row += np.bincount(at, side[own], COLUMNS)

    found = summed(texts, sketch, COLUMNS * RANK).reshape(RANK, COLUMNS).T * weight[:, None]
    basis, _, _ = np.linalg.svd(found, full_matrices=False)
    # Places of one length keep the few directions of everyday words from making all passages alike.
    return np.append(_unit(basis) * weight[:, None], np.zeros((1, RANK)), axis=0).astype(np.float32)


def in_order(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word in the other sequence."""
    full = (1 << length) - 1
    free = full
    for place in [places[word] for word in words if word in places]:
        met = free & place
        free = ((free + met) | (free - met)) & full
    return length - free.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for i, word in enumerate(words):
        found[word] = found.get(word, 0) | 1 << i
    return found


@dataclass
class Items:
    """Benchmark items and the latent vectors of their parts of 16 words."""

    ids: list[int]
    words: list[list[int]]
    of: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_texts(cls, ids: list[int], texts: list[str], space: np.ndarray) -> Items:
        found, of, vectors = [], [], []
        for i, text in enumerate(texts):
            data = text.lower().encode("utf-8")
            words = Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), MARKS)
            found.append(words.hashes.tolist())
            at = columns(words)
            for start in sorted({*range(0, max(1, len(at) - 2 * STEP + 1), 2 * STEP), max(0, len(at) - 2 * STEP)}) if len(at) else ():
                of.append(i)
                vectors.append(space[at[start:start + 2 * STEP]].sum(axis=0))
        vectors = np.array(vectors, np.float32).reshape(-1, space.shape[1])
        return cls(ids, found, np.array(of, np.int64), _unit(vectors))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.3, least_order: float = 0.75,
          least_with_answer: float = 0.6, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
          item_text_col: str = "text") -> DataFrame:
    """(id, item_id, word, cosine, in_order, answered) for each document and benchmark item that it holds.

    ``in_order`` is the share of the item's words that the document has in the
    item's order around word number ``word``. An item is found if that reaches
    ``least_order``, or ``least_with_answer`` if its answer, the last five
    words, is there too. Case and ASCII punctuation do not count. Null or empty
    texts hold nothing and are not looked for; repeated rows are each reported.

    The benchmark is the query set: it is read by the driver and searched for
    in blocks of 2,000 items, each in one pass over all documents.
    """
    spread.small_batches(docs.sparkSession)
    rows = docs.select(spread.whole_key(id_col).alias("id"), F.lower(F.coalesce(text_col, F.lit(""))).alias("text"))
    wanted = [r for r in benchmark.select(item_col, item_text_col).distinct().orderBy(item_col, item_text_col).collect() if r[1]]
    kinds = "id long, item_id long, word long, cosine double, in_order double, answered boolean"
    space = latent_space(rows.select("text")) if wanted else None
    found = None
    for i in range(0, len(wanted), ITEMS):
        items = Items.of_texts([r[0] for r in wanted[i:i + ITEMS]], [r[1] for r in wanted[i:i + ITEMS]], space)
        some = rows.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast((space, items)), least_cosine, least_order,
                                       least_with_answer), kinds)
        found = some if found is None else found.union(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], kinds)
    return found.withColumn("id", spread.known("id")).withColumnRenamed("id", id_col)


class Shared:
    """Bounds on how many words of an item stand around a passage, by which most candidates need no closer look."""

    def __init__(self, items: Items, least: float):
        self.lengths = np.array([len(words) for words in items.words], np.int64)
        self.least = least * self.lengths - 1e-6
        self.reach = -(-self.lengths // STEP)
        # Each item's distinct words are numbered from 1; those after the 64th share the last number, which has no bit.
        self.places = np.zeros((COLUMNS + 1, len(items.words)), np.uint8)
        self.marked = np.zeros(len(items.words), np.int64)
        for i, words in enumerate(items.words):
            own = np.unique(np.array(words, np.uint64) % np.uint64(COLUMNS)).astype(np.int64)
            self.places[own, i] = np.minimum(np.arange(len(own)) + 1, len(BITS) - 1)
            self.marked[i] = min(len(own), len(BITS) - 2)

    def enough(self, at: np.ndarray, starts: np.ndarray, doc: np.ndarray, passage: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether the words around each passage can hold the least share of its item; ``at`` has the words' columns."""
        if not len(passage):
            return np.zeros(0, bool)
        low = np.maximum(passage - self.reach[item], np.searchsorted(doc, doc[passage]))
        high = np.minimum(passage + 2 + self.reach[item], np.searchsorted(doc, doc[passage], side="right"))
        first, end = int(low.min()), int(high.max())
        ends = np.append(starts, len(at))[first + 1:end + 1]
        sums = np.zeros((end - first + 1, len(self.lengths)), np.int32)
        for i in range(STEP):
            own = starts[first:end] + i
            sums[1:] += self.places[np.where(own < ends, at[np.minimum(own, len(at) - 1)], COLUMNS)] != 0
        np.cumsum(sums, axis=0, out=sums)
        return sums[high - first, item] - sums[low - first, item] >= self.least[item]

    def distinct(self, at: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """The same for words ``begin`` to ``end`` - 1, with each of the item's first 64 distinct words counted once."""
        order = np.argsort(begin - end)  # longest first, so that each step goes on with a shorter front part
        widths, begin, own = (end - begin)[order], begin[order], item[order]
        met = np.zeros(len(order), np.uint64)
        for i in range(int(widths[0]) if len(widths) else 0):
            n = int(np.searchsorted(-widths, -i))
            met[:n] |= BITS[self.places[at[begin[:n] + i], own[:n]]]
        enough = np.zeros(len(order), bool)
        enough[order] = self.marked[own] - np.bitwise_count(met) <= self.lengths[own] - self.least[own]
        return enough


def _search(held, least_cosine: float, least_order: float, least_with_answer: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items = held.value
        places = [_places(words) for words in items.words]
        answers = [_places(words[-ANSWER:]) for words in items.words]
        vocabulary = [set(words) for words in items.words]
        shared = Shared(items, min(least_order, least_with_answer))
        for batch in batches:
            ids = column(batch, "id").to_numpy()
            for begin, _, words in chunks(column(batch, "text"), MARKS):
                starts, vectors = pairs(words, space)
                vectors = _unit(vectors)
                at, docs = columns(words), np.searchsorted(words.first, starts, side="right") - 1
                best: dict[tuple[int, int], tuple] = {}
                for first in range(0, len(starts), PASSAGES):
                    cosines = vectors[first:first + PASSAGES] @ items.vectors.T
                    near = np.flatnonzero(cosines.ravel() >= least_cosine)
                    passages, of = first + near // cosines.shape[1], items.of[near % cosines.shape[1]]
                    some = shared.enough(at, starts, docs, passages, of)
                    near, passages, of = near[some], passages[some], of[some]
                    begins = np.maximum(words.first[docs[passages]], starts[passages] - shared.lengths[of])
                    ends = np.minimum(words.first[docs[passages] + 1], starts[passages] + 2 * STEP + shared.lengths[of])
                    some = shared.distinct(at, begins, ends, of)
                    near, passages, of, begins, ends = near[some], passages[some], of[some], begins[some], ends[some]
                    for doc, start, item, cosine, low, high in zip(
                            docs[passages].tolist(), starts[passages].tolist(), of.tolist(), cosines.ravel()[near].tolist(),
                            begins.tolist(), ends.tolist(), strict=True):
                        if best.get((doc, item), (0,))[0] == 1:
                            continue
                        length = len(items.words[item])
                        around = words.hashes[low:high].tolist()
                        # Words that the item has more than once count as found here.
                        if length - len(vocabulary[item]) + len(vocabulary[item].intersection(around)) < shared.least[item]:
                            continue
                        share = in_order(places[item], length, around) / length
                        if share < min(least_order, least_with_answer):
                            continue
                        last = min(ANSWER, length)
                        answered = in_order(answers[item], last, around) == last
                        if share >= (least_with_answer if answered else least_order) and share > best.get((doc, item), (0,))[0]:
                            best[doc, item] = (share, start - int(words.first[doc]), cosine, answered)
                if best:
                    yield pa.RecordBatch.from_pydict({
                        "id": [int(ids[begin + doc]) for doc, _ in best], "item_id": [items.ids[item] for _, item in best],
                        "word": [x[1] for x in best.values()], "cosine": [x[2] for x in best.values()],
                        "in_order": [x[0] for x in best.values()], "answered": [x[3] for x in best.values()]})

    return run
