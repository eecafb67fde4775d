"""Remove passages that repeat earlier text, word for word.

Every run of ``WINDOW`` words has an anchor: the smallest hash among its short
phrases. Equal runs have equal anchors wherever they stand, and neighbouring
runs mostly share one, so a text has one anchor per seven or so words. Anchors
that occur once cannot be in a repeated passage. The others' surroundings are
dealt into shards by anchor; a shard compiles its recurring passages into an
Aho-Corasick automaton and streams its surroundings through it, which finds
every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import sieve, spread
from martlake.llm.words import Words, chunks, column, run_hashes

WINDOW = 20
PHRASE = 5
MOST_RUNS = WINDOW - PHRASE + 1
SHARD_RUNS = 20_000
WHOLE = -1  # in place of a start: the text as a whole repeats an earlier one
DOC = ["_doc", "_text_key"]


class Anchored:
    """Stretches of runs with the same anchor: run ``start`` and the ``count`` - 1 after it."""

    def __init__(self, words: Words):
        n = len(words.hashes)
        self.runs = np.zeros(0, np.uint64)
        self.start = self.count = self.doc = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.int64)
        if n < WINDOW:
            return
        at = np.arange(n - PHRASE + 1)
        least = run_hashes(words.hashes, at, at + PHRASE)
        for step in (1, 2, 4, 8):  # smallest of 16 phrases by doubling
            least = np.minimum(least[:-step], least[step:])
        starts = np.arange(len(least))
        self.runs = run_hashes(words.hashes, starts, starts + WINDOW)
        doc = np.searchsorted(words.first, starts, side="right") - 1
        inside = starts + WINDOW <= words.first[doc + 1]
        fresh = np.ones(len(least), bool)
        fresh[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
        begun = np.maximum.accumulate(np.where(fresh, starts, 0))
        fresh |= (starts - begun) % MOST_RUNS == 0
        self.start = np.flatnonzero(fresh & inside)
        ends = np.append(np.flatnonzero(fresh), len(least))
        ends = ends[np.searchsorted(ends, self.start, side="right")]
        self.doc = doc[self.start]
        self.count = np.minimum(ends, words.first[self.doc + 1] - WINDOW + 1) - self.start
        self.anchor = least[self.start].view(np.int64)

    def repeats_within(self) -> np.ndarray:
        """Whether a stretch holds the same run twice, as in a text that repeats a few words over and over."""
        found = np.zeros(len(self.start), bool)
        last = self.start + self.count - 1
        for lag in range(1, MOST_RUNS):
            same = np.append(np.flatnonzero(self.runs[:-lag] == self.runs[lag:]), len(self.runs) * 2)
            found |= same[np.searchsorted(same, self.start)] + lag <= last
        return found


def _anchors(batches: Iterator[pa.RecordBatch], recurring: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Each text's anchors and how often it has them; only those that may be recurring ones, if these are given."""
    for batch in batches:
        for begin, end, words in chunks(column(batch, "text")):
            found = Anchored(words)
            order = np.lexsort((found.anchor, found.doc))
            doc, anchor = found.doc[order], found.anchor[order]
            fresh = np.ones(len(order), bool)
            fresh[1:] = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])
            if recurring is not None:
                fresh &= sieve.marks(recurring, anchor % sieve.SLOTS) > 0
            first = np.flatnonzero(fresh)
            times = np.add.reduceat(1 + found.repeats_within()[order], first) if len(first) else first
            rows = pa.array(doc[first])
            yield pa.RecordBatch.from_arrays(
                [column(batch, name).slice(begin, end - begin).take(rows) for name in DOC]
                + [pa.array(anchor[first]), pa.array(times, pa.int32())], [*DOC, "anchor", "times"])


def _surroundings(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The words around each recurring anchor."""
    for batch in batches:
        for begin, end, words in chunks(column(batch, text_col)):
            found = Anchored(words)
            lists = column(batch, "_recurring").slice(begin, end - begin).flatten()
            known, where = np.unique(lists.field(0).to_numpy(), return_index=True)
            if not len(known):
                continue
            shards = lists.field(1).to_numpy()[where]
            at = np.minimum(np.searchsorted(known, found.anchor), len(known) - 1)
            rows = []
            for i in np.flatnonzero(known[at] == found.anchor):
                start, count = found.start[i], found.count[i]
                text = words.text(start, start + count + WINDOW - 1)
                rows.append((found.doc[i], found.anchor[i], shards[at[i]], start - words.first[found.doc[i]], count, text))
            if rows:
                doc, *rest = zip(*rows, strict=True)
                ids = [column(batch, name).slice(begin, end - begin).take(pa.array(doc)) for name in DOC]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    ids + [pa.array(list(map(int, x)) if kind != pa.binary() else x, kind)
                           for x, kind in zip(rest, kinds, strict=True)],
                    [*DOC, "anchor", "shards", "start", "runs", "words"])


def _runs(rows: pd.DataFrame) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all rows, and for each run in them its first word, its row and its hash."""
    words = Words(np.frombuffer(b"".join(rows["words"]), np.uint8), np.cumsum([0, *map(len, rows["words"])]))
    starts = np.arange(max(0, len(words.hashes) - WINDOW + 1))
    row = np.searchsorted(words.first, starts, side="right") - 1
    inside = starts + WINDOW <= words.first[row + 1]
    starts, row = starts[inside], row[inside]
    return words, starts, row, run_hashes(words.hashes, starts, starts + WINDOW)


def _locate(rows: pd.DataFrame, words: Words, starts: np.ndarray, row: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each row a mask of its runs that occur in an earlier row or earlier in the row itself."""
    masks = np.zeros(len(rows), np.int32)
    _, where, times = np.unique(runs, return_index=True, return_counts=True)
    recurring = starts[where[times > 1]]
    if not len(recurring):
        return masks
    # Each distinct word becomes one letter, each row a string; letters keep clear of the surrogate range.
    _, letters = np.unique(words.hashes, return_inverse=True)
    letters = np.where(letters < 0xD000, letters + 1, letters + 0x1001).astype("<u4")
    text = letters.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    for at in recurring:
        automaton.add_word(text[at:at + WINDOW], int(at))
    automaton.make_automaton()
    seen = set()
    for i in np.unique(row):
        first, end = int(words.first[i]), int(words.first[i + 1])
        for last, run in automaton.iter(text, first, end):
            at = last - WINDOW + 1
            if run in seen:
                masks[i] |= 1 << (at - first)
            seen.add(run)
    return masks


def _masks(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.assign(mask=_locate(rows, *_runs(rows)))[["anchor", "shard", "content", "first", "mask"]]


def _first_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Each distinct run of a shard where it occurs first."""
    words, starts, row, runs = _runs(rows)
    at = starts - words.first[row]
    fresh = _locate(rows, words, starts, row, runs)[row] >> at & 1 == 0
    found = rows[["anchor", "first"]].iloc[row[fresh]]
    return found.assign(run=runs[fresh].view(np.int64), mask=(1 << at[fresh]).astype(np.int32))


def _by_shard(find):
    """Apply ``find`` to whole shards. Rows come sorted by anchor, shard and place."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in filter(len, batches):
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (batch[["anchor", "shard"]] == batch[["anchor", "shard"]].iloc[-1:].to_numpy()).all(axis=1).to_numpy()
            whole = int(np.argmax(last))
            held = batch.iloc[whole:]
            yield from each(batch.iloc[:whole])
        if held is not None:
            yield from each(held)

    def each(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # Anchors with one shard share no runs and are looked at together; shards of one anchor can share some.
        apart = np.where(rows["shards"] > 1, 1 + rows.groupby(["anchor", "shard"]).ngroup(), 0)
        for _, some in rows.groupby(apart):
            yield find(some.reset_index(drop=True))

    return run


def _cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    rows = []
    for text, repeats in zip(texts, repeated, strict=True):
        words = text.encode("utf-8").split()
        total = len(words)
        if repeats is not None and len(repeats):
            edges = np.zeros(total + 1, np.int32)
            edges[0] = total >= WINDOW and any(x["start"] == WHOLE for x in repeats)
            for start, mask in {(x["start"], x["mask"]) for x in repeats}:
                for run in range(MOST_RUNS):
                    if mask >> run & 1:
                        edges[start + run] += 1
                        edges[start + run + WINDOW] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        kept = b" ".join(words)
        rows.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    name: str = "deduped") -> DataFrame:
    """Drop each word that a repeated run of 20 words covers: all columns and the struct ``name``.

    A run is repeated if the same words also start earlier: in a document with
    a smaller id, or further up in the same one. Runs are judged on the texts
    as given. The struct has n_words, n_removed, kept (the remaining words
    joined by single spaces) and its kept_sha256. A null text has no words, a null id sorts as
    the smallest. Documents with equal ids come in the order of a hash of
    their texts; rows equal in both are one document, and each gets its
    result. Texts under 20 words stay as they are.

    A text that is equal to an earlier one is settled by that alone. Equal
    surroundings of an anchor are reduced to their first. An anchor with very
    many different ones has them dealt over shards by content; each shard finds
    its own repeats, and then only the first places of its runs are compared
    with those of the other shards. So no task holds a passage's every place.
    """
    spark = docs.sparkSession
    spread.small_batches(spark)
    # Both joins below take whole rows dealt by the same key, so Spark moves the texts once and reads them twice.
    whole = docs.withColumns({"_doc": spread.whole_key(id_col), "_text_key": F.xxhash64(F.coalesce(text_col, F.lit("")))})
    texts = whole.select(*DOC, F.col(text_col).alias("text"))
    anchored = "_doc long, _text_key long, anchor long, times int"
    repeated = (texts.mapInArrow(_anchors, anchored).groupBy("anchor")
                .agg(F.sum("times").alias("times"), F.max("times").alias("most"),
                     F.min("_text_key").alias("one"), F.max("_text_key").alias("other"))
                .where("most > 1 or one <> other"))
    recurring = session.stage(
        repeated.select("anchor", F.ceil(F.col("times") / SHARD_RUNS).cast("int").alias("shards")), "recurring-anchors")
    # Most anchors occur once. The table of recurring ones keeps the others from being shuffled back to their texts.
    known = sieve.table(recurring.select(F.pmod("anchor", F.lit(sieve.SLOTS)).alias("slot"), F.lit(1).alias("marks")))
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, known), anchored)
    texts = texts.select(*DOC)
    original = (texts.groupBy("_text_key").agg(F.min("_doc").alias("original"), F.max("_doc").alias("last"))
                .where("original < last"))
    copies = texts.join(original, "_text_key").where("_doc > original").select(*DOC).distinct()
    by_doc = (anchors.join(recurring, "anchor").groupBy(*DOC)
              .agg(F.collect_list(F.struct("anchor", "shards")).alias("_recurring")).join(copies, DOC, "left_anti"))
    around = whole.join(by_doc, DOC).mapInArrow(
        lambda batches: _surroundings(batches, text_col),
        "_doc long, _text_key long, anchor long, shards int, start int, runs int, words binary")
    around = (around.withColumn("content", F.xxhash64("words")).withColumn("place", F.struct(*DOC, "start"))
              .withColumn("shard", F.pmod("content", "shards").cast("int")))
    key = ["anchor", "shard", "content"]
    firsts = around.groupBy(*key).agg(F.min("place").alias("first"), F.first("words").alias("words"),
                                      F.first("shards").alias("shards"))
    place = "first struct<_doc: long, _text_key: long, start: int>"

    def by_shard(rows: DataFrame, find, kinds: str) -> DataFrame:
        return (rows.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "first")
                .mapInPandas(_by_shard(find), kinds))

    located = by_shard(firsts, _masks, f"anchor long, shard int, content long, {place}, mask int")
    own = F.struct("first", "mask")
    later = (by_shard(firsts.where("shards > 1"), _first_runs, f"anchor long, {place}, run long, mask int")
             .withColumn("least", F.min(own).over(Window.partitionBy("anchor", "run"))).where(own > F.col("least"))
             .select("first.*", "mask"))
    everything = F.expr("shiftleft(1, runs) - 1")
    repeats = (around.drop("words").join(located, key)
               .withColumn("mask", F.when(F.col("place") == F.col("first"), F.col("mask")).otherwise(everything))
               .where("mask != 0").select(*DOC, "start", "mask")
               .union(later).union(copies.select(*DOC, F.lit(WHOLE), F.lit(0)))
               .groupBy(*DOC).agg(F.collect_list(F.struct("start", "mask")).alias("_repeats")))
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept_sha256 string, kept string")
    return (whole.join(repeats, DOC, "left").withColumn(name, cut(F.coalesce(text_col, F.lit("")), "_repeats"))
            .select(*docs.columns, name))
