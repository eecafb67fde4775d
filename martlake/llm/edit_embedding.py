"""Document fingerprints that keep edit distance.

A random walk reads a text character by character and stays on each for a
random number of steps. All texts share the walk's coin flips, so two texts
with few edits between them soon fall into step again after each edit, and
their edit distance becomes a Hamming distance of the written-out walks. The
fingerprint samples the walk at shared positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import spread

SAMPLES = 128
PERIOD = 4096
LONGEST = 1 << 40
LARGE = 1000


@cache
def _waits() -> list[bytes]:
    """For each character class and step: how many steps the walk stays before it moves on."""
    flips = np.random.default_rng(7).random((256, PERIOD)) < 0.5
    flips[:, -1] = True
    waits = np.empty((256, PERIOD), np.int64)
    following = np.argmax(flips, axis=1) + 1
    for step in reversed(range(PERIOD)):
        following = np.where(flips[:, step], 1, following + 1)
        waits[:, step] = following
    return [row.tobytes() for row in np.minimum(waits, 255).astype(np.uint8)]


@cache
def _positions() -> np.ndarray:
    """Sampled positions: row s holds the successive choices of sample s as walks grow longer.

    Each choice is uniform over the walk, and walks of nearly equal length
    nearly always share it.
    """
    rng = np.random.default_rng(11)
    rows = []
    for _ in range(SAMPLES):
        row = [0]
        while row[-1] < LONGEST:
            row.append(int((row[-1] + 1) / max(rng.random(), 1e-12)))
        rows.append(row)
    width = max(map(len, rows))
    return np.array([row + [2**62] * (width - len(row)) for row in rows])


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return ((points * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)


def _walk(classes: np.ndarray, start: int = 0) -> np.ndarray:
    """The step at which the walk leaves each character."""
    waits, at, left = _waits(), start, []
    add = left.append
    for row in map(waits.__getitem__, classes.tobytes()):
        at += row[at & (PERIOD - 1)]
        add(at)
    return np.array(left, np.int64)


def _sample(classes: np.ndarray, left: np.ndarray) -> bytes:
    if not len(classes):
        return bytes(SAMPLES)
    positions = _positions()
    chosen = positions[np.arange(SAMPLES), (positions < left[-1]).sum(axis=1) - 1]
    at = np.searchsorted(left, chosen, side="right")
    after = np.minimum(at + 1, len(classes) - 1)
    return (1 + (classes[at].astype(np.int64) * 167 + classes[after]) % 255).astype(np.uint8).tobytes()


def fingerprint(text: str) -> bytes:
    """128 samples of the text's walk; all zero for an empty text."""
    classes = _classes(text)
    return _sample(classes, _walk(classes))


def likeness(one: bytes, other: bytes) -> float:
    """Share of equal samples, 0 to 1."""
    return float(np.mean(np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; a null text counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(x) for x in batch["text"]]})

    spread.small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint binary")


def near_copies(prints: DataFrame, min_likeness: float = 0.8, bands: int = 32) -> DataFrame:
    """Link documents to all earlier near copies of them: (id, of_id, likeness).

    Equal fingerprints are linked to their first document, which stands for
    them in all other links. A band is a run of samples; documents that agree
    on a whole band are compared on all samples. Near copies with fewer
    differing samples than there are bands agree on several bands, so a large
    bucket is split by the bands after its own without losing a link. Less
    alike ones are found if they happen to agree on a band.
    """
    width = SAMPLES // bands
    agreed = max(1, bands - int((1 - min_likeness) * SAMPLES + 1e-9))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [likeness(a, b) for a, b in zip(batch["fingerprint"], batch["of"], strict=True)]
            yield batch.assign(likeness=alike)[["id", "of_id", "likeness"]]

    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("of_id"))
    copies = prints.join(firsts, "fingerprint").where("id > of_id").select("id", "of_id", F.lit(1.0).alias("likeness")).distinct()
    keys = F.array(*[F.xxhash64(F.lit(b), F.expr(f"substring(fingerprint, {b * width + 1}, {width})"))
                     for b in range(bands)])
    members = (firsts.select(F.col("of_id").alias("id"), "fingerprint", keys.alias("parts"))
               .select("*", F.posexplode("parts").alias("band", "bucket")))
    pairs = None
    for depth in range(1, agreed + 1):
        members = session.stage(members, "buckets")
        large = members.groupBy("bucket").count().where(F.col("count") > LARGE).select("bucket")
        split = depth < agreed and not large.isEmpty()
        whole = members.join(large, "bucket", "left_anti") if split else members
        earlier = whole.select("bucket", F.col("id").alias("of_id"), F.col("fingerprint").alias("of"))
        some = whole.join(earlier, "bucket").where("id > of_id").select("id", "fingerprint", "of_id", "of")
        pairs = some if pairs is None else pairs.union(some)
        if not split:
            break
        members = (members.join(large, "bucket", "left_semi")
                   .select("id", "fingerprint", "parts", "band", "bucket", F.posexplode("parts").alias("next", "part"))
                   .where("next > band")
                   .select("id", "fingerprint", "parts", F.col("next").alias("band"), F.xxhash64("bucket", "part").alias("bucket")))
    return (pairs.dropDuplicates(["id", "of_id"]).mapInPandas(verify, "id long, of_id long, likeness double")
            .where(F.col("likeness") >= min_likeness).union(copies))


def _halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in descending id order; the partition's last row is followed by the next partition's first."""
    import hashlib

    held = None
    for batch in batches:
        rows = []
        for doc_id, text, borrowed in zip(batch["id"], batch["text"], batch["borrowed"], strict=True):
            classes = _classes(text)
            left = _walk(classes)
            new = (doc_id, text, classes, left, _sample(classes, left))
            if held is not None:
                rows.append(_edited(held, new, hashlib.sha256))
            held = None if borrowed else new
            if borrowed:
                break
        if rows:
            yield pd.DataFrame(rows, columns=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next"])


def _edited(doc: tuple, following: tuple, digest) -> tuple:
    doc_id, text, classes, left, own = doc
    half = len(text) // 2
    kept = len(text) - half
    tail = following[2][:half]
    walked = left[:kept]
    walked = np.concatenate([walked, _walk(tail, int(walked[-1]) if kept else 0)])
    other = _sample(np.concatenate([classes[:kept], tail]), walked)
    edited = digest((text[:kept] + following[1][:half]).encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), edited, own.hex(), other.hex(), likeness(own, other), likeness(own, following[4])


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and say how alike they are.

    The edited form has the last half of the characters replaced by the first
    characters of the next document in descending id order; the last document
    is followed by the first. A null text is empty, a null id sorts as the
    smallest, documents with equal ids follow each other by text, and a lone
    document follows itself. Other columns are ignored.

    Documents are dealt into id ranges; the first document of each range is
    also lent to the range before it, so each text is shuffled once.
    """
    spark = docs.sparkSession
    spread.small_batches(spark)
    rows = docs.select(spread.whole_key(id_col).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    parts = spread.partitions(spark)
    rows = rows.withColumn("part", spread.range_bucket(rows, "id", parts))
    # One row per range, so at most as many as there are partitions.
    firsts = sorted((r["part"], r["id"]) for r in rows.groupBy("part").agg(F.max("id").alias("id")).collect())
    lent = dict(zip([i for _, i in firsts], [p for p, _ in firsts[1:] + firsts[:1]], strict=True))
    borrowed = F.lit(False).alias("borrowed")
    dealt = rows.select("id", "text", "part", borrowed)
    if lent:
        to = F.create_map(*[F.lit(x) for pair in lent.items() for x in pair])
        dealt = dealt.union(rows.where(F.col("id").isin(list(lent)))
                            .select("id", "text", F.element_at(to, F.col("id")), ~borrowed))
    dealt = (dealt.repartitionById(parts, F.col("part").cast("int"))
             .sortWithinPartitions("borrowed", F.desc("id"), "text"))
    found = dealt.select("id", "text", "borrowed").mapInPandas(
        _halves, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
    return found.withColumn(id_col, spread.known("id")).select(
        id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
