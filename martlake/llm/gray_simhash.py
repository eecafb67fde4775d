"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

Fingerprints that differ in at most d bits agree on all but d of any set of
bit blocks. Each fingerprint is dealt to one group for every choice of shared
blocks. In a group, fingerprints sorted by Gray rank have similar neighbours;
the index halves the sorted run again and again and keeps for each part the
bits that all its members share. Two parts whose shared bits already differ
in more than d places are dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import components, spread

SEED = 42
SHARED_BLOCKS = 4
SMALL_GROUP = 16
FRONT = 1 << 20


def simhash(text: str, shingle: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes(), "big")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def near_pairs(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All i < j whose fingerprints differ in at most ``most`` bits; ``prints`` come in Gray order."""
    levels = [(prints, np.full(len(prints), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, shared = (np.append(x, x[-1:]) if len(x) % 2 else x for x in levels[-1])
        levels.append((bits[::2], shared[::2] & shared[1::2] & ~(bits[::2] ^ bits[1::2])))
    found = [(np.zeros(0, np.int64),) * 2]
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, one, other = waiting.pop()
        bits, shared = levels[level]
        near = np.bitwise_count((bits[one] ^ bits[other]) & shared[one] & shared[other]) <= most
        one, other = one[near], other[near]
        if not level:
            found.append((one[one < other], other[one < other]))
            continue
        below = len(levels[level - 1][0])
        pairs = np.concatenate([np.stack([2 * one + i, 2 * other + j]) for i, j in ((0, 0), (0, 1), (1, 0), (1, 1))], axis=1)
        pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < below)]
        waiting += [(level - 1, *pairs[:, i:i + FRONT]) for i in range(0, pairs.shape[1], FRONT)]
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _group_links(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key; rows come sorted by key and Gray rank."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    large = np.repeat(sizes > SMALL_GROUP, sizes)
    found = []
    for lag in range(1, min(SMALL_GROUP, len(keys))):  # a small group is a single node of the index
        near = (keys[:-lag] == keys[lag:]) & ~large[lag:] & (np.bitwise_count(prints[:-lag] ^ prints[lag:]) <= most)
        found.append((np.flatnonzero(near), np.flatnonzero(near) + lag))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        found.append(tuple(start + x for x in near_pairs(prints[start:start + size], most)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 2


def _links(most: int):
    def stars(rows: pd.DataFrame) -> pd.DataFrame:
        """The rows' links, reduced to one from each document to the first of its component here."""
        prints = rows["print"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(prints), rows["key"].to_numpy()))
        one, other = _group_links(rows["key"].to_numpy()[order], prints[order], most)
        ids, at = np.unique(rows["id"].to_numpy()[order], return_inverse=True)
        root = components.local(len(ids), at[one], at[other])
        moved = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in filter(len, batches):
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = batch["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            held = batch.iloc[whole:]
            if whole:
                yield stars(batch.iloc[:whole])
        if held is not None:
            yield stars(held)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): documents linked over chains of fingerprints at most ``most_bits`` apart.

    ``component_id`` is the smallest id reachable, the document's own included.
    Texts are compared in lower case (A-Z only) by runs of ``shingle`` words,
    repeats included; a shorter text is one run. A null or empty text has
    fingerprint zero and is linked like any other. A null id sorts as the
    smallest. Repeated ids are kept, one row each.

    Equal fingerprints are linked first, so copies cost one row each. A group
    of the index shares about two thirds of all bits, which bounds its size by the
    number of values of the rest.
    """
    spread.small_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(x, shingle) for x in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": batch["id"], "print": prints})

    rows = docs.select(spread.whole_key(id_col).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    prints = session.stage(rows.mapInPandas(run, "id long, print long"), "simhash")
    nodes = prints.groupBy("print").agg(F.min("id").alias("id"))
    blocks = most_bits + SHARED_BLOCKS
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), SHARED_BLOCKS)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask - (mask >> 63 << 64))))
                     for i, mask in enumerate(masks)])
    dealt = (nodes.withColumn("key", F.explode(keys)).repartition("key").sortWithinPartitions("key")
             .mapInPandas(_links(most_bits), "a long, b long"))
    roots = components.smallest_reachable(dealt)
    found = (prints.join(nodes.withColumnRenamed("id", "node").join(roots, "node", "left")
                         .select("print", F.coalesce("root", "node").alias("component")), "print"))
    return found.select(spread.known("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        spread.known("component").alias("component_id"))
