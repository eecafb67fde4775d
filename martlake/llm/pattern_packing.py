"""Pack token sequences of a fixed size from few-document length patterns.

Only the histogram of piece lengths reaches the driver, which has at most as
many entries as a sequence has tokens. Patterns of one to three lengths that
fill a sequence exactly are enumerated, non-negative least squares finds how
often to repeat each so that together they use up the histogram, and the
counts are rounded down. What is left over goes, longest first, where it fits
most tightly. The plan says for each length which of its pieces go where, so
placing them is a lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import spread
from martlake.llm.tokens import END, encoder
from martlake.llm.words import give_back

SIZE = 2048
TRIPLES = 6
RANK_BITS = 44


def patterns(counts: np.ndarray, triples: int = TRIPLES) -> np.ndarray:
    """Rows of up to three lengths, longest first, that fill a sequence; 0 stands for none.

    All pairs are there. For each longest piece there are up to ``triples``
    triples, whose second piece is taken evenly from the pieces that fit.
    """
    size = len(counts) - 1
    some = [(size, 0, 0)] if counts[size] else []
    present = np.flatnonzero(counts[:size])
    for longest in present[::-1].tolist():
        rest = size - longest
        if rest <= longest and counts[rest]:
            some.append((longest, rest, 0))
        second = present[(present <= min(longest, rest - 1)) & (2 * present >= rest)]
        second = second[counts[rest - second] > 0]
        for middle in second[np.unique(np.linspace(0, len(second) - 1, min(triples, len(second))).astype(int))].tolist():
            some.append((longest, middle, rest - middle))
    return np.array(some, np.int64).reshape(-1, 3)


def repeats(counts: np.ndarray, parts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram.

    Multiplicative updates keep every count at or above zero and never raise the error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    gain = wanted[parts].sum(axis=1)
    used = np.full(len(parts), wanted.sum() / max(1, 3 * len(parts)))
    for _ in range(steps):
        made = sum(np.bincount(column, used, len(counts)) for column in parts.T)
        made[0] = 0
        used *= gain / np.maximum(made[parts].sum(axis=1), 1e-9)
    return used


@dataclass
class Plan:
    """Piece ``rank`` of a length, from ``first`` on, goes to sequence ``sequence`` + rank - first at ``offset``."""

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << RANK_BITS) + rank
        at = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequence[at] + key - self.keys[at], self.offset[at]


def plan(counts: np.ndarray) -> Plan:
    """Place ``counts[length]`` pieces of each length; ``len(counts)`` - 1 is a sequence's size."""
    size = len(counts) - 1
    left, done, sequences = counts.astype(np.int64).copy(), np.zeros(size + 1, np.int64), 0
    slots: list[tuple[int, int, int]] = []
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by free tokens: (first sequence, how many)

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        slots.append(((length << RANK_BITS) + int(done[length]), sequence, offset))
        done[length] += times
        left[length] -= times

    parts = patterns(counts)
    for pattern, times in zip(parts.tolist(), np.floor(repeats(counts, parts) + 1e-6).astype(np.int64).tolist(), strict=True):
        pattern = [length for length in pattern if length]
        times = min([times, *(int(left[length]) // pattern.count(length) for length in pattern)])
        if times:
            offset = 0
            for length in pattern:
                put(length, times, sequences, offset)
                offset += length
            sequences += times
    for length in range(size, 0, -1):
        room = length
        while left[length]:
            while room <= size and not rooms[room]:
                room += 1
            if room <= size:  # the tightest fit
                first, many = rooms[room].pop()
                times = min(many, int(left[length]))
                if times < many:
                    rooms[room].append((first + times, many - times))
                put(length, times, first, size - room)
                rooms[room - length].append((first, times))
                room = min(room, room - length) if room - length >= length else room
                continue
            times = max(1, int(left[length]) // (size // length))
            put(length, times, sequences, 0)
            rooms[size - length].append((sequences, times))
            sequences += times
            room = length
    slots.sort()
    keys, sequence, offset = (np.array(x, np.int64) for x in zip(*slots, strict=True)) if slots else [np.zeros(0, np.int64)] * 3
    return Plan(keys, sequence, offset, sequences)


def pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's ids and an end id, cut only if longer than ``size``.

    All pieces of a cut document but the first are full. A null text is empty
    and so one piece of one id.
    """
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, found in zip(batch["id"], coder.encode(batch["text"]), strict=True):
                ids = found.tobytes() + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % size + 1, total + 1, size)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
        # An idle worker process would keep the words, and their memory, through the steps that follow.
        coder.known.clear()
        give_back()

    spread.small_batches(docs.sparkSession)
    rows = docs.select(spread.whole_key(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(run, "id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, size: int = SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    Sequences hold up to ``size`` ids without gaps from offset 0. Repeated rows
    are packed as often as they come; null ids are kept. An empty table gives
    no rows.
    """
    cut = session.stage(pieces(docs, tokenizer, size, id_col, text_col), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in cut.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    planned = plan(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = planned.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    placed = spread.numbered(cut, "length", ["id", "piece", "start", "ids_crc32"], "rank").select(*cut.columns, "rank").mapInPandas(
        run, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumn("id", spread.known("id")).withColumnRenamed("id", id_col)
