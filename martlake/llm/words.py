"""Split and hash the words of many texts at once, as whole arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomials modulo 2**64, so that the
hash of any run of bytes or words is the difference of two running sums. Long
runs of bytes can be built to collide under them, so long words have a
digest's first bytes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
LONG_WORD = 256
BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Spaces and ASCII punctuation: with these, words are told apart by their letters and digits alone.
MARKS = SPACES.copy()
MARKS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    """At least ``count`` powers of the base and of its inverse. The longest tables so far serve shorter runs, too."""
    if len(_tables[0]) < count:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            powers = np.full(1 << (count - 1).bit_length(), base, np.uint64)
            powers[0] = 1
            _tables[i] = np.cumprod(powers, dtype=np.uint64, out=powers)
    return _tables


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each pair, the same wherever the run stands."""
    powers, inverse = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for lengths[0] numbers, then the same for the next start, and so on."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def distinct_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                  kind: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """One run for each distinct content (and kind), and for each run the number of its equal.

    Runs are sorted by hash and then compared, so that equal hashes of unlike
    runs do no harm: such runs stay apart, if need be more often than needed.
    """
    hashes = mix(run_hashes(values.astype(np.uint64) + np.uint64(1), starts, starts + lengths) + np.asarray(kind).astype(np.uint64))
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    model = first[same]
    unlike = (lengths != lengths[model]) | (kind != (kind if np.isscalar(kind) else kind[model]))
    alike = np.flatnonzero(~unlike)
    sizes = lengths[alike]
    other = values[ranges(starts[alike], sizes)] != values[ranges(starts[model[alike]], sizes)]
    unlike[np.repeat(alike, sizes)[other]] = True
    same[unlike] = len(first) + np.arange(int(unlike.sum()))
    return np.append(first, np.flatnonzero(unlike)), same


class Words:
    """The words of some texts: ``hashes`` in order, and ``first``, the first word of each text and the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES):
        self.data = data
        gap = gaps[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        word = ~gap
        begins, stops = word.copy(), word.copy()
        begins[1:] &= gap[:-1] | edge[1:-1]
        stops[:-1] &= gap[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = run_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts >= LONG_WORD):
            digest = hashlib.blake2b(data[self.starts[i]:self.ends[i]], digest_size=8)
            self.hashes[i] = int.from_bytes(digest.digest(), "little")

    def text(self, begin: int, end: int) -> bytes:
        """Words begin to end - 1, joined by one space."""
        return b" ".join(self.data[self.starts[begin]:self.ends[end - 1]].tobytes().split()) if end > begin else b""


def chunks(texts: pa.Array, gaps: np.ndarray = SPACES) -> Iterator[tuple[int, int, Words]]:
    """(from row, to row, their words), a few megabytes at a time; nulls count as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1)
        own = offsets[begin:end + 1]
        yield begin, end, Words(data[own[0]:own[-1]], own - own[0], gaps)
        begin = end


def give_back() -> None:
    """Return the memory that Arrow keeps for later batches. Call it when a task ends: its process may idle for long."""
    pa.default_memory_pool().release_unused()


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
