"""Token files: ids one after another, with Elias-Fano coded document boundaries.

A file holds the ids as 16- or 32-bit little-endian integers, then the
document ids and the documents' first positions, both as Elias-Fano
sequences, and a footer that says where each part lies. A boundary takes
about two bits more than the logarithm of the mean document length, and any
one of them is found without decoding the others.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import files, spread
from martlake.llm.tokens import END, encoder

MAGIC = b"IDS1"
EVERY = 256
READ_TOKENS = 1 << 20


class EliasFano:
    """A sequence of whole numbers that never falls.

    Low bits are stored as they are. High bits are counted in unary: the i-th
    set bit, at p, stands for the value p - i. The place of every 256th set
    bit is kept, so that a value is found by reading a few bytes from there.
    """

    def __init__(self, count: int, base: int, width: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.base, self.width, self.low, self.high, self.marks = count, base, width, low, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        base = int(values[0]) if len(values) else 0
        rest = (values.astype(np.int64).view(np.uint64) - np.uint64(base % (1 << 64)))
        span = int(rest[-1]) if len(rest) else 0
        width = max(0, (span // max(1, len(rest))).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        places = (rest >> np.uint64(width)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(int(places[-1]) + 1 if len(places) else 0, bool)
        high[places] = True
        return cls(len(rest), base, width, np.packbits(bits.astype(bool).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::EVERY].astype("<u8"))

    def __getitem__(self, i: int) -> int:
        place = int(self.marks[i // EVERY])
        left = i % EVERY
        at = place // 8
        bits = np.unpackbits(self.high[at:at + 1], bitorder="little")
        bits[:place % 8] = 0
        while (ones := int(bits.sum())) <= left:
            left -= ones
            at += 1
            bits = np.unpackbits(self.high[at:at + 1], bitorder="little")
        value = at * 8 + int(np.flatnonzero(bits)[left]) - i
        first = i * self.width
        low = np.unpackbits(self.low[first // 8:(first + self.width + 7) // 8], bitorder="little")
        low = low[first % 8:first % 8 + self.width]
        return self.base + (value << self.width) + sum(1 << int(bit) for bit in np.flatnonzero(low))

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.width).reshape(self.count, self.width)
        low = (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((high.astype(np.uint64) << np.uint64(self.width)) + low + np.uint64(self.base % (1 << 64))).view(np.int64)

    def parts(self) -> tuple[dict, list[bytes]]:
        parts = [self.low.tobytes(), self.high.tobytes(), self.marks.tobytes()]
        return {"count": self.count, "base": self.base, "width": self.width, "sizes": [len(p) for p in parts]}, parts

    @classmethod
    def read(cls, about: dict, data: bytes) -> EliasFano:
        low, high, _ = about["sizes"]
        return cls(about["count"], about["base"], about["width"], np.frombuffer(data[:low], np.uint8),
                   np.frombuffer(data[low:low + high], np.uint8), np.frombuffer(data[low + high:], "<u8"))


class TokenFile:
    """Reads one token file; only the parts asked for are loaded."""

    def __init__(self, path: str):
        system, place = files.locate(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(8, size - 8)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        length = int.from_bytes(tail[:4], "little")
        about = json.loads(self.file.read_at(length, size - 8 - length))
        self.kind, self.tokens = np.dtype(about["ids"]), about["tokens"]
        at = self.tokens * self.kind.itemsize
        found = []
        for part in (about["documents"], about["starts"]):
            found.append(EliasFano.read(part, self.file.read_at(sum(part["sizes"]), at)))
            at += sum(part["sizes"])
        self.documents, self.starts = found

    def read(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((end - start) * self.kind.itemsize, start * self.kind.itemsize), self.kind)

    def document(self, i: int) -> np.ndarray:
        return self.read(self.starts[i], self.starts[i + 1] if i + 1 < self.starts.count else self.tokens)


def write(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as token files and return their list: (part, path, documents, tokens).

    Documents come in ascending id order over the files by ``part`` and within
    each; each ends with id 0. A null text is empty, a null id sorts as the
    smallest, documents with equal ids come in text order. The list is stored
    in the folder ``files`` beside them, and only files on it count. An empty
    table gives an empty list.
    """
    spark = docs.sparkSession
    spread.small_batches(spark)
    parts = spread.partitions(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        coder = encoder(tokenizer)
        kind = "<u2" if coder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([END], kind).tobytes()
        system, path = files.fresh(f"{folder}/ids", "ids")
        documents, lengths = [], []
        with system.open_output_stream(path) as out:
            batch = first
            while batch is not None:
                for ids in coder.encode(batch["text"]):
                    out.write(ids.astype(kind).tobytes() + end)
                    lengths.append(len(ids) + 1)
                documents.append(batch["id"].to_numpy())
                batch = next(batches, None)
            ends = np.cumsum(lengths)
            about = {"ids": kind, "tokens": int(ends[-1])}
            for name, values in (("documents", np.concatenate(documents)), ("starts", ends - lengths)):
                about[name], data = EliasFano.of(values).parts()
                for part in data:
                    out.write(part)
            footer = json.dumps(about).encode()
            out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)
        name = path.rsplit("/", 1)[1]
        yield pd.DataFrame({"part": [int(first["part"].iloc[0])], "path": [f"{folder}/ids/{name}"],
                            "documents": [len(lengths)], "tokens": [int(ends[-1])]})

    rows = docs.select(spread.whole_key(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    dealt = (rows.withColumn("part", spread.range_bucket(rows, "id", parts).cast("int"))
             .repartitionById(parts, F.col("part")).sortWithinPartitions("id", "text"))
    written = dealt.mapInPandas(run, "part int, path string, documents long, tokens long")
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_back(spark: SparkSession, written: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document, from the files.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is taken over its ids as little-endian unsigned 32-bit integers.
    """
    listed, before = [], 0
    for row in written.orderBy("part").collect():  # one row per file
        listed.append((row["path"], before))
        before += row["tokens"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"], strict=True):
                file = TokenFile(path)
                documents, starts = file.documents.values(), file.starts.values()
                ends = np.append(starts[1:], file.tokens)
                first = 0
                while first < len(starts):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_TOKENS, side="right")))
                    ids = file.read(int(starts[first]), int(ends[last - 1])).astype("<u4")
                    sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(
                        (starts[first:last] - starts[first]).tolist(), (ends[first:last] - starts[first]).tolist(), strict=True)]
                    yield pd.DataFrame({"id": documents[first:last], "start": before + starts[first:last],
                                        "n_tokens": (ends - starts)[first:last], "ids_crc32": sums})
                    first = last

    listing = spark.createDataFrame(listed, "path string, before long").repartition(max(1, len(listed)))
    found = listing.mapInPandas(run, "id long, start long, n_tokens long, ids_crc32 long")
    return found.select(spread.known("id").alias(id_col), "start", "n_tokens", "ids_crc32")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents to a fresh shared folder and describe them from what was written."""
    folder = session.run_folder(docs.sparkSession, "token-files")
    return read_back(docs.sparkSession, write(docs, folder, tokenizer))
