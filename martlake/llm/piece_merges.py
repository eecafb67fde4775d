"""Encode and decode texts with a SentencePiece BPE model, all distinct words of a batch at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlake.llm import spread
from martlake.llm.merges import Merges
from martlake.llm.words import column, distinct_runs, ranges

SPACE = "▁"
SLICE = 1 << 19
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
NORMAL, CONTROL, BYTE = 1, 3, 6


class PieceModel:
    """A BPE model with byte fallback that leaves characters as they are.

    A symbol is a piece's id or, for a character outside the vocabulary, the
    number of pieces plus its code point.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        kinds = np.array([piece.type for piece in model.pieces])
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not trained.byte_fallback or trained.model_type != trained.BPE or (kinds > CONTROL)[kinds != BYTE].any()):
            raise ValueError(f"{path} is not a BPE model with byte fallback, plain characters and a leading space")
        self.size = len(kinds)
        self.end = next(i for i, piece in enumerate(model.pieces) if piece.piece == trained.eos_piece)
        self.bytes = np.flatnonzero(kinds == BYTE)
        normal = {model.pieces[i].piece: int(i) for i in np.flatnonzero(kinds == NORMAL)}
        self.letters = np.arange(0x110000) + self.size
        for piece, i in normal.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.merges = self._merges(normal, np.array([piece.score for piece in model.pieces]))

        surfaces = [piece.piece.replace(SPACE, " ").encode() if kind == NORMAL else b"" for piece, kind in zip(model.pieces, kinds, strict=True)]
        for value, i in enumerate(self.bytes):
            surfaces[i] = bytes([value])
        self.lengths = np.array([len(x) for x in surfaces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.spaced = np.array([piece.piece.startswith(SPACE) for piece in model.pieces])

    def _merges(self, normal: dict[str, int], scores: np.ndarray) -> Merges:
        """Every way to make a piece of two symbols, with the piece's rank: 0 merges first."""
        rows = []
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                pair = [normal.get(part, int(self.letters[ord(part)]) if len(part) == 1 else None) for part in (left, right)]
                if None not in pair:
                    rows.append((*pair, i))
        left, right, made = np.array(rows).T
        _, ranks = np.unique(-scores, return_inverse=True)
        return Merges(left, right, made, ranks[made])

    def with_bytes(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the ids of their bytes."""
        code = symbols - self.size
        sizes = 1 + (code > 0x7F) + (code > 0x7FF).astype(int) + (code > 0xFFFF)
        unknown = "".join(map(chr, code[code >= 0].tolist())).encode()
        ids = np.repeat(symbols, sizes)
        ids[ids >= self.size] = self.bytes[np.frombuffer(unknown, np.uint8)]
        return ids, np.repeat(word, sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text begins, then the end."""
        ids, counts = [], np.zeros(len(texts), np.int64)
        held, owners, length = [], [], 0
        for owner, text in enumerate(texts):
            for part in _slices((SPACE + text).replace(" ", SPACE)) if text else ():
                held.append(part)
                owners.append(owner)
                length += len(part)
                if length >= SLICE:
                    ids.append(self._encode(held, owners, counts))
                    held, owners, length = [], [], 0
        if held:
            ids.append(self._encode(held, owners, counts))
        return np.concatenate(ids) if ids else np.zeros(0, np.int32), np.append(0, np.cumsum(counts))

    def _encode(self, parts: list[str], owners: list[int], counts: np.ndarray) -> np.ndarray:
        text = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.int64)
        begins = np.cumsum([0, *map(len, parts[:-1])])
        fresh = text == ord(SPACE)
        fresh[1:] &= text[:-1] != ord(SPACE)
        fresh[begins] = True
        starts = np.flatnonzero(fresh)
        sizes = np.diff(np.append(starts, len(text)))
        first, same = distinct_runs(text, starts, sizes)
        symbols = self.letters[text[ranges(starts[first], sizes[first])]]
        ids, word = self.with_bytes(*self.merges.merged(symbols, np.repeat(np.arange(len(first)), sizes[first])))
        lengths = np.bincount(word, minlength=len(first))
        counts += np.bincount(np.asarray(owners)[np.searchsorted(begins, starts, side="right") - 1], lengths[same],
                              len(counts)).astype(np.int64)
        return ids[ranges((np.cumsum(lengths) - lengths)[same], lengths[same])].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. The space that encoding puts in front goes; control ids have no text."""
        text = self.surface[ranges(self.starts[ids], self.lengths[ids])].tobytes()
        seen = ids[self.lengths[ids] > 0][:1]
        return text[int(self.spaced[seen].any()):].decode("utf-8", "replace")


def _slices(text: str) -> Iterator[str]:
    """Cut a long text where words begin, as no piece reaches across."""
    start = 0
    while len(text) - start > SLICE and (found := WORD_START.search(text, start + SLICE)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:] if start else text


@cache
def model(path: str) -> PieceModel:
    """One model per worker process."""
    return PieceModel(path)


def _added(docs: DataFrame, name: str, kind: str, source: str, values) -> DataFrame:
    """Add column ``name``, made of batches of column ``source``; it replaces one of the same name."""
    spread.small_batches(docs.sparkSession)
    others = [c for c in docs.columns if c != name]
    position = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [column(batch, f"c{i}") for i in range(len(others))]
            yield pa.RecordBatch.from_arrays([*kept, values(column(batch, "source"))], [*(f"c{i}" for i in range(len(others))), name])

    plain = docs.toDF(*(f"p{i}" for i in range(len(docs.columns))))
    numbered = plain.selectExpr(*(f"p{docs.columns.index(c)} as c{i}" for i, c in enumerate(others)), f"p{position} as source")
    fields = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others))
    return numbered.mapInArrow(run, f"{fields + ', ' if fields else ''}`{name}` {kind}").toDF(*others, name)


def encoded(docs: DataFrame, model_file: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Add ``name``, the ids of each text with an end id, as an array of int.

    They equal the library's own. A null or empty text has the end id alone.
    Every row gets its own result, repeated rows too; an empty table stays
    empty. A column that is called ``name`` already is replaced.
    """
    def ids(texts: pa.Array) -> pa.Array:
        known = model(model_file)
        found, edges = known.encode([text or "" for text in texts.to_pylist()])
        ends = np.arange(1, len(edges))
        return pa.ListArray.from_arrays(pa.array(edges + np.append(0, ends), pa.int32()),
                                        pa.array(np.insert(found, edges[1:], known.end), pa.int32()))

    return _added(docs, name, "array<int>", text_col, ids)


def decoded(docs: DataFrame, model_file: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``, the text of each array of ids. Null arrays count as empty; a column of that name is replaced."""
    def texts(ids: pa.Array) -> pa.Array:
        known = model(model_file)
        return pa.array([known.decode(row.values.to_numpy() if row.is_valid else np.zeros(0, int)) for row in ids], pa.string())

    return _added(docs, name, "string", ids_col, texts)
