"""Encode texts with a byte-level BPE tokenizer, each distinct word once per task."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np

from martlake.llm.merges import Merges
from martlake.llm.words import distinct_runs, ranges, run_hashes

END = 0
MOST_WORDS = 1_500_000
CHUNK = 1 << 18
# By code point; those from 0x40000 on are neither. What Python counts as white space includes all that tokenizers do.
WHITE, LETTER = np.zeros((2, 0x110000), bool)
WHITE[:0x40000] = [chr(code).isspace() for code in range(0x40000)]
LETTER[:0x40000] = [chr(code).isalpha() for code in range(0x40000)]
# Byte-level vocabularies write each byte as a printable character: printable Latin-1 as itself, the rest from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Known:
    """Words and their ids, found by hash. All lie in one array: a word's characters, then its ids."""

    def __init__(self):
        self.clear()

    def __len__(self) -> int:
        return len(self.order)

    def clear(self) -> None:
        self.data, self.used = np.zeros(1 << 16, np.uint32), 0
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.lengths, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def find(self, hashes: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each word, or -1. ``letters`` holds the characters of all words in a row."""
        if not len(self):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        found = self.order[at]
        same = (self.hashes[at] == hashes) & (self.lengths[found] == lengths)
        # Equal hashes do not make equal words.
        held = self.data[ranges(self.starts[found[same]], lengths[same])]
        other = held != letters[np.repeat(same, lengths)]
        same[np.repeat(np.flatnonzero(same), lengths[same])[other]] = False
        return np.where(same, found, -1)

    def add(self, hashes: np.ndarray, letters: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Keep new words and return their numbers."""
        both = lengths + sizes
        starts = self.used + np.cumsum(both) - both
        end = self.used + int(both.sum())
        if end > len(self.data):
            data = np.zeros(2 * end, np.uint32)
            data[:self.used] = self.data[:self.used]
            self.data = data
        self.data[ranges(starts, lengths)] = letters
        self.data[ranges(starts + lengths, sizes)] = ids
        self.used = end
        numbers = len(self) + np.arange(len(hashes))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.order = np.insert(self.hashes, at, hashes[order]), np.insert(self.order, at, numbers[order])
        self.starts, self.lengths, self.sizes = (
            np.append(old, new) for old, new in ((self.starts, starts), (self.lengths, lengths), (self.sizes, sizes)))
        return numbers

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of words, in a row."""
        return self.data[ranges((self.starts + self.lengths)[numbers], self.sizes[numbers])]


def word_starts(letters: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where words begin in texts that lie in a row: only where the tokenizer always cuts, whatever stands around.

    It never joins characters across a space that stands between two words, a
    letter and the ASCII mark, digit or space behind it, or a letter and what
    stands before it, if that is an ASCII mark or digit other than an
    apostrophe. A single line feed is on its own.
    """
    gap, letter = WHITE[letters], LETTER[letters]
    plain = (letters < 128) & ~letter
    begins = np.zeros(len(letters), bool)
    begins[1:-1] = (letters[1:-1] == ord(" ")) & ~gap[:-2] & ~gap[2:]
    begins[1:] |= letter[:-1] & plain[1:]
    begins[1:] |= (plain & ~gap & (letters != ord("'")))[:-1] & letter[1:]
    begins[2:] |= ~gap[:-2] & (letters[1:-1] == ord("\n")) & ~gap[2:]
    begins[edges[edges < len(letters)]] = True
    return np.flatnonzero(begins)


class Encoder:
    """Gives the ids of texts as unsigned 32-bit integers.

    A text's ids are those of its words, each with the space before it. Each
    distinct word of a batch is looked up once, and those seen before are
    known; the store starts anew when it is full. Texts that hold the name of
    a special token are encoded whole, as the tokenizer cuts them there.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, made = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]).T
        self.merges = Merges(left, right, made, np.arange(len(pairs)))
        self.bytes = np.array([vocabulary[chr(BYTE_LETTERS.get(byte, byte))] for byte in range(256)])
        self.known = Known()

    def learn(self, hashes: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find the ids of new words, whose characters lie in a row, and return the words' numbers.

        Letters, with a space before them or not, are one unit to the tokenizer:
        those of all words are merged together. Other words take all its steps.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        first = np.cumsum(lengths) - lengths
        inner = ~LETTER[letters]
        inner[first] &= (letters[first] != ord(" ")) | (lengths == 1)
        other = np.bincount(word, inner, len(lengths)) > 0
        merging = ~other[word]
        units = letters[merging]
        wide = 1 + (units >= 0x80) + (units >= 0x800) + (units >= 0x10000)
        text = units.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids, of = self.merges.merged(self.bytes[np.frombuffer(text, np.uint8)], np.repeat(word[merging], wide))
        rest = [letters[a:b].astype("<u4").tobytes().decode("utf-32-le")
                for a, b in zip(first[other].tolist(), (first + lengths)[other].tolist(), strict=True)]
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        of = np.append(of, np.repeat(np.flatnonzero(other), [len(x) for x in found]))
        ids = np.append(ids, np.array([i for x in found for i in x], np.int64))
        return self.known.add(hashes, letters, lengths, ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(lengths)))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        held, length = [], 0
        for text in texts:
            held.append(text)
            length += len(text)
            if length >= CHUNK:
                yield from self._encode(held)
                held, length = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        whole = {i for i, text in enumerate(texts) if any(name in text for name in self.special)}
        plain = ["" if i in whole else text for i, text in enumerate(texts)]
        letters = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
        edges = np.cumsum([0, *map(len, plain)])
        words, ids = np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint32)
        if len(letters):
            starts = word_starts(letters, edges)
            lengths = np.diff(np.append(starts, len(letters)))
            first, same = distinct_runs(letters, starts, lengths)
            lengths = lengths[first]
            distinct = letters[ranges(starts[first], lengths)]
            ends = np.cumsum(lengths)
            hashes = run_hashes(distinct.astype(np.uint64) + np.uint64(1), ends - lengths, ends)
            if len(self.known) > MOST_WORDS:
                self.known.clear()
            numbers = self.known.find(hashes, distinct, lengths)
            new = numbers < 0
            if new.any():
                numbers[new] = self.learn(hashes[new], distinct[np.repeat(new, lengths)], lengths[new])
            numbers = numbers[same]
            ids = self.known.ids(numbers)
            words = np.append(0, np.cumsum(self.known.sizes[numbers]))[np.searchsorted(starts, edges)]
        for i, (begin, end) in enumerate(zip(words.tolist(), words[1:].tolist(), strict=False)):
            yield np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4") if i in whole else ids[begin:end]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process. Later tasks know the words of earlier ones unless these clear them."""
    return Encoder(path)
