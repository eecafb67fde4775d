"""SentencePiece encoding against the library. All texts are made up."""

import random

import numpy as np
import pytest
import sentencepiece

from martlake.llm import piece_merges
from martlake.llm.tokens import tokenizer_file
from martlake.llm.words import Words, distinct_runs

ODD = ["", " ", "  ", "a", " a  b", "<s></s><0x0A> <unk>", "nul \x00", "日本語　字", "😀😀 é\n\t x", " " * 900, "▁▁x ▁", "ab" * 999]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aaabeiouthnrs   ,.\n😀é漢1230▁") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    known = piece_merges.model(tokenizer_file("piece_bpe_32k.model"))
    ids, edges = known.encode(texts)
    found = [ids[a:b] for a, b in zip(edges, edges[1:], strict=False)]
    assert [x.tolist() for x in found] == library.encode(texts)
    assert [known.decode(x) for x in found] == [library.decode(x.tolist()) for x in found]


def test_long_texts_are_cut_between_words(library, monkeypatch):
    monkeypatch.setattr(piece_merges, "SLICE", 50)
    text = "some words  and   more, " * 40
    ids, _ = piece_merges.model(tokenizer_file("piece_bpe_32k.model")).encode([text, "x"])
    assert ids.tolist() == library.encode(text) + library.encode("x")


def test_tables_with_odd_rows(spark, library):
    rows = [(i, text, "kept", 7) for i, text in enumerate([None, *ODD, ODD[4]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, c0 int").repartition(3)
    model = tokenizer_file("piece_bpe_32k.model")
    got = piece_merges.decoded(piece_merges.encoded(docs, model, name="pieces"), model, "pieces").collect()
    assert sorted((r.doc_id, r.text, r.ids, r.c0, r.pieces, r.decoded) for r in got) == sorted(
        ((i, text, ids, c, [*library.encode(text or ""), 2], library.decode(library.encode(text or ""))) for i, text, ids, c in rows),
        key=lambda row: row[0])
    assert piece_merges.encoded(docs.limit(0), model).count() == 0


def test_words_with_equal_sums_stay_apart():
    # Two words of 2,048 letters, built so that polynomial hashes modulo 2**64 are equal.
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((first + " " + second).encode(), np.uint8)
    assert len(set(Words(data, np.array([0, len(data)])).hashes)) == 2
    _, same = distinct_runs(data, np.array([0, 2049, 0]), np.array([2048] * 3))
    assert same[0] == same[2] != same[1]
