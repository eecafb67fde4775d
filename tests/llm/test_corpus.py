"""The corpus operators on small made-up rows, against brute force or an exact round trip.

All texts here are invented for the tests.
"""

import base64
import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martlake.llm import (compression_language, edit_embedding, gray_simhash, indexing_quality, latent_leaks,
                          pattern_packing, phrase_dedup, shard_packing, token_files, warc_index)
from martlake.llm.tokens import Encoder, encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, doc long, id string"
rng = random.Random(4)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]


def passage(n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and very long texts, repeated rows and ids, and columns that clash with the operators' own."""
    shared, long = passage(30), passage(9000)
    texts = [None, "", " \n ", "one", passage(5), shared, f"{passage(40)}\t{shared}\n {passage(12)}", shared, long,
             f"{long} end", "spam " * 90, f"É {passage(25)}  x", *[passage(50) for _ in range(30)]]
    found = [(i, text, "xx", 5, "clash") for i, text in enumerate(texts)]
    return [*found, (None, passage(22), None, None, None), (6, texts[6], "xx", 5, "clash"), (4, "another text", None, 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def distinct(rows):
    """One text per id, for comparisons by id."""
    return {i: text or "" for i, text, *_ in rows if i not in (None, 4)}


def test_edited_texts_and_fingerprints(docs, rows, empty):
    got = edit_embedding.edited_likeness(docs).collect()
    assert len(got) == len(rows)
    order = sorted(((-1 if i is None else i, text or "") for i, text, *_ in rows), key=lambda x: (-x[0], x[1]))
    want = []
    for k, (i, text) in enumerate(order):
        after, half = order[(k + 1) % len(order)][1], len(text) // 2
        want.append((i, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()))
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2]) for r in got) == sorted(want)
    unrelated = [r for r in got if r.doc_id is not None and r.doc_id > 12]
    assert min(r.near_edited for r in unrelated) > max(r.near_next for r in unrelated)
    assert edit_embedding.edited_likeness(empty).count() == 0


def test_near_copies_by_edit_distance(spark):
    text = passage(300)
    made = [(1, text), (2, text[:700] + "zz" + text[702:]), (3, passage(300)), (4, text)]
    got = edit_embedding.near_copies(edit_embedding.fingerprints(spark.createDataFrame(made, "doc_id long, text string")), 0.7)
    assert {(r.id, r.of_id) for r in got.collect()} >= {(2, 1), (4, 1)}
    assert not [r for r in got.collect() if 3 in (r.id, r.of_id)]


@pytest.mark.parametrize("large", [1000, 2])
def test_near_copies_behind_an_unlike_first(spark, monkeypatch, large):
    """Every band of the near copies is also one of an earlier document that is unlike them."""
    monkeypatch.setattr(edit_embedding, "LARGE", large)
    r = np.random.default_rng(2)
    base = r.integers(1, 256, 128, dtype=np.uint8)
    made = []
    for i in range(36):
        some = r.integers(1, 256, 128, dtype=np.uint8) if i < 32 else base.copy()
        if i < 32:
            some[4 * i:4 * i + 4] = base[4 * i:4 * i + 4]
        else:
            some[r.choice(128, 10, replace=False)] = 0
        made.append((i, some.tobytes()))
    got = edit_embedding.near_copies(spark.createDataFrame(made, "id long, fingerprint binary")).collect()
    want = {(i, j) for i, a in made for j, b in made if j < i and edit_embedding.likeness(a, b) >= 0.8}
    assert want and {(r.id, r.of_id) for r in got} == want


def test_repeated_passages(docs, rows, empty):
    seen, want = set(), {}
    for i, text in sorted(distinct(rows).items()):
        words = text.encode().split()
        gone = set()
        for s in range(len(words) - 19):
            run = tuple(words[s:s + 20])
            if run in seen:
                gone.update(range(s, s + 20))
            seen.add(run)
        want[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    got = phrase_dedup.without_repeats(docs)
    assert got.columns == [*docs.columns, "deduped"]
    got = got.collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.deduped.n_words, r.deduped.n_removed, r.deduped.kept) for r in got if r.doc_id not in (None, 4)} == want
    assert phrase_dedup.without_repeats(empty).count() == 0


def test_repeated_passages_in_many_shards(monkeypatch, docs, rows, empty):
    monkeypatch.setattr(phrase_dedup, "SHARD_RUNS", 1)
    test_repeated_passages(docs, rows, empty)


def test_passage_among_very_many_words(spark):
    """The passage's neighbours are 3 million different words, more than there are letters for one automaton."""
    def own(side):
        return F.expr(f"array_join(transform(sequence(1, 15), i -> concat('{side}', id * 15 + i)), ' ')")

    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", own("a"), F.lit(passage(20)), own("b")).alias("text"))
    got = phrase_dedup.without_repeats(docs).groupBy("deduped.n_removed").agg(F.count("*"), F.min("doc_id")).collect()
    assert {tuple(r) for r in got} == {(0, 1, 0), (20, 99_999, 1)}


def test_simhash_groups(docs, rows, empty):
    got = {r.doc_id: r for r in gray_simhash.near_duplicates(docs).collect()}
    words = rows[6][1].encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert got[6].fingerprint == f"{bits:016x}"
    assert [got[i].component_id for i in (0, 1, 2, 5, 7)] == [0, 0, 0, 5, 5]
    prints = {i: int(r.fingerprint, 16) for i, r in got.items() if i is not None}
    for i, a in prints.items():
        for j, b in prints.items():
            if (a ^ b).bit_count() <= 2:
                assert got[i].component_id == got[j].component_id
    assert gray_simhash.near_duplicates(empty).count() == 0


def test_gray_index_finds_all_pairs():
    r = np.random.default_rng(1)
    prints = r.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, prints[:90] ^ np.uint64(5), prints[:60] ^ np.uint64(1 << 40)]))
    prints = prints[np.argsort(gray_simhash.gray_rank(prints))]
    one, other = gray_simhash.near_pairs(prints, 2)
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert set(zip(one.tolist(), other.tolist(), strict=True)) == want


def library_ids(texts):
    """Ids from a tokenizer of its own, with the library's settings."""
    return [found.ids for found in Tokenizer.from_file(tokenizer_file()).encode_batch(texts, add_special_tokens=False)]


def test_words_give_the_ids_of_the_whole_text():
    texts = ["a  b", " a", "\n x\n \ny", "don't  stop 12 34ab!?", "<|endoftext|>", "é É. ñandú,"]
    texts += ["".join(rng.choice(" \n\tab.1'sé\u0085") for _ in range(12)) for _ in range(500)]
    texts += ["", "x", "", "say <|endoftext|> twice <|endoftext|>", "a\u3000 b \u00a0 c"]
    assert [ids.tolist() for ids in Encoder(tokenizer_file()).encode(texts)] == library_ids(texts)


def test_token_files(docs, rows, empty):
    at, want = 0, []
    texts = sorted((-1 if i is None else i, text or "") for i, text, *_ in rows)
    for (i, _), found in zip(texts, library_ids([text for _, text in texts]), strict=True):
        want.append((i, at, len(found) + 1, zlib.crc32(np.array([*found, 0], "<u4").tobytes())))
        at += len(found) + 1
    got = token_files.round_trip(docs, tokenizer_file()).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == sorted(want)
    assert token_files.round_trip(empty, tokenizer_file()).count() == 0


def test_boundaries_are_found_one_by_one():
    values = np.sort(np.random.default_rng(0).integers(-10**12, 10**15, 900))
    coded = token_files.EliasFano.of(values)
    assert np.array_equal(coded.values(), values)
    assert all(coded[i] == values[i] for i in range(0, 900, 13))


def test_packing(docs, rows, empty):
    got = pattern_packing.pack(docs, tokenizer_file(), 256).collect()
    by = defaultdict(list)
    for r in got:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by) <= shard_packing.best_fit([r.length for r in got], 256)[1] + 1
    assert len({(r.doc_id, r.piece, r.ids_crc32) for r in got}) >= len(rows) - 1
    assert pattern_packing.pack(empty, tokenizer_file()).count() == 0


def test_shards(docs, rows, empty):
    sizes = [rng.randint(1, 100) for _ in range(300)]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fit = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fit:
            rooms[min(fit)[1]] -= size
        else:
            rooms.append(300 - size)
    placed, _ = shard_packing.best_fit(sizes, 300)
    assert sorted(300 - np.bincount(placed, sizes).astype(int)) == sorted(rooms)
    got = shard_packing.assign(docs, shards=3).collect()
    assert len(got) == len(rows)
    for shard in range(3):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    assert len({r.shard for r in got if r.doc_id in (5, 7)}) == 1
    assert shard_packing.assign(empty, shards=3).count() == 0


def test_archives(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "a\r\n\r\nb"]
    pages = [(i, None if i == 2 else f"http://example.com/{i} \r\nq", text) for i, text in enumerate(html)]
    got = warc_index.round_trip(spark.createDataFrame(pages, "page_id long, url string, html string"))
    want = set()
    for i, text in enumerate(html):
        data = (text or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        want.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                  "response" if last == i else "revisit", None if last == i else last))
    assert {tuple(r) for r in got.collect()} == want


def test_languages(spark, docs, empty):
    one, two = WORDS[:80], WORDS[80:160]

    def text(words, n):
        return " ".join(rng.choices(words, k=n))

    made = [(i, text(one if i % 2 else two, 60), "one" if i % 2 else "two") for i in range(60)]
    known = compression_language.fit(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, text(one, 40).upper()), (2, text(two, 40)), (3, None), (4, "12 !")], "doc_id long, text string")
    got = {r.doc_id: r.language for r in compression_language.classified(asked, known).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["one", "two", "und", "und"]
    assert [got[i].rejected for i in (1, 2, 3, 4)] == [False, False, True, True]
    assert compression_language.classified(docs, known).count() == docs.count()
    assert compression_language.classified(empty, compression_language.fit(empty)).count() == 0


def test_quality(spark, docs, empty):
    made = [(i, passage(40) if i % 3 else " ".join(w + "%%" for w in passage(40).split()), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = indexing_quality.fit(table.where("doc_id < 200"), table.select("doc_id", "quality"))
    got = {r.doc_id: r.predicted for r in indexing_quality.score(table, model).collect()}
    assert np.mean([got[i] == y for i, _, y in made if i >= 200]) > 0.95
    assert indexing_quality.score(docs, model).count() == docs.count()
    assert indexing_quality.fit(empty, table.select("doc_id", "quality")) is None


def test_word_vectors_come_from_all_documents(spark):
    """Two words that only unlabelled documents hold, always among the same others, are alike."""
    made = [(i, f"{passage(20)} ccc ddd {'qqq' if i % 2 else 'zzz'} eee fff") if i >= 40 else (i, passage(20)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = indexing_quality.fit(spark.createDataFrame(made, "doc_id long, text string"), labels)
    one, other = model.words[indexing_quality.tokens("qqq zzz")]
    assert one @ other > 0.95


def test_leaks(spark, empty):
    items = [(i, passage(25)) for i in range(8)] + [(8, None), (9, "")]
    texts = [passage(120) for _ in range(60)]
    for i in range(4):
        texts[i] += " " + items[i][1] + " " + passage(30)
    changed = items[5][1].split()
    changed[3] = changed[11] = "otherwise"
    texts[5] = f"{texts[5]} {' '.join(changed).upper()}"
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in latent_leaks.leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 5)}
    assert latent_leaks.leaks(empty, benchmark).count() == 0


def test_widespread_leaks(spark):
    """Items in every third of otherwise different documents make their own words frequent."""
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(6000)]
    items = [(i, " ".join(r.sample(words, n))) for i, n in enumerate((18, 25, 40))]
    own = set(" ".join(text for _, text in items).split())
    others = [word for word in words if word not in own]
    docs = []
    for i in range(900):
        parts = [" ".join(r.choices(others, k=r.randint(15, 25))) for _ in range(4)]
        for j, text in items if i % 3 == 0 else ():
            parts[j] += f" {text}"
        docs.append((i, " ".join(parts)))
    found = latent_leaks.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, j) for i in range(0, 900, 3) for j in range(3)}


def test_large_groups_leave_no_shard_empty():
    for sizes, want in (([1000] + [1] * 700, [100] * 7 + [1000]), ([400, 150] + [1] * 300, [100] * 3 + [150, 400]), ([7] * 9, [7] * 7 + [14])):
        placed = shard_packing.even(sizes, len(want))
        assert sorted(np.bincount(placed, sizes, len(want)).astype(int)) == want


def test_languages_of_many_copies(spark):
    few = spark.createDataFrame([(passage(30), "few") for _ in range(5)], "text string, lang string")
    many = spark.createDataFrame([(passage(30), "many") for _ in range(50)], "text string, lang string")
    known = compression_language.fit(few.crossJoin(spark.range(8000)).drop("id").union(many))
    assert {lang: len(some.split(b"\n")) for lang, some in known.items()} == {"few": 5, "many": 50}


def test_documents_stay_if_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_idle_workers_keep_no_words_after_packing(spark):
    path = tokenizer_file()

    def held(batches):
        for _ in batches:
            yield pd.DataFrame({"words": [len(encoder(path).known)]})

    docs = spark.range(64).select(F.col("id").alias("doc_id"), F.lit("some words to encode").alias("text"))
    assert pattern_packing.pieces(docs, path).count() == 64
    assert {row.words for row in spark.range(64).mapInPandas(held, "words long").collect()} == {0}
