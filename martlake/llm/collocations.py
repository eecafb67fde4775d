"""Find the phrases of two and three words that stand together most, per language.

Phrases grow word by word, best first. A phrase is never more frequent than
what it starts with, so the counts of a beginning bound the score of all that
can grow from it. Each pass over the texts counts only phrases whose beginning
may still reach the score in question; it is lowered until enough phrases
above it are known for certain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import sieve, spread
from martlake.llm.words import chunks, column, distinct_runs, mix, ranges, run_hashes

SCALE = 1_000_000
UNKNOWN = "und"
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True
# What is known of a phrase: it is frequent; longer ones may grow from it; it has a place in the ranking to defend.
FREQUENT, GROWS, RANKS = 1, 2, 4


def _language_keys(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[coded.indices.to_numpy()]


def _slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, languages: np.ndarray) -> np.ndarray:
    return (mix(run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends) + languages) % np.uint64(sieve.SLOTS)).astype(np.int64)


def _marks(phrases: DataFrame) -> np.ndarray:
    """The marks of (lang, phrase, marks) as a table to look slots up in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, "phrase").cast(pa.large_binary())
            edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
            slots = _slots(data, edges[:-1] - edges[0], edges[1:] - edges[0], _language_keys(column(batch, "lang")))
            yield pa.RecordBatch.from_arrays([pa.array(slots), column(batch, "marks")], ["slot", "marks"])

    return sieve.table(phrases.select("lang", "phrase", "marks").mapInArrow(run, "slot long, marks int"))


def _counted(docs: DataFrame, length: int, marks: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, times) of the phrases of ``length`` words that may matter.

    Both shorter phrases inside one must be frequent, and growth must be open
    from the first or the second must rank. Single words are all counted, with
    their total as the phrase "".
    """
    def marked(data: np.ndarray, edges: np.ndarray, joined: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Where phrases begin that are worth counting."""
        inside = np.flatnonzero(joined) if length == 2 else np.flatnonzero(joined[:-1] & joined[1:])
        first, second = inside, inside + 1
        some = np.union1d(first, second)
        slots = _slots(data, edges[some], edges[some + length - 1] - 1, languages[some])
        known = np.zeros(len(edges), np.int64)
        known[some] = sieve.marks(marks, slots)
        both = known[first] & known[second] & FREQUENT > 0
        return inside[both & ((known[first] & GROWS > 0) | (known[second] & RANKS > 0))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in chunks(pc.ascii_lower(column(batch, "text")), GAPS):
                names = column(batch, "lang").slice(begin, end - begin)
                sizes = words.ends - words.starts + 1
                if not len(sizes):
                    continue
                edges = np.append(0, np.cumsum(sizes))
                data = np.append(words.data, np.uint8(0))[ranges(words.starts, sizes)]
                data[edges[1:] - 1] = ord(" ")  # words with one space between them
                row = np.repeat(np.arange(end - begin), np.diff(words.first))
                starts = np.arange(len(sizes))
                if length > 1:
                    breaks = np.append(0, np.cumsum(BREAKS[words.data]))
                    joined = (breaks[words.ends[:-1]] == breaks[words.starts[1:]]) & (row[1:] == row[:-1])
                    starts = marked(data, edges, joined, _language_keys(names)[row])
                coded = names.dictionary_encode()
                language = coded.indices.to_numpy()[row[starts]]
                begins, lengths = edges[starts], edges[starts + length] - 1 - edges[starts]
                first, same = distinct_runs(data, begins, lengths, language)
                begins, lengths, language = begins[first], lengths[first], language[first]
                times = np.bincount(same, minlength=len(first))
                texts = data[ranges(begins, lengths)]
                offsets = np.append(0, np.cumsum(lengths))
                if length == 1:
                    totals = np.bincount(coded.indices.to_numpy()[row])
                    language = np.append(language, np.arange(len(totals)))
                    times, offsets = np.append(times, totals), np.append(offsets, np.full(len(totals), offsets[-1]))
                phrases = pa.StringArray.from_buffers(len(times), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts))
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(language)), phrases, pa.array(times)],
                                                 ["lang", "phrase", "times"])

    return (docs.mapInArrow(run, "lang string, phrase string, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), exact for counts of up to 15 digits."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a * a, left * right)


def _with_counts(phrases: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    """Add the count of a part of each phrase."""
    other = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("times").alias(name))
    return phrases.join(other, (F.col("lang") == F.col("_lang")) & (part == F.col("_part"))).drop("_lang", "_part")


def _bars(pairs: DataFrame, enough: int) -> DataFrame:
    """(lang, bar): the highest score that ``enough`` pairs reach, 0 if there are fewer. There are at most SCALE + 1 scores."""
    reached = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return (pairs.groupBy("lang", "score").count().withColumn("reached", reached).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("reached") >= enough, F.col("score"))), F.lit(0)).alias("bar")))


def best_phrases(docs: DataFrame, least: int = 10, best: int = 2000, share: int = 50, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``best`` phrases of each language.

    A phrase has two or three words with only spaces and tabs between them and
    occurs ``a`` >= ``least`` times; A to Z count as small letters. Cut in two,
    its parts occur ``l`` and ``r`` times and it scores floor(10**6 a a / (l r));
    the lowest cut counts, of equal ones the first. A phrase inside a longer one
    that is frequent, too, and at least ``share`` percent as frequent is left out.
    ``n`` counts the language's words. Ties in score go by ``a``, then by phrase.

    A null language is "und", a null text has no words. Repeated rows count each
    time; other columns are ignored. An empty table gives no rows.
    """
    spread.small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = session.stage(_counted(texts, 1).where((F.col("times") >= least) | (F.col("phrase") == "")), "words")
    words = counts.where("phrase <> ''")
    part = F.split("phrase", " ")
    pairs = _counted(texts, 2, _marks(words.withColumn("marks", F.lit(FREQUENT | GROWS)))).where(F.col("times") >= least)
    pairs = _with_counts(_with_counts(pairs, words, part[0], "l"), words, part[1], "r")
    pairs = session.stage(pairs.withColumn("score", _score(F.col("times"), F.col("l"), F.col("r"))), "word-pairs")

    settled, enough = [], 2 * best
    while True:
        barred = pairs.join(_bars(pairs, enough), "lang")
        # Whatever grows from a pair, the cut behind its first word scores no more than this.
        bound = F.floor(F.lit(SCALE) * F.col("times") / F.col("l")) + 1
        marks = (F.lit(FREQUENT) + F.when(bound >= F.col("bar"), GROWS).otherwise(0)
                 + F.when(F.col("score") >= F.col("bar"), RANKS).otherwise(0))
        triples = _counted(texts, 3, _marks(barred.withColumn("marks", marks))).where(F.col("times") >= least)
        head, tail = F.concat_ws(" ", part[0], part[1]), F.concat_ws(" ", part[1], part[2])
        for piece, name in ((part[0], "l1"), (part[2], "r2")):
            triples = _with_counts(triples, words, piece, name)
        for piece, name in ((tail, "r1"), (head, "l2")):
            triples = _with_counts(triples, pairs, piece, name)
        cuts = [F.struct(_score(F.col("times"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                         F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
        triples = session.stage(triples.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "times", "cut.l", "cut.r", "cut.score"), "word-triples")

        longer = (triples.select("lang", F.explode(F.array(head, tail)).alias("phrase"), "times")
                  .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
        ranked = barred.where("score >= bar").join(longer, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("longer") < share * F.col("times"), F.lit(True)))
        bars = barred.select("lang", "bar").distinct()
        found = ranked.drop("longer").unionByName(triples.join(bars, "lang").where("score >= bar"))
        place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"), "phrase")
        found = session.stage(found.withColumn("rank", F.row_number().over(place).cast("long")).where(F.col("rank") <= best), "best-phrases")
        short = found.groupBy("lang", "bar").agg(F.max("rank").alias("many"))
        pending = session.stage(bars.join(short.select("lang", "many"), "lang", "left")
                                .where((F.col("bar") > 0) & (F.coalesce("many", F.lit(0)) < best)).select("lang"), "open-languages")
        settled.append(found.join(pending, "lang", "left_anti"))
        if pending.isEmpty():
            break
        texts, pairs = (rows.join(pending, "lang", "left_semi") for rows in (texts, pairs))
        enough *= 4
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return (reduce(DataFrame.unionByName, settled).join(totals, "lang")
            .select("lang", "rank", "phrase", F.col("times").alias("a"), "l", "r", "n", "score"))
