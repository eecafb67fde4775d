"""Tell a text's language by which language's dictionary compresses it best."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import spread

UNKNOWN = "und"
LEVEL, SHORT_LEVEL = 5, 12
SHORT = 1000
PIECE = 4096
# Stored with each piece, so that even a few words make a block that compresses and their cost shows to the byte.
FILLER = bytes(256)


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", samples: int = 200,
        sample_chars: int = 1500, dictionary_bytes: int = 112 << 10) -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``docs``.

    Learns from twice ``samples`` different texts a language or so, or all if
    there are fewer, chosen by a hash of the text, and from ``sample_chars`` characters of
    each, starting at a hashed place. Rows without a language or text teach
    nothing. The languages are assumed to fit a list on the driver. They come
    with the one of most documents first.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.lower(text_col).alias("text"))
    hashed = rows.withColumn("h", F.xxhash64("text"))
    # Copies add to a language's documents but not to what can be learned from it.
    found = (hashed.groupBy("lang", "h").count().groupBy("lang")
             .agg(F.sum("count").alias("docs"), F.count("h").alias("texts")).collect())
    counts = {r["lang"]: r["docs"] for r in found}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], 2.0 * samples / r["texts"])])
    start = 1 + F.pmod(F.shiftright("h", 20), F.greatest(F.lit(1), F.length("text") - sample_chars))
    chosen = (hashed.where(F.pmod("h", F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
              .groupBy("lang", "h").agg(F.first(F.col("text").substr(start.cast("int"), F.lit(sample_chars))).alias("text")))
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in chosen.orderBy("lang", "h").collect():
        texts[row["lang"]].append(row["text"])
    return {lang: "\n".join(some).encode("utf-8")[-dictionary_bytes:] for lang, some in texts.items() if some}


def classified(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.002,
               text_col: str = "text", name: str = "language") -> DataFrame:
    """Add the struct ``name`` (lang_pred, score, rejected) to every row, from its whole text.

    ``score`` is the share of bytes that the best dictionary saves over the
    second best, 0 to 1. A text that is null or has no letter gets ``und`` and
    score 0. ``rejected`` marks those and texts whose score is under
    ``least_margin``. With one language known, every text with a letter is of
    that language with score 1. Equal sizes go to the language that comes first
    in ``dictionaries``. Letter case does not count.
    """
    languages = list(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        coders = []
        for lang in languages:
            pair = []
            for level in (LEVEL, SHORT_LEVEL):
                known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=level)
                pair.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
            coders.append(pair)
        for texts, lettered in batches:
            found = [_best(text, coders, languages) if letters and coders else (UNKNOWN, 0.0)
                     for text, letters in zip(texts, lettered, strict=True)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    spread.small_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rejected = (F.col(f"{name}.lang_pred") == UNKNOWN) | (F.col(f"{name}.score") < least_margin)
    return (docs.withColumn(name, classify(text, text.rlike(r"\p{L}")))
            .withColumn(name, F.col(name).withField("rejected", rejected)))


def _best(text: str, coders: list, languages: list[str]) -> tuple[str, float]:
    data = text.lower().encode("utf-8")
    # In pieces, as a long text soon becomes a better dictionary than any given one.
    pieces = [FILLER + data[i:i + PIECE] for i in range(0, len(data), PIECE)]
    sizes = [sum(len(pair[len(data) < SHORT].compress(piece)) for piece in pieces) for pair in coders]
    least, *more = sorted(sizes)
    return languages[sizes.index(least)], 1 - least / more[0] if more else 1.0
