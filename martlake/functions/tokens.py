"""Search-phrase tokenisation.

A phrase is lower-cased, then split into maximal runs of CJK ideographs and
maximal runs of other letters and digits. Each distinct token counts once
per phrase. The regex form runs in the JVM; the vocabulary form segments CJK
runs by forward longest match and needs a vectorised Python step.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A token is a run of Han ideographs, or a run of letters and decimal digits
# of any other script.
TOKEN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def keywords(phrase: Column) -> Column:
    """Distinct tokens of a phrase, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(F.lower(phrase), F.lit(TOKEN_PATTERN), 0))


def keywords_with_vocabulary(rows: DataFrame, vocab: DataFrame, max_words: int) -> DataFrame:
    """Tokens of ``rows.item`` with CJK runs segmented by ``vocab.word``.

    The regex split and lower-casing stay in the JVM; only the CJK runs go to
    a pandas UDF, with the vocabulary shipped once per executor. The
    vocabulary's size is checked before it is shipped.
    """
    n = vocab.count()
    if n > max_words:
        raise ValueError(f"vocabulary has {n} words, more than the {max_words} allowed")
    words = frozenset(r.word.lower() for r in vocab.select("word").collect() if r.word)
    longest = max((len(w) for w in words), default=1)
    shared = rows.sparkSession.sparkContext.broadcast(words)

    # Defined here so that it ships to the Python workers by value.
    def segment(run: str, vocab_words: frozenset[str]) -> list[str]:
        """Forward longest-match segmentation of one CJK run."""
        out, i = [], 0
        while i < len(run):
            size = min(longest, len(run) - i)
            while size > 1 and run[i:i + size] not in vocab_words:
                size -= 1
            out.append(run[i:i + size])
            i += size
        return out

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split_runs(runs: pd.Series) -> pd.Series:
        vocab_words = shared.value
        return runs.map(lambda run: segment(run, vocab_words))

    raw = F.regexp_extract_all(F.lower(F.col("item")), F.lit(TOKEN_PATTERN), 0)
    exploded = rows.select("seq", "ts", F.posexplode(raw).alias("_i", "_run"))
    is_han = F.col("_run").rlike(r"^\p{IsHan}+$")
    han = exploded.where(is_han).select("seq", "ts", "_i", F.explode(split_runs("_run")).alias("keyword"))
    other = exploded.where(~is_han).select("seq", "ts", "_i", F.col("_run").alias("keyword"))
    return han.unionByName(other).dropDuplicates(["seq", "keyword"]).select("seq", "ts", "keyword")
