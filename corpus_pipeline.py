"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept. Its result is stored under the shared checkpoint folder and
read again by the next, so a lost executor costs at most one stage's tasks.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import compression_language, gray_simhash, latent_leaks, pattern_packing, phrase_dedup
from martlake.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no language fits better than another.

    If no document names its language, none can be learned, and all with letters stay.
    """
    known = compression_language.fit(docs)
    if not known:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = compression_language.classified(docs, known, name="_language")
    return found.where(~F.col("_language.rejected")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Rows of one id are one document."""
    groups = gray_simhash.near_duplicates(docs, shingle=3, most_bits=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat earlier ones. Texts that repeat nothing stay as they are; those left empty go."""
    found = phrase_dedup.without_repeats(docs, name="_deduped")
    cut = F.col("_deduped.n_removed") > 0
    text = F.when(cut, F.col("_deduped.kept")).otherwise(F.col("text"))
    changed = found.where(~cut | (F.col("_deduped.kept") != "")).withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return changed.select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = latent_leaks.leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = found.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pattern_packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = session.stage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
