"""The corpus operators applied to a folder of tables.

``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality) are read
whole. Each function takes (spark, folder) and returns one row per document,
page, piece or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (collocations, compression_language, edit_embedding, gray_simhash, indexing_quality, latent_leaks,
                          pattern_packing, phrase_dedup, piece_merges, shard_packing, token_files, warc_index)
from martlake.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited form, with their likeness: tells how well they bear edits."""
    return edit_embedding.edited_likeness(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    found = phrase_dedup.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "deduped.n_words", "deduped.n_removed", "deduped.kept_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or paraphrased."""
    return latent_leaks.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pattern_packing.pack(_table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints are linked at two or fewer differing bits."""
    return gray_simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, most_bits=2)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, as read back from them."""
    return token_files.round_trip(_table(spark, folder, "documents"), tokenizer_file())


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes in which equal texts stay together."""
    found = shard_packing.assign(_table(spark, folder, "documents"), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    known = compression_language.fit(docs.where(~held_out))
    found = compression_language.classified(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, repeats as revisits, as read back from them."""
    return warc_index.round_trip(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four folds of five."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = indexing_quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return indexing_quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return collocations.best_phrases(_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again: digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = piece_merges.decoded(piece_merges.encoded(_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
