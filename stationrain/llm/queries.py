"""Corpus jobs over a folder of tables, each with its production parameters.

Every function takes a session and the folder, and works on all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationrain.llm.byte_pairs import decoded, encoded
from stationrain.llm.hamming import nearest, sign_codes
from stationrain.llm.host_rules import judge
from stationrain.llm.katz import score_texts
from stationrain.llm.language import identified, learn_profiles
from stationrain.llm.line_runs import without_repeated_lines
from stationrain.llm.mixing import label_domains, mix_documents
from stationrain.llm.near_duplicates import near_duplicates
from stationrain.llm.packing import pack_documents
from stationrain.llm.scratch import share_library
from stationrain.llm.sharding import shard_documents

#: Shares of the expected tokens after mixing.
TARGETS = {"good": 0.94, "low": 0.05, "toxic": 0.01}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _id_part(parts: int) -> Column:
    """An even, repeatable division of documents by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text under word pairs learned from nine tenths of them."""
    docs = table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("held_out", _id_part(10) == 0))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes, even in tokens and rows too."""
    placed = shard_documents(table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    docs = table(spark, tables_dir, "documents")
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], length=1024, end_id=2, keep_ids=False)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), size=4, percent=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest sign codes, by Hamming distance, of every hundredth vector."""
    codes = sign_codes(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return nearest(codes, codes.where("id % 100 = 0"), k=10)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text without the line runs of 50 words or more that stand earlier."""
    cleaned = without_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"), min_words=50)
    return cleaned.select("document.doc_id", "text", "n_lines", "removed_lines")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, from profiles of three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = _id_part(4) == 2
    profiles = learn_profiles(docs.where(~held_out).select("lang", "text"))
    found = identified(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules, and each document's and its host's verdict."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return judge(docs).select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept", "host_failure_rate")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that domains reach their target shares."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    mixed = mix_documents(docs, label_domains(table(spark, tables_dir, "labels")), TARGETS)
    return mixed.select("document.doc_id", "tokens", "membership", "rate")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every text's token ids, and of the bytes they decode to."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokens = encoded(table(spark, tables_dir, "documents"), tokenizer_dir)
    return decoded(tokens, tokenizer_dir).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
