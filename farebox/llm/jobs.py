"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import exact, language, mixing, neardup, neighbours, packing, quality, secrets, substrings, toxicity
from farebox.llm.tables import read

HELD_OUT_OF_FOUR = 2
HELD_OUT_OF_FIVE = 0


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id, by the checksum of its digits; rows without an id are in none."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def held_out(folds: int, which: int) -> Column:
    return F.coalesce(fold("doc_id", folds) == which, F.lit(False))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of each document to meet its source's target."""
    return mixing.mix_sources(read(spark, tables_dir, "documents")).drop("row")


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur twice are gone."""
    left = substrings.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return neardup.near_duplicates(read(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size", "leads")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each run of every document's tokens lies in training sequences of 1024."""
    return packing.pack(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a known one."""
    out = held_out(4, HELD_OUT_OF_FOUR)
    found = language.identify_languages(read(spark, tables_dir, "documents"), ~out)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from three quarters of the labels."""
    out = held_out(4, HELD_OUT_OF_FOUR)
    found = quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~out)
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labels."""
    out = held_out(5, HELD_OUT_OF_FIVE)
    found = toxicity.score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~out)
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document, counted by kind and listed as kind:start:end."""
    found = secrets.scan_secrets(read(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "named")
    counts = map(count, secrets.KINDS[:3])
    return found.select("doc_id", *counts, F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact.exact_duplicates(read(spark, tables_dir, "documents"))
