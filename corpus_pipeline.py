"""A raw document table made into packed training sequences, stage by stage.

``run`` applies the stages to the ``documents`` of a folder. Each stage reads
what the one before has written to the shared folder, so a failure costs at
most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import exact, mixing, neardup, packing, toxicity
from farebox.llm.tables import kept, read

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from all labels, is below ``TOXIC``."""
    return toxicity.drop_toxic_documents(docs, read(spark, tables_dir, "labels"), F.lit(True), TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 1024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir`` and returns what the last one makes."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
