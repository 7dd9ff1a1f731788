"""Corpus preparation: from raw documents to token ids, one written table per stage.

Toxic documents go first, then lines that sites repeat, near-duplicates and
documents that contain benchmark items.  What remains is tokenised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm import decontamination, line_dedup, simhash, tokenizer, toxicity
from plumage.llm.tables import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below their language's toxicity threshold, learned from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.train(docs.select("doc_id", "text", "lang").join(labels, "doc_id"))).select(COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that too many documents of their source share."""
    return line_dedup.drop_boilerplate(docs).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_per_group(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.drop_leaking(docs, benchmark).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with whether they decode to its very text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = tokenizer.read_rank_file(spark, f"file://{path}")
    coded = docs.select("doc_id", "text", "lang", "source", tokenizer.round_trip(F.col("text"), ranks).alias("coded"))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"),
                        same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
