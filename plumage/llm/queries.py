"""Corpus jobs over the landed tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm import (alignment, decontamination, fingerprints, line_dedup, personal_data, phrases,
                         secrets, simhash, tokenizer, toxicity, warc, word_bpe)
from plumage.llm.tables import file_content
from plumage.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def base64_line(value: Column) -> Column:
    return F.replace(F.base64(value), F.lit("\r\n"), F.lit(""))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit of the last quarter."""
    found = fingerprints.edit_response(table(spark, data_dir, "documents"))
    return found.withColumns({c: base64_line(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' token ids and of the text that the ids decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = tokenizer.read_rank_file(spark, f"file://{path}")
    coded = table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip(F.col("text"), ranks).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def line_digest(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans as text."""
    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(line_digest(of(*kinds)), 256).alias("base_sha256"),
                        line_digest(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    return span_report(found, secrets.BASE_KINDS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    return span_report(found, personal_data.BASE_KINDS)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return line_dedup.drop_boilerplate(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture index of all pages, read back from WARC archives written for them."""
    path = fresh_dir(spark, "warc")
    pages = table(spark, data_dir, "pages").withColumn("captured_at", F.lit("2026-01-01T00:00:00Z"))
    warc.write_archives(pages, path)
    index = warc.capture_index(spark, path)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "record_no")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs.join(labels, "doc_id").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def vocabulary(spark: SparkSession, name: str) -> bytes:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return file_content(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def word_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' ids in a vocabulary of lower-case words, and of the text they decode to."""
    bpe = vocabulary(spark, "word_bpe_49k.json")
    coded = table(spark, data_dir, "documents").select(
        "doc_id", word_bpe.round_trip(F.col("text"), bpe).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece vocabulary match in every document."""
    byte_bpe, pieces = vocabulary(spark, "byte_bpe_50k.json"), vocabulary(spark, "piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align(table(spark, data_dir, "documents"), byte_bpe, pieces)
    found = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"),
                                       alignment.vocabulary_size(pieces))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))
