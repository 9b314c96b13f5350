"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.decontamination import find_contaminated
from marketfold.llm.host_rules import apply_host_rules
from marketfold.llm.license_scan import scan_licenses
from marketfold.llm.line_windows import remove_repeated_passages
from marketfold.llm.middle_filling import fill_in_middle, restore_texts
from marketfold.llm.mixing import mix_sources
from marketfold.llm.ngram_join import JaccardJoin, near_duplicates
from marketfold.llm.sharding import place_documents
from marketfold.llm.tables import read_table
from marketfold.llm.token_alignment import TokenizerPair, align_documents
from marketfold.llm.toxicity import score_toxicity
from marketfold.llm.warc import archive_pages, page_of, read_records
from marketfold.llm.wavelet import TokenShards, read_documents, write_shards
from marketfold.llm.weak_quality import score_quality
from marketfold.session import workspace


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by component."""
    return near_duplicates(read_table(spark, folder, "documents"), JaccardJoin(words=3, percent=90))


def document_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether rules and its source's record keep it."""
    return apply_host_rules(read_table(spark, folder, "documents"), host="source")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item's question and answer."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_shards(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token shards and list what the shards hold."""
    path = workspace(spark, "token-shards")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_shards(read_table(spark, folder, "documents"), path, TokenShards(tokenizer))
    return read_documents(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the agreement of heuristics."""
    return score_quality(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Every document with its columns and its shard."""
    return place_documents(read_table(spark, folder, "documents"), [f"shard-{k:03d}" for k in range(shards)])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of three lines or more that an earlier one holds."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mixture of the sources takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def page_archives(spark: SparkSession, folder: str, date: str = "2024-12-31T00:00:00Z") -> DataFrame:
    """Archive all pages, record by record, and list what the archives hold."""
    files = archive_pages(spark, read_table(spark, folder, "pages"), workspace(spark, "archives"), date)
    return read_records(files).select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                      "record_type", page_of("refers_to").alias("refers_to"))


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the output and of the text rebuilt from it."""
    examples = restore_texts(fill_in_middle(read_table(spark, folder, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how common the links are in the corpus."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    how = TokenizerPair(os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = align_documents(read_table(spark, folder, "documents"), how)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
