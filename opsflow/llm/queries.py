"""One query for each operator, applied to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    quality,
    sentencepiece_scan,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from opsflow.session import scratch_dir


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words removed as part of a repeated 35-word passage, digest of what is left."""
    kept = substring_dedup.remove_repeated_passages(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a 512-token context."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words inside passages of at least ten words shared with benchmark items, and those items."""
    found = decontamination.find_benchmark_passages(_read(spark, base_dir, "documents").select("doc_id", "text"),
                                                    _read(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.col("longest").alias("longest_match"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives and report what reading them back gives: size, digest and kind of record."""
    path = scratch_dir(spark, "archives")
    warc.write_pages(_read(spark, base_dir, "pages"), path, compression="gzip")
    record = warc.read_archives(spark, path)
    digest = F.when(F.col("record_type") == "response", warc.sha1_base32(F.col("payload"))).otherwise(
        F.substring_index("payload_digest", ":", -1))
    return record.select(warc.page_of(F.col("record_id")).cast("long").alias("page_id"),
                         F.col("payload_length").alias("payload_bytes"), digest.alias("payload_digest"), "record_type",
                         warc.page_of(F.col("refers_to")).cast("long").alias("refers_to"))


def _held_out(folds: int, fold: int) -> Column:
    """Rows kept out of learning: a checksum of the id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of learning."""
    scored = score_toxicity(_read(spark, base_dir, "documents").select("doc_id", "text"), _read(spark, base_dir, "labels"))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "passages")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their toxic passages, by a model that learns from two thirds of the labels."""
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.filter(~_held_out(3, 1)), "toxic"))
    return toxicity.find_passages(docs, model)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of learning."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    known = _read(spark, base_dir, "labels").filter(~_held_out(5, 0))
    model = quality.fit(toxicity.labelled_sample(docs, known, "quality", rows=20_000))
    scored = quality.add_statistics(docs).withColumn("score", model.score())
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 85 % alike, directly or over others."""
    return jaccard_join.near_duplicate_groups(_read(spark, base_dir, "documents"), shingle=4, percent=85)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines, lines removed because an earlier place has the same three in a row, digest of what is left."""
    kept = line_dedup.remove_repeated_lines(_read(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the sentencepiece model, decode it again and tell whether the text came back."""
    docs = _read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = sentencepiece_scan.encode(docs, model, decoded="decoded")
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.translate("text", sentencepiece_scan.MARK, " ")).alias("exact"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of learning."""
    docs = _read(spark, base_dir, "documents")
    profiles = language_id.fit(docs.filter(~_held_out(3, 1)))
    found = language_id.identify(docs.select("doc_id", "text"), profiles, name="lang_pred")
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", F.col("likeness").alias("score"))
