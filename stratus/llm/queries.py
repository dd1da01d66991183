"""The operators of this package applied to the stored tables, one function per query.

Each takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (
    bpe, passage_dedup, quality_classifier, quality_rules, secret_scan, simhash_dedup, source_mix,
    target_resampling, vector_dedup, warc,
)
from stratus.session import run_folder, stored
from stratus.sources.tables import table_path

#: File name of the vocabulary that texts are encoded with, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the counts that quality rules read, the rules' verdict, and its probability."""
    docs = _table(spark, tables, "documents").select("doc_id", quality_rules.statistics(F.col("text")).alias("stats"))
    judged = quality_rules.judge_documents(stored(docs, "text-statistics"))
    return judged.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"), "posterior")


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per vector: how many others of its label are near, its group, and whether it is kept."""
    return vector_dedup.near_vectors(_table(spark, tables, "embeddings"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, and where all secrets are."""
    found = secret_scan.find_secrets(_table(spark, tables, "documents"))
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return found.select(
        "doc_id", *(F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.expr(text.format(f"filter(spans, s -> s.place < {len(kinds)})")), 256).alias("base_sha256"),
        F.expr(text.format("spans")).alias("spans"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    mixed = source_mix.mix_sources(_table(spark, tables, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written as WARC archives and read back: payload length and digest, and what revisits what."""
    path = run_folder(spark, "archives")
    warc.write_archives(_table(spark, tables, "pages"), path)
    return warc.page_summary(warc.read_archives(spark, path))


def texts_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many lie in passages of an earlier document, and a digest of the others."""
    return passage_dedup.remove_repeated_passages(_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the learned probability of good quality, and the label that it predicts."""
    return quality_classifier.score_documents(
        _table(spark, tables, "documents"), _table(spark, tables, "labels")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the first document of its near-duplicate group."""
    return simhash_dedup.near_duplicate_groups(_table(spark, tables, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of the token ids and of the text that they decode to."""
    encoded = bpe.encode_documents(_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_digests(encoded)


def token_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_like_the_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how much its words look like the benchmark's, and its rank among those drawn by that."""
    scored = target_resampling.score_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return target_resampling.draw_documents(scored).select("doc_id", "n_features", "weight", "score", "rank")
