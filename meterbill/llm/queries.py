"""The operators applied to whole tables, with digests of their results.

Each function takes a session and the folder that holds the tables as
``{name}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm import (
    benchmark_overlap, language, lexical_search, near_duplicates, overlap_join, page_text, quality_rules, repeated_passages, secret_scan,
    shards, token_automaton)

VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _sha256(text: Column | str) -> Column:
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def vocabulary(folder: str | None = None) -> str:
    """Definition of the word vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return token_automaton.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = _table(spark, path, "documents")
    model = language.train(documents.where(~language.is_held_out()))
    labelled = language.label_languages(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", language.is_held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                           F.col("language.score").alias("score"), F.col("language.spans").alias("spans"))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds and all spans as kind:start:end."""
    found = secret_scan.find_secrets(_table(spark, path, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        _sha256(listed(F.filter("secrets", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def passages_removed(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, path, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.extract_text(_table(spark, path, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items found in each."""
    found = benchmark_overlap.find_benchmark_passages(
        _table(spark, path, "documents").select("doc_id", "text"), _table(spark, path, "benchmark"))
    return found.where(F.size("benchmark_hits") > 0).select("doc_id", "benchmark_hits")


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's shard of near-equal bytes and its place in it."""
    placed = shards.shard(_table(spark, path, "documents"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(_table(spark, path, "documents"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """The quality counts of every document and whether it passes."""
    judged = quality_rules.judge(_table(spark, path, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    decoded = token_automaton.encode_and_decode(_table(spark, path, "documents").select("doc_id", "text"), vocabulary())
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _sha256("decoded").alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, path, "documents").select("doc_id", "text"), _table(spark, path, "benchmark"))


def overlap_groups(spark: SparkSession, path: str) -> DataFrame:
    """The group of every document among those that share nearly all their three-word shingles."""
    return overlap_join.overlap_groups(_table(spark, path, "documents"))
