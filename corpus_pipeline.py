"""From raw documents to token ids: the stages of the training-data pipeline.

Each stage takes (spark, documents, folder of the tables) and returns the
documents that it keeps, changed or not; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbill.llm import benchmark_overlap, near_duplicates, quality_rules, queries, secret_scan, token_automaton
from meterbill.llm.shared_store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    masked = secret_scan.mask_secrets(docs)
    return masked.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as bigint) as n_chars")


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the ids decode to ``decoded``, so a reader can check them."""
    return token_automaton.encode_and_decode(docs, queries.vocabulary()).select(*COLUMNS, "token_ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("token encoding", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each to what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
