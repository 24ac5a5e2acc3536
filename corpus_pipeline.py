"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents again; the last
returns packed pieces.  A stage's result is written as Parquet before the next stage reads it.
Documents need unique ids: rows without ``doc_id`` go at the first filter that compares ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    common, contamination, near_duplicates, packing, passages, quality, tokens)


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, with their columns in order."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the rules' weighted vote accepts."""
    return _keep(docs, quality.judge(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return _keep(docs, near_duplicates.group_documents(docs).where("doc_id = component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier; ``n_chars`` is that of the new text."""
    kept = passages.remove_repeats(docs).select("doc_id", F.col("kept").alias("text"),
                                                F.length("kept").cast("long").alias("n_chars"))
    rest = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    return rest.join(kept, "doc_id").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    items = common.read(spark, base_dir, "benchmark")
    found = contamination.find_benchmark_text(docs, items)
    return _keep(docs, found.where("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a dataset folder."""
    docs = common.read(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = common.result_only(stage)(spark, docs, base_dir)
    return docs
