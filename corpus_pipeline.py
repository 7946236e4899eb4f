"""From raw documents to packed training sequences, in five stages.

Each stage works on everything its predecessor kept. Run it with
``run(spark, data_dir)``; the folder holds ``documents.parquet`` and
``labels.parquet``, and TOKENIZER_DIR names the folder of the tokenizer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact, overlap, packing, passages, toxicity
from strata.llm.graph import release
from strata.workspace import stage


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[F.Column]]:
    """Documents whose further columns cannot clash with those that an operator adds, and how to get all back."""
    names = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones rejects."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows, columns = _set_aside(docs)
    return toxicity.score(rows, model).where(F.col("score") < toxicity.REJECT).select(columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near copies."""
    groups = overlap.near_copies(docs).where("component_id < doc_id").select(F.col("doc_id").alias("_copy")).distinct()
    # Stored as files, so that Spark knows their size and leaves the texts where they are if it can.
    groups, _ = stage(spark, groups, "near-copies")
    release(spark)
    return docs.join(groups, F.col("doc_id") == F.col("_copy"), "left_anti")


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document without any keeps its text as it is."""
    rows, columns = _set_aside(docs)
    cut = passages.cut_repeated_passages(rows)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("_own_n_chars"))
    return cut.withColumns({"text": text, "_own_n_chars": size.cast(docs.schema["n_chars"].dataType)}).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs, _ = stage(spark, function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
