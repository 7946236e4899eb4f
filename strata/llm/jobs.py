"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, centroids, exact, interactions, licences, neighbours, overlap, packing, passages, pitman_yor, quality, shards, toxicity
from strata.workspace import new_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact.copy_groups(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of those it keeps."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = passages.cut_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles at 85 percent."""
    return overlap.near_copies(_table(spark, data_dir, "documents"), width=4, percent=85)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these decode to."""
    ranks = bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    ids = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    digests = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return bpe.decode(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digests.alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    placed = packing.pack(_table(spark, data_dir, "documents"), _tokenizer(packing.TOKENIZER), keep_ids=False)
    return placed.select("doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows with the largest inner product for every 20th embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is; every third fold is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document; every fifth fold is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = pitman_yor.score(docs, docs.where(fold("doc_id", 5) != 1))
    return scores.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scores.columns[1:])


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of every document that states a licence."""
    docs = _table(spark, data_dir, "documents")
    return licences.scan(docs, licences.train(docs))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards to a new shared folder and list the sequences."""
    docs = _table(spark, data_dir, "documents")
    return shards.write_shards(docs, _tokenizer(packing.TOKENIZER), new_dir(spark, "shards"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    judged = quality.ledger(_table(spark, data_dir, "documents"))
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base, latest = quality.rejected(quality.BASE), quality.rejected(quality.LATEST)
    return judged.select("doc_id", *numbers, base.alias("base_failed"), (~(base | latest)).alias("kept"), "failed")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of applying them."""
    failed = interactions.failures(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return interactions.audit(failed, "".join(interactions.FILTERS) + interactions.COPY)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and totals of these distances."""
    found = centroids.cluster(_table(spark, data_dir, "embeddings"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    of = lambda values: F.array(*map(F.lit, values))[F.col("cluster")]
    return found.members().select(
        "*", of(found.inertia).cast("long").alias("cluster_inertia"), F.lit(sum(found.inertia)).cast("long").alias("inertia"), of(found.digests()).alias("centroid_sha256")
    )
