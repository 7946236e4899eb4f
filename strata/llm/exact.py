"""Exact deduplication of texts with built-in functions only.

Copies are combined in three steps, each comparing whole normalised texts and
not their digests alone: every task first merges the copies it reads, then the
copies of one salt meet, then the winners of all salts. A text that fills a
third of the table therefore reaches any task as a few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import release, saved

SALTS = 16
_CLASHING = "_copy_{}"


def normalised(text: str) -> F.Column:
    """The text with every run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts, the smallest id stays. Rows that repeat an id
    and its text count in ``group_size`` and are all marked as kept. A row
    without an id is never kept while its group has one with an id; a group
    without any id has ``keep_id`` NULL and keeps its rows. An empty table
    gives an empty result.
    """
    content = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("content"))
    content = content.withColumn("text_sha256", F.sha2(F.col("content"), 256))
    salted = content.groupBy("text_sha256", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = salted.groupBy("text_sha256", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    # A second, unrelated hash tells texts apart should two ever share a digest.
    winners = groups.select("text_sha256", F.xxhash64("content").alias("check"), "keep_id", "group_size")
    members = content.select("doc_id", "text_sha256", F.xxhash64("content").alias("check"))
    return members.join(winners, ["text_sha256", "check"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows that ``copy_groups`` keeps, with all their columns, in one row for each id and text.

    Rows without an id stay as they are unless their text also has an id. What
    is kept is decided and stored at once, so the texts shuffled for it are free
    again before the rows themselves are joined.
    """
    id_, sha, rows = (_CLASHING.format(x) for x in ("id", "sha", "rows"))
    kept = copy_groups(docs, doc_id, text, salts).where("kept")
    kept = saved(kept.groupBy(F.col("doc_id").alias(id_), F.col("text_sha256").alias(sha)).agg(F.count(F.lit(1)).alias(rows)))
    release(docs.sparkSession)
    same = F.col(doc_id).eqNullSafe(F.col(id_)) & (F.sha2(normalised(text), 256) == F.col(sha))
    found = docs.join(kept, same)
    repeated = found.where(F.col(rows) > 1).dropDuplicates([id_, sha])
    return found.where(F.col(rows) == 1).unionByName(repeated).select(docs.columns)
