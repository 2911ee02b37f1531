"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by the SHA-256 digest of the
text. New documents are grouped by digest, a sort-merge anti-join drops
the digests that the index has, and the rest is appended. Each digest
names the row that stays: the largest id of the batch that brought it.

Everything runs on DataFrame operations. Copies are counted before any
shuffle, so a text that makes up much of the corpus costs no more than
any other. A repeated run over the same rows changes nothing, so a
stopped load is simply run again.

Defined results: a null text counts as empty; null ids rank lowest; rows
that share both id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_digest(text: str) -> F.Column:
    """SHA-256 of the text in UTF-8, as lower-case hexadecimal digits."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


class DigestIndex:
    """A bucketed table of ``digest, keep_id, group_size``, kept below ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int, id_type: str = "long"):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + "".join(c if c.isalnum() else "_" for c in path).lower()[-80:]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (keep_id {id_type}, group_size BIGINT, digest STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        """The index by its path: without the buckets, Spark can split a digest that many rows share."""
        return self.spark.read.parquet(self.path)

    def add(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> None:
        """Append the digests that the index lacks."""
        groups = (
            docs.groupBy(text_digest(text).alias("digest"))
            .agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size"))
        )
        known = self.spark.table(self.table).select("digest").hint("merge")
        new = groups.join(known, "digest", "left_anti")
        new.repartition(self.buckets, "digest").select("keep_id", "group_size", "digest").write.insertInto(self.table)

    def decide(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """One row per document: ``digest, keep_id, group_size, kept``; ``docs`` must have been added."""
        rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest")).distinct()
        return rows.join(self.read(), "digest").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))

    def unique_rows(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """The rows of ``docs`` that stay, with all their columns."""
        name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
        stays = self.read().select(F.col("digest").alias("_digest"), name("keep_id").alias("_id"))
        marked = docs.withColumns({"_digest": text_digest(text), "_id": name(doc_id)})
        # By both columns, copies of one text are spread over all tasks, and rows are moved once.
        return marked.join(stays, ["_digest", "_id"], "left_semi").dropDuplicates(["_digest", "_id"]).select(*docs.columns)
