"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run``
writes every result as Parquet below the folder of ``spark.checkpoint.dir``
and reads it again as the next stage's documents. All stages but the last
return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.llm import secret_scan
from courtwise.llm.digest_index import DigestIndex
from courtwise.llm.quality_outliers import judge_documents
from courtwise.llm.queries import END_OF_DOCUMENT, WINDOW, tokenizer
from courtwise.llm.sequence_packing import pack_documents
from courtwise.llm.shingle_join import BROADCAST_IDS, near_duplicates
from courtwise.llm.stored import stored
from courtwise.session import new_work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")
    return judge_documents(rows, keep=["row"], read_twice=True).where("kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id of each text."""
    index = DigestIndex(spark, new_work_path(spark, "digests"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.add(docs)
    return index.unique_rows(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = stored(near_duplicates(docs), "near-duplicates")
    dropped = groups.where(~F.col("first")).select(F.struct("doc_id", "text_hash").alias("_row")).distinct()
    small = dropped.count() <= BROADCAST_IDS
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return rows.join(F.broadcast(dropped) if small else dropped, "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = secret_scan.redact(docs, secret_scan.train(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT, WINDOW)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
