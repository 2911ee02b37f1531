"""The operators applied to whole tables: functions of ``(spark, sf_dir)``.

``sf_dir`` holds the tables as ``<name>.parquet``. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from . import page_text, secret_scan
from .benchmark_overlap import find_overlaps
from .conversation_repair import repair_conversations
from .digest_index import DigestIndex
from .language_models import identify, train
from .pair_index_codec import encode_texts
from .quality_outliers import judge_documents
from .reply_trees import format_trees, read_loss_text, read_turns
from .sequence_packing import pack_documents
from .shingle_join import near_duplicates
from .token_counts import count_tokens

TOKEN_LIMIT = 512
WINDOW = 2048
END_OF_DOCUMENT = 1


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it fits the token limit."""
    docs = read(spark, sf_dir, "documents")
    counts = count_tokens(docs, tokenizer("byte_bpe_50k.json"), keep=["doc_id"], budget=TOKEN_LIMIT, store_prefixes=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(read(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT, WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    decoded = encode_texts(read(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), keep=["doc_id"], read_back=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays, decided against a fresh digest index."""
    docs = read(spark, sf_dir, "documents")
    index = DigestIndex(spark, new_work_path(spark, "digests"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.add(docs)
    return index.decide(docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations as reply trees without branches: each turn answers the one before."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("message_id", F.row_number().over(in_order).cast("long")).select(
        F.col("conv_id").alias("tree_id"), "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what reads back from the result."""
    out = format_trees(conversation_messages(conversations))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    out = out.withColumn("loss_text", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    return out.select(
        F.col("tree_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    judged = judge_documents(read(spark, sf_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, sf_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    models = train(docs.where(~F.col("held_out")))
    return identify(docs, models, keep=["doc_id", "held_out"])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets lie in every document."""
    docs = read(spark, sf_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, sf_dir, "pages")
    found = page_text.extract_text(pages, page_text.train(pages), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(read(spark, sf_dir, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conv_ids``; a conversation without rows needs none."""
    digest = F.sha2(F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n"), 256)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    repaired = repair_conversations(conversations).select(F.col("conv_id").alias("_id"), *counts, "audit", digest.alias("repaired_sha256"))
    return conv_ids.select("conv_id").distinct().join(repaired, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_overlaps(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
