"""Find benchmark passages in documents, by a prefix-filtered set join.

An item is cut into windows of consecutive words, and a window is a set of
shingles with places. A document that contains the whole window contains
each of its shingles, so one shingle is a sufficient prefix: the one that is
rarest in the documents. Documents are joined with these alone. Bounds on
length and position sort out windows that would not fit where the shingle
stands, and the words of those that fit are compared one by one.

The documents are read twice, once to count shingles and once to join, and
their words never leave the task that reads them; only hits are shuffled.
The windows are broadcast in blocks of bounded size. Everything runs on
DataFrame functions.

Defined results: words are runs of letters, digits and signs beyond ASCII, A
to Z counting as lower case; an item of fewer words than a window is one
window; a null or empty text has no words; very long texts are searched
whole; repeated rows each get the same result; repeated items count once,
and items without an id mark words but are not listed; columns other than
the id and the text are not carried; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

WINDOW = 10
SHINGLE = 5
BLOCK_BYTES = 32 << 20  # words of the windows that are broadcast at once
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: str) -> F.Column:
    """The words of a text; the first and the last may be empty."""
    return F.split(F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase), NO_WORD)


def shingle(words: str, at: str, size: int) -> F.Column:
    """Hash of ``size`` words from place ``at`` of an array."""
    return F.xxhash64(*(F.get(words, F.col(at) + i) for i in range(size)))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words`` for every window of every item."""
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), F.filter(split_words("text"), lambda word: word != "").alias("all"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return worded.where(F.size("all") > 0).select("item_id", "all", starts.alias("start")).select("item_id", F.slice("all", F.col("start"), window).alias("words")).distinct()


def window_shingles(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``window, words, offset, shingle`` for every shingle of every window."""
    placed = windows.withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    placed = placed.withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
    found = F.coalesce(*(F.when(F.col("size") == size, shingle("words", "offset", size)) for size in sizes))
    return placed.select("window", "words", "offset", found.alias("shingle"))


def document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``doc_id, text_hash, words, at, shingle`` for every place in every document.

    Place 0, before the first word, has no shingle. It stands for the row.
    """
    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.concat(F.array(F.lit(None).cast("string")), split_words("text")).alias("words"))
    placed = worded.select("*", F.posexplode_outer("words").alias("at", "word"))
    here = [F.when(F.col("at") > 0, shingle("words", "at", size)) for size in sizes]
    if len(here) > 1:
        here = [F.explode(F.when(F.col("at") > 0, F.array(*here)).otherwise(F.array(F.lit(None).cast("long"))))]
    return placed.select("doc_id", "text_hash", "words", "at", here[0].alias("shingle"))


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the words that lie in an occurrence of any window of
    ``items`` (``item_id, text``). ``items`` lists the ids of the items with
    such windows, in order of their text.
    """
    by_item = stored(item_windows(items, window), "item-windows")
    windows = stored(by_item.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    sizes = sorted(row[0] for row in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    shingles = stored(window_shingles(windows, sizes), "window-shingles")
    blocks = 1 + (windows.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0) // BLOCK_BYTES
    places = document_shingles(docs, sizes)
    block = lambda df, i: F.broadcast(df.where(F.pmod("shingle", F.lit(blocks)) == i))

    known = shingles.select("shingle").distinct()
    counts = reduce(DataFrame.unionByName, (places.join(block(known, i), "shingle").groupBy("shingle").agg(F.count("*").alias("n")) for i in range(blocks)))
    rarest = F.min_by(F.struct("offset", "shingle"), F.struct("n", "shingle", "offset"))
    # A shingle without a count occurs nowhere, and neither does its window.
    prefixes = shingles.join(stored(counts, "shingle-counts"), "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    prefixes = prefixes.groupBy("window").agg(F.min("n").alias("n"), rarest.alias("prefix")).where("n > 0").join(windows, "window")
    prefixes = stored(prefixes.select("window", F.col("words").alias("wanted"), "prefix.*"), "window-prefixes")

    start = F.col("at") - F.col("offset")
    fits = (start > 0) & (start + F.size("wanted") <= F.size("words"))
    same = F.when(fits, F.slice("words", start + 1, F.size("wanted")) == F.col("wanted")).otherwise(False)
    found = []
    for i in range(blocks):
        part = block(prefixes, i).withColumnRenamed("shingle", "prefix")
        hits = places.join(part, (F.col("shingle") == F.col("prefix")) & same, "left").where(F.col("window").isNotNull() | ((F.col("at") == 0) & F.lit(i == 0)))
        empty = F.when(F.element_at("words", 2) == "", 1).otherwise(0) + F.when((F.size("words") > 2) & (F.element_at("words", -1) == ""), 1).otherwise(0)
        found.append(hits.select(
            "doc_id", "text_hash", F.when(F.col("at") == 0, F.size("words") - 1 - empty).cast("long").alias("n_words"),
            F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + F.size("wanted")).alias("end"), "window")).alias("hit"),
        ))
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, hit: F.struct(F.greatest(done["end"], hit["end"]).alias("end"), (done["n"] + F.greatest(hit["end"] - F.greatest(done["end"], hit["start"]), F.lit(0))).alias("n")),
        lambda done: done["n"],
    )
    by_doc = stored(
        reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash")
        .agg(F.count("n_words").alias("copies"), F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"))
        .select("doc_id", "copies", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("hits.window")).alias("windows")),
        "document-hits",
    )
    # Many documents share a passage, so the items are looked up once for each set of windows.
    clean, hit = by_doc.where("n_hit = 0"), by_doc.where("n_hit > 0")
    of_windows = (
        hit.select("windows").distinct().select("windows", F.explode("windows").alias("window"))
        .join(windows, "window").join(by_item, "words").groupBy("windows").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    listed = hit.join(stored(of_windows, "items-of-windows"), "windows").unionByName(clean.withColumn("items", F.array().cast("array<string>")))
    return listed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_words", "n_hit", "items")
