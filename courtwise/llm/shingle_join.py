"""Near duplicates: an exact Jaccard join on word n-grams, by vertical partitioning.

All n-grams stand in one global order, rare ones first. Two similar sets
share an n-gram among the first few of each, so only documents that meet
there are compared. Their n-grams are cut into fragments of the hash range; the
overlap of each fragment is counted separately and summed per pair.

Documents with equal sets are one class from the start. Where few
documents share a rare n-gram, each pair is looked up. Larger groups, such
as thousands of near copies, are never spelled out as pairs: they are dealt
into blocks of bounded size, each two blocks of similar length meet in
one task, and only links that connect something come out.

How often an n-gram occurs only decides the order, never the result. All
n-grams of all documents are counted, several to a counter.

Defined results: a text without words has no n-grams, links with nothing
and is its own component; a text of fewer words than an n-gram has is one
n-gram; repeated rows count once; texts that share an id are grouped each by
its own n-grams. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .per_text import map_texts, slices
from .stored import remove_stored, stored

FRAGMENTS = 8
COUNTERS = 1 << 22
CHUNK = 1 << 12  # counters that move together
BROADCAST_IDS = 2_000_000
FEW = 64  # documents at one rare n-gram that are compared pair by pair
BLOCK = 256
LENGTHS = 20  # lengths of sets in one block differ by up to a twentieth
COLUMNS = 8192


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text; A to Z count as lower case."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def ngram_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How often n-grams occur in all documents, by counters that their hashes address, on a scale of 0 to 255.

    Each task moves at most 4 MB of counters, and 4 MB come out, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                found = [shingles(t, words) for t in part.column(0).to_pylist() if t]
                if found:
                    counters += np.bincount((np.concatenate(found) & np.uint64(COUNTERS - 1)).view(np.int64), minlength=COUNTERS)
        rows = np.minimum(counters, 255).astype(np.uint8).reshape(-1, CHUNK)
        yield counted({chunk: row for chunk, row in enumerate(rows) if row.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(CHUNK, np.int64))
        for batch in batches:
            for chunk, row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums[chunk] += np.frombuffer(row, np.uint8)
        yield counted({chunk: np.minimum(8 * np.log2(1 + row), 255).astype(np.uint8) for chunk, row in sums.items()})

    def counted(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([row.tobytes() for row in rows.values()], pa.binary())], names=["chunk", "counts"])

    schema = "chunk int, counts binary"
    rows = docs.select(text).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    out = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint8)
    for chunk, row in zip(rows["chunk"].to_pylist(), rows["counts"].to_pylist(), strict=True):
        out[chunk] = np.frombuffer(row, np.uint8)
    return out.ravel()


def required(percent: int) -> F.Column:
    """N-grams that sets of ``a_n`` and ``b_n`` n-grams must share."""
    return F.ceil(percent * (F.col("a_n") + F.col("b_n")) / (100 + percent))


def verified(pairs: DataFrame, sets: DataFrame, percent: int, scratch: list[str]) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, from the overlaps of their fragments.

    The first fragment is compared alone. Most pairs can't reach the
    threshold after it, and the other fragments are moved only for the rest.
    """
    side = lambda x, part: sets.select(F.col("id").alias(x), F.col(part).alias(f"{x}_{part}"))
    shared = lambda one, other: F.size(F.array_intersect(one, other))
    left = F.least(F.col("a_n") - F.size("a_first"), F.col("b_n") - F.size("b_first"))
    near = (
        pairs.join(side("a", "first"), "a").join(side("b", "first"), "b")
        .select("a", "b", "a_n", "b_n", shared("a_first", "b_first").alias("overlap"), left.alias("left"))
        .where(F.col("overlap") + F.col("left") >= required(percent))
    )
    near = stored(near.drop("left"), "ngram-pairs-left", scratch)
    rest = F.aggregate(F.arrays_zip("a_others", "b_others"), F.lit(0), lambda n, parts: n + shared(parts["a_others"], parts["b_others"]))
    return (
        near.join(side("a", "others"), "a").join(side("b", "others"), "b")
        .where(F.col("overlap") + rest >= required(percent)).select("a", "b")
    )


def linked_in_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the documents of two blocks; links within what is connected are left out."""
    ids, first, at = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
    sizes = rows["n"].to_numpy()[first]
    overlap = np.zeros((len(ids), len(ids)), np.float64)
    for _, part in rows.assign(at=at).groupby("fragment"):
        owner = np.repeat(part["at"].to_numpy(), part["ngrams"].map(len))
        _, column, times = np.unique(np.concatenate(part["ngrams"].to_list()), return_inverse=True, return_counts=True)
        place = np.cumsum(times > 1) - 1  # only n-grams of several documents can overlap
        owner, column = owner[times[column] > 1], place[column[times[column] > 1]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, (start, start + COLUMNS))
            held = np.zeros((len(ids), COLUMNS), np.float32)
            held[owner[low:high], column[low:high] - start] = 1
            overlap += held @ held.T
    alike = 100 * overlap >= percent * (sizes[:, None] + sizes[None] - overlap)
    links, waiting = [], set(range(len(ids)))
    while waiting:
        reached = [waiting.pop()]
        while reached:
            node = reached.pop()
            new = waiting.intersection(np.flatnonzero(alike[node]).tolist())
            waiting -= new
            reached += new
            links += [(ids[node], ids[other]) for other in new]
    return pd.DataFrame(links, columns=["a", "b"])


def links_of_large_groups(groups: DataFrame, sets: DataFrame, percent: int, scratch: list[str]) -> DataFrame:
    """Links ``a, b`` that connect the documents sharing the n-grams of ``groups`` (``ngram, id, n, centre``)."""
    clusters = connected_components(groups.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct())
    members = (
        groups.select("id", "n").distinct()
        .join(clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id")
        .withColumn("length", F.floor(F.log("n") * LENGTHS))
    )
    # Blocks hold sets of about one length, so most of them can't meet.
    parts = members.groupBy("cluster", "length").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = stored(members.join(parts, ["cluster", "length"]).withColumn("block", F.struct("length", F.pmod(F.xxhash64("id"), "parts").alias("part"))), "block-members", scratch)
    blocks = members.groupBy("cluster", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    later = blocks.select("cluster", F.col("block").alias("other"), F.col("low").alias("other_low"))
    meetings = (
        blocks.join(later, "cluster")
        .where("block <= other").where(F.col("high") * 100 >= F.col("other_low") * percent)
        .select("cluster", F.col("block").alias("one"), "other", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    )
    fragments = sets.select("id", F.posexplode(F.concat(F.array("first"), "others")).alias("fragment", "ngrams")).where(F.size("ngrams") > 0)
    met = meetings.join(members, ["cluster", "block"]).join(fragments, "id").select("cluster", "one", "other", "id", "n", "fragment", "ngrams")
    kind = groups.schema["id"].dataType.simpleString()
    return met.groupBy("cluster", "one", "other").applyInPandas(lambda rows: linked_in_block(rows, percent), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash, first`` for every row.

    Two documents link when their sets of ``words``-grams have a Jaccard
    similarity of at least ``percent`` per cent. ``component_id`` is the
    smallest id that links reach. ``first`` marks one text of each
    component, one with the smallest id; the id and ``text_hash``, Spark's
    ``xxhash64`` of the text, name it.
    """
    docs = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")).alias("row"), F.col(text).alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(ngram_counts(docs, "text", words))

    def start():
        counts = order.value

        def describe(text: str) -> tuple:
            found = shingles(text, words)
            n = len(found)
            if not n:
                return None, 0, None
            rare_first = found[np.argsort(counts[found & np.uint64(COUNTERS - 1)], kind="stable")]
            return xxhash.xxh3_128_digest(found.tobytes()), n, rare_first[: n - -(-percent * n // 100) + 1].view(np.int64)

        return lambda texts: list(zip(*map(describe, texts), strict=True)) or [[], [], []]

    described = stored(map_texts(docs, "text", ["row"], "set_key binary, n long, first_ngrams array<long>", start), "ngram-sets")
    by_set = described.where("n > 0").groupBy("set_key")
    # Each distinct set is one node of the graph; its number holds from here on, as it is stored.
    nodes = stored(
        by_set.agg(F.min("row").alias("row"), F.min("row.id").alias("smallest"), (F.count("*") > 1).alias("several"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    classes = by_set.agg(F.first("n").alias("n"), F.first("first_ngrams").alias("first_ngrams")).join(nodes.select("set_key", "id"), "set_key")
    scratch: list[str] = []
    placed = classes.select("id", F.col("n").cast("int").alias("n"), F.posexplode("first_ngrams").alias("place", "ngram"))
    # Of two similar sets, the smaller has a shared n-gram even earlier, so an n-gram without such a set links nothing.
    early = F.col("n") - F.col("place") >= F.ceil(2 * percent * F.col("n") / (100 + percent))
    shared = placed.groupBy("ngram").agg(F.count("*").alias("size"), F.min("id").alias("centre"), F.max(early).alias("early"))
    shared = stored(shared.where("size > 1 AND early").drop("early"), "shared-ngrams", scratch)
    groups = stored(placed.join(shared, "ngram"), "ngram-groups", scratch)

    few = groups.where(F.col("size") <= FEW)
    one, other = (few.select("ngram", *(F.col(c).alias(f"{x}_{c}") for c in ("id", "n", "place"))) for x in "ab")
    pairs = one.join(other, "ngram").where("a_id < b_id").groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "a_n", "b_n")
    # What is left behind the first n-gram that both have bounds what they share.
    reach = F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    pairs = stored(pairs.agg(F.min("a_place").alias("a_place"), F.min("b_place").alias("b_place")).where(reach >= required(percent)).drop("a_place", "b_place"), "ngram-pairs", scratch)
    many = groups.where(F.col("size") > FEW)

    compared = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(many.select("id")).distinct()
    small = compared.count() <= BROADCAST_IDS
    compared = nodes.join(F.broadcast(compared) if small else compared, "id", "left_semi").select("id", "row", "several")
    texts = docs.join(F.broadcast(compared) if small else compared, "row")
    texts = texts.where(~F.col("several")).union(texts.where("several").distinct())  # one copy of each set

    def cut() -> object:
        def compute(texts: list[str]) -> list:
            parts = []
            for t in texts:
                found = shingles(t, words)
                borders = np.searchsorted(found, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61))
                parts.append([part.view(np.int64) for part in np.split(found, borders)])
            return [[first for first, *_ in parts], [others for _, *others in parts]]

        return compute

    sets = stored(map_texts(texts, "text", ["id"], "first array<long>, others array<array<long>>", cut), "ngram-fragments", scratch)

    links = verified(pairs, sets, percent, scratch).unionByName(links_of_large_groups(many, sets, percent, scratch))
    components = connected_components(links).withColumnRenamed("node", "id")
    remove_stored(docs.sparkSession, scratch)
    linked = nodes.join(components, "id").select("id", "component", "row", "smallest")
    firsts = linked.groupBy("component").agg(F.min("row").alias("first_row"), F.min("smallest").alias("component_id"))
    named = nodes.join(components.join(firsts, "component"), "id", "left").select(
        "set_key", F.coalesce("first_row", "row").alias("first_row"), F.coalesce("component_id", "smallest").alias("component_id")
    )
    return described.join(named, "set_key", "left").select(
        F.col("row.id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "row.id").alias("component_id"),
        "row.text_hash", F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("first"),
    )
