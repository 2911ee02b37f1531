"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. The leaves of a source, in order of id, form a tree in
which every 16 consecutive nodes become one; the tops of the sources, in
order of source, form another tree, whose top is the root. A proof lists
the siblings on the way from a leaf to the root, so that anyone who holds a
row and its proof can check it against the root alone.

Proofs are made many at a time, as an octopus multiproof. Each part of
consecutive leaves works out which nodes it can't derive from its own
leaves, the fewest that complete all of its paths, and fetches each of them
once. It then derives the shared interior and expands the proofs of its
leaves locally. What is fetched grows with the depth of the tree, not with
the leaves of a part.

Defined results: a null value has its own mark in the digest, so it differs
from an empty one; null ids and sources stand first; repeated rows are
leaves of their own, next to each other; texts are digested whole; an empty
table gives no rows; columns outside the digest don't matter.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

ARITY = 16
PART = 16_384  # consecutive leaves that are proved together
TOP = -1  # number of the tree over the sources
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = {"subroot": "string", "root": "string", "proof_sha256": "string", "folded_root": "string", "verified": "boolean"}


def leaf_digest(**replaced: F.Column) -> F.Column:
    """SHA-256 of a row: the length in bytes and the value of each field, or a dash for null."""
    marked = []
    for name in FIELDS:
        value = replaced.get(name, F.col(name)).cast("string")
        marked.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*marked), 256)


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows from 0 in ``order``, without moving them all to one task."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered").withColumn("_range", F.shiftright("_at", 33))
    # One row for each partition, so this window is small.
    before = F.sum("rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = placed.groupBy("_range").agg(F.count("*").alias("rows"), F.min("_at").alias("first"))
    shifts = shifts.select("_range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(shifts), "_range").withColumn(name, F.col("_at") + F.col("shift")).drop("_range", "_at", "shift")


def tree_levels(leaves: DataFrame) -> DataFrame:
    """All nodes ``tree, level, pos, digest`` of the trees over ``leaves`` (``tree, size, pos, digest``)."""
    level = leaves.select("tree", F.lit(0).alias("level"), "pos", "digest", "size")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda node: node["digest"]), "")
    nodes, height, widest = level, 0, leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        height, widest = height + 1, -(-widest // ARITY)
        runs = level.where("size > 1").groupBy("tree", F.floor(F.col("pos") / ARITY).alias("pos"), F.ceil(F.col("size") / ARITY).alias("size"))
        level = stored(runs.agg(F.sha2(joined, 256).alias("digest")).select("tree", F.lit(height).alias("level"), "pos", "digest", "size"), "tree-level")
        nodes = nodes.unionByName(level)
    return nodes.drop("size")


def missing_nodes(ranges: DataFrame) -> DataFrame:
    """The fewest nodes ``part, tree, level, pos`` that complete the paths of each range of leaves.

    ``ranges`` has ``part, tree, low, high, size``: a part holds the leaves
    ``low`` to ``high`` of a tree of ``size`` leaves. At each level these are
    the siblings before the first and behind the last node of the range.
    """
    width = F.expr(f"ceil(size / power({ARITY}, level))")
    low, high = (F.expr(f"floor({side} / power({ARITY}, level))") for side in ("low", "high"))
    levels = F.expr(f"sequence(0, cast(ceil(log({ARITY}, greatest(size, 2))) as int))")
    at_level = ranges.withColumn("level", F.explode(levels)).select(
        "part", "tree", "level", low.alias("low"), high.alias("high"), width.alias("width")
    )
    run_start = F.col("low") - F.col("low") % ARITY
    run_end = F.least(F.col("high") - F.col("high") % ARITY + ARITY, "width")
    around = F.filter(F.sequence(run_start, F.col("low")), lambda pos: pos < F.col("low")), F.filter(F.sequence("high", run_end - 1), lambda pos: pos > F.col("high"))
    return at_level.where("width > 1").select("part", "tree", "level", F.explode(F.concat(*around)).alias("pos"))


class Part:
    """The nodes that one part knows, by tree, level and place, and the paths through them."""

    def __init__(self, known: dict[tuple[int, int, int], str], sizes: dict[int, int]):
        self.known, self.sizes = known, sizes
        self.paths: dict[tuple[int, int, int], tuple[str, list[tuple[str, str]]]] = {}

    def derive(self, tree: int, low: int, high: int) -> str:
        """Add the interior nodes above the leaves ``low`` to ``high``; return the top of the tree."""
        width, level = self.sizes[tree], 0
        while width > 1:
            low, high = low // ARITY, high // ARITY
            for pos in range(low, high + 1):
                run = range(pos * ARITY, min((pos + 1) * ARITY, width))
                self.known[tree, level + 1, pos] = sha256("".join([self.known[tree, level, i] for i in run]).encode()).hexdigest()
            width, level = -(-width // ARITY), level + 1
        return self.known[tree, level, 0]

    def path(self, tree: int, level: int, pos: int) -> list[tuple[str, str]]:
        """The siblings before and behind each node on the way up to the top of the tree."""
        width = -(-self.sizes[tree] // ARITY**level)
        if width == 1:
            return []
        if (tree, level, pos) not in self.paths:
            start = pos - pos % ARITY
            before = "".join([self.known[tree, level, i] for i in range(start, pos)])
            behind = "".join([self.known[tree, level, i] for i in range(pos + 1, min(start + ARITY, width))])
            self.paths[tree, level, pos] = [(before, behind), *self.path(tree, level + 1, pos // ARITY)]
        return self.paths[tree, level, pos]


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for before, behind in path:
        leaf = sha256((before + leaf + behind).encode()).hexdigest()
    return leaf


def prove_part(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Prove the leaves of one part from its own digests and the nodes fetched for it."""
    columns = lambda table, *names: zip(*(table[name].to_pylist() for name in names), strict=True)
    known = {(tree, level, pos): digest for tree, level, pos, digest in columns(fetched, "tree", "level", "pos", "digest")}
    ranges: dict[int, list[int]] = {}
    for tree, pos, digest in columns(leaves, "tree", "pos", "digest"):
        known[tree, 0, pos] = digest
        span = ranges.setdefault(tree, [pos, pos])
        span[:] = min(span[0], pos), max(span[1], pos)
    part = Part(known, {**dict(columns(leaves, "tree", "size")), TOP: leaves["trees"][0].as_py()})
    subroots = {tree: part.derive(tree, *span) for tree, span in ranges.items()}
    known |= {(TOP, 0, tree): digest for tree, digest in subroots.items()}
    root = part.derive(TOP, min(ranges), max(ranges))
    out = []
    for tree, pos, received in columns(leaves, "tree", "pos", "received"):
        path = part.path(tree, 0, pos) + part.path(TOP, 0, tree)
        proof = sha256("".join([side for sides in path for side in sides]).encode()).hexdigest()
        folded = fold(received, path)
        out.append((subroots[tree], root, proof, folded, folded == root))
    return pa.table([leaves["doc_id"], leaves["digest"], *map(list, zip(*out, strict=True))], names=["doc_id", "leaf", *PROOF])


def prove_documents(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """Leaf, subroot, root and digest of the proof of every row, and whether the row as received fits its proof.

    ``received_text`` names the column with the text to check against the
    manifest of ``text``, such as that of a copy read back from elsewhere.
    """
    leaves = docs.select(*FIELDS, F.col(received_text).alias("_received")).withColumn("digest", leaf_digest())
    received = F.when(F.col("_received").eqNullSafe(F.col("text")), F.col("digest")).otherwise(leaf_digest(text=F.col("_received")))
    leaves = numbered(stored(leaves.select("doc_id", "source", "digest", received.alias("received")), "leaf-digests"), ["source", "doc_id", "digest"], "at")

    sources = leaves.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("size"), F.min("at").alias("first"))
    sources = numbered(sources, ["_source"], "tree")
    trees = sources.count()
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.floor(F.col("at") / PART).alias("part"), "doc_id", "tree", (F.col("at") - F.col("first")).alias("pos"),
        "size", F.lit(trees).cast("long").alias("trees"), "digest", "received",
    )
    leaves = stored(leaves, "leaves")

    nodes = tree_levels(leaves)
    subroots = nodes.where("pos = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    subroots = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("pos"), "digest")
    nodes = nodes.unionByName(tree_levels(stored(subroots, "subroots")))

    ranges = leaves.groupBy("part", "tree", "size").agg(F.min("pos").alias("low"), F.max("pos").alias("high"))
    over_sources = leaves.groupBy("part", F.col("trees").alias("size")).agg(F.min("tree").alias("low"), F.max("tree").alias("high"))
    needed = missing_nodes(ranges.unionByName(over_sources.withColumn("tree", F.lit(TOP).cast("long"))))
    fetched = stored(needed.join(nodes, ["tree", "level", "pos"]), "fetched-nodes")

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, " + ", ".join(f"{name} {of}" for name, of in PROOF.items())
    return leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(prove_part, schema)
