"""Turn trees of replies into training conversations.

Iterative self-joins enumerate the path from every leaf to its root: the
reach of the joins doubles each time, so a thread of a thousand replies
takes ten of them. Branches are ranked by the mean score of their
messages, and each chosen path is formatted as one conversation, with the
spans that count for the training loss.

Each turn is written ``<s>role``, a line break, the text and ``</s>``.
Control strings inside a text get a backslash after their bracket, which
``read_turns`` takes away again.

Defined results: null texts, roles and scores count as empty, empty and
zero; a reply to an unknown message starts a conversation; messages that
answer each other in a circle have no root and are left out; ties between
branches go to the smaller leaf id; line breaks in a role become spaces;
messages with a null tree id form one tree of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

OPEN, CLOSE = "<s>", "</s>"
# A bracket, backslashes from earlier escaping, and the rest of a control string.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def root_paths(messages: DataFrame) -> DataFrame:
    """``tree_id, leaf, message_id, height`` for every message above (height 0: at) each leaf.

    ``messages`` has ``tree_id, message_id, parent_id``.
    """
    ids = messages.select("tree_id", "message_id")
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    replies = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"))
    above = stored(replies.join(ids.withColumnRenamed("message_id", "up"), ["tree_id", "up"], "left_semi"), "replies")
    leaves = ids.join(parents, ["tree_id", "message_id"], "left_anti")
    paths = stored(leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("height")), "paths")
    reach, longest = 1, above.count()
    while reach <= longest and not above.isEmpty():
        higher = paths.join(above, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("up").alias("message_id"), (F.col("height") + reach).alias("height")
        )
        paths = stored(paths.unionAll(higher), "paths")
        further = above.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        above = stored(above.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("top").alias("up")), "replies")
        reach *= 2
    circular = paths.join(above, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf").distinct()
    return paths if above.isEmpty() else paths.join(circular, ["tree_id", "leaf"], "left_anti")


def format_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen path: ``tree_id, leaf, branch, n_turns, formatted, loss_spans``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``
    with unique message ids in a tree. The ``branches`` best paths of each
    tree are formatted. Spans are start and end in code points, end exclusive.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # joins match structs that hold null
    paths = root_paths(messages)
    by_score = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf")
    chosen = (
        paths.join(messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf")
        .agg(F.avg("score").alias("path_score"))
        .withColumn("branch", F.row_number().over(by_score))
        .where(F.col("branch") <= branches)
        .drop("path_score")
    )
    head = F.concat(F.lit(OPEN), escape(F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")), F.lit("\n"))
    turns = (
        paths.join(chosen, ["tree_id", "leaf"])
        .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .select(
            "tree_id", "leaf", "branch", (-F.col("height")).alias("place"), head.alias("head"),
            escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == trained_role).alias("trained"),
        )
    )
    so_far = Window.partitionBy("tree_id", "leaf", "branch").orderBy("place")
    size = F.char_length("head") + F.char_length("body") + len(CLOSE)
    end = F.sum(size).over(so_far) - len(CLOSE)
    spans = F.struct((F.col("end") - F.char_length("body")).alias("start"), F.col("end").alias("end"))
    return (
        turns.withColumn("end", end)
        .groupBy("tree_id", "leaf", "branch")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(CLOSE)).alias("turn")))).alias("turns"),
            F.array_sort(F.collect_list(F.when(F.col("trained"), spans))).alias("loss_spans"),
        )
        .select("tree_id.tree_id", "leaf", "branch", "n_turns", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    parts = F.split(formatted, CLOSE, -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(turn, "\n", 1).substr(F.lit(len(OPEN) + 1), F.char_length(turn))).alias("role"),
            unescape(turn.substr(F.char_length(F.substring_index(turn, "\n", 1)) + 2, F.char_length(turn))).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss covers, unescaped."""
    parts = F.transform(loss_spans, lambda s: unescape(formatted.substr(s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return F.array_join(parts, "")
