"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and
assistant in turn, ending with the assistant. Rows may be kept, given
another role or deleted, and empty turns may be inserted. Every choice of
edits is a path through a lattice of rows and places in that pattern.
Bidirectional Dijkstra finds the cheapest: one heap searches from the
start, one from the end. Where they meet, all crossings of least cost are
finished, and the one with the least audit, the letters of its edits,
wins. Long conversations are searched block by block, for every place in
the pattern at the borders of a block, which gives the same result.

Defined results: rows stand in order of turn, null turns first, rows of one
turn by role and text; a null text is blank and a null role no role at all;
a repeated row is a duplicate; very long texts are kept whole; an empty
table gives no rows; further columns are dropped. A conversation is one
training example, so one task holds it whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .per_text import to_arrow

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # what edits cost, and what a truncated row adds if it stays
BLOCK = 256

# Places in the pattern: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND_ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
REPAIRED = "array<struct<role string, text string>>"
COLUMNS = f"gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired {REPAIRED}"

Edge = tuple[int, int, str, int]  # place before, place after, letter of the edit, cost
INSERTS: list[Edge] = [(a, b, "I", INSERT) for a, after in FOLLOWS.items() for role, b in after.items() if role in ROLES]


@lru_cache(maxsize=None)
def row_edges(code: str) -> list[Edge]:
    """The edits of one row. ``code`` is the initial of its role, a capital if truncated, or ``x`` if it must go."""
    edges = [(place, place, "D", DELETE) for place in FOLLOWS]
    if code != "x":
        extra = CUT_OFF if code.isupper() else 0
        for a, after in FOLLOWS.items():
            for role, b in after.items():
                if role == code.lower():
                    edges.append((a, b, "K", extra))
                elif role in ROLES:
                    edges.append((a, b, "R", extra + RETYPE))
    return edges


@lru_cache(maxsize=50_000)
def cheapest_path(codes: str, first: int, ends: tuple[int, ...]) -> tuple[float, str]:
    """Cost and audit of the cheapest edits that lead over ``codes`` from place ``first`` to one of ``ends``.

    Paths of equal cost to one node never begin with one another, so the
    least audit of a path is made of the least audits of its parts.
    """
    if not codes:
        return (0, "") if first in ends else (inf, "")
    n = len(codes)
    settled: tuple[dict, dict] = ({}, {})
    # Keeping a row costs nothing, so nodes of equal cost are taken in the direction of the search.
    heaps = ([(0, 0, "", first)], [(0, -n, "", place) for place in ends])
    best = (inf, "")
    while any(heaps):
        tops = [heap[0][0] if heap else 0 for heap in heaps]
        if sum(tops) > best[0]:
            break
        back = not heaps[0] or (bool(heaps[1]) and tops[1] < tops[0])
        cost, step, audit, place = heappop(heaps[back])
        row = abs(step)
        if (row, place) in settled[back]:
            continue
        settled[back][row, place] = cost, audit
        edges = [(row, edge) for edge in INSERTS]
        if back and row > 0:
            edges += [(row - 1, edge) for edge in row_edges(codes[row - 1])]
        elif not back and row < n:
            edges += [(row + 1, edge) for edge in row_edges(codes[row])]
        for to_row, (a, b, letter, price) in edges:
            here, there = (b, a) if back else (a, b)
            if here != place:
                continue
            longer = letter + audit if back else audit + letter
            if (to_row, there) in settled[not back]:
                rest, other = settled[not back][to_row, there]
                best = min(best, (cost + price + rest, other + longer if back else longer + other))
            if (to_row, there) not in settled[back]:
                heappush(heaps[back], (cost + price, -to_row if back else to_row, longer, there))
    return best


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation."""
    reached = {START: (0, "")}
    *blocks, last = [codes[i : i + BLOCK] for i in range(0, len(codes), BLOCK)] or [""]

    def onward(block: str, ends: tuple[int, ...]) -> tuple[float, str]:
        steps = ((cost, audit, cheapest_path(block, place, ends)) for place, (cost, audit) in reached.items())
        return min((cost + more, audit + rest) for cost, audit, (more, rest) in steps)

    for block in blocks:
        reached = {place: path for place in FOLLOWS if (path := onward(block, (place,)))[0] < inf}
    cost, audit = onward(last, SOUND_ENDS)
    return int(cost), audit


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[dict]:
    """The repaired turns. A new role follows from the place in the pattern."""
    out: list[dict] = []
    waiting = iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(waiting)
        if letter in "RI":
            role = ROLES["a" if out and out[-1]["role"][:1] == "u" else "u"]
        if letter != "D":
            out.append({"role": role, "text": text})
    return out


def repair(rows: list[dict]) -> tuple:
    """The values of ``COLUMNS`` for one conversation, given as ordered ``turn, role, text``."""
    codes, seen = [], set()
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    texts = [(row["role"] or "", row["text"] or "") for row in rows]
    for role, text in texts:
        last = LAST_SIGN.search(text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    initials = [role[:1] for role, _ in texts]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    turns = {int(row["turn"]) for row in rows if row["turn"] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit = cheapest_edits("".join(codes))
    return gaps, *count.values(), illegal, cost, audit, apply_edits(texts, audit)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cost and letters of the cheapest edits, and the repaired turns.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles can't follow each other. Of a row's faults, the first of blank,
    duplicate and truncated counts. ``audit`` has one letter per edit:
    Keep, Rerole, Delete or Insert.
    """
    rows = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("rows"))
    schema = T.StructType([conversations.schema["conv_id"], *T._parse_datatype_string(COLUMNS).fields])
    types = [to_arrow(field.dataType) for field in schema.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repaired = zip(*map(repair, batch.column(1).to_pylist()), strict=True)
            columns = [pa.array(values, kind) for values, kind in zip(repaired, types, strict=True)] if len(batch) else [pa.array([], kind) for kind in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return grouped.mapInArrow(run, schema)
