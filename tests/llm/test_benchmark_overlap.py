"""Benchmark passages against a search of every window. The documents and items are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from courtwise.llm import benchmark_overlap
from courtwise.llm.benchmark_overlap import find_overlaps
from courtwise.llm.queries import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))


def expected(doc: str | None, items: list[tuple[str, str | None]], window: int) -> tuple[int, int, list[str]]:
    inside, hit, ids = words(doc), set(), set()
    for item_id, text in items:
        item = words(text)
        size = min(window, len(item))
        for wanted in [item[i : i + size] for i in range(len(item) - size + 1)] if item else []:
            for at in range(len(inside) - size + 1):
                if inside[at : at + size] == wanted:
                    hit.update(range(at, at + size))
                    ids.add(item_id)
    return len(inside), len(hit), sorted(ids - {None})


def made_texts() -> tuple[list[str | None], list[tuple[str, str | None]]]:
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["the", "a", "Éa", "on", "x1", "No"]) for _ in range(n))
    items = [(str(i), text(draw.randint(3, 9))) for i in range(12)]
    items += [("b", "One, two; THREE four five six seven"), ("a", "one two three four five six seven"), (None, "only here it stands"), ("e", None), ("f", "..."), ("s", "Zebra")]
    docs = [text(draw.choice([0, 4, 60])) for _ in range(40)]
    docs += [None, "", "...", "-one two three four five six seven-", "x one two three four five six", "zebra", "zebra\n" * 5, "only HERE it stands!", "É zebra" + " long" * 50_000 + " zebra"]
    return docs, items


@pytest.mark.parametrize("block", [32 << 20, 150])
def test_hits_equal_a_search_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", block)
    docs, items = made_texts()
    rows = [(i, text, "other") for i, text in enumerate(docs)]
    rows += [(3, "shares an id with a zebra", "other"), *rows[-3:], (None, "zebra", "other")]
    found = find_overlaps(spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3), spark.createDataFrame([*items, items[0]], "item_id string, text string"), window=5)
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(((i, *expected(text, items, 5)) for i, text, _ in rows), key=order)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in find_overlaps(docs, items).collect()] == [(1, 2, 0, [])]
    assert find_overlaps(docs.limit(0), items).collect() == []


def test_report_over_stored_tables(spark, workdir):
    passage = "These twelve words were made up so that a test can find them"
    spark.createDataFrame([(1, f"Before. {passage}; after."), (2, "Clean.")], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(10, passage), (9, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    first, second = sorted(contaminated_documents(spark, workdir).collect())
    assert tuple(first) == (1, 15, 13, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert tuple(second) == (2, 1, 0, 0, hashlib.sha256(b"").hexdigest(), False)
