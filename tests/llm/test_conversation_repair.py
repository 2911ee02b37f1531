"""Conversation repair against a search of all edits. The turns are made up for these tests, faults included."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest

from courtwise.llm import conversation_repair
from courtwise.llm.conversation_repair import cheapest_edits, repair_conversations
from courtwise.llm.queries import repair_report

CHAT = "conv_id long, turn int, role string, text string, note string"


def every_repair(codes: str) -> tuple[int, str]:
    """Try all edits of each row, with up to one inserted turn at each place."""
    def options(code: str):
        yield "D", "", 2
        if code != "x":
            extra = 5 if code.isupper() else 0
            yield "K", code.lower(), extra
            yield "R", "u", extra + 1
            yield "R", "a", extra + 1

    inserted = [("", "", 0), ("I", "u", 5), ("I", "a", 5)]
    steps = [inserted]
    for code in codes:
        steps += [list(options(code)), inserted]
    found = []
    for chosen in product(*steps):
        letters, roles, costs = zip(*chosen, strict=True)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            found.append((sum(costs), "".join(letters)))
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_equal_a_search_of_all_edits(length):
    for codes in product("suaoUAx" if length < 3 else "saUx", repeat=length):
        assert cheapest_edits("".join(codes)) == every_repair("".join(codes)), codes


def test_blocks_do_not_change_the_result(monkeypatch):
    chats = ["suauaauuaxuAUa" * 3, "uuuuaaaaxxsuaoo", "a" * 23, "ua" * 20 + "u", "sUAsuasU" * 4]
    whole = [cheapest_edits(codes) for codes in chats]
    for size in (1, 3, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK", size)
        assert [cheapest_edits(codes) for codes in chats] == whole


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi there!", None), (1, 1, "user", "Hi there!", None), (1, 4, "user", "Hello. ", "x"),
        (2, 0, "user", None, None), (2, None, None, "\t", None),
        (3, 7, "assistant", "No end", None), (3, 8, "user", "Why?", None), (3, 9, "assistant", "é" * 100_000 + ".", None),
        (None, 1, "user", "Question?", None), (None, 2, "assistant", "Answer.", None),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, CHAT).repartition(4)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 0, 2)
    assert (first.cost, first.audit) == (3, "KKDR")
    assert [(t.role, t.text) for t in first.repaired] == [("system", "Be kind."), ("user", "Hi there!"), ("assistant", "Hello. ")]
    assert (found[2].blank, found[2].gaps, found[2].audit, found[2].repaired) == (2, 0, "DD", [])
    assert (found[3].truncated, found[3].audit, len(found[3].repaired[1].text)) == (1, "DKK", 100_001)
    assert (found[None].cost, found[None].audit) == (0, "KK")


def test_report_names_conversations_without_rows(spark):
    chats = spark.createDataFrame([(1, 0, "user", "A?", None), (1, 1, "assistant", "B.", None)], CHAT)
    ids = spark.createDataFrame([(1,), (2,), (None,), (2,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(chats, ids).collect()}
    assert len(report) == 3
    assert report[1].repaired_sha256 == hashlib.sha256(b"user:A?\nassistant:B.").hexdigest()
    assert (report[2].audit, report[2].cost, report[2].repaired_sha256) == ("", 0, hashlib.sha256(b"").hexdigest())
    assert repair_report(chats.limit(0), ids.limit(0)).collect() == []
