"""The manifest against a plain tree over all rows. The documents are made up for these tests, changed copies included."""

from __future__ import annotations

from hashlib import sha256

import pytest

from courtwise.llm import merkle_manifest
from courtwise.llm.merkle_manifest import prove_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, copy string, part int"


def digest(*inputs: str) -> str:
    return sha256("".join(inputs).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, *_ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Top of a tree and, for each leaf, the siblings before and behind its path."""
    paths, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, at in zip(paths, places, strict=True):
            start = at // 16 * 16
            path.append((leaves[start:at], leaves[at + 1 : start + 16]))
        places = [at // 16 for at in places]
        leaves = [digest(*leaves[i : i + 16]) for i in range(0, len(leaves), 16)]
    return leaves[0], paths


def expected(rows: list[tuple]) -> dict:
    first = lambda value: (value is not None, value)
    groups = {}
    for row in sorted(rows, key=lambda r: (first(r[3] and r[3].encode()), first(r[0]), leaf_of(r, r[1]))):
        groups.setdefault(row[3], []).append(row)
    trees = [tree([leaf_of(r, r[1]) for r in group]) for group in groups.values()]
    root, upper = tree([top for top, _ in trees])
    out = {}
    for group, (top, paths), above in zip(groups.values(), trees, upper, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = leaf_of(row, row[5])
            for before, behind in path + above:
                folded = digest(*before, folded, *behind)
            proof = digest(*(sibling for before, behind in path + above for sibling in before + behind))
            out[row[0]] = (leaf_of(row, row[1]), top, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("part", [5, 100, 16_384])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, part):
    monkeypatch.setattr(merkle_manifest, "PART", part)
    rows = [(i, f"Text {i}", "en", "hot", i, f"Text {i}", 0) for i in range(300)]
    rows += [(1000 + i, "ü" * i, None, f"s{i % 19}", None, "ü" * i if i % 3 else "other", 0) for i in range(60)]
    rows += [(2000, None, "de", None, 1, None, 0), (2001, "", "de", None, 1, None, 0), (None, "x" * 200_000, "de", "é", 1, "x" * 200_000, 0), (2003, "alone", "fr", "Z", 5, "Alone", 1)]
    found = prove_documents(spark.createDataFrame(rows, DOCS).repartition(7), "copy").collect()
    assert len(found) == len(rows)
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected(rows)


def test_one_row_repeated_rows_and_none(spark):
    row = (1, "Text", "en", "a", 4, "Text", 0)
    alone = prove_documents(spark.createDataFrame([row], DOCS)).collect()
    assert [tuple(r)[1:] for r in alone] == [expected([row])[1]]
    assert alone[0].root == alone[0].leaf and alone[0].verified
    copies = prove_documents(spark.createDataFrame([row] * 40, DOCS)).collect()
    assert len(copies) == 40 and all(r.verified for r in copies)
    assert prove_documents(spark.createDataFrame([], DOCS)).collect() == []
