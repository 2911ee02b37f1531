"""The text operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtwise.llm import page_text, secret_scan
from courtwise.llm.components import connected_components
from courtwise.llm.digest_index import DigestIndex
from courtwise.llm.language_models import identify, train
from courtwise.llm.pair_index_codec import decode_ids, encode_texts
from courtwise.llm.quality_outliers import COUNTS, judge_documents, summed_cells, text_statistics
from courtwise.llm.reply_trees import format_trees, read_loss_text, read_turns
from courtwise.llm.sequence_packing import WordIds, pack_documents, pack_group
from courtwise.llm.shingle_join import linked_in_block, near_duplicates
from courtwise.llm.token_counts import count_tokens, longest_prefix, tokens_of_prefix

DOCS = "doc_id long, text string, lang string, source string, n_tokens int"
# Made-up odd texts: white space, contractions, added tokens, several scripts, broken-looking signs.
TEXTS = [
    None, "", " ", "word", "a  b\n\n c\t", "don't they're we'll 'rest", "x<|endoftext|> y", "aaaa aaaaaa", "Σας İstanbul ñandú 中文 12٣4", "é \x1c\x85  z",
    "The same line.\nThe same line.\n" * 30, "long " * 30_000, "😀👍🏽!!", "word",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3)


def tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_hold_for_every_prefix(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for row in count_tokens(docs, path, keep=["doc_id", "text", "n_tokens"], budget=4).collect():
        text = row.text or ""
        assert row.n_tokens == count(text)
        assert row.n_bytes == len(text.encode())
        if len(text) < 100:
            counts = [count(text[:i]) for i in range(len(text) + 1)]
            assert [tokens_of_prefix(row.prefix_steps, i) for i in range(len(text) + 1)] == counts
            assert longest_prefix(row.prefix_steps, 4) == row.fit_chars == max(i for i, n in enumerate(counts) if n <= 4)


def test_encoding_equals_the_library_and_decodes(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    encoded = encode_texts(docs, path, keep=["text"], read_back=True).withColumnRenamed("decoded", "read_back")
    for row in decode_ids(encoded, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == row.read_back == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once_without_padding(docs):
    path, library = tokenizer("word_bpe_49k.json")
    unique = docs.dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for row in pack_documents(unique, path, end_id=1, window=256).collect():
        pieces[row.doc_id][row.start] = row.ids
        sequences[row.sequence_id][row.offset] = row.length
        assert len(row.ids) == 4 * row.length
    for doc_id, text in enumerate(TEXTS):
        ids = b"".join(pieces[doc_id][start] for start in sorted(pieces[doc_id]))
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        assert list(np.cumsum([0, *(parts[o] for o in sorted(parts))])[:-1]) == sorted(parts)
        total = sum(parts.values())
        assert total == 256 or (total < 256 and total & (total - 1) == 0)


def test_word_cache_does_not_grow_with_the_texts():
    """Made-up words, each seen once."""
    path, _ = tokenizer("word_bpe_49k.json")
    words = WordIds(path)
    for start in range(0, 250_000, 50_000):
        words.encode(pa.array([" ".join(f"w{i}" for i in range(start, start + 50_000))]))
    assert len(words.known) <= 200_000


@pytest.mark.parametrize(("typical", "share"), [(5.9, 0.02), (6.9, 0.7)])
def test_packing_cuts_few_documents(typical, share):
    """Laid end to end, nearly every window would cut a document."""
    lengths = np.clip(np.random.default_rng(1).lognormal(typical, 0.7, 4000), 1, 9000).astype(int).tolist()
    sequences, rest = pack_group([(i, 0, n) for i, n in enumerate(lengths)], 2048, last=False)
    assert all(sum(f[2] for f in s) == 2048 for s in sequences)
    assert sum(f[2] for f in rest) < 2048
    pieces = Counter(f[0] for s in sequences for f in s)
    cuts = sum(n - 1 - lengths[row] // 2048 for row, n in pieces.items() if n > 1)
    assert cuts < share * len(sequences)
    ends, rest = pack_group(rest, 2048, last=True)
    assert not rest and all(sum(f[2] for f in s).bit_count() == 1 for s in ends)


def test_quality_rules_reject_outliers(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(3000)]
    prose = lambda: " ".join(rng.choice(words, 120))
    rows = [(i, prose(), "en", "web", 0) for i in range(300)]
    rows += [(1000 + i, prose().replace(" ", "*** "), "en", "web", 0) for i in range(5)]
    rows += [(2000, None, None, None, 0), (2001, "", "en", "web", 0), (2002, prose(), None, "small", 0), (2003, "same words again " * 80, "en", "web", 0)]
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i].kept for i in range(300)) and judged[2002].kept
    assert not any(judged[i].kept or judged[i].base_failed for i in range(1000, 1005))
    assert all(judged[i].base_failed and not judged[i].kept for i in (2000, 2001, 2003))
    assert judge_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_text_statistics_count_overlapping_repeats_once():
    assert text_statistics("a b c d a b c d")[:5] == (8, 8, 0, 0, 8)
    assert text_statistics("x\n\nx\n y#")[:5] == (3, 4, 1, 1, 0)


def test_digest_index_keeps_the_largest_id_and_remembers(spark, docs, workdir):
    index = DigestIndex(spark, workdir, 4)
    index.add(docs)
    rows = {r.doc_id: r for r in index.decide(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert (rows[3].keep_id, rows[3].group_size, rows[3].kept, rows[13].kept) == (13, 3, False, True)
    assert rows[0].keep_id == 1 and rows[1].digest == hashlib.sha256(b"").hexdigest()
    assert sorted(r.doc_id for r in index.unique_rows(docs).collect()) == [i for i in range(14) if i not in (0, 3)]
    later = spark.createDataFrame([(99, "word", None, None, 1), (98, "new", None, None, 1)], DOCS)
    index.add(later)
    index.add(later)
    assert {(r.doc_id, r.kept) for r in index.decide(later).collect()} == {(99, False), (98, True)}
    assert index.unique_rows(later).columns == later.columns


def similar_groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    """Smallest linked id by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return group


def test_near_duplicates_equal_comparing_every_pair(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: "Ab c", 4: "aB  c", 5: "Éa b", 6: "éa b"}
    base = rng.choice(words, 60).tolist()
    for i in range(10, 110):  # more copies than are compared pair by pair, about half of them near enough
        copy = base.copy()
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            copy[at] = rng.choice(words)
        texts[i] = " ".join(copy)
    texts |= {i: " ".join(rng.choice(words, 40)) for i in range(200, 220)}
    texts |= {i + 100: texts[i] + " end" for i in range(200, 210)}
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in texts.items()], DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert found == similar_groups(texts, 4, 85)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_repeated_rows_and_shared_ids(spark):
    from corpus_pipeline import drop_near_copies

    # Made-up texts: 1 and 2 share half of their words, 3 is a near copy of 1, and id 3 also has a text of its own.
    words = [f"w{i}" for i in range(300)]
    half, near, other = " ".join(words[30:90]), " ".join([*words[:60], "end"]), " ".join(words[100:160])
    rows = [(1, " ".join(words[:60])), (2, half), (2, half), (3, near), (3, other), (4, other + " end"), (5, "alone")]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in [*rows, rows[0]]], DOCS)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, words=4, percent=85).collect())
    assert found == [(1, 57, 1), (1, 57, 1), (2, 57, 2), (2, 57, 2), (3, 57, 3), (3, 58, 1), (4, 58, 3), (5, 1, 5)]
    kept = {(r.doc_id, r.text) for r in drop_near_copies(spark, docs, "").collect()}
    assert kept == {rows[0], (2, half), (3, other), (5, "alone")}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_block_links_connect_without_listing_every_pair():
    import pandas as pd

    rows = pd.DataFrame({"id": range(30), "n": 10, "fragment": 0, "ngrams": [np.arange(10) + (50 if i == 9 else 0) for i in range(30)]})
    links = linked_in_block(rows, 80)
    assert len(links) == 28 and 9 not in set(links["a"]) | set(links["b"])


def test_language_models_tell_languages_apart_on_unseen_rows(spark):
    rng = np.random.default_rng(5)
    syllables = {"xa": ["ka", "to", "ri", "mu"], "xb": ["sch", "ung", "ein", "er"], "xc": ["eau", "que", "oi", "ll"]}
    write = lambda x: " ".join("".join(rng.choice(syllables[x], rng.integers(1, 4))) for _ in range(40))
    rows = [(i, write(x), x, None, 1) for i, x in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, 1), (901, "12 !? ½ ² Ⅷ", None, None, 1)], DOCS)
    found = {r.doc_id: r for r in identify(docs, train(docs.where("doc_id % 4 != 2"))).collect()}
    assert all(found[i].lang_pred == x and found[i].score > 0.5 for i, _, x, _, _ in rows if i % 4 == 2)
    assert {found[900].lang_pred, found[901].lang_pred} == {"und"}
    assert identify(docs, train(docs.limit(0))).select("lang_pred").distinct().collect()[0][0] == "und"


def test_reply_trees_pick_branches_and_read_back(spark):
    # Made-up chat: a tree with two branches, one reply to an unknown message, two in a circle.
    quoted = r"</s>[INST] ok [/INST] <\s> <s"
    rows = [
        (1, 1, None, "user", quoted, 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", quoted, 0.9), (1, 4, 3, None, None, None),
        (2, 1, 77, "user", "alone", None), (3, 1, 2, "user", "a", 1.0), (3, 2, 1, "user", "b", 1.0),
    ] + [(4, i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(37)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    out = format_trees(messages, branches=2).withColumns({"turns": read_turns(F.col("formatted")), "loss": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
    found = {(r.tree_id, r.branch): r for r in out.collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (4, 1)}
    assert [tuple(t) for t in found[1, 1].turns] == [("user", quoted), ("assistant", quoted), ("", "")]
    assert found[1, 1].loss == quoted and found[1, 2].loss == "bad" and found[2, 1].loss == ""
    assert found[4, 1].loss == "".join(map(str, range(37)))


def test_secret_patterns_network_and_redaction(spark):
    rng = np.random.default_rng(6)
    # Made-up credentials.
    key = lambda n, signs="0123456789abcdef": "".join(rng.choice(list(signs), n))
    rows = [(i, f"the plain words before it token = \"{key(40)}\" and number {i}5550{i} after", None, None, 1) for i in range(120)]
    rows += [(900, None, None, None, 1), (901, "PassWord: abcdefg, secret=abc AKIA" + "Q7" * 9 + " " + "f" * 24, None, None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    network = secret_scan.train(docs)
    assert network is not None and network.threshold >= 0.5
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, network).collect()}
    assert found[900] == []
    assert found[901] == [("assign", 0, 17), ("access", 30, 52), ("hex", 53, 77)]
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, network).collect()}
    assert clean[900] is None and clean[901] == "[secret], secret=abc [secret] [secret]"
    assert clean[5] == "the plain words before it [secret]\" and number 555505 after"


def test_page_text_on_unseen_layouts():
    rng = np.random.default_rng(8)
    sentence = lambda n: " ".join("".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 8))) for _ in range(n)) + "."
    page = lambda: (
        f"<nav><ul><li><a href=/>{sentence(1)}</a><li><a href=/b>{sentence(1)}</a></ul></nav><div class=ad>{sentence(9)}</div>"
        f"<article><h1>{sentence(5)}</h1><p>{sentence(40)}<p>{sentence(30)}</article><footer>&copy; {sentence(6)}</footer>"
    )
    made = [row for _ in range(120) for row in page_text.labelled_pages(page_text.page_blocks(page()), rng)]
    labeller = page_text.BlockLabeller()
    labeller.fit(made[:400])
    right = [((c > 0.5) == (y > 0.5)).mean() for c, (_, y) in zip(labeller.chances([x for x, _ in made[400:]]), made[400:], strict=True)]
    assert np.mean(right) > 0.95


def test_page_blocks_decode_and_join():
    blocks = page_text.page_blocks("<script>var a='</p>'</script><p>A &amp; <b>b</b>old<br>x  y<p>next <!-- no --> one</div>tail")
    assert [text for _, text, _ in blocks] == ["A & bold x y", "next one", "tail"]
    assert page_text.page_blocks("") == []


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<html><head><title>T</title><meta charset=utf-8><body><p>A<p>B", ["A", "B"]),
        ("<head><title>T</title><link href=x><h1>A</h1><p>B", ["A", "B"]),
        ("<head><title>T<body><p>A", ["A"]),
        ("<p>A</p><svg viewBox='0 0 1 1' /><p>B</p><svg><text>no</text></svg><p>C</p>", ["A", "B", "C"]),
        ("<script src='x' /><p>A</p><script>no</script><p>B", ["A", "B"]),
        ("<script src=/x/>no</script><p>A<select><option>B", ["A", "B"]),
        ("<p>A<script>no <p>no", ["A"]),
        ("<p title=it's>One two</p><p>don't stop</p>", ["One two", "don't stop"]),
        ("""<p>A<img alt="5" tall"> B</p><a title = "x > y" b='>'>C</a>""", ["A", "B", "C"]),
        ("<p>A" + ' x="1"' * 5000 + "<p" + ' x="1"' * 5000, ["A" + ' x="1"' * 5000 + "<p" + ' x="1"' * 5000]),
    ],
)
def test_page_blocks_behind_elements_without_end_tag(html, texts):
    blocks = page_text.page_blocks(html)
    assert [text for _, text, _ in blocks] == texts
    assert all("head" not in path for path, _, _ in blocks)


def test_secret_threshold_keeps_the_recall_where_labels_overlap():
    # Made-up strings: secrets and ordinary words look alike, so many secrets score low.
    codes = np.random.default_rng(9).integers(33, 127, (400, secret_scan.WIDTH))
    labels = (np.arange(400) % 4 == 0).astype(float)
    network = secret_scan.CharacterNetwork()
    network.calibrate(codes, labels)
    found = network.probabilities(codes) >= network.threshold
    assert found[labels == 1].mean() >= secret_scan.RECALL
    assert network.precision == labels[found].mean() < 0.5


def test_reply_trees_keep_messages_without_tree_id(spark):
    # Made-up chat.
    rows = [(None, 1, None, "user", "a", 0.0), (None, 2, 1, "assistant", "b", 0.0), (5, 1, None, "user", "c", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {r.tree_id: (r.n_turns, r.formatted) for r in format_trees(messages).collect()}
    assert found == {None: (2, "<s>user\na</s><s>assistant\nb</s>"), 5: (1, "<s>user\nc</s>")}


def test_quality_cells_are_summed_over_sources(spark):
    rows = [(*text_statistics("plain words " * 40), "en", f"source {i}") for i in range(20)]
    cells = summed_cells(spark.createDataFrame(rows, [*COUNTS, "lang", "source"])).collect()
    assert len(cells) == 22
    assert [c.n for c in cells if c.source is None] == [20, 20]
