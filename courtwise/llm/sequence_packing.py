"""Pack tokenized documents into training sequences of one window length.

Full windows are cut off long documents. The rest of each document falls
into one of 64 length bins. All combinations of up to three bins that
fill a window are enumerated, and non-negative least squares solves how
often to repeat each so that together they use up the histogram of bins.
The repeat counts are rounded down and dealt, with documents that fill a
window to the token. Those left over are packed greedily, longest first.
A document shorter than a window is cut only where no whole one fits.

Packing runs in groups of bounded size inside each partition, without a
shuffle. What a group cannot place fills the next one; the last tokens of
a partition form sequences whose lengths are powers of two, which need no
padding. So no sequence is padded at all.

Defined results: a null or empty text is just the end token; repeated
rows are packed each; columns other than the text and the id are not
carried.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_pairs import Memo, byte_alphabet
from .per_text import joined, slices

BINS = 64
GROUP_TOKENS = 4_000_000
OUTPUT_TOKENS = 500_000  # tokens that leave a group at a time
CACHED_WORDS = 200_000  # a task's memory must not grow with the words of its texts
# Separators that Python counts as white space and tokenizers as ordinary characters.
FALSE_SPACE = r"[\x1c-\x1f]"
# Signs that tokenizers part from the letters before them.
ENDINGS = ".,;:!?*%$&#|"

Fragment = tuple[int, int, int]  # row in the group, first token, number of tokens


def fill_shapes(bins: int = BINS) -> np.ndarray:
    """One column per combination of up to three bins that add up to a window."""
    combos = [(bins,)] + [(a, bins - a) for a in range(1, bins // 2 + 1)]
    combos += [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    matrix = np.zeros((bins + 1, len(combos)))
    for column, combo in enumerate(combos):
        for size in combo:
            matrix[size, column] += 1
    return matrix


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        free[gradient.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            falling = free & (trial <= 0)
            if not falling.any():
                break
            step = np.min(x[falling] / np.maximum(x[falling] - trial[falling], 1e-12))
            x += step * (trial - x)
            free &= x > 1e-9
            x[~free] = 0
        x = trial
    return x


class Stock:
    """Fragments shorter than a window, by their length."""

    def __init__(self, window: int):
        self.by_length: list[list[Fragment]] = [[] for _ in range(window)]
        self.present = np.zeros(window, np.int64)
        self.tokens = 0

    def add(self, fragment: Fragment) -> None:
        self.by_length[fragment[2]].append(fragment)
        self.present[fragment[2]] += 1
        self.tokens += fragment[2]

    def take(self, length: int) -> Fragment:
        fragment = self.by_length[length].pop()
        self.present[length] -= 1
        self.tokens -= fragment[2]
        return fragment

    def lengths(self, low: int, high: int) -> np.ndarray:
        """Lengths from ``low`` to below ``high`` that are there, in ascending order."""
        return np.flatnonzero(self.present[low:high]) + low

    def exact(self, gap: int) -> list[int]:
        """One or two lengths that fill the gap exactly, or none; of pairs, the most even one."""
        if gap < len(self.present) and self.present[gap]:
            return [gap]
        shorter = np.arange(max(1, gap - len(self.present) + 1), gap // 2 + 1)
        both = (self.present[shorter] > 0) & (self.present[gap - shorter] > (shorter * 2 == gap))
        return [int(x := shorter[both][-1]), gap - int(x)] if both.any() else []

    def fill(self, size: int) -> list[Fragment]:
        """Fragments of ``size`` tokens together: whole ones, and a cut one only where none fits."""
        out, gap = [], size
        while gap:
            whole = self.exact(gap) or self.lengths(1, gap)[-1:].tolist()
            if whole:
                out += map(self.take, whole)
                gap -= sum(whole)
            else:
                # The longest one would open the next sequence; so no document is cut again and again.
                row, start, length = self.take(self.lengths(gap, len(self.present))[-1])
                out.append((row, start, gap))
                self.add((row, start + gap, length - gap))
                gap = 0
        return out


def pack_group(fragments: list[Fragment], window: int, last: bool) -> tuple[list[list[Fragment]], list[Fragment]]:
    """Sequences of exactly ``window`` tokens, and the fragments that fill less than one.

    With ``last``, those too are sequences, each of a power of two tokens.
    """
    sequences: list[list[Fragment]] = []
    stock = Stock(window)
    for row, start, length in fragments:
        while length >= window:
            sequences.append([(row, start, window)])
            start, length = start + window, length - window
        if length:
            stock.add((row, start, length))
    unit = -(-window // BINS)
    bins = -(-window // unit)
    lengths = np.arange(window)
    shapes = fill_shapes(bins)
    histogram = np.bincount((lengths + unit // 2) // unit, stock.present, bins + 1)
    repeats = np.floor(nonnegative_least_squares(shapes, histogram) + 1e-6).astype(int)
    for column in np.flatnonzero(repeats):
        # The longest bin gives one document; the one or two others are those that fill the window exactly.
        longest = int(np.flatnonzero(shapes[:, column])[-1])
        wanted = repeats[column]
        for length in stock.lengths(max(1, longest * unit - unit // 2), min(window, longest * unit + unit - unit // 2)).tolist():
            while wanted and stock.present[length]:
                first = stock.take(length)
                others = stock.exact(window - length)
                if not others:
                    stock.add(first)
                    break
                sequences.append([first, *map(stock.take, others)])
                wanted -= 1
    while stock.tokens >= window:
        longest = stock.take(stock.lengths(1, window)[-1])
        sequences.append([longest, *stock.fill(window - longest[2])])
    while last and stock.tokens:
        sequences.append(stock.fill(1 << stock.tokens.bit_length() - 1))
    return sequences, [f for same in stock.by_length for f in same]


class WordIds:
    """Token ids of whole texts, kept for each word between white space.

    For byte-level tokenizers that lower-case, drop white space and treat
    what lies between apart.
    """

    def __init__(self, path: str, limit: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.shown = {b: c for c, b in byte_alphabet().items()}
        self.known, self.stems = Memo(self._word, limit), Memo(self._stem, limit)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, stem: str) -> bytes:
        """Letters only are one piece, which the model can merge without a search for pieces."""
        if not stem.isascii():
            stem = normalize("NFC", stem).encode().decode("latin-1").translate(self.shown)
        return array("I", [t.id for t in self.model.tokenize(stem)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Signs after letters form tokens of their own, so only the letters are looked up."""
        stem = word.rstrip(ENDINGS)
        letters = stem.lower()
        if not letters.isalpha() or "Σ" in stem:
            return self._whole(word)
        return self.stems[letters] + self.known[word[len(stem) :]] if len(stem) < len(word) else self.stems[letters]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        words = pc.utf8_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = pa.array(map(self.known.__getitem__, coded.dictionary.to_pylist()), pa.large_binary())
        out = joined(ids, coded.indices.to_numpy(), np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())])
        for i in np.flatnonzero(pc.match_substring_regex(texts, FALSE_SPACE).to_numpy(zero_copy_only=False)).tolist():
            out[i] = self._whole(texts[i].as_py())
        return out


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One per file and Python worker, with its cache."""
    return WordIds(path)


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, window: int = 2048, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece of a document, with its ids (little-endian 32-bit) and its place in a sequence.

    Each document is followed by ``end_id``. The tokenizer must ignore white
    space between words. Sequence ids hold the partition in their high bits.
    """
    names = [doc_id, *(field.split()[0] for field in PIECES.split(", "))]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        sequence_id = TaskContext.get().partitionId() << 32
        docs: list[tuple] = []  # id, ids, and for documents begun in an earlier group, where they go on
        fragments: list[Fragment] = []

        def record_batch(columns: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id, docs, fragments
            sequences, rest = pack_group(fragments, window, last)
            columns: list[list] = [[] for _ in names]
            tokens = 0
            for sequence in sequences:
                if tokens >= OUTPUT_TOKENS:
                    yield record_batch(columns)
                    columns, tokens = [[] for _ in names], 0
                offset = 0
                for row, start, length in sequence:
                    name, ids = docs[row]
                    values = (name, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence_id, offset)
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                    offset += length
                sequence_id += 1
                tokens += offset
            kept = sorted({row for row, _, _ in rest})
            place = {row: i for i, row in enumerate(kept)}
            docs = [docs[row] for row in kept]
            fragments = [(place[row], start, length) for row, start, length in rest]
            yield record_batch(columns)

        types = None
        waiting = 0
        for batch in batches:
            types = types or [batch.schema.field(1).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for part in slices(batch):
                for name, ids in zip(part.column(1).to_pylist(), encode(part.column(0)), strict=True):
                    fragments.append((len(docs), 0, len(ids) // 4 + 1))
                    docs.append((name, ids + end))
                    waiting += len(ids) // 4 + 1
                if waiting >= GROUP_TOKENS:
                    yield from emit(last=False)
                    waiting = 0
        if fragments:
            yield from emit(last=True)

    texts = df.select(F.coalesce(F.col(text), F.lit("")).alias("_text"), doc_id)
    return texts.mapInArrow(run, f"`{doc_id}` {df.schema[doc_id].dataType.simpleString()}, {PIECES}")
