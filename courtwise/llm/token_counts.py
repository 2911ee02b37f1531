"""Exact token counts at every prefix of a text.

A prefix dynamic programme runs over the bytes of each piece: the BPE
encoding of a prefix is the encoding of a shorter prefix plus one last
token, and exactly one token fits there. So one pass gives the number of
tokens of every prefix. How many tokens a truncated text has, or how
much text fits a budget, is read off without encoding again.

Defined results: a null or empty text has no tokens; repeated rows are
counted each; new columns replace input columns of the same name.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from .byte_pairs import PIECE, BytePairs, Memo, chunks
from .per_text import map_texts

# White space before a word, whose last character opens the word's piece.
RUN_BEFORE_WORD = regex.compile(r"\s{2,}(?=\S)")
# Contractions are pieces only when complete: a part is an apostrophe and a letter.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Token counts of all prefixes, as one signed step per character."""

    def __init__(self, path: str):
        self.bpe = BytePairs(path)
        self.parts = {merged: (left, right, rank) for (left, right), (rank, merged) in self.bpe.merges.items()}
        self.tokens = ahocorasick.Automaton()
        for token, i in self.bpe.vocab.items():
            self.tokens.add_word(token.decode("latin-1"), (len(token), i))
        self.tokens.make_automaton()
        self.fits = Memo(self._fits, 1_000_000)
        self.pieces = Memo(self._piece, 600_000)
        self.later = Memo(lambda chunk: self._chunk(" " + chunk), 800_000)
        self.run_extra = Memo(self._run_extra)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge while ``token`` was built, each with the rank that ended it."""
        out, ended = [(token, float("inf"))], 0.0
        while token in self.parts:
            ended = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, ended))
        return out

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens stay apart when their joint text is encoded."""
        right = self._edge(pair[1], 0)
        for a, a_ended in self._edge(pair[0], 1):
            for b, b_ended in right:
                merge = self.bpe.merges.get((a, b))
                if merge and merge[0] < a_ended and merge[0] <= b_ended:
                    return False
        return True

    def prefix_counts(self, data: bytes) -> list[int]:
        """Number of tokens of every byte prefix of one piece."""
        fits, last, counts = self.fits, [-1] * (len(data) + 1), [0] * (len(data) + 1)
        for end, (size, token) in self.tokens.iter(data.decode("latin-1")):
            end += 1
            if not counts[end]:
                start = end - size
                if start == 0 or fits[last[start], token]:
                    last[end] = token
                    counts[end] = counts[start] + 1
        return counts

    def _piece(self, piece: str) -> bytes:
        if piece in LONG_CONTRACTIONS:
            counts = [0, 1, 2, self.prefix_counts(piece.encode())[-1]]
        else:
            counts = self.prefix_counts(piece.encode())
            if not piece.isascii():
                ends = np.cumsum([0, *(len(c.encode()) for c in piece)])
                counts = [counts[i] for i in ends]
        return bytes([(b - a) & 255 for a, b in pairwise(counts)])

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(chunk)))

    def _run_extra(self, run: str) -> int:
        """Tokens of a whole white-space run beyond those of its two pieces."""
        total = lambda s: self.prefix_counts(s.encode())[-1]
        return total(run) - total(run[:-1]) - total(run[-1])

    def _plain(self, text: str) -> np.ndarray:
        first, rest = chunks(text)
        steps = np.frombuffer(self._chunk(first) + b"".join(map(self.later.__getitem__, rest)), np.int8)
        runs = list(RUN_BEFORE_WORD.finditer(text))
        if runs:
            steps = steps.copy()
            for run in runs:
                extra = self.run_extra[run[0]]
                steps[run.end() - 1] += extra
                steps[run.end()] -= extra
        return steps

    def steps(self, text: str) -> np.ndarray:
        """How the token count changes with each character of the text."""
        out = []
        for plain, added in self.bpe.segments(text):
            if added is None:
                out.append(self._plain(plain))
            else:  # parts of an added token are ordinary text; the whole is one token
                steps = self._plain(plain + added).copy()
                steps[-1] += 1 - int(steps[len(plain) :].sum(dtype=np.int64))
                out.append(steps)
        return out[0] if len(out) == 1 else np.concatenate(out)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One per file and Python worker, with its cache."""
    return PrefixCounter(path)


def count_tokens(
    df: DataFrame,
    tokenizer: str,
    text: str = "text",
    keep: list[str] | None = None,
    budget: int = 512,
    store_prefixes: bool = True,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``fit_chars`` and, if stored, ``prefix_steps``.

    ``fit_chars`` is the length of the longest prefix of at most ``budget``
    tokens. ``prefix_steps`` holds one signed byte a character; see
    ``tokens_of_prefix`` and ``longest_prefix``.
    """

    def start():
        steps_of = counter(tokenizer).steps

        def compute(texts: list[str]) -> list:
            columns: list[list] = [[], [], [], []]
            for t in texts:
                steps = steps_of(t)
                n = int(steps.sum(dtype=np.int64))
                row = (len(t.encode()), n, len(t) if n <= budget else longest_prefix(steps, budget), steps.tobytes() if store_prefixes else None)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            return columns if store_prefixes else columns[:3]

        return compute

    added = "n_bytes long, n_tokens long, fit_chars long" + ", prefix_steps binary" * store_prefixes
    return map_texts(df, text, keep, added, start)


def tokens_of_prefix(prefix_steps: bytes | np.ndarray, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters, from stored steps."""
    return int(np.frombuffer(prefix_steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(prefix_steps: bytes | np.ndarray, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens, from stored steps."""
    counts = np.cumsum(np.frombuffer(prefix_steps, np.int8), dtype=np.int32)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0
