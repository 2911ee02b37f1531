"""BPE encoding and decoding of whole texts through an index of pair occurrences.

The distinct pieces of a slice of texts are laid out as one chain of
tokens. An index maps each mergeable pair to all its positions; the ranks
that occur are applied in ascending order, each to all its positions at
once, and the index takes up the pairs that a merge creates. Pieces that
were merged before come from a bounded cache.

Defined results: a null or empty text has no ids and decodes to an empty
text; repeated rows are encoded each; new columns replace input columns
of the same name.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_pairs import PIECE, BytePairs, chunks
from .per_text import joined, map_texts

CACHE_LIMIT = 800_000


class PairIndexCodec:
    """Encode many texts together; decode ids."""

    def __init__(self, path: str):
        self.bpe = BytePairs(path)
        pairs = np.array(list(self.bpe.merges), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]  # the value behind a key is its rank
        self.merged = np.array([m for _, m in self.bpe.merges.values()], np.int64)
        self.base = np.array([self.bpe.vocab[bytes([b])] for b in range(256)], np.int64)
        # Texts with a space that does not simply open the next word, or with an added token.
        self.odd = "|".join([r" (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)", *map(re.escape, self.bpe.added)])
        self.cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merge_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        data = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        token = self.base[np.frombuffer(b"".join(data), np.uint8)]
        n = len(token)
        ends = np.cumsum(sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = n  # no pair crosses the border of a piece
        before[ends - sizes] = -1
        alive = np.ones(n, bool)
        occurrences: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[after[at] < n]
            ranks = self._ranks(token[at], token[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else []
            for rank, places in zip(ranks[starts].tolist() if len(ranks) else (), np.split(at, starts[1:]), strict=False):
                if rank not in occurrences:
                    occurrences[rank] = []
                    heapq.heappush(active, rank)
                occurrences[rank].append(places)

        pairs = list(self.bpe.merges)
        index(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            left, right = pairs[rank]
            at = np.sort(np.concatenate(occurrences.pop(rank)))
            at = at[np.r_[True, at[1:] != at[:-1]]]
            at = at[alive[at] & (token[at] == left)]
            at = at[after[at] < n]
            at = at[token[after[at]] == right]
            if left == right and len(at) > 1:  # in a row of equal tokens, every other pair merges
                joined = np.r_[False, after[at[:-1]] == at[1:]]
                start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at] = self.merged[rank]
            alive[gone] = False
            follow = after[gone]
            after[at] = follow
            inner = follow < n
            before[follow[inner]] = at[inner]
            previous = before[at]
            index(np.concatenate([at, previous[previous >= 0]]))
        flat = token[alive].astype("<u4").tobytes()
        stops = 4 * np.cumsum(alive)[ends - 1] if n else np.zeros(0, int)
        stops = stops.tolist()
        return [flat[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, cut into pieces; chunks met before come from the cache."""
        missing = list({c for c in chunks if c not in self.cache})
        if len(self.cache) + len(missing) > CACHE_LIMIT:
            self.cache = {c: self.cache[c] for c in chunks if c in self.cache}
        new = [PIECE.findall(c) for c in missing]
        pieces = list(set(chain.from_iterable(new)))
        ids = dict(zip(pieces, self.merge_pieces(pieces), strict=True)) if pieces else {}
        self.cache.update((c, b"".join(map(ids.__getitem__, group))) for c, group in zip(missing, new, strict=True))
        return list(map(self.cache.__getitem__, chunks))

    def _cut(self, text: str) -> Iterator[tuple[list[str], bytes]]:
        """Chunks of any text, each run of them with the added token that follows."""
        for plain, added in self.bpe.segments(text):
            first, rest = chunks(plain)
            yield [first, *(" " + c for c in rest)], b"" if added is None else self.bpe.added[added].to_bytes(4, "little")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers.

        Most texts have single spaces between words and no added tokens.
        They are cut at the spaces, all at once; the others one by one.
        """
        column = pa.array(texts, pa.string())
        words = pc.split_pattern(column, " ")
        coded = words.flatten().dictionary_encode()
        borders = np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]
        order = coded.indices.to_numpy().copy()
        firsts = coded.dictionary.take(pa.array(order[borders[:-1]])).to_pylist()
        order[borders[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        ids = self._chunk_ids([*(" " + c for c in coded.dictionary.to_pylist()), *firsts])
        out = joined(pa.array(ids, pa.large_binary()), order, borders)
        odd = np.flatnonzero(pc.match_substring_regex(column, self.odd).to_numpy(zero_copy_only=False)).tolist()
        cut = [list(self._cut(texts[i])) for i in odd]
        ids = iter(self._chunk_ids([c for row in cut for group, _ in row for c in group]))
        for i, row in zip(odd, cut, strict=True):
            out[i] = b"".join(b"".join(islice(ids, len(group))) + added for group, added in row)
        return out


@lru_cache(maxsize=2)
def codec(path: str) -> PairIndexCodec:
    """One per file and Python worker, with its cache."""
    return PairIndexCodec(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.LargeBinaryArray:
    """The bytes that each id stands for; all that decoding needs."""
    bpe = BytePairs(path)
    bytes_of = [b""] * (1 + max(*bpe.vocab.values(), *bpe.added.values()))
    for token, i in chain(bpe.vocab.items(), ((t.encode(), i) for t, i in bpe.added.items())):
        bytes_of[i] = token
    return pa.array(bytes_of, pa.large_binary())


def decode(ids: bytes, tokens: pa.LargeBinaryArray) -> str:
    """The text of ids; bytes that are no UTF-8 become replacement characters."""
    order = np.frombuffer(ids, "<u4")
    return joined(tokens, order, np.array([0, len(order)]))[0].decode("utf-8", "replace")


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, read_back: bool = False) -> DataFrame:
    """Add ``token_ids``, the ids of each text as little-endian 32-bit integers, and ``n_tokens``.

    With ``read_back``, also ``decoded``, the text that the ids give, without a second pass.
    """

    def start():
        encode, tokens = codec(tokenizer).encode, token_bytes(tokenizer)

        def compute(texts: list[str]) -> list:
            ids = encode(texts)
            columns = [ids, [len(i) // 4 for i in ids]]
            return [*columns, [decode(i, tokens) for i in ids]] if read_back else columns

        return compute

    return map_texts(df, text, keep, "token_ids binary, n_tokens long" + ", decoded string" * read_back, start)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of ``ids``; null ids give an empty text."""
    @F.pandas_udf("string")
    def decoded(column):
        tokens = token_bytes(tokenizer)
        return column.map(lambda x: decode(x or b"", tokens))

    return df.withColumn("decoded", decoded(F.col(ids)))
