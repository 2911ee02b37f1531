"""What a byte-level BPE tokenizer file says, and how it cuts a text into pieces.

The file is a ``tokenizers`` JSON file with a BPE model, byte-level
pre-tokenizing and added tokens. Pieces are merged independently of each
other, so results can be kept per piece.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import regex

# The split rule of byte-level BPE: contractions, letters, digits, other signs, white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space that does not simply open the next word.
LOOSE_SPACE = regex.compile(r" (?=\s|$)")


class Memo(dict):
    """A bounded cache that computes missing values and starts afresh when full."""

    def __init__(self, make: Callable, limit: int = 300_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Vocabulary, merge ranks and added tokens of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        self.vocab = {bytes(map(alphabet.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if all(c in alphabet for c in token)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.added:
            self.vocab.pop(text.encode(), None)
        # (left id, right id) -> (rank, merged id), in rank order
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(map(alphabet.__getitem__, part)) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[self.vocab[left], self.vocab[right]] = (rank, self.vocab[left + right])
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None

    def segments(self, text: str) -> Iterator[tuple[str, str | None]]:
        """Ordinary text and the added token that ends it (None at the end of the text)."""
        start = 0
        for found in self.added_pattern.finditer(text) if self.added_pattern else ():
            yield text[start : found.start()], found[0]
            start = found.end()
        yield text[start:], None


def chunks(text: str) -> tuple[str, list[str]]:
    """Cut at spaces that open a word: the first chunk, then the others without that space.

    No piece crosses such a cut. Texts with other spaces are cut into
    pieces instead, where a piece without its own space joins the chunk before.
    """
    if not LOOSE_SPACE.search(text):
        first, *rest = text.split(" ")
        return first, rest
    out: list[str] = [""]
    for piece in PIECE.findall(text):
        if piece[0] == " " and not piece.isspace():
            out.append(piece[1:])
        else:
            out[-1] += piece
    return out[0], out[1:]
