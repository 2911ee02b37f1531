"""Find secrets in texts: fixed patterns, and a convolutional network for what they miss.

The patterns cover assignments to a name like ``password``, access key
ids and long hexadecimal strings. Other strings that could be keys are
candidates: a small character network in numpy reads each with its
surroundings. It is trained on labelled findings, which are what the
patterns find in a bounded number of rows, against ordinary words and
numbers of the same rows. Its output is calibrated on findings that it
did not see, and the threshold is the highest that still finds nearly all
of them, whatever precision that gives; the network states it.

Defined results: a null or empty text has no spans; spans of the patterns
always stay; repeated rows give equal spans; without any labelled finding
only the patterns work.
"""

from __future__ import annotations

import re
from string import ascii_letters

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .per_text import map_texts

KINDS = ("assign", "access", "hex", "model")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Access keys, hexadecimal strings and candidates all lie within such runs.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ORDINARY = re.compile(r"\S{6,}")

WIDTH, BEFORE = 64, 12  # characters that the network reads, and how many of them stand before the candidate
KERNEL, FILTERS, SIGNS = 5, 24, 8
FINDINGS = 600  # labelled findings of each label that it is trained on
RECALL = 0.98

Span = tuple[int, int, int]  # start, place in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in RUN.finditer(text):
        at = run.start()
        spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run[0])]
        spans += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run[0])]
    return sorted(spans)


def candidates(text: str, found: list[Span]) -> list[Span]:
    """Runs with both letters and digits that no pattern found."""
    runs = ((m.start(), 3, m.end()) for m in RUN.finditer(text) if sum(map(str.isdigit, m[0])) >= 2 and re.search("[A-Za-z]", m[0]))
    return [r for r in runs if all(r[2] <= s[0] or s[2] <= r[0] for s in found)]


def surroundings(text: str, span: Span) -> str:
    """WIDTH characters around the start of a candidate, spaces beyond the text."""
    start = span[0] - BEFORE
    return (" " * -start + text[max(start, 0) : start + WIDTH]).ljust(WIDTH)


class CharacterNetwork:
    """One convolution over character vectors, the maximum of each filter, one output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rng = rng
        self.weights = {
            "signs": rng.normal(0, 0.5, (128, SIGNS)),
            "filters": rng.normal(0, (KERNEL * SIGNS) ** -0.5, (KERNEL * SIGNS, FILTERS)),
            "bias": np.zeros(FILTERS),
            "out": rng.normal(0, FILTERS**-0.5, FILTERS),
            "shift": np.zeros(1),
        }
        self.scale, self.offset, self.threshold = 1.0, 0.0, 1.0
        self.precision = 1.0  # share of secrets among what the threshold lets through, on unseen findings

    def _forward(self, codes: np.ndarray) -> tuple:
        w = self.weights
        windows = np.lib.stride_tricks.sliding_window_view(codes, KERNEL, axis=1)
        read = w["signs"][windows].reshape(*windows.shape[:2], -1)
        hidden = np.maximum(read @ w["filters"] + w["bias"], 0)
        place = hidden.argmax(axis=1)
        top = np.take_along_axis(hidden, place[:, None], axis=1)[:, 0]
        return windows, read, place, top, top @ w["out"] + w["shift"]

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 30, size: int = 64, rate: float = 0.01) -> None:
        """Logistic loss, Adam."""
        w = self.weights
        mean, square, step = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2)), None, 0
        mean, square = mean
        for _ in range(epochs):
            order = self.rng.permutation(len(codes))
            for batch in np.array_split(order, max(1, len(order) // size)):
                windows, read, place, top, score = self._forward(codes[batch])
                error = (1 / (1 + np.exp(-score)) - labels[batch]) / len(batch)
                into = (error[:, None] * w["out"]) * (top > 0)
                rows = np.arange(len(batch))[:, None]
                seen = read[rows, place]  # what each filter read where it was largest
                signs = np.zeros_like(w["signs"])
                back = into[:, :, None] * w["filters"].T
                np.add.at(signs, windows[rows, place].ravel(), back.reshape(-1, SIGNS))
                slopes = {"signs": signs, "filters": np.einsum("bf,bfk->kf", into, seen), "bias": into.sum(axis=0), "out": error @ top, "shift": error.sum(keepdims=True)}
                step += 1
                for k, g in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray) -> None:
        """Scale scores to probabilities; then the highest threshold that keeps the recall."""
        score = self._forward(codes)[-1]
        goal = (labels * labels.sum() + labels + (1 - labels)) / np.where(labels == 1, labels.sum() + 2, (1 - labels).sum() + 2)
        for _ in range(500):
            error = 1 / (1 + np.exp(-(self.scale * score + self.offset))) - goal
            self.scale -= 0.05 * float((error * score).mean())
            self.offset -= 0.05 * float(error.mean())
        chances = self.probabilities(codes)
        self.threshold = float(np.quantile(chances[labels == 1], 1 - RECALL, method="lower"))
        self.precision = float(labels[chances >= self.threshold].mean())

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self._forward(codes)[-1] + self.offset)))


def character_codes(windows: list[str]) -> np.ndarray:
    """ASCII codes; all other characters share one."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(-1, WIDTH)
    return np.where(codes < 127, codes, 127).astype(np.int64)


def reworded(secret: str) -> str:
    """The same digits between letters of both cases, so that keys of any alphabet look alike."""
    return "".join(ascii_letters[(7 * ord(c) + 31 * i) % 52] if c.isalpha() else c for i, c in enumerate(secret))


def labelled_findings(text: str) -> list[tuple[str, int]]:
    """Surroundings of the secrets in a text, as they stand and reworded, and of one ordinary word."""
    spans = pattern_spans(text)
    out = []
    for start, kind, end in spans:
        if kind == 0:
            start = ASSIGN.match(text, start).start(2)
        around = surroundings(text, (start, kind, end))
        end = min(BEFORE + end - start, WIDTH)
        out += [(around, 1), (" " * BEFORE + reworded(around[BEFORE:end]) + around[end:], 1)]
    words = [m for m in ORDINARY.finditer(text) if all(m.end() <= s[0] or s[2] <= m.start() for s in spans)]
    with_digits = [m for m in words if re.search(r"\d", m[0])]
    out += [(surroundings(text, (m.start(), 3, m.end())), 0) for m in [*with_digits[:3], *words[len(words) // 2 :][:1]]]
    return out


def train(docs: DataFrame, text: str = "text") -> CharacterNetwork | None:
    """A network for ``docs``; None if they hold too few secrets to learn from."""

    def start():
        def compute(texts: list[str]) -> list:
            return [[[{"around": a, "label": y} for a, y in labelled_findings(t)] for t in texts]]

        return compute

    found = map_texts(docs, text, [], "findings array<struct<around string, label int>>", start).select(F.inline("findings"))
    rows = [r for label in (0, 1) for r in found.where(F.col("label") == label).limit(FINDINGS).collect()]
    labels = np.array([r["label"] for r in rows], float)
    if min(labels.sum(), len(labels) - labels.sum()) < 20:
        return None
    codes = character_codes([r["around"] for r in rows])
    unseen = np.arange(len(rows)) // 2 % 5 == 0  # both views of a finding stay together
    network = CharacterNetwork()
    network.fit(codes[~unseen], labels[~unseen])
    network.calibrate(codes[unseen], labels[unseen])
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` in code points, ordered by start and kind."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        def compute(texts: list[str]) -> list:
            spans = [pattern_spans(t) for t in texts]
            if shared.value:
                more = [(i, c) for i, t in enumerate(texts) for c in candidates(t, spans[i])]
                if more:
                    chances = shared.value.probabilities(character_codes([surroundings(texts[i], c) for i, c in more]))
                    for (i, c), chance in zip(more, chances, strict=True):
                        if chance >= shared.value.threshold:
                            spans[i].append(c)
            return [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]]

        return compute

    return map_texts(docs, text, keep, "secrets array<struct<kind string, start long, end long>>", start)


def redact(docs: DataFrame, network: CharacterNetwork | None, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by ``mark``; all rows and columns stay."""
    found = find_secrets(docs, network, text, keep=docs.columns)
    spans = F.col("secrets")
    # Overlapping spans are cut where the one before ends.
    pieces = F.aggregate(
        spans,
        F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(done["out"], F.col(text).substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mark)))
            .otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        ),
        lambda done: F.concat(done["out"], F.col(text).substr((done["at"] + 1).cast("int"), F.char_length(text))),
    )
    return found.withColumn(text, F.when(F.size(spans) > 0, pieces).otherwise(F.col(text))).select(*docs.columns)
