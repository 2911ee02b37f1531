"""Language identification by character language models.

One interpolated Kneser-Ney model per language is learnt from labelled
documents. Its n-grams lie packed in sorted arrays beside their
probabilities. A text gets the language whose model gives it the lowest
cross-entropy per character. The score is calibrated on labelled
documents that the models did not see, as is the cross-entropy beyond
which a text counts as no known language (``known`` is false).

Models are fitted on about ``DOCS_PER_LANGUAGE`` whole documents of each
language, picked by a hash of their id. Contexts do not reach beyond a
word, so each distinct word is scored once.

Defined results: a null text, or one without letters, is ``und`` with
score 0, as is every text if there are no labelled documents; ties go to
the first language in alphabetical order; repeated rows are scored alike.
"""

from __future__ import annotations

import uuid

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .per_text import map_texts

DOCS_PER_LANGUAGE = 600
CHECKED_PER_LANGUAGE = 150
ORDER = 4
BITS = 12  # of a packed character: 4 characters to a 64-bit integer
DISCOUNT = 0.75
LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"


def positions(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each word and its end, the last ORDER characters packed; and the word's number."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    text = "\0".join(words) + "\0"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = np.where(codes == 0, 1, 2 + codes % ((1 << BITS) - 2)).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    grams = codes.copy()
    for back in range(1, ORDER):
        inside = np.zeros(len(codes), bool)
        inside[back:] = word[back:] == word[:-back]
        earlier = np.zeros_like(codes)
        earlier[back:] = codes[:-back]
        grams |= np.where(inside, earlier, 0).astype(np.uint64) << np.uint64(BITS * back)
    return grams, word


def low(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` characters of packed n-grams."""
    return grams & np.uint64((1 << BITS * size) - 1)


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language, in sorted arrays."""

    def __init__(self, words: list[str], counts: np.ndarray):
        grams, word = positions(words)
        keys, at = np.unique(grams, return_inverse=True)
        count = np.bincount(at, weights=counts[word])
        levels = [(keys, count)]
        for size in range(ORDER - 1, 0, -1):  # lower orders count the different characters before
            keys, count = np.unique(low(levels[-1][0], size), return_counts=True)
            levels.append((keys, count.astype(float)))
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.floor = -np.log(1 << BITS)
        for keys, count in reversed(levels):
            history, of = np.unique(keys >> np.uint64(BITS), return_inverse=True)
            total = np.bincount(of, weights=count)
            spare = DISCOUNT * np.bincount(of) / total
            size = len(self.tables)
            shorter = np.exp(self.log_probability(low(keys, size), size))
            chance = np.maximum(count - DISCOUNT, 0) / total[of] + spare[of] * shorter
            self.tables.append((keys, np.log(chance), history, np.log(spare)))

    def log_probability(self, grams: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Of the last character of each n-gram, given the ones before."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for level in range(size, 0, -1):
            keys, chances, histories, spares = self.tables[level - 1]
            wanted = low(grams[left], level)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            seen = keys[at] == wanted
            out[left[seen]] += chances[at[seen]]
            left, wanted = left[~seen], wanted[~seen]
            past = wanted >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(histories, past), len(histories) - 1)
            out[left] += np.where(histories[at] == past, spares[at], 0)
        out[left] += self.floor
        return out


class LanguageModels:
    """All languages with their calibration."""

    def __init__(self, words: dict[str, dict[str, int]]):
        self.languages = sorted(words)
        self.models = [CharacterModel(list(words[x]), np.array(list(words[x].values()), float)) for x in self.languages]
        self.sharpness, self.limit = 10.0, float("inf")
        self.key = uuid.uuid4().hex

    def calibrate(self, entropies: np.ndarray, languages: list[str]) -> None:
        """Fit the score and the limit for unknown languages to texts that the models did not see."""
        right = np.array([self.languages.index(x) for x in languages])
        rows = np.arange(len(right))
        loss = lambda s: -np.log(np.maximum(self.chances(entropies, s)[rows, right], 1e-12)).mean()
        self.sharpness = min((1, 2, 4, 8, 16, 32, 64), key=loss)
        self.limit = float(np.quantile(entropies[rows, right], 0.999) + entropies[rows, right].std())

    def chances(self, entropies: np.ndarray, sharpness: float) -> np.ndarray:
        weight = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return weight / weight.sum(axis=1, keepdims=True)


class Scorer:
    """Cross-entropies of texts; each distinct word is scored once and kept."""

    def __init__(self, models: LanguageModels, limit: int = 400_000):
        self.models, self.limit = models, limit
        self.rows: dict[str, int] = {}
        self.table = np.zeros((0, len(models.languages) + 1), np.float32)

    def _learn(self, words: list[str]) -> None:
        letters = [" ".join(LETTERS.findall(w.lower())) for w in words]
        grams, word = positions(letters)
        new = np.empty((len(words), self.table.shape[1]), np.float32)
        for column, model in enumerate(self.models.models):
            new[:, column] = np.bincount(word, weights=-model.log_probability(grams), minlength=len(words))
        new[:, -1] = [len(x) + 1 if x else 0 for x in letters]
        new[new[:, -1] == 0] = 0
        self.rows.update(zip(words, range(len(self.table), len(self.table) + len(words)), strict=True))
        self.table = np.concatenate([self.table, new])

    def entropies(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language; not a number without letters."""
        words = [t.split() for t in texts]
        wanted = set().union(*words)
        missing = list(wanted.difference(self.rows))
        if len(self.rows) + len(missing) > self.limit:
            self.rows, self.table, missing = {}, self.table[:0], list(wanted)
            self.limit = max(self.limit, len(missing))
        if missing:
            self._learn(missing)
        get = self.rows.__getitem__
        sums = np.array([self.table[list(map(get, w))].sum(axis=0, dtype=np.float64) if w else np.zeros(self.table.shape[1]) for w in words])
        with np.errstate(invalid="ignore", divide="ignore"):
            return sums[:, :-1] / sums[:, -1:]


SCORERS: dict[str, Scorer] = {}


def scorer(models: LanguageModels) -> Scorer:
    """One per Python worker, with its words."""
    if models.key not in SCORERS:
        SCORERS.clear()
        SCORERS[models.key] = Scorer(models)
    return SCORERS[models.key]


def labelled_sample(docs: DataFrame, counts: dict[str, int], size: int, part: int, doc_id: str, lang: str) -> DataFrame:
    """About ``size`` documents of each language; different parts share none."""
    scale = 1_000_000
    rates = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(scale // 2, scale * size // n))))
    place = F.pmod(F.xxhash64(doc_id), F.lit(scale))
    rate = rates[F.col(lang)]
    return docs.where(place < rate if part == 0 else (place >= scale // 2) & (place < scale // 2 + rate))


def train(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lang: str = "lang") -> LanguageModels | None:
    """Models of all languages among the labelled ``docs``; None without any."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[lang]: r["count"] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return None
    words = F.explode(F.split(F.lower(F.regexp_replace(text, r"[^\p{L}]+", " ")), " ")).alias("word")
    found: dict[str, dict[str, int]] = {}
    for part in (0, 1):  # few documents: the first part may hold none of a language
        if set(found) != set(counts):
            for r in labelled_sample(labelled, counts, DOCS_PER_LANGUAGE, part, doc_id, lang).select(lang, words).where("word != ''").groupBy(lang, "word").count().collect():
                found.setdefault(r[0], {})[r[1]] = r[2]
    models = LanguageModels(found)
    checked = labelled_sample(labelled, counts, CHECKED_PER_LANGUAGE, 1, doc_id, lang).where(F.col(lang).isin(models.languages))
    rows = cross_entropies(checked, models, text, [lang]).collect()
    if rows:
        models.calibrate(np.array([r["entropies"] for r in rows]), [r[lang] for r in rows])
    return models


def cross_entropies(docs: DataFrame, models: LanguageModels, text: str, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return map_texts(docs, text, keep, "entropies array<double>", lambda: lambda texts: [list(scorer(shared.value).entropies(texts))])


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known`` to the columns ``keep``."""
    if models is None:
        kept = docs if keep is None else docs.select(*keep)
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "known": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start():
        def compute(texts: list[str]) -> list:
            known = shared.value
            entropies = scorer(known).entropies(texts)
            found = ~np.isnan(entropies[:, 0])
            entropies = np.where(found[:, None], entropies, 0.0)
            best = entropies.argmin(axis=1)
            score = np.where(found, known.chances(entropies, known.sharpness).max(axis=1), 0.0)
            names = [known.languages[b] if f else UNKNOWN for b, f in zip(best, found, strict=True)]
            return [names, score.tolist(), (found & (entropies.min(axis=1) <= known.limit)).tolist()]

        return compute

    return map_texts(docs, text, keep, "lang_pred string, score double, known boolean", start)
