"""Quality rules: fixed limits first, then robust multivariate outliers.

Each text becomes a vector of transformed statistics: length, word
length, signs, symbols, capitals, repeated lines and repeated words. For
every language and source, a minimum-covariance-determinant estimate
describes the bulk of its documents, and a document far from it in
Mahalanobis distance is rejected.

All documents count. To keep any group small, however many rows it has,
documents are first summed up in cells of a fixed grid, each with its
exact count, sums and products; the concentration steps choose among
cells. Groups of few documents use the estimate of their language, or
else of the corpus.

Defined results: a null or empty text has no words and fails the word
limit; null languages and sources form groups of their own; repeated rows
are judged alike.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .per_text import map_texts
from .stored import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED = 50, 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_signs", "n_capitals")

# Least spread of each statistic in vector(): what smaller groups differ by without meaning.
LEAST_SPREAD = (0.6, 0.08, 0.08, 0.035, 0.08, 0.15, 0.12)
CELLS = 12  # grid cells on each side of zero, a least spread wide
KEPT_SHARE = 0.75  # documents that the estimate rests on
MIN_GROUP = 100
MAX_DISTANCE = 7.5


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    words = WORD.findall(text)
    n = len(words)
    repeated = 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) < len(windows):
        often = {w for w, times in Counter(windows).items() if times > 1}
        covered = 0  # the first word not yet counted
        for i, window in enumerate(windows):
            if window in often:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if WORD.search(line)] if "\n" in text else [text] * bool(n)
    joined = "".join(words)
    letters = sum(map(len, re.findall(r"[^\W_]+", joined)))
    capitals = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", joined))
    symbols = sum(map(text.count, SYMBOLS))
    return n, len(joined), symbols, len(lines) - len(set(lines)), repeated, len(lines), len(joined) - letters, capitals


def vector() -> list[Column]:
    """Transformed statistics of a document that has words."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        F.log(words),
        F.log(chars / words),
        F.sqrt(F.col("n_signs") / chars),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_capitals") / chars),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def concentrate(count: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse scatter of the densest share of the documents in some cells."""
    d = sums.shape[1]
    means = sums / count[:, None]
    by_value = np.argsort(means, axis=0)
    half = count.sum() / 2
    centre = np.array([means[order, j][np.searchsorted(np.cumsum(count[order]), half)] for j, order in enumerate(by_value.T)])
    floor = np.diag(np.square(LEAST_SPREAD))
    inverse, chosen = np.linalg.inv(floor), None
    for _ in range(50):
        away = means - centre
        distance = np.einsum("ij,jk,ik->i", away, inverse, away)
        order = np.argsort(distance, kind="stable")
        nearest = np.sort(order[: 1 + np.searchsorted(np.cumsum(count[order]), KEPT_SHARE * count.sum())])
        if chosen is not None and np.array_equal(chosen, nearest):
            break
        chosen = nearest
        n = count[chosen].sum()
        centre = sums[chosen].sum(axis=0) / n
        scatter = products[chosen].sum(axis=0).reshape(d, d) / n - np.outer(centre, centre)
        inverse = np.linalg.inv(scatter + floor)
    return centre, inverse


def summed_cells(stats: DataFrame) -> DataFrame:
    """Count, sums and products of each grid cell, once for each group: ``lang, source``, null for all sources, or all languages too."""
    values = vector()
    d = len(values)
    cells = [F.greatest(F.least(F.floor(v / s), F.lit(CELLS)), F.lit(-CELLS)).alias(f"c{i}") for i, (v, s) in enumerate(zip(values, LEAST_SPREAD, strict=True))]
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(values)]
    products = [F.sum(values[i] * values[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    summed = stats.groupBy("lang", "source", *cells).agg(F.count("*").alias("n"), *sums, *products)
    everything = F.lit(None).cast("string")
    levels = F.array(F.struct("lang", "source"), F.struct("lang", everything.alias("source")), F.struct(everything.alias("lang"), everything.alias("source")))
    leveled = summed.withColumn("of", F.explode(levels)).select(F.col("of.lang").alias("lang"), F.col("of.source").alias("source"), *summed.columns[2:])
    keys = leveled.columns[: 2 + d]
    return leveled.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in leveled.columns[2 + d :]))


def group_estimates(stats: DataFrame) -> DataFrame:
    """``lang, source, n, centre, inverse``; null for all sources, or all languages too."""
    d = len(LEAST_SPREAD)

    def estimate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        full = np.empty((len(rows), d, d))
        for i in range(d):
            for j in range(i, d):
                full[:, i, j] = full[:, j, i] = rows[f"p{i}_{j}"]
        centre, inverse = concentrate(rows["n"].to_numpy(float), rows[[f"s{i}" for i in range(d)]].to_numpy(float), full.reshape(len(rows), -1))
        return pd.DataFrame({"lang": [key[0]], "source": [key[1]], "n": [rows["n"].sum()], "centre": [centre], "inverse": [inverse.ravel()]})

    return summed_cells(stats).drop(*(f"c{i}" for i in range(d))).groupBy("lang", "source").applyInPandas(estimate, "lang string, source string, n long, centre array<double>, inverse array<double>")


def judge_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None, read_twice: bool = False) -> DataFrame:
    """Add the statistics, ``base_failed``, ``distance`` and ``kept`` to the columns ``keep``.

    ``docs`` has ``lang`` and ``source``. Texts are read once, and their
    statistics stored in the shared folder together with ``keep``. Where
    ``keep`` is large, ``read_twice`` saves that space for a second reading.
    """
    added = ", ".join(f"{c} long" for c in COUNTS)
    named = docs.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})
    keep = keep if keep is not None else [c for c in docs.columns if c != text]

    def start():
        return lambda texts: list(zip(*map(text_statistics, texts), strict=True)) if texts else [[] for _ in COUNTS]

    count = lambda carried: map_texts(named, text, [*carried, "_lang", "_source"], added, start)
    counted = count(keep) if read_twice else stored(count(keep), "text-statistics")
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    stats = counted.withColumn("base_failed", base_failed)
    judged = (count([]) if read_twice else counted).where(~base_failed).select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), *COUNTS)
    estimates = stored(group_estimates(judged), "quality-estimates")
    out = stats
    for level, columns in enumerate((["_lang", "_source"], ["_lang"])):
        known = estimates.where(F.col("lang").isNotNull() & (F.col("source").isNotNull() == (level == 0)) & (F.col("n") >= MIN_GROUP))
        out = out.join(known.select(*(F.col(c[1:]).alias(c) for c in columns), F.struct("centre", "inverse").alias(f"_estimate{level}")), columns, "left")
    corpus = estimates.where(F.col("lang").isNull()).first()
    doubles = lambda name: F.array(*map(F.lit, corpus[name])) if corpus else F.lit(None).cast("array<double>")
    best = F.coalesce("_estimate0", "_estimate1", F.struct(doubles("centre").alias("centre"), doubles("inverse").alias("inverse")))
    away = [v - best["centre"][i] for i, v in enumerate(vector())]
    d = len(away)
    squared = reduce(add, (away[i] * away[j] * best["inverse"][i * d + j] for i in range(d) for j in range(d)))
    return (
        out.withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(F.greatest(squared, F.lit(0.0)))))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
        .drop("_lang", "_source", "_estimate0", "_estimate1")
    )
