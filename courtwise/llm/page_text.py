"""Extract the main text of web pages with a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block is described
by its tag path (tags, classes and ids of all open elements), by hashed
words and by its length and share of links. A bidirectional LSTM in numpy
reads the whole sequence in both directions and labels every block, so a
block is judged by what stands around it.

The labeller is trained on a bounded number of pages whose markup names
the article, and on the same blocks set in other layouts: other
containers, and notices, forms and reader comments inside the article.

Defined results: a null or empty page, and one without article text, gives
an empty text; unclosed elements end with their parent, but a script, style
or text field without an end runs to the end of the page, as in browsers;
repeated rows give equal texts.
"""

from __future__ import annotations

import re
from html import unescape
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .per_text import map_texts

TRAINING_PAGES = 160
PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 24, 24
WIDTH = PATH_SLOTS + WORD_SLOTS + 3

# Elements whose content is no text of the page, each with what ends it.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "svg", "textarea", "select")}
SKIPPED["title"] = re.compile(r"</title\s*>|(?=</head\b|<body\b)", re.I)
SAME_TAG = {tag: re.compile(rf"<(/?){tag}(?![\w:-])", re.I) for tag in SKIPPED}
PLAIN = {"script", "style", "textarea"}  # no markup inside
# A quote opens a value only behind an equals sign; elsewhere it is an ordinary character.
ATTRIBUTES = r"""((?>=\s*"[^"]*"|=\s*'[^']*'|=|[^>=]+)*+)>"""
OPENING = re.compile(ATTRIBUTES)
# Comments, starts of skipped elements, tags, declarations.
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(SKIPPED)})(?![\w:-])|<(/?)([a-zA-Z][\w:-]*){ATTRIBUTES}|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that a sibling of the same kind ends.
ENDED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

Block = tuple[tuple[str, ...], str, float]  # path, text, share of the text in links


def end_of_skipped(html: str, tag: str, at: int) -> int:
    """Where a skipped element ends whose attributes start at ``at``."""
    opening = OPENING.match(html, at)
    inside = opening.end() if opening else at
    if opening and opening[1].endswith("/"):
        following = SAME_TAG[tag].search(html, inside)
        if not following or not following[1]:  # closed by itself: no end tag belongs to it
            return inside
    end = SKIPPED[tag].search(html, inside)
    if end:
        return end.end()
    return len(html) if tag in PLAIN else inside


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks: list[Block] = []
    texts: list[str] = []
    path: tuple[str, ...] = ()
    linked = at = 0

    def close_block() -> None:
        nonlocal texts, linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            blocks.append((path, text, min(1.0, linked / len(text))))
        texts, linked = [], 0

    def add(text: str) -> None:
        nonlocal path, linked
        if text:
            if not texts or path == ():
                path = tuple(name for _, names in stack for name in names)
            texts.append(text)
            if any(tag == "a" for tag, _ in stack):
                linked += len(text)

    while found := MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        if found[1]:
            at = end_of_skipped(html, found[1].lower(), at)
            continue
        closing, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            texts.append("\n")
            continue
        if tag not in INLINE:
            close_block()
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and tag != "head" and not found[4].endswith("/"):  # a head may end without a tag
            if tag in ENDED_BY_NEXT:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE:
                        break
            names = " ".join(a or b or c for a, b, c in NAMED.findall(found[4])) if "=" in found[4] else ""
            stack.append((tag, (tag, *re.findall(r"[a-z]+", names.lower()))))
    add(html[at:])
    close_block()
    return blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, (path, text, linked) in zip(out, blocks, strict=True):
        for name in set(path):
            row[SLOTS[name]] = 1
        words = text.split(" ")
        row[PATH_SLOTS:-3] = np.bincount([WORD_SLOT[word] for word in words], minlength=WORD_SLOTS) / len(words)
        row[-3:] = np.log1p(len(text)) / 8, linked, text[-1] in ".!?:"
    return out


class Slots(dict):
    """The input that stands for each name or word, by its hash."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, name: str) -> int:
        if len(self) > 200_000:
            self.clear()
        slot = self[name] = crc32(name.encode()) % self.size
        return slot


SLOTS, WORD_SLOT = Slots(PATH_SLOTS), Slots(WORD_SLOTS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """An LSTM that reads sequences forwards; ``mask`` is 0 behind the end of each."""

    def __init__(self, rng: np.random.Generator):
        self.weights = [
            rng.normal(0, 0.1, (WIDTH, 4 * HIDDEN)).astype(np.float32),
            rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32),
            np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN),  # input, forget, output, new; remember at first
        ]

    def read(self, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        inner, again, bias = self.weights
        into = x @ inner + bias
        hidden = cell = np.zeros((len(x), HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(x.shape[1]):
            gates = into[:, t] + hidden @ again
            opened = sigmoid(gates[:, : 3 * HIDDEN])
            i, f, o = np.split(opened, 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            before = hidden, cell
            cell = (f * cell + i * new) * mask[:, t, None]
            bent = np.tanh(cell)
            hidden = o * bent
            out[:, t] = hidden
            if trace is not None:
                trace.append((*before, i, f, o, new, bent))
        return out

    def slopes(self, x: np.ndarray, mask: np.ndarray, trace: list, error: np.ndarray) -> list[np.ndarray]:
        """Back-propagation through time of the error of each output."""
        again = self.weights[1]
        gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        of_again = np.zeros_like(again)
        hidden_error = cell_error = np.zeros((len(x), HIDDEN), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            hidden, cell, i, f, o, new, bent = trace[t]
            e = error[:, t] + hidden_error
            c = (cell_error + e * o * (1 - bent**2)) * mask[:, t, None]
            gates[:, t] = np.concatenate([c * new * i * (1 - i), c * cell * f * (1 - f), e * bent * o * (1 - o), c * i * (1 - new**2)], axis=1)
            of_again += hidden.T @ gates[:, t]
            hidden_error, cell_error = gates[:, t] @ again.T, c * f
        return [np.einsum("btd,btg->dg", x, gates, optimize=True), of_again, gates.sum(axis=(0, 1))]


def reverse(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each sequence backwards, its padding still behind it."""
    steps = np.arange(x.shape[1])
    order = np.where(steps < sizes[:, None], sizes[:, None] - 1 - steps, steps)
    return np.take_along_axis(x, order[..., None], axis=1)


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(r) for r in rows])
    x = np.zeros((len(rows), sizes.max(), rows[0].shape[1]), np.float32)
    for to, row in zip(x, rows, strict=True):
        to[: len(row)] = row
    return x, sizes, (np.arange(x.shape[1]) < sizes[:, None]).astype(np.float32)


class BlockLabeller:
    """The chance of each block of a page to belong to its main text."""

    def __init__(self, seed: int = 5):
        self.rng = np.random.default_rng(seed)
        self.ways = Direction(self.rng), Direction(self.rng)
        self.out = [self.rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 10, size: int = 64, rate: float = 0.01) -> None:
        """Logistic loss on every block, Adam."""
        weights = [*self.ways[0].weights, *self.ways[1].weights, *self.out]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = self.rng.permutation(len(pages))
            for batch in np.array_split(order, max(1, len(pages) // size)):
                x, sizes, mask = padded([pages[i][0] for i in batch])
                y = padded([pages[i][1][:, None] for i in batch])[0][..., 0]
                back, traces = reverse(x, sizes), ([], [])
                states = np.concatenate([self.ways[0].read(x, mask, traces[0]), reverse(self.ways[1].read(back, mask, traces[1]), sizes)], axis=2)
                error = (sigmoid(states @ self.out[0] + self.out[1]) - y) * mask / mask.sum()
                into = error[..., None] * self.out[0]
                slopes = self.ways[0].slopes(x, mask, traces[0], into[..., :HIDDEN])
                slopes += self.ways[1].slopes(back, mask, traces[1], reverse(into[..., HIDDEN:], sizes))
                slopes += [np.einsum("bt,bth->h", error, states), error.sum(keepdims=True)[0]]
                step += 1
                for w, m, s, g in zip(weights, mean, square, slopes, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def chances(self, pages: list[np.ndarray], most: int = 20_000) -> list[np.ndarray]:
        """In groups of pages of similar length, so that padding stays small."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            group = order[-max(1, most // len(pages[order[-1]])) :]
            del order[-len(group) :]
            x, sizes, mask = padded([pages[i] for i in group])
            states = np.concatenate([self.ways[0].read(x, mask), reverse(self.ways[1].read(reverse(x, sizes), mask), sizes)], axis=2)
            chance = sigmoid(states @ self.out[0] + self.out[1])
            for i, row, n in zip(group, chance, sizes, strict=True):
                out[i] = row[:n]
        return out


# Containers of articles, and of what stands around or inside them, as tags, classes and ids.
ARTICLE_PATHS = ("article", "main", "main article", "div content", "div post body", "div article content", "section story", "div main text", "div entry content", "article section")
OTHER_PATHS = (
    "nav ul li a", "nav", "header", "header nav", "footer", "footer p", "aside", "aside p", "div sidebar", "div sidebar ul li a", "div menu", "div ad", "div ads", "div advert", "div advertisement", "div sponsored",
    "div banner", "div promo", "div cookie notice", "div cookie consent", "div notice", "div alert", "div popup", "form", "form label", "form button", "form p", "div newsletter", "div subscribe", "div search form",
    "div comments", "div comment p", "section comments div comment p", "ol comment list li", "ul comments li p", "div related", "div related ul li a", "div share", "div social", "div breadcrumb", "div copyright", "div widget", "div login",
)
FIRST_PATHS = tuple(p for p in OTHER_PATHS if re.search("nav|header|menu|banner|cookie|search|breadcrumb|login|ad$", p))


def labelled_pages(blocks: list[Block], rng: np.random.Generator, layouts: int = 4) -> list[tuple[np.ndarray, np.ndarray]]:
    """A page whose markup names its article, and its blocks in other layouts, as vectors and labels."""
    inside = [not {"article", "main"}.isdisjoint(path) for path, _, _ in blocks]
    if all(inside) or not any(inside):
        return []
    pages = [list(zip(blocks, inside, strict=True))]
    article, others = ([b for b, y in pages[0] if y == label] for label in (True, False))
    pick = lambda options: options[rng.integers(len(options))]

    for _ in range(layouts):
        page = ("html", "body", *pick(("", "div", "div page", "div wrapper", "div container")).split())
        home = (*page, *pick(ARTICLE_PATHS).split())

        def boilerplate(paths: tuple[str, ...], around: tuple[str, ...], most: int = 4) -> list[tuple[Block, bool]]:
            """A few blocks in one container; some have texts as long as an article's."""
            path = (*around, *pick(paths).split())
            texts = [pick(others if rng.random() < 0.6 else article)[1] for _ in range(rng.integers(1, most + 1))]
            return [((path, text, float(path[-1] == "a")), False) for text in texts]

        made = [b for _ in range(rng.integers(0, 4)) for b in boilerplate(FIRST_PATHS, page)]
        for i, (path, text, linked) in enumerate(article):
            made.append((((*home, path[-1]), text, linked), True))
            if i and rng.random() < 0.12:
                made += boilerplate(OTHER_PATHS, home, 2)
        for _ in range(rng.integers(0, 4)):
            made += boilerplate(OTHER_PATHS, home if rng.random() < 0.3 else page)
        pages.append(made)
    return [(block_vectors([b for b, _ in page]), np.array([y for _, y in page], np.float32)) for page in pages]


def train(pages: DataFrame, html: str = "html") -> BlockLabeller | None:
    """A labeller for ``pages``; None if the markup of none names its article."""
    named = pages.where(F.col(html).rlike(r"(?i)<(article|main)\b")).select(html).limit(TRAINING_PAGES).collect()
    rng = np.random.default_rng(3)
    rows = [row for page in named for row in labelled_pages(page_blocks(page[0]), rng)]
    if not rows:
        return None
    labeller = BlockLabeller()
    labeller.fit(rows)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller | None, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the blocks of the main text in page order with a space between.

    Without a labeller, every block counts as main text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def start():
        def compute(sources: list[str]) -> list:
            found = [page_blocks(source) for source in sources]
            if shared.value:
                chances = shared.value.chances([block_vectors(blocks) for blocks in found])
                found = [[b for b, c in zip(blocks, chance, strict=True) if c > 0.5] for blocks, chance in zip(found, chances, strict=True)]
            return [[" ".join(text for _, text, _ in blocks) for blocks in found]]

        return compute

    return map_texts(pages, html, keep, "text string", start)
