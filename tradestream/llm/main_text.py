"""The main text of web pages, by a linear-chain conditional random field over text blocks.

A page is read as a sequence of leaf blocks.  Each block is described by the tags and class
names around it and by simple facts about its text; the model learned from hand-labelled pages
how these and the neighbouring block's label speak for main text.  The Viterbi path decides.
"""

from __future__ import annotations

import html
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm.labelled_pages import PAGES
from tradestream.llm.text import over_slices
from tradestream.sources.tables import read_table

# Elements that run inside a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style noscript template textarea select svg math iframe object canvas button".split())
RAW = frozenset("script style textarea title iframe noscript".split())
# An opening tag ends these elements if they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block:
    __slots__ = ("text", "linked", "path", "marks")

    def __init__(self, text: str, linked: int, path: list[tuple[str, str]]):
        self.text, self.linked = text, linked
        self.path = [p[0] for p in path]
        self.marks = " ".join(p[1] for p in path)


def leaf_blocks(page: str) -> list[Block]:
    """Non-empty text blocks in page order, white space single, character references decoded."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    words: list[str] = []
    linked = hidden = links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            out.append(Block(text, linked, stack))
        words.clear()
        linked = 0

    def pop() -> None:
        nonlocal hidden, links
        name = stack.pop()[0]
        hidden -= name in HIDDEN
        links -= name == "a"

    def take(piece: str) -> None:
        nonlocal linked
        if piece and not hidden:
            piece = html.unescape(piece)
            words.append(piece)
            linked += len(piece) if links else 0

    while m := _TAG.search(page, at):
        take(page[at : m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            words.append(" ")
        if m[1] or m[4]:
            if any(name == s[0] for s in stack):
                while stack[-1][0] != name:
                    pop()
                pop()
            continue
        if name not in INLINE:
            ends = CLOSES.get(name, ())
            # A block inside a paragraph ends it, and so does an item the item before it.
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or stack[i][0] in ends:
                    while len(stack) > i:
                        pop()
                elif stack[i][0] not in INLINE:
                    break
        if name in VOID:
            continue
        stack.append((name, m[3] or m[6] or ""))
        hidden += name in HIDDEN
        links += name == "a"
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    take(page[at:])
    close()
    return out


@cache
def _mark_words(marks: str) -> frozenset[str]:
    return frozenset(w for m in _NAMES.findall(marks) for w in _WORD.findall("".join(m).lower()))


def block_features(block: Block) -> list[str]:
    """Names of the facts that hold for a block."""
    n = len(block.text)
    return [
        "any",
        f"in {block.path[-1] if block.path else 'page'}",
        *{f"under {t}" for t in block.path},
        *(f"named {w}" for w in _mark_words(block.marks)),
        f"length {min(n.bit_length(), 10)}",
        f"linked {4 * block.linked // (n + 1)}",
        f"stop {block.text[-1] in '.!?:'}",
    ]


class MainTextModel:
    """Weights of a two-label chain: 0 is the rest of the page, 1 its main text."""

    def __init__(self, names: list[str]):
        self.index = {n: i for i, n in enumerate(names)}
        self.weights = np.zeros((len(names), 2))
        self.moves = np.zeros((2, 2))

    def rows(self, blocks: list[Block]) -> list[list[int]]:
        return [[self.index[f] for f in block_features(b) if f in self.index] for b in blocks]

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[r].sum(axis=0) for r in rows]).reshape(len(rows), 2)

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels."""
        if not blocks:
            return []
        m = self.moves.tolist()
        a, b, back = 0.0, 0.0, []
        for i, (x, y) in enumerate(self.scores(self.rows(blocks)).tolist()):
            if i:
                from_a, from_b = a + m[0][0] >= b + m[1][0], a + m[0][1] >= b + m[1][1]
                back.append((0 if from_a else 1, 0 if from_b else 1))
                a, b = max(a + m[0][0], b + m[1][0]), max(a + m[0][1], b + m[1][1])
            a, b = a + x, b + y
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def gradient(self, rows: list[list[int]], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected counts of one page."""
        scores, n = self.scores(rows), len(rows)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        chance = np.exp(ahead + behind - total)
        by_block, moves = np.eye(2)[labels] - chance, np.zeros((2, 2))
        for i in range(1, n):
            moves[labels[i - 1], labels[i]] += 1
            moves -= np.exp(ahead[i - 1][:, None] + self.moves + scores[i] + behind[i] - total)
        weights = np.zeros_like(self.weights)
        for r, g in zip(rows, by_block):
            weights[r] += g
        return weights, moves


def _label(block: Block) -> int:
    return int(block.marks.rfind("data-text") > block.marks.rfind("data-rest"))


@cache
def trained_model(steps: int = 150, rate: float = 0.3, decay: float = 0.02) -> MainTextModel:
    """Fit the model to the labelled pages by gradient ascent with a quadratic penalty; a second or so."""
    pages = [leaf_blocks(p) for p in PAGES]
    labels = [[_label(b) for b in blocks] for blocks in pages]
    model = MainTextModel(sorted({f for blocks in pages for b in blocks for f in block_features(b)}))
    rows = [model.rows(blocks) for blocks in pages]
    for _ in range(steps):
        parts = [model.gradient(r, y) for r, y in zip(rows, labels)]
        model.weights += rate * (sum(p[0] for p in parts) / len(parts) - decay * model.weights)
        model.moves += rate * (sum(p[1] for p in parts) / len(parts) - decay * model.moves)
    return model


def main_text(page: str, model: MainTextModel) -> str:
    """The main blocks of a page, one a line."""
    blocks = leaf_blocks(page)
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``; null html has no text."""
    model = trained_model()

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page or "", model) for page in part.column("html").to_pylist()]
        columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return over_slices(rows, "html", extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every crawled page."""
    return with_main_text(read_table(spark, root, "pages"))
