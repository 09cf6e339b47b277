"""Main text of web pages by a conditional random field over their text blocks.

A page is read as a chain of leaf blocks: runs of text between block elements.
A linear-chain conditional random field, trained on pages whose main text is
known, judges each block by the tags and class names above it, by its text, and
by the judgement of its neighbours; Viterbi decoding picks the best labelling
of the whole page.

Scripts, styles and comments never count as text. Character references are
decoded and white space inside a block becomes one space. Null and empty pages
have no text. Broken markup is read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("title script style template noscript svg iframe object".split())
#: Elements that end an open one of the same kind.
SINGLE = {"p": {"p"}, "li": {"li"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
CONTAINERS = frozenset("article aside body div footer form header main nav ol section table ul".split())


@dataclass(frozen=True)
class Block:
    """Text of a leaf block, the elements above it, and how much of it is in links."""

    text: str
    above: tuple[str, ...]
    linked: float


class _Reader(HTMLParser):
    """Collects the leaf blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.silent = self.links = self.linked = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            above = tuple(dict.fromkeys(name for _, names in self.open for name in names))
            self.blocks.append(Block(text, above, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def close_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in SINGLE.get(tag, ()):
                self.close_from(at)
                break
            if self.open[at][0] in CONTAINERS:
                break
        if tag not in VOID:
            words = re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            self.open.append((tag, (f"<{tag}>", *words)))
            self.silent += tag in SILENT
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_from(at)
                break
            if tag in INLINE and self.open[at][0] in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        if self.silent <= 0:
            self.parts.append(data)
            if self.links > 0:
                self.linked += len(data)


def leaf_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page, in page order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def features(block: Block) -> list[str]:
    """What the model sees of a block."""
    size = len(block.text)
    return [
        "always",
        *block.above,
        f"size {min(size.bit_length(), 10)}",
        f"links {round(block.linked * 4)}",
        "sentence" if block.text[-1] in ".!?:;\"'”»" else "no sentence",
    ]


@dataclass
class Model:
    """Weights of a block's features for being main text, and of neighbouring labels."""

    names: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray  # [label, next label]

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights[self.names[name]] for name in set(features(block)) if name in self.names) for block in blocks])

    def label(self, blocks: list[Block]) -> list[bool]:
        """Viterbi decoding: the likeliest labels of the whole page."""
        if not blocks:
            return []
        score = self.scores(blocks)
        best, back = np.array([0.0, score[0]]), []
        for own in score[1:]:
            options = best[:, None] + self.steps
            back.append(options.argmax(0))
            best = options.max(0) + np.array([0.0, own])
        label = int(best.argmax())
        labels = [label]
        for before in reversed(back):
            label = int(before[label])
            labels.append(label)
        return [bool(x) for x in reversed(labels)]

    def extract(self, html: str | None) -> str:
        """The page's main text, its blocks joined by empty lines."""
        blocks = leaf_blocks(html)
        return "\n\n".join(block.text for block, main in zip(blocks, self.label(blocks)) if main)


def train(pages: Iterable[tuple[str, str]], rounds: int = 200, rate: float = 0.5, decay: float = 1e-3) -> Model:
    """Fit a model by gradient ascent on pages given as (html, main text as extract() would return it)."""
    chains = []
    for html, text in pages:
        main, blocks = set(text.split("\n\n")), leaf_blocks(html)
        if blocks:
            chains.append((blocks, [block.text in main for block in blocks]))
    names = {name: i for i, name in enumerate(sorted({name for blocks, _ in chains for block in blocks for name in features(block)}))}
    longest = max(len(blocks) for blocks, _ in chains)
    seen = np.zeros((len(chains), longest, len(names)), np.float32)
    truth, there = np.zeros((len(chains), longest), int), np.zeros((len(chains), longest), bool)
    for i, (blocks, labels) in enumerate(chains):
        truth[i, : len(labels)], there[i, : len(labels)] = labels, True
        for j, block in enumerate(blocks):
            seen[i, j, [names[name] for name in features(block)]] = 1

    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    memory = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6)]
    both = there[:, 1:]
    true_steps = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        own = np.stack([np.zeros(there.shape), seen @ weights], -1)
        ahead, behind = np.zeros(own.shape), np.zeros(own.shape)  # log sums over all labels before and after each block
        ahead[:, 0] = own[:, 0]
        for j in range(1, longest):
            ahead[:, j] = own[:, j] + np.logaddexp.reduce(ahead[:, j - 1, :, None] + steps, 1)
        for j in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(steps + (own[:, j + 1] + behind[:, j + 1])[:, None, :], 2)
            behind[:, j] = np.where(there[:, j + 1, None], after, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], -1)
        chance = np.exp(ahead + behind - total[:, None, None])[..., 1] * there
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        slopes = [np.einsum("ij,ijk->k", truth * there - chance, seen) / len(chains) - decay * weights, (true_steps - pairs.sum((0, 1))) / len(chains) - decay * steps]
        for value, slope, past in zip((weights, steps), slopes, memory):
            past += slope**2
            value += rate * slope / np.sqrt(past)
    return Model(names, weights, steps)


def extract_text(pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url, and the main text of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.extract(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
