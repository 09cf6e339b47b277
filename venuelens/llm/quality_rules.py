"""Quality rules for documents, run as a short-circuit cascade.

Each rule looks at whole texts and rejects some of them. Rules differ in what
they cost and in how much they reject, so both are first measured on a bounded
sample; the cascade then runs the rules by rejections per second, and every
rule only sees the documents that all earlier ones let pass. The order changes
the running time, never which documents stay.

Null texts count as empty. Empty texts have no words and are rejected by the
first rule. Repeated rows are judged one by one. Other columns are untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import SPACED_WORDS, U64, byte_class, mixed, slices, split_words, text_bytes, windows

WINDOW_WORDS = 8
SAMPLE_ROWS = 2000

SYMBOLS = byte_class(lambda b: chr(b) in "#*$%&|<>")
LINE_TEXT = byte_class(lambda b: b != 0x0A)
LETTERS = byte_class(lambda b: b >= 0x80 or chr(b).isalpha())


def _again(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


class Texts:
    """Counts over whole texts, each computed when a rule first asks for it."""

    def __init__(self, column: pa.Array):
        self.column = column

    def __len__(self) -> int:
        return len(self.column)

    def take(self, rows: np.ndarray) -> Texts:
        """The given rows, with the counts that are known already."""
        part = Texts(self.column.take(pa.array(rows)))
        part.__dict__.update({k: v[rows] for k, v in self.__dict__.items() if k.startswith("n_") or k == "word_chars"})
        return part

    @cached_property
    def _bytes(self):
        return text_bytes(self.column)

    @cached_property
    def _words(self):
        return split_words(*self._bytes)

    def _count(self, mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[self._bytes[1]])

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts.astype(np.int64)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        data = self._bytes[0]
        return self._count(SPACED_WORDS[data] & ((data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(SYMBOLS[self._bytes[0]])

    @cached_property
    def _lines(self):
        """Text and hash of every line that holds a word."""
        lines, starts = split_words(*self._bytes, inside=LINE_TEXT), self._words.start
        filled = np.searchsorted(starts, lines.end) > np.searchsorted(starts, lines.start)
        return lines.text[filled], lines.hash[filled]

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self)).astype(np.int64)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        text, line = self._lines
        key = mixed(line + text.astype(U64))
        twice = np.flatnonzero(_again(key))
        first = twice[np.unique(key[twice], return_index=True)[1]]
        return np.bincount(text[twice], minlength=len(self)) - np.bincount(text[first], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside windows that their text holds twice or more."""
        words = self._words
        first, window = windows(words, WINDOW_WORDS)
        text = words.text
        twice = first[_again(mixed(window + text[first].astype(U64)))]
        n = len(words.hash) + 1
        cover = np.cumsum(np.bincount(twice, minlength=n) - np.bincount(twice + WINDOW_WORDS, minlength=n)[:n])
        return np.bincount(text[cover[:-1] > 0], minlength=len(self))

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Words that hold a letter."""
        words, total = self._words, np.concatenate([[0], np.cumsum(LETTERS[self._bytes[0]], dtype=np.int64)])
        return np.bincount(words.text[total[words.end] > total[words.start]], minlength=len(self))


@dataclass(frozen=True)
class Rule:
    """A named test on whole texts: true where a text is to be rejected."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * t.n_lines),
    Rule("few_letters", lambda t: 2 * t.n_letter_words < t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 25 * t.n_words)),
)


def cascade(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of the rule that rejects each text, -1 where none does."""
    verdict = np.full(len(texts), -1)
    left = np.arange(len(texts))
    for i, rule in enumerate(rules):
        if not len(left):
            break
        out = rule.rejects(texts)
        verdict[left[out]] = i
        if out.any():
            texts, left = texts.take(np.flatnonzero(~out)), left[~out]
    return verdict


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second, measured on at most sample_rows documents of one partition."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds, left = np.zeros(len(rules), np.int64), np.zeros(len(rules)), sample_rows
        for part in (part for batch in batches for part in slices(batch, "text")):
            column = part.column(0)[:left]
            left -= len(column)
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += int(rule.rejects(Texts(column)).sum())
                seconds[i] += time.perf_counter() - began
            if not left:
                break
        if left < sample_rows:
            yield pa.RecordBatch.from_pydict({"rule": range(len(rules)), "rejected": rejected, "seconds": seconds})

    texts = docs.select(F.col("text").cast("string").alias("text"))
    measured = texts.mapInArrow(measure, "rule long, rejected long, seconds double").take(len(rules))
    gain = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (one of BASE_RULES rejects) and kept (no rule
    rejects). The counts are wanted for all documents, so they are taken
    before the cascade, which then reuses them.
    """
    ordered = order_rules(docs, rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column(1))
                out = {"doc_id": part.column(0)} | {c: getattr(texts, c) for c in counts}
                out["base_failed"] = np.logical_or.reduce([rule.rejects(texts) for rule in BASE_RULES])
                out["kept"] = ~out["base_failed"] & (cascade(texts, ordered) < 0)
                yield pa.RecordBatch.from_pydict(out)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                verdict = cascade(Texts(part.column(part.schema.get_field_index("text"))), ordered)
                yield part.filter(pa.array(verdict < 0))

    return docs.mapInArrow(run, docs.schema)
