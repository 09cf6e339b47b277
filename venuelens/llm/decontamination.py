"""Find passages of benchmark questions and answers inside documents.

Texts are normalised to lower-case words of letters and digits. A passage is a
run of ten words of one benchmark item, or the whole item where it is shorter.
Every run of ten words covers one of the item's aligned blocks of five, so one
Aho-Corasick automaton over those blocks finds all candidates in a single scan;
each candidate is then extended over the neighbouring words as far as document
and item agree. The automaton therefore grows with the benchmark's text and not
with its number of passages.

Null and empty texts have no words and hold no passage. Repeated items and
items without an id are searched for like others; only ids that exist are
listed. Repeated documents are scanned one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import LOWER_CASE, PLAIN_WORDS, slices, split_words

PASSAGE_WORDS = 10
BLOCK_WORDS = 5
#: Benchmark text that one automaton holds; it needs about 60 times as much memory.
AUTOMATON_BYTES = 4_000_000

_NORMAL = bytes(int(LOWER_CASE[b]) if PLAIN_WORDS[b] else 0x20 for b in range(256))
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def normal_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return text.translate(_NORMAL).split()


class Passages:
    """Automaton over the benchmark items [(ids, text)], one entry for each text."""

    def __init__(self, items: list[tuple[list[str], bytes]]):
        self.ids = [ids for ids, _ in items]
        self.words = [normal_words(text) for _, text in items]
        blocks: dict[bytes, list[tuple[int, int]]] = {}
        for i, words in enumerate(self.words):
            size = BLOCK_WORDS if len(words) >= PASSAGE_WORDS else len(words)
            for at in range(0, len(words) - size + 1, size) if size else ():
                blocks.setdefault(b" ".join(words[at : at + size]), []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.automaton.add_word(f" {block.decode('latin-1')} ", places)
        if blocks:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[set[tuple[int, int]], set[int]]:
        """Runs of words that belong to passages, and the items they come from."""
        runs: set[tuple[int, int]] = set()
        found: set[int] = set()
        if not words or not len(self.automaton):
            return runs, found
        text = b" " + b" ".join(words) + b" "
        gaps = None
        reached: dict[tuple[int, int], int] = {}
        for end, places in self.automaton.iter(text.decode("latin-1")):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
            stop = int(np.searchsorted(gaps, end))
            for i, at in places:
                item = self.words[i]
                size = min(BLOCK_WORDS, len(item)) if len(item) >= PASSAGE_WORDS else len(item)
                first, last = stop - size, stop
                if reached.get((i, first - at), -1) >= last:
                    continue  # inside a run that is known already
                lo, hi = at, at + size
                while lo and first and item[lo - 1] == words[first - 1]:
                    lo, first = lo - 1, first - 1
                while hi < len(item) and last < len(words) and item[hi] == words[last]:
                    hi, last = hi + 1, last + 1
                reached[i, first - lo] = last
                if last - first >= min(PASSAGE_WORDS, len(item)):
                    runs.add((first, last))
                    found.add(i)
        return runs, found


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, stop in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((first, stop))
    return out


def _places(text: str, runs: list[dict]) -> list[dict]:
    """Code point ranges of the original text that the runs of words cover."""
    if not runs:
        return []
    data = np.frombuffer(text.encode(), np.uint8)
    words = split_words(data, np.array([0, len(data)]), PLAIN_WORDS)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(chars[words.start[r["first"]]]), "end": int(chars[words.end[r["stop"] - 1]])} for r in runs]


def benchmark_parts(benchmark: DataFrame, part_bytes: int = AUTOMATON_BYTES) -> Iterator[list[tuple[list[str], bytes]]]:
    """The benchmark's different texts with their ids, in parts of about part_bytes."""
    items = (
        benchmark.where(F.length("text") > 0)
        .groupBy(F.col("text").cast("string").alias("text"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield [(row.ids, row.text.encode()) for row in rows.toLocalIterator()]


def _search(items: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one part of the benchmark finds to each document's runs and items.

    The last part's search returns the summary in place of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items.value)
        for part in (part for batch in batches for part in slices(batch, "text")):
            ids, texts, runs, names = (column.to_pylist() for column in part.columns)
            words = [normal_words((text or "").encode()) for text in texts]
            for row, found in enumerate(map(passages.scan, words)):
                if found[0]:
                    runs[row] = _merged([(x["first"], x["stop"]) for x in runs[row]] + [*found[0]])
                    runs[row] = [{"first": a, "stop": b} for a, b in runs[row]]
                    names[row] = sorted({*names[row], *(name for i in found[1] for name in passages.ids[i])})
            if last:
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array([sum(x["stop"] - x["first"] for x in r) for r in runs], pa.int64()),
                        pa.array(names, pa.list_(pa.string())),
                        pa.array([_places(text or "", r) for text, r in zip(texts, runs)], SPANS),
                    ],
                    names=["doc_id", "n_words", "n_hit", "items", "spans"],
                )
            else:
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(runs, part.schema.field(2).type), pa.array(names, part.schema.field(3).type)], schema=part.schema)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, part_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Benchmark passages in every document.

    Returns doc_id, n_words, n_hit (words inside passages), items (sorted ids of
    the items they come from) and spans (their code point ranges in the original
    text). A benchmark over part_bytes is searched for by several automata in
    turn, each adding to what the earlier ones found.
    """
    rows = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.expr("cast(array() as array<struct<first:int,stop:int>>)").alias("runs"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    summary = f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    parts = [docs.sparkSession.sparkContext.broadcast(part) for part in benchmark_parts(benchmark, part_bytes)]
    for part in parts[:-1]:
        rows = rows.mapInArrow(_search(part, last=False), rows.schema)
    return rows.mapInArrow(_search(parts[-1], last=True), summary)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    hit = find_passages(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
