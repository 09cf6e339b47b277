"""Groups of near-duplicate documents by bottom-k sketches.

A document's set holds the hashes of its distinct five-word shingles. Two
documents are linked when their sets have a Jaccard similarity of 0.75 or more,
and a group is everything that links connect. The search goes from cheap to
exact:

1. Documents with equal sets collapse into one class.
2. The k smallest hashes of a set are its sketch. Classes that hold the same
   retained value meet in that value's inverted list. A class only enters the
   lists of its rarest values, just as many as a similar partner cannot all
   miss, so passages shared by many documents open no long lists. Classes that
   meet in some list go through the same again with a longer sketch.
3. Within a list, every class is first compared with one hub, the copy that was
   changed least. That joins large groups without looking at all their pairs. Classes
   that still share a list with another group then get lists of their full sets,
   whose bounds are exact: two classes only meet if the values rarer than the
   first shared one are few enough for the sets to be similar. Copies that were
   changed too much have that many values of their own and meet nobody, however
   large their group is.
4. Each comparison estimates the similarity from the union of both sketches and
   confirms it on the full sets.

Null and empty texts have an empty set and are linked with nothing. Texts of
fewer than five words have their whole word sequence as their only shingle.
Rows that repeat a doc_id and its text stay or go together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.graphs import components
from venuelens.llm.words import LOWER_CASE, U64, mixed, slices, split_words, text_bytes, windows

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SKETCH_SIZE = 64
#: Retained values of the documents that the first, shorter sketches leave as candidates.
LONG_SKETCH_SIZE = 256
#: A sketch of this size always holds the full set.
FULL_SET = 1 << 40
#: Classes that one task compares with the same other class.
VISITS = 512


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets, fold=LOWER_CASE)
    first, shingles = windows(words, SHINGLE_WORDS)
    cut = np.searchsorted(first, words.first)
    sets = [np.unique(shingles[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS)):
        short = words.hash[words.first[row] : words.first[row + 1]]
        value = U64(len(short))
        for word in short:
            value = mixed(np.array([value ^ word]))[0]
        sets[row] = np.array([value])
    return sets


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two fingerprints of the whole set, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            sets = shingle_sets(part.column(1))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column(0),
                    "n_shingles": [len(s) for s in sets],
                    "sum_mark": pa.array([int(s.sum(dtype=U64).view(np.int64)) for s in sets], pa.int64()),
                    "mix_mark": pa.array([int(mixed(s ^ U64(SHINGLE_WORDS)).sum(dtype=U64).view(np.int64)) for s in sets], pa.int64()),
                    "sketch": pa.array([s[:SKETCH_SIZE].view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_shingles long, sum_mark long, mix_mark long, sketch array<long>")


def _shared_values(values: DataFrame) -> DataFrame:
    """The rows (value, class_id, n) whose value occurs in another class too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, whose successor is not known yet
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            value = table.column(0).to_numpy()
            same = value[1:] == value[:-1]
            twice = np.concatenate([[before == value[0]], same]) | np.concatenate([same, [False]])
            last = table.num_rows - 1
            yield from table.slice(0, last).filter(pa.array(twice[:-1])).to_batches()
            before = value[-2] if last else before
            held = table.slice(last).combine_chunks().to_batches()[0]
        if held is not None and before == held.column(0)[0].as_py():
            yield held

    return values.repartition("value").sortWithinPartitions("value").mapInArrow(run, values.schema)


def least_share(size: int) -> float:
    """Share of a sketch that similar documents have in common, five standard deviations below the threshold."""
    expected = SIMILAR_PERCENT / 100
    return expected - 5 * math.sqrt(expected * (1 - expected) / size)


def _rare_lists(shared: DataFrame, sketch_size: int) -> DataFrame:
    """The inverted lists that each class has to enter.

    A row has the value, class_id and n, the number of values that a similar
    partner must share (common), how many values are left from this one on in
    order of rarity, and the share of values that no other class has (alone).

    A sketch that holds its whole set, and that of any similar partner, must
    share the exact part; larger sets share it up to chance.
    """
    size = F.least("n", F.lit(sketch_size))
    whole = F.col("n") * 100 <= F.lit(sketch_size * SIMILAR_PERCENT)
    common = F.greatest(F.lit(1), F.when(whole, F.ceil(F.col("n") * SIMILAR_PERCENT / 100)).otherwise(F.floor(size * least_share(sketch_size))))
    own = Window.partitionBy("class_id")
    counted = shared.join(shared.groupBy("value").agg(F.count("*").alias("held_by")), "value")
    alone = size - F.count("*").over(own)  # values that no other class holds come first in order of rarity
    rank = alone + F.row_number().over(own.orderBy("held_by", "value"))
    ranked = counted.select("value", "class_id", "n", whole.alias("whole"), common.alias("common"), (size - rank + 1).alias("left"), (alone / size).alias("alone"))
    return ranked.where("left >= common")


def _smallest_values(sets: DataFrame, size: int) -> DataFrame:
    """The ``size`` smallest values (value, class_id, n) of full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = np.frombuffer(batch.column(1)[row].as_buffer(), np.int64)
                head = own[:size]
                yield pa.RecordBatch.from_arrays([pa.array(head), pa.repeat(batch.column(0)[row], len(head)), pa.array(np.full(len(head), len(own)))], names=["value", "class_id", "n"])

    return sets.mapInArrow(run, f"value long, class_id {sets.schema['class_id'].dataType.simpleString()}, n long")


def _near_size(other: Column) -> Column:
    """Sets whose sizes differ by more than the threshold allows cannot be similar."""
    return F.least(F.col("n"), other) * 100 >= F.greatest(F.col("n"), other) * SIMILAR_PERCENT


def _may_match(other: str) -> Column:
    """Whether two rows of a list can be the first value that similar sets share, given their sizes and what is left."""
    theirs = {name: F.col(f"{other}{name}") for name in ("n", "whole", "common", "left")}
    exact = F.ceil((F.col("n") + theirs["n"]) * SIMILAR_PERCENT / (100 + SIMILAR_PERCENT))
    common = F.when(F.col("whole") & theirs["whole"], exact).otherwise(F.greatest("common", theirs["common"]))
    return _near_size(theirs["n"]) & (F.least("left", theirs["left"]) >= common)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Estimate from the union of both sketches, then the exact similarity."""
    union = np.union1d(a[:SKETCH_SIZE], b[:SKETCH_SIZE])[:SKETCH_SIZE]
    both = np.intersect1d(a[:SKETCH_SIZE], b[:SKETCH_SIZE], assume_unique=True)
    if np.count_nonzero(both <= union[-1]) < least_share(SKETCH_SIZE) * len(union):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common)


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar.

    Every a is home to its partners. A home with very many is dealt out in
    blocks, each with a copy of the home's set.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / VISITS).cast("int").alias("blocks"))
    homes = blocks.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("a").alias("b"))
    visits = pairs.join(blocks, "a").select("a", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block"), "b")
    rows = homes.unionByName(visits).join(sets.withColumnRenamed("class_id", "b"), "b").select("a", "block", "b", "shingles")
    dealt = rows.repartition("a", "block").sortWithinPartitions("a", "block", F.col("a") != F.col("b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, known = None, np.zeros(0, U64)
        for batch in batches:
            found: list[tuple[int, int]] = []
            for a, b, raw in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                own = np.frombuffer(raw.as_buffer(), U64)
                if a == b:
                    home, known = a, own.copy()
                elif a == home and _similar(known, own):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], batch.schema.field(0).type) for i in (0, 1)], names=["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return dealt.mapInArrow(run, f"a {kind}, b {kind}")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """class_id and shingles (sorted hashes as bytes) of the wanted classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())], names=["class_id", "shingles"])

    texts = docs.select(F.col("doc_id").alias("class_id"), F.col("text").cast("string").alias("text")).join(wanted, "class_id", "left_semi")
    kind = texts.schema["class_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"class_id {kind}, shingles binary")


def _in_groups(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists with the group that the links so far put each class in."""
    groups = components(links).withColumnRenamed("node", "class_id")
    return lists.join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id")).checkpoint()


def _hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of every class with the hubs of its lists.

    A copy with few values of its own is nearest to what the members of a list share.
    """
    me = F.struct("class_id", "n")
    hubs = lists.groupBy("value").agg(F.min_by(me, F.struct("alone", "n", "class_id")).alias("hub"))
    met = lists.join(hubs, "value").where((F.col("class_id") != F.col("hub.class_id")) & _near_size(F.col("hub.n")))
    return met.select(F.col("hub.class_id").alias("a"), F.col("class_id").alias("b")).distinct()


def _pairs_apart(named: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs that share a list, may match and are in different groups, by lists of their full sets."""
    mixed_lists = named.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = named.join(mixed_lists, "value", "left_semi").select("class_id", "component").distinct().checkpoint()
    values = _smallest_values(sets.join(open_, "class_id", "left_semi"), FULL_SET)
    lists = _rare_lists(_shared_values(values).checkpoint(), FULL_SET).join(open_, "class_id").checkpoint()
    other = lists.select("value", *(F.col(c).alias(f"other_{c}") for c in lists.columns if c != "value"))
    apart = lists.join(other, "value").where((F.col("component") < F.col("other_component")) & _may_match("other_"))
    return apart.select(F.col("class_id").alias("a"), F.col("other_class_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (one document of each group)."""
    marks = ["n_shingles", "sum_mark", "mix_mark"]
    drawn = sketches(docs).checkpoint()
    classes = drawn.where("n_shingles > 0").groupBy(marks).agg(F.min("doc_id").alias("class_id"), F.first("sketch").alias("sketch"))
    values = classes.select(F.explode("sketch").alias("value"), "class_id", F.col("n_shingles").alias("n"))
    lists = _rare_lists(_shared_values(values).checkpoint(), SKETCH_SIZE)
    met = lists.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    sets = _full_sets(docs, lists.join(met, "value").select("class_id").distinct()).checkpoint()
    lists = _rare_lists(_shared_values(_smallest_values(sets, LONG_SKETCH_SIZE)).checkpoint(), LONG_SKETCH_SIZE).checkpoint()
    met = lists.groupBy("value").agg(F.count("*").alias("members")).where("members > 1").select("value")
    lists = lists.join(met, "value").checkpoint()

    links = confirm(_hub_pairs(lists), sets).checkpoint()
    links = links.unionByName(confirm(_pairs_apart(_in_groups(lists, links), sets), sets))
    groups = components(links).withColumnRenamed("node", "class_id")

    named_classes = classes.select(*marks, "class_id").join(groups, "class_id", "left").select(*marks, F.coalesce("component", "class_id").alias("component_id"))
    found = drawn.drop("sketch").join(named_classes, marks, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    extra = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("extra_id"))
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")
