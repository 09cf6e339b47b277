"""Spelling variants: words that differ in one letter, found through permuterm rotations.

A word with an end mark has as many rotations as letters, plus one. A rotation
brings any letter of the word to its end, so everything but that letter is a
prefix. Words that differ in one letter share such a prefix, and a word that
lacks the letter has that prefix as a whole rotation. All rotations are grouped
by the prefix that skips one letter; a group holds one word for each letter of
the alphabet at most, however large the corpus is.

A group is scanned in order of frequency. Every member needs only the number of
the others and the most frequent one of them, so no pairs are made.

Words are numbered in code-point order, which settles ties and keeps the
rotations' rows small. Null and empty texts have no words; repeated rows count
each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.words import U64, mixed, power_tables
from venuelens.operators.ranking import numbered

#: Words are runs of these letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST, RAREST = 5, 3
#: A frequent spelling has to occur this many times as often as its variant.
LEAD = 2
#: Rotations of longer words are written as hashes, since the texts of all rotations grow with the square of the length.
SPELLED_OUT = 64
END = "$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every run of letters with A-Z in lower case (column ``run``) next to the other columns."""
    found = F.regexp_extract_all(F.translate(F.col(text).cast("string"), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, "run")], F.explode(found).alias("run"))


def count_words(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """word, n and id of all words that are long and frequent enough; ids follow code-point order."""
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return numbered(counted.where(F.col("n") >= rarest), [], [F.col("word")], "id")


def _rotations(words: DataFrame) -> DataFrame:
    """Rows (key, id, n, whole, last): whole rotations, and rotations without their last letter.

    ``last`` says that the skipped letter is the last one of its kind in a row.
    Leaving out either l of "hello" gives the same word, which should count once.
    """
    turned = words.where(F.length("word") <= SPELLED_OUT).withColumn("marked", F.concat("word", F.lit(END))).select(
        "id", "n", "marked", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    )
    rotation = F.concat(F.substring("marked", F.col("at") + 1, F.length("marked")), F.substring("marked", F.lit(1), F.col("at")))
    rows = turned.select("id", "n", "at", rotation.alias("key"))
    skipped = rows.where("at > 0").select(
        F.left("key", F.length("key") - 1).cast("binary").alias("key"), "id", "n", F.lit(False).alias("whole"), (F.left("key", F.lit(1)) != F.right("key", F.lit(1))).alias("last")
    )
    whole = rows.select(F.col("key").cast("binary").alias("key"), "id", "n", F.lit(True).alias("whole"), F.lit(False).alias("last"))
    return skipped.unionByName(whole).unionByName(_long_rotations(words))


def _long_rotations(words: DataFrame) -> DataFrame:
    """The same rows for long words, with hashes for keys; words of the length between both kinds only as whole ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, number, n in zip(*(column.to_pylist() for column in batch.columns)):
                points = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(U64)
                size = len(points)
                up, down = (table[: size + 2] for table in power_tables(size + 2))
                marks = []
                for salt in (1, 2):  # two hashes of 64 bits
                    before = np.zeros(size + 1, U64)
                    np.cumsum(mixed(points * U64(4) + U64(salt)) * up[:size], out=before[1:])
                    at = np.arange(size + 1)
                    rest = size - at  # letters from a place on; the end mark and the letters before it follow them
                    whole = (before[-1] - before) * down[at] + U64(salt) * up[rest] + before * up[rest + 1]
                    skipped = (before[-1] - before[1:]) * down[at[1:]] + U64(salt) * up[rest[1:]] + before[:-1] * up[rest[:-1]]
                    marks.append((whole, skipped))
                keys = [np.stack(pair, 1).tobytes() for pair in zip(*marks)]
                for is_whole, raw in zip((True, False), keys):
                    rows = len(raw) // 16
                    if not is_whole and size == SPELLED_OUT:
                        continue
                    last = np.zeros(rows, bool) if is_whole else np.append(points[:-1] != points[1:], True)
                    key = pa.Array.from_buffers(pa.binary(16), rows, [None, pa.py_buffer(raw)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([key, pa.array(np.full(rows, number)), pa.array(np.full(rows, n)), pa.array(np.full(rows, is_whole)), pa.array(last)], names=["key", "id", "n", "whole", "last"])

    return words.where(F.length("word") >= SPELLED_OUT).select("word", "id", "n").mapInArrow(run, "key binary, id long, n long, whole boolean, last boolean")


def near_words(words: DataFrame) -> DataFrame:
    """id, n_near (words one letter away) and best, the most frequent of them as (falling, id), for words that have any."""
    rows = _rotations(words).withColumn("me", F.struct((-F.col("n")).alias("falling"), "id"))
    order = Window.partitionBy("key").orderBy("whole", "me")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    letter, shorter = ~F.col("whole"), F.max(F.when(F.col("whole"), F.col("me"))).over(group)
    others = F.count_if(letter).over(group) - 1
    first, second = F.first("me").over(group), F.when(~F.lead("whole").over(order), F.lead("me").over(order))
    scanned = rows.select(
        "id",
        "whole",
        F.when(F.col("whole"), F.count_if(F.col("last")).over(group)).otherwise(others + (F.col("last") & shorter.isNotNull()).cast("int")).alias("near"),
        # The first of a group looks at the second, all others at the first.
        F.when(F.col("whole"), F.min(F.when(F.col("last"), F.col("me"))).over(group))
        .otherwise(F.least(F.when(first["id"] != F.col("id"), first).otherwise(second), F.when(F.col("last"), shorter)))
        .alias("best"),
    )
    return scanned.where("near > 0").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """id and root, the end of the chain of links (id, form) that begins at id.

    Each turn doubles the length of the chain that a link spans.
    """
    roots = links.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if not roots.join(onward, "root", "left_semi").head(1):
            return roots
        roots = roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_groups(words: DataFrame, lead: Column | int = LEAD) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of a table with the column ``word`` for each occurrence.

    A word's form is the most frequent word one letter away, if it occurs at
    least ``lead`` times as often. The root is where the forms lead to in the end.
    """
    counted = count_words(words).checkpoint()
    near = counted.join(near_words(counted), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.falling") >= F.lit(lead) * F.col("n"), F.col("best.id")).alias("form")
    ).checkpoint()
    roots = follow(near.where("form IS NOT NULL"))
    named = lambda name, *more: counted.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(f"{name}_word"), *more)
    joined = (
        near.join(roots, "id", "left")
        .join(named("form", F.col("n").alias("form_n")), F.col("form") == F.col("form_id"), "left")
        .join(named("root"), F.col("root") == F.col("root_id"), "left")
    )
    return joined.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
