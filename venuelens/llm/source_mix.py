"""Mix the documents of several sources to target weights.

Every source gets a target in words. Slots of equal word count are dealt to
the sources by a low-discrepancy sequence: slot i takes the point
frac(i * golden ratio) and goes to the source whose share of the cumulative
targets holds that point, so any stretch of the mix has nearly the target
proportions. Each source's documents are shuffled and laid end to end, up to
MOST_COPIES times; the source's n-th slot takes the documents whose middle
lies in its n-th stretch of words.

Null and empty texts have no words and are never taken, null is a source of
its own, and an empty table gives an empty mix. The shuffle is a hash of
doc_id, so reruns agree. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.operators.ranking import numbered, running_totals

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLOT_WORDS = 65536
LEAST_SLOTS = 1 << 17
#: 2**32 divided by the golden ratio: multiples of it modulo 2**32 are its low-discrepancy points.
GOLDEN = 2654435769
CELLS = 1024


def count_words(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """source, number, source_size and target of every source.

    Sources in code point order, null last, take the weights in turn and share
    all words by weight. No target exceeds MOST_COPIES times its source's size;
    what is cut off goes to the others by weight. The mix has one row for each
    source here, so one task can order them.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limits = by_name.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * MOST_COPIES)
    # In order of most / weight, full sources come first; the level is the share of one unit of weight among the rest.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = limits.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.select("source", "number", "source_size", F.least(F.coalesce(level * F.col("weight"), "most"), "most").cast("double").alias("target"))


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """slot, number of its source, and turn: how many earlier slots that source has."""
    order = Window.orderBy("number")
    share = targets.select("number", F.sum("target").over(order).alias("high"), "target", F.sum("target").over(Window.partitionBy()).alias("all"))
    share = share.where("target > 0").select("number", ((F.col("high") - F.col("target")) / F.col("all")).alias("low"), (F.col("high") / F.col("all")).alias("high"))
    last = Window.orderBy(F.col("number").desc())
    share = share.withColumn("high", F.when(F.row_number().over(last) == 1, 1.0).otherwise(F.col("high")))
    cells = share.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % F.lit(1 << 32) / float(1 << 32)).alias("point"))
    met = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").where("point >= low and point < high")
    return numbered(met.select("slot", "number"), ["number"], [F.col("slot")], "turn").withColumn("turn", F.col("turn") - 1)


def plan_mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Where the mix takes each document.

    Returns doc_id, source, size, source_size, target and slots, the places in
    the mix that take the whole document, at most MOST_COPIES.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text").cast("string")).alias("size")).checkpoint()
    targets = source_targets(sized, weights).checkpoint()
    words = sized.agg(F.sum("size")).first()[0] or 0
    slot_words = max(1, min(SLOT_WORDS, words // LEAST_SLOTS), words >> 31)
    schedule = slot_schedule(targets, -(-words // slot_words))

    named = targets.withColumnRenamed("source", "of_source")
    rows = sized.join(named, sized["source"].eqNullSafe(named["of_source"])).drop("of_source")
    laid = running_totals(rows.where("size > 0"), ["number"], [F.xxhash64("doc_id"), F.col("doc_id")], "size", "end")
    copies = laid.select("number", "end", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))).alias("copy"), "source_size", "size")
    middle = F.col("copy") * F.col("source_size") + F.col("end") - F.ceil(F.col("size") / 2)
    stretches = copies.select("number", "end", F.floor(middle / slot_words).alias("turn"))
    taken = stretches.join(schedule, ["number", "turn"]).groupBy("number", "end").agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    placed = laid.join(taken, ["number", "end"], "left").unionByName(rows.where("size = 0"), allowMissingColumns=True)
    return placed.select("doc_id", "source", "size", "source_size", "target", F.coalesce("slots", F.expr("cast(array() as array<bigint>)")).alias("slots"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The mix itself: whole documents with all their columns, repeated as planned, in the order of their slots.

    Rows that repeat a doc_id are placed alike.
    """
    plan = plan_mix(docs, weights).groupBy(F.col("doc_id").alias("taken_id")).agg(F.min("slots").alias("slots")).select("taken_id", F.explode("slots").alias("slot"))
    mixed = docs.join(plan, docs["doc_id"].eqNullSafe(plan["taken_id"])).drop(plan["taken_id"])
    order = plan["slot"], F.xxhash64("doc_id")
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop(plan["slot"])
