"""Suggest logged machines for card-leak names that no machine bears.

A leak sheet is typed by hand, so ``Basket Bal 3`` may stand for the machine
``Basket Ball 3``. Two names can only mean the same machine when their digits
agree and at most two edits turn one into the other.

Names are not compared pair by pair. A logged name is cut into three pieces.
Two edits touch two of them at most, so one piece survives inside any similar
name, near the place it had. Leak names are therefore joined to logged names on
digits, length and such a piece, and only the few names that meet are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Single characters that may be inserted, deleted or replaced between a leak name and its machine.
MOST_EDITS = 2


def _keys(df: DataFrame, name: str) -> DataFrame:
    """Distinct names with their lower-case form, its length and its digits."""
    names = df.where(F.col(name).isNotNull()).select(F.col(name).alias("name")).distinct()
    return names.withColumn("low", F.lower("name")).withColumns(
        {"size": F.length("low"), "digits": F.regexp_replace("low", "[^0-9]", "")}
    )


def _piece_bounds(size: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of a name's piece, of MOST_EDITS + 1 nearly equal ones."""
    pieces = MOST_EDITS + 1
    start = F.floor(size * number / pieces).cast("int")
    return start, F.floor(size * (number + 1) / pieces).cast("int") - start


def similar_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (name, suggestion, edits) of wanted and known names with equal digits and few edits between them.

    Both tables have a column ``machine_name``; case is ignored, other white space is not.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("piece")
    start, length = _piece_bounds(F.col("size"), F.col("piece"))
    pieces = _keys(known, "machine_name").select("*", numbers).select(
        F.col("name").alias("suggestion"), F.col("low").alias("known_low"), "digits", "size", "piece", F.substring("low", start + 1, length).alias("part")
    )
    # A similar name may be shorter or longer, which moves the piece as well.
    shifts = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    probes = (
        _keys(wanted, "machine_name")
        .select("name", "low", "digits", F.col("size").alias("own_size"), F.explode(shifts).alias("longer"))
        .withColumn("size", F.col("own_size") + F.col("longer"))
        .where("size >= 0")
        .select("*", numbers)
        .select("*", F.explode(shifts).alias("shift"))
        .withColumn("at", start + F.col("shift"))
        .where((F.col("at") >= 0) & (F.col("at") + length <= F.col("own_size")))
        .select("name", "low", "digits", "size", "piece", F.substring("low", F.col("at") + 1, length).alias("part"))
        .distinct()
    )
    met = probes.join(pieces, ["digits", "size", "piece", "part"]).select("name", "low", "suggestion", "known_low").distinct()
    measured = met.withColumn("edits", F.levenshtein("low", "known_low", MOST_EDITS))
    return measured.where("edits >= 0").select("name", "suggestion", "edits")


def suggest_leak_matches(leak: DataFrame, log: DataFrame) -> DataFrame:
    """Every leak name without a machine of exactly this name, with the likeliest machine and the leak at stake.

    ``leak`` and ``log`` are the cleaned tables. The suggestion takes the fewest
    edits; of equals the first in code-point order. It is null, like ``edits``,
    where no machine comes near.
    """
    machines = log.select("machine_name").where(F.col("machine_name").isNotNull()).distinct()
    sums = leak.groupBy("machine_name").agg(F.count(F.lit(1)).alias("leak_rows"), F.sum("ticket_leak").cast("double").alias("ticket_leak"))
    unknown = sums.join(machines, "machine_name", "left_anti")
    pairs = similar_names(unknown, machines)
    nearest = pairs.groupBy(F.col("name").alias("machine_name")).agg(F.min(F.struct("edits", "suggestion")).alias("nearest"))
    return unknown.join(nearest, "machine_name", "left").select(
        "machine_name", F.col("nearest.suggestion").alias("suggestion"), F.col("nearest.edits").alias("edits"), "leak_rows", "ticket_leak"
    )
