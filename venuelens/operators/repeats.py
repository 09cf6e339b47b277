"""Records that were sent more than once.

Two rows are copies if they are equal in every column but their id, where null
equals null. Rows are compared by a mark of 128 bits made from all of these
columns, so that only marks, ids and the columns that a report uses move between
tasks. Among a thousand million different rows, the odds that any two share a
mark are far below one in a million million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.parse import MEASURE_TYPE

MARK = ["_mark", "_mark_2"]


def with_mark(rows: DataFrame, id_col: str) -> DataFrame:
    """Add the mark that copies share; later steps may then change or drop columns and still find copies by it."""
    content = [F.col(c) for c in rows.columns if c != id_col]
    # Hashes pass over nulls, so where these are is hashed too.
    nulls = [c.isNull() for c in content]
    return rows.withColumns({name: F.xxhash64(F.lit(seed), *content, *nulls) for seed, name in enumerate(MARK)})


def _marked(rows: DataFrame, id_col: str) -> DataFrame:
    return rows if set(MARK) <= set(rows.columns) else with_mark(rows, id_col)


def repeated_rows(rows: DataFrame, id_col: str) -> DataFrame:
    """Every row that repeats one with a smaller id, with all its columns and ``original_id``."""
    marked = _marked(rows, id_col)
    originals = marked.groupBy(MARK).agg(F.min(id_col).alias("original_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return marked.join(originals, MARK).where(F.col(id_col) != F.col("original_id")).drop(*MARK)


def without_repeats(rows: DataFrame, id_col: str) -> DataFrame:
    """The rows with each record once.

    A filter on anything but the id gives the same rows before this step as after it, and costs less before.
    """
    own = Window.partitionBy(*MARK, F.col(id_col).isNull()).orderBy(id_col)
    return _marked(rows, id_col).withColumn("_rank", F.rank().over(own)).where("_rank = 1").drop("_rank", *MARK)


def repeats_by_day(repeats: DataFrame) -> DataFrame:
    """Number and amount of the repeats per feed and day, from rows (feed, day, amount); undated ones have their own row."""
    amount = F.coalesce(F.sum("amount"), F.lit(0).cast(MEASURE_TYPE)).cast("double")
    return repeats.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("repeats"), amount.alias("amount"))
