"""Row numbering and running totals that scale past one task.

``row_number()`` over an unpartitioned window, or over a window partitioned
by a low-cardinality key such as a rate band, sends every row of that key to
a single task. Here rows are instead sorted once by a range-partitioned
shuffle and written, with the number of the sorted part each row is in, to the
shared checkpoint folder. Positions inside a part and the totals of earlier
parts both come from those written rows, so they always speak of the same
split. Only the totals per part and group cross parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value: Column | str,
    name: str = "total",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and all earlier rows of its group.

    ``order_by`` must make a total order (end it with a unique key); null
    groups count as groups. Needs the session's checkpoint folder.
    """
    value = F.col(value) if isinstance(value, str) else value
    groups = [F.col(c).asc_nulls_last() for c in group_by]
    ordered = df.withColumn("_value", value).repartitionByRange(*groups, *order_by).sortWithinPartitions(*groups, *order_by)
    written = ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint()
    inside = Window.partitionBy("_part", *group_by).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("_part", *group_by).agg(F.sum("_value").alias("_sum"))
    keys = {c: f"_key{i}" for i, c in enumerate(group_by)}
    offsets = parts.select(
        F.col("_part").alias("_of"),
        *[F.col(c).alias(k) for c, k in keys.items()],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    same = (F.col("_part") == F.col("_of"),) + tuple(F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items())
    joined = written.withColumn("_inside", F.sum("_value").over(inside)).join(offsets, list(same))
    return joined.select(*df.columns, (F.col("_inside") + F.col("_before")).alias(name))


def numbered(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group_by`` group in ``order_by`` order."""
    return running_totals(df, group_by, order_by, F.lit(1).cast("long"), name)


def top_n(df: DataFrame, n: int, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n.

    The limit runs as a per-task top-n followed by a merge of at most
    n rows per task, so only those few rows are numbered in one window.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(name), *df.columns)


#: Pages that end within so many rows come from a plain top-n.
SHALLOW_ROWS = 10_000


def paginate(
    df: DataFrame,
    order_by: Sequence[Column],
    page: int,
    size: int = 10,
    columns: Sequence[str] | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """One page of rows with ``position``, ``total_rows`` and ``page_count``.

    ``order_by`` must make a total order. Early pages take a top-n. For deeper
    ones :func:`numbered` finds the page, so it costs the same at any depth and
    no task holds the rows before it; with ``key``, the columns that
    ``order_by`` uses and that no two rows share, only these are sorted and the
    page's rows are fetched afterwards. The totals come from a scalar subquery
    that counts rows once.
    """
    if not 10 <= size <= 50:
        raise ValueError("page size must be between 10 and 50")
    if page < 0:
        raise ValueError("page must be 0 or more")
    cols = list(columns) if columns else list(df.columns)
    skip = page * size
    if skip + size <= SHALLOW_ROWS:
        rows = top_n(df, skip + size, order_by, "position")
    else:
        rows = numbered(df.select(*key) if key else df, [], order_by, "position")
    page_rows = rows.where((F.col("position") > skip) & (F.col("position") <= skip + size))
    if key and skip + size > SHALLOW_ROWS:
        page_rows = df.join(F.broadcast(page_rows), list(key))  # one page
    total_rows = df.select(F.count(F.lit(1)).alias("n")).scalar()
    return page_rows.select(
        F.col("position").cast("long").alias("position"),
        *cols,
        total_rows.alias("total_rows"),
        F.ceil(total_rows / F.lit(size)).cast("long").alias("page_count"),
    )
