"""Fact-table readers with the date range pushed into the scan."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_BANK_FEEDS, BankFeed

DateLike = str | _dt.date


def as_date(value: DateLike) -> _dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def day_range(ts: Column | str, start: DateLike, end: DateLike) -> Column:
    """Half-open timestamp range covering the inclusive days start..end.

    Written as two comparisons against literals so Parquet min/max statistics
    and partition pruning apply; a reversed range selects nothing.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= day_start(as_date(start))) & (c < day_start(as_date(end) + _dt.timedelta(days=1)))


def day_start(d: _dt.date) -> Column:
    """Midnight of ``d`` as a ``timestamp_ntz`` literal, built from text so no time zone applies."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def scan_sales_range(pos: DataFrame, start: DateLike, end: DateLike, ts_col: str = "business_date") -> DataFrame:
    """Every POS column for lines whose business date falls on the inclusive days start..end.

    Undated lines never match; copies and every category are kept.
    """
    return pos.where(day_range(ts_col, start, end))


def scan_settlements(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike,
    end: DateLike,
    feeds: tuple[BankFeed, ...] = DEFAULT_BANK_FEEDS,
) -> DataFrame:
    """Dated settlements of every bank feed in start..end under common names.

    Columns: bank, trx_id, settle_date, amount (the feed's own decimal type).
    Each feed's filter is pushed into its own scan before the union.
    """
    lo, hi = as_date(start), as_date(end)
    parts = []
    for feed in feeds:
        df = read_table(spark, tables_dir, feed.table)
        d = F.col(feed.date_col)
        parts.append(
            df.where(d.isNotNull() & (d >= F.lit(lo)) & (d < F.lit(hi + _dt.timedelta(days=1)))).select(
                F.lit(feed.name).alias("bank"),
                F.col(feed.id_col).alias("trx_id"),
                F.to_date(d).alias("settle_date"),
                F.col(feed.amount_col).cast("decimal(18,2)").alias("amount"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_chunk_predicates(date_col: str, start: DateLike, end: DateLike, partitions: int) -> list[str]:
    """WHERE clauses splitting the inclusive days start..end into ``partitions`` contiguous ranges.

    Each clause is a half-open range on ``date_col``, so together they cover
    every instant of the range exactly once and a database index on the date
    serves each of them. A reversed range gives no clauses.
    """
    lo, hi = as_date(start), as_date(end)
    days = (hi - lo).days + 1
    if days <= 0:
        return []
    parts = max(1, min(partitions, days))
    bounds = [lo + _dt.timedelta(days=round(i * days / parts)) for i in range(parts + 1)]
    return [
        f"{date_col} >= TIMESTAMP '{a.isoformat()} 00:00:00' AND {date_col} < TIMESTAMP '{b.isoformat()} 00:00:00'"
        for a, b in zip(bounds, bounds[1:])
        if a < b
    ]


def read_jdbc_range(
    spark: SparkSession,
    url: str,
    table: str,
    date_col: str,
    start: DateLike,
    end: DateLike,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the rows of a database table whose ``date_col`` falls on the days start..end.

    The range is split into ``partitions`` day chunks, each read by its own
    task with its own WHERE clause, so the database filters by date and the
    read is parallel. Credentials and driver come from ``properties``.
    """
    predicates = day_chunk_predicates(date_col, start, end, partitions)
    if not predicates:
        predicates = ["1 = 0"]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
