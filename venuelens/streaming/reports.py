"""Streaming reports: sales per channel and per day, per-side payout rates, reconciliation, upload landing.

Sources are Parquet folders read with ``readStream``; new files are picked
up as they land and the query checkpoint records what has been read, so a
stop and restart neither loses nor double-counts rows. No watermark is set:
late rows (old business dates) must still update their day, and the state
is keyed by day, channel or machine side, so it grows with the calendar and
the fleet, not with the number of lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.config import DEFAULT_BANK_FEEDS, BankFeed
from venuelens.functions.parse import MEASURE_TYPE
from venuelens.functions.rates import payout_rate
from venuelens.operators import machines as M
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.operators.common import as_double
from venuelens.plans.storage import join_path
from venuelens.sources import tables as TB
from venuelens.sources import uploads as U
from venuelens.streaming.upserts import BATCH_COL, current_rows, prepare, run_until_caught_up, upsert, write_batch


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Stream one table in ``tables_dir``: every file or folder of files named ``<name>*.parquet``, new arrivals included.

    Without a schema it is taken from the files present when the stream starts.
    """
    path = join_path(tables_dir, f"{name}*.parquet")
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _paths(root: str) -> tuple[str, str]:
    return join_path(root, "changes"), join_path(root, "checkpoint")


def item_totals_stream(pos_stream: DataFrame, by: dict[str, Column] | None = None) -> DataFrame:
    """Streaming sums of ticketing lines per item (and ``by``), split by whether the raw gross is free.

    The ticket and channel rules depend on the item text alone, so the stream
    keeps one state row per item instead of classifying every line; the item
    rows are classified when the result is read. The free flag keeps the
    merchandise rule exact: merchandise lines with a missing or zero gross
    are dropped after classification.
    """
    return S.item_totals(pos_stream, by, measures=("gross_amount", "item_qty"))


def _keep_report(spark: SparkSession, totals: DataFrame, root: str, keys: list[str], report: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
    """Run a stream of item totals and keep the report's table at ``<root>/result`` current after each batch.

    ``key`` names the report's key. Where the totals hold it, only the report
    rows that a batch touches are summed again.
    """
    changes, ckpt = _paths(root)
    result = join_path(root, "result")
    schema = report(spark.createDataFrame([], totals.schema)).schema

    def refresh(changed: DataFrame, batch_id: int) -> None:
        # The batch's own session holds settings of the stream that its queries must share.
        current = current_rows(changed.sparkSession, changes, totals.schema, keys)
        if key in keys:
            current = current.join(changed.select(key).distinct(), key, "left_semi")
        upsert(report(current), batch_id, result, [key])

    prepare(spark, result, schema)
    run_until_caught_up(totals, changes, ckpt, keys, refresh)
    return current_rows(spark, result, schema, [key])


def _keep_groups(spark: SparkSession, sums: DataFrame, root: str, keys: list[str], report: Callable[[DataFrame], DataFrame], first: DataFrame | None = None) -> DataFrame:
    """Run a stream of grouped sums and upsert the report rows of every group that a batch changes into ``<root>/result``.

    ``report`` works on each group by itself. ``first`` has sums of groups that the table shows before any row arrives.
    """
    changes, ckpt = _paths(root)
    result = join_path(root, "result")
    begun = report(first if first is not None else spark.createDataFrame([], sums.schema))
    prepare(spark, result, begun.schema)
    write_batch(begun, -1, result)
    run_until_caught_up(sums, changes, ckpt, keys, lambda changed, batch_id: upsert(report(changed), batch_id, result, keys))
    return current_rows(spark, result, begun.schema, keys)


def sales_channel_stream(spark: SparkSession, pos_stream: DataFrame, root: str) -> DataFrame:
    """Keep line count and gross per channel current; returns the result after catching up.

    State is kept per item; after each batch the channel table is summed from
    the classified item rows.
    """

    def by_channel(totals: DataFrame) -> DataFrame:
        return S.sales_by_channel(S.classified_totals(totals))

    return _keep_report(spark, item_totals_stream(pos_stream), root, ["item", S.RAW_FREE], by_channel, "channel")


def sales_daily_stream(spark: SparkSession, pos_stream: DataFrame, root: str) -> DataFrame:
    """Keep gross and quantity per business day current; late lines update their own day.

    State is kept per (day, item); after each batch the days it changed are
    summed again from the classified item rows.
    """
    dated = pos_stream.where(F.col("business_date").isNotNull())
    totals = item_totals_stream(dated, {"day": F.to_date("business_date")})

    def by_day(current: DataFrame) -> DataFrame:
        return S.sales_daily(S.classified_totals(current).withColumnRenamed("day", "business_date"))

    return _keep_report(spark, totals, root, ["day", "item", S.RAW_FREE], by_day, "day")


def machine_rate_stream(spark: SparkSession, log_stream: DataFrame, root: str) -> DataFrame:
    """Keep per-side sums, rate and first-row game type current.

    The first-row game type is kept in state as ``min_by(game_type, row_id)``,
    so a later batch with a smaller row id still wins.
    """
    agg = (
        M.prepare_machine_log(log_stream)
        .groupBy("machine_name", "player_side")
        .agg(
            F.min_by("game_type", "row_id").alias("game_type"),
            F.sum("ticket_out").alias("ticket_out"),
            F.sum("coin_in").alias("coin_in"),
        )
    )

    def with_rate(sums: DataFrame) -> DataFrame:
        return as_double(sums.withColumn("rate", payout_rate("ticket_out", "coin_in")), "ticket_out", "coin_in")

    return _keep_groups(spark, agg, root, ["machine_name", "player_side"], with_rate)


def reconciliation_stream(
    spark: SparkSession,
    pos_stream: DataFrame,
    bank_streams: dict[str, DataFrame],
    start,
    end,
    root: str,
    feeds: tuple[BankFeed, ...] = DEFAULT_BANK_FEEDS,
) -> DataFrame:
    """Keep the daily comparison of POS and bank sums current for every day of start..end.

    The three streams are unioned and summed by day in one stateful
    aggregate; settlements that arrive days late still update their day.
    """
    lo, hi = TB.as_date(start), TB.as_date(end)
    nul = F.lit(None).cast(MEASURE_TYPE)
    parts = [
        TB.scan_sales_range(pos_stream, lo, hi).select(
            F.to_date("business_date").alias("day"), F.col(R.POS_AMOUNT).cast(MEASURE_TYPE).alias("pos"),
            *[nul.alias(f.name) for f in feeds],
        )
    ]
    for feed in feeds:
        d = F.col(feed.date_col)
        parts.append(
            bank_streams[feed.name]
            .where(d.isNotNull() & (d >= F.lit(lo)) & (d < F.lit(hi + _dt.timedelta(days=1))))
            .select(
                F.to_date(d).alias("day"), nul.alias("pos"),
                *[(F.col(feed.amount_col).cast(MEASURE_TYPE) if f.name == feed.name else nul).alias(f.name) for f in feeds],
            )
        )
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    agg = unioned.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["pos", *[f.name for f in feeds]]])
    sources = ["pos", *[f.name for f in feeds]]

    def compared(sums: DataFrame) -> DataFrame:
        filled = sums.select("day", *[F.coalesce(F.col(c), F.lit(0).cast(MEASURE_TYPE)).alias(c) for c in sources])
        bank_total = sum((F.col(f.name) for f in feeds[1:]), F.col(feeds[0].name))
        out = filled.withColumn("bank_total", bank_total).withColumn("difference", F.col("bank_total") - F.col("pos"))
        return as_double(out.withColumn("shortfall", F.col("difference") < 0), *sources, "bank_total", "difference")

    calendar = R.calendar(spark, lo, hi).select("day", *[nul.alias(c) for c in sources])
    return _keep_groups(spark, agg, root, ["day"], compared, calendar)


_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("extension_ok", T.BooleanType()),
        T.StructField("missing_columns", T.StringType()),
        T.StructField("too_narrow", T.BooleanType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("rows_landed", T.LongType()),
    ]
)


def upload_landing_stream(spark: SparkSession, rows_stream: DataFrame, root: str) -> DataFrame:
    """Land workbooks as their rows arrive, auditing each file exactly once.

    Each micro-batch holds whole files. Files already in the manifest from an
    earlier batch are skipped, accepted rows are appended to
    ``<root>/landed`` and rejected files kept in ``<root>/quarantine``, all
    partitioned by batch id so a replayed batch replaces its own output.
    Returns the manifest.
    """
    from venuelens.plans.jobs import land_rows

    manifest_path = join_path(root, "manifest")
    landed_path = join_path(root, "landed")
    quarantine_path = join_path(root, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = (
            spark.read.schema(T.StructType([*_MANIFEST_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())]))
            .option("basePath", manifest_path)
            .parquet(manifest_path)
            .where(F.col(BATCH_COL) < batch_id)
            .select("file_path")
        )
        fresh = batch.join(seen, "file_path", "left_anti")
        manifest = U.landing_manifest(fresh)
        write_batch(manifest, batch_id, manifest_path)
        written = (
            spark.read.schema(T.StructType([*_MANIFEST_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())]))
            .parquet(manifest_path)
            .where(F.col(BATCH_COL) == batch_id)
        )
        accepted = written.where(F.col("accepted")).select("file_path")
        write_batch(land_rows(fresh.join(accepted, "file_path", "left_semi")), batch_id, landed_path)
        rejected = written.where(~F.col("accepted")).select("file_path", "extension_ok", "missing_columns", "too_narrow")
        write_batch(fresh.join(rejected, "file_path"), batch_id, quarantine_path)

    # The manifest folder must exist before the first batch reads it.
    write_batch(spark.createDataFrame([], _MANIFEST_SCHEMA), -1, manifest_path)
    (
        rows_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", join_path(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).option("basePath", manifest_path).parquet(manifest_path)
    return manifest.select(*[f.name for f in _MANIFEST_SCHEMA.fields])
