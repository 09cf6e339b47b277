"""Exactly-once result tables for streaming aggregates.

A streaming aggregate in ``update`` mode emits, per micro-batch, only the
groups that changed. ``foreachBatch`` writes those rows into a change table
partitioned by ``batch_id``, overwriting that one partition: a batch that is
replayed after a restart rewrites its own partition instead of adding rows,
so the sink is idempotent and, with the query checkpoint, exactly-once.
The current result is the latest row of every key across batches. From time
to time the whole table is written next to the changes, so reading it costs
the same however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
# Batches between two compactions: readers never merge more changes than these.
COMPACT_EVERY = 20


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's changed rows into its own ``batch_id`` partition, replacing any earlier attempt."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def _compacted(path: str) -> str:
    return f"{path.rstrip('/')}-compacted"


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest row of every key in a change table (an upsert view).

    Reads the newest compacted version, older than batch ``before`` if given,
    and the changes after it.
    """
    compacted = _versions(spark, _compacted(path), schema)
    if before is not None:
        compacted = compacted.where(F.col(BATCH_COL) < before)
    newest = compacted.agg(F.max(BATCH_COL)).first()[0]
    rows = _versions(spark, path, schema)
    if newest is not None:
        rows = rows.where(F.col(BATCH_COL) > newest).unionByName(compacted.where(F.col(BATCH_COL) == newest))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def upsert(changed: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """Write one batch's changed rows; every ``COMPACT_EVERY`` batches also write the whole current table."""
    write_batch(changed, batch_id, path)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_batch(current_rows(changed.sparkSession, path, changed.schema, keys, before=batch_id), batch_id, _compacted(path))


def prepare(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make the folders of a change table, so that it can be read before its first batch."""
    for folder in (path, _compacted(path)):
        write_batch(spark.createDataFrame([], schema), -1, folder)


def run_until_caught_up(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    keys: Sequence[str],
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint.

    ``after_batch`` gets each batch's changed rows once they are written, for
    example to bring a table derived from them up to date.
    """

    def process(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        upsert(changed, batch_id, sink_path, keys)
        if after_batch:
            after_batch(changed, batch_id)
        changed.unpersist()

    prepare(stream.sparkSession, sink_path, stream.schema)
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
