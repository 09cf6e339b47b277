"""Exports of cleaned lines and report tables, plus a JSON-records reader.

Writes are plain DataFrame writes: every task writes its own files, so an
export never passes through the driver or a single task, and a rerun into
the same folder replaces it (``overwrite``) instead of appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.config import RATE_SUMMARY_NAMES, SALES_EXPORT_NAMES


def _report_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed({c: names[c] for c in df.columns if c in names})


def place_by_month(sales: DataFrame, by: str = "month") -> DataFrame:
    """Add the month of business date, deal the lines to write tasks by it and sort them, as a write by month needs them."""
    return by_folder(sales.withColumn(by, F.date_format("business_date", "yyyy-MM")), by).sortWithinPartitions(by)


def export_sales(sales: DataFrame, path: str, by: str = "month", placed: bool = False) -> DataFrame:
    """Write every cleaned line under report column names, one folder per month of business date.

    Undated lines get their own folder. Returns the manifest read back from
    the written files: one row per folder with its month (NULL for undated)
    and its line count. ``placed`` lines have been through
    :func:`place_by_month` and are neither moved nor sorted again.
    """
    spark = sales.sparkSession
    out = _report_names(sales if placed else place_by_month(sales, by), SALES_EXPORT_NAMES)
    out.write.mode("errorifexists").partitionBy(by).parquet(path)
    back = read_partitioned(spark, path, by, out.schema)
    return back.groupBy(by).agg(F.count(F.lit(1)).alias("lines"))


def by_folder(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt to write tasks by the folder they go to, so the number of files follows the data's size.

    Adaptive execution splits a folder that is too large for one task.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


def read_partitioned(spark: SparkSession, path: str, by: str, written: T.StructType | None = None) -> DataFrame:
    """Read a folder written with ``partitionBy(by)`` keeping the partition value as text.

    An empty folder can only be read with the schema it was ``written`` with.
    """
    fields = (written or spark.read.parquet(path).schema).fields
    schema = T.StructType([*[f for f in fields if f.name != by], T.StructField(by, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def rate_summary_table(by_side: DataFrame) -> DataFrame:
    """Machine, side, tickets, coins and rate under the report's column names."""
    return _report_names(by_side.select(*RATE_SUMMARY_NAMES), RATE_SUMMARY_NAMES)


def read_rate_summary(spark: SparkSession, path: str) -> DataFrame:
    """A written rate summary with our column names again."""
    back = spark.read.parquet(path)
    return back.select(*[F.col(f"`{name}`").alias(ours) for ours, name in RATE_SUMMARY_NAMES.items()])


def export_rate_summary(by_side: DataFrame, path: str) -> DataFrame:
    """Write machine, side, tickets, coins and rate under report column names; return the rows read back."""
    rate_summary_table(by_side).write.mode("errorifexists").parquet(path)
    return read_rate_summary(by_side.sparkSession, path)


_LOG_RECORD_COLUMNS = ("row_id", "store", "machine_name", "player_side", "game_type", "billing_period", "ticket_out", "coin_in")


def export_json_records(log: DataFrame, path: str) -> DataFrame:
    """Write cleaned log rows as JSON lines: dates as ``YYYY-MM-DD``, NULLs as empty strings.

    Helper keys (day, month) are left out. Returns the records read back as
    text and typed again, one row per written record.
    """
    text_cols = {"store", "machine_name", "player_side", "game_type"}
    cols = []
    for c in _LOG_RECORD_COLUMNS:
        if c == "billing_period":
            cols.append(F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("")).alias(c))
        elif c in text_cols:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif c == "row_id":
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    # ignoreNullFields=False keeps every key in every record.
    log.select(*cols).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    schema = T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            *[T.StructField(c, T.StringType()) for c in ("store", "machine_name", "player_side", "game_type", "billing_period")],
            T.StructField("ticket_out", T.DoubleType()),
            T.StructField("coin_in", T.DoubleType()),
        ]
    )
    return log.sparkSession.read.schema(schema).json(path).select(*_LOG_RECORD_COLUMNS)


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = False) -> DataFrame:
    """Load JSON arrays of records as a typed table.

    Each line may hold one array (every element becomes a row), which keeps
    files splittable; set ``multiline`` for pretty-printed arrays, which are
    read one file per task.
    """
    reader = spark.read.schema(schema)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.json(path)
