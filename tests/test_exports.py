"""Exports write every row once and read back to the rows they were given."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from venuelens.operators import machines as M
from venuelens.operators import sales as S
from venuelens.plans import catalog as C
from venuelens.sinks import exports as X
from venuelens.sources import tables as T


def test_sales_export_reads_back_to_the_cleaned_lines(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    lines = S.prepare_sales(T.read_table(spark, tables, "pos_sales"))
    path = str(tmp_path / "sales")
    manifest = {r.month: r.lines for r in X.export_sales(lines, path).collect()}
    assert sum(manifest.values()) == lines.count()
    assert None in manifest  # undated lines have their own folder
    back = X.read_partitioned(spark, path, "month")
    assert "Item" in back.columns and "New Category" in back.columns and "Source" in back.columns
    ids = back.select(F.col("row_id"))
    assert ids.count() == ids.distinct().count() == lines.count()
    assert ids.exceptAll(lines.select("row_id")).count() == 0
    # A second export into the same folder is refused; nothing already there is deleted.
    with pytest.raises(Exception, match="already exists"):
        X.export_sales(lines, path)
    assert X.read_partitioned(spark, path, "month").count() == lines.count()


def test_sales_move_to_their_month_before_measures_widen(spark, scratch):
    """Undated lines, repeated or missing ids and missing amounts are written just as when all lines are prepared first."""
    rows = [
        (1, dt.datetime(2024, 1, 5), "Tiket 2 Jam", "5"), (1, dt.datetime(2024, 1, 5), "Tiket 2 Jam", "5"), (2, dt.datetime(2024, 2, 5), "Tiket 2 Jam", None),
        (None, None, "Tiket 2 Jam", "7"), (3, None, None, "7"), (4, dt.datetime(2024, 2, 6), "", "7"), (5, dt.datetime(2024, 2, 6), "Kaos Kaki M", None),
    ]
    schema = "row_id long, business_date timestamp_ntz, item string, amount string"
    table = spark.createDataFrame(rows, schema).selectExpr("*", "'01-Ticketing' as category", "cast(amount as decimal(18,2)) as gross_amount").drop("amount")
    table.write.parquet(f"{scratch}/pos_sales.parquet")
    placed, plain = C.cleaned_sales(spark, scratch, X.place_by_month), C.cleaned_sales(spark, scratch)
    found = [{row.month: row.lines for row in X.export_sales(*args).collect()} for args in ((placed, f"{scratch}/a", "month", True), (plain, f"{scratch}/b"))]
    assert found == [{"2024-01": 2, "2024-02": 1, None: 1}] * 2
    written, before = (X.read_partitioned(spark, f"{scratch}/{name}", "month") for name in "ab")
    assert dict(written.dtypes) == dict(before.dtypes)
    assert sorted(map(str, written.select(before.columns).collect())) == sorted(map(str, before.collect()))
    widened, _, moved = placed._jdf.queryExecution().optimizedPlan().toString().partition("RebalancePartitions")
    assert "decimal(24,4)" in widened and moved and "decimal(24,4)" not in moved


def test_rate_summary_and_json_records(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    log = M.prepare_machine_log(T.read_table(spark, tables, "machine_log"))
    sides = M.rate_by_side(log)
    back = X.export_rate_summary(sides, str(tmp_path / "summary"))
    assert set(spark.read.parquet(str(tmp_path / "summary")).columns) == {"Machine Name", "Player Side", "Ticket Out", "Coin In", "Rate"}
    assert back.exceptAll(sides.drop("game_type")).count() == 0 and back.count() == sides.count()
    records = X.export_json_records(log, str(tmp_path / "json"))
    assert records.count() == log.count()
    assert records.where(F.col("store").isNull() | F.col("billing_period").isNull()).count() == 0
    text = spark.read.text(str(tmp_path / "json")).first().value
    assert text.startswith('{"row_id":') and '"day"' not in text


def test_export_of_no_lines(spark, tmp_path):
    lines = spark.createDataFrame([], "row_id long, business_date timestamp_ntz, gross_amount double")
    assert X.export_sales(lines, str(tmp_path / "none")).count() == 0
