"""Batch jobs: outputs are written, reruns replace instead of appending, bad input fails early."""

import os

import pytest
from pyspark.sql import functions as F

from venuelens.operators import sales as S
from venuelens.plans import jobs
from venuelens.sources import tables as T


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_sales_job_rerun_replaces(spark, tables, tmp_path):
    root = str(tmp_path / "sales")
    pos = T.read_table(spark, tables, "pos_sales")
    first = jobs.sales_report_job(spark, pos, "2024-01-01", "2024-06-30", root).count()
    second = jobs.sales_report_job(spark, pos, "2024-01-01", "2024-06-30", root).count()
    expected = S.prepare_sales(T.scan_sales_range(pos, "2024-01-01", "2024-06-30")).count()
    assert first == second == expected
    assert jobs.current_sales_lines(spark, root).count() == expected
    kpis = spark.read.parquet(os.path.join(root, "reports", "2024-01-01_2024-06-30", "kpis")).collect()[0]
    assert kpis.transactions == expected


def test_sales_job_rerun_drops_days_that_lost_their_lines(spark, tables, tmp_path):
    root = str(tmp_path / "sales")
    pos = T.read_table(spark, tables, "pos_sales")
    jobs.sales_report_job(spark, pos, "2024-01-01", "2024-03-31", root)
    gone = F.to_date("business_date").between("2024-02-10", "2024-03-05")
    rerun = jobs.sales_report_job(spark, pos.where(~gone), "2024-02-01", "2024-02-29", root)
    assert rerun.where(gone).count() == 0
    lines = jobs.current_sales_lines(spark, root)
    removed = F.to_date("business_date").between("2024-02-10", "2024-02-29")
    want = S.prepare_sales(T.scan_sales_range(pos, "2024-01-01", "2024-03-31")).where(~removed)
    assert sorted(r[0] for r in lines.select("row_id").collect()) == sorted(r[0] for r in want.select("row_id").collect())
    daily = spark.read.parquet(os.path.join(root, "reports", "2024-02-01_2024-02-29", "daily"))
    assert daily.where("day >= '2024-02-10'").count() == 0


def test_files_follow_data_not_tasks(spark, tables, tmp_path):
    root = str(tmp_path / "sales")
    pos = T.read_table(spark, tables, "pos_sales").repartition(16)
    days = jobs.sales_report_job(spark, pos, "2024-01-01", "2024-02-29", root).select(F.to_date("business_date")).distinct().count()
    files = [f for _, _, names in os.walk(os.path.join(root, "lines")) for f in names if f.endswith(".parquet")]
    assert len(files) == days


def test_sales_job_empty_range(spark, tables, tmp_path):
    root = str(tmp_path / "sales")
    pos = T.read_table(spark, tables, "pos_sales")
    assert jobs.sales_report_job(spark, pos, "2024-06-30", "2024-01-01", root).count() == 0
    kpis = spark.read.parquet(os.path.join(root, "reports", "2024-06-30_2024-01-01", "kpis")).collect()[0]
    assert (kpis.transactions, kpis.total_gross) == (0, 0)


def test_sales_job_names_all_missing_columns(spark, tables, tmp_path):
    pos = T.read_table(spark, tables, "pos_sales").drop("item", "gross_amount")
    with pytest.raises(ValueError, match="item, gross_amount"):
        jobs.sales_report_job(spark, pos, "2024-01-01", "2024-01-31", str(tmp_path / "x"))
    assert not os.path.exists(str(tmp_path / "x"))


def test_reconciliation_job_reversed_range(spark, tables, tmp_path):
    root = str(tmp_path / "recon")
    assert jobs.reconciliation_job(spark, tables, "2024-02-01", "2024-01-01", root).count() == 0
    totals = spark.read.parquet(os.path.join(root, "2024-02-01_2024-01-01", "totals")).collect()[0]
    assert (totals.pos, totals.bank_total, totals.shortfall_days) == (0.0, 0.0, 0)


def test_upload_landing_rerun(spark, tables, tmp_path):
    root = str(tmp_path / "uploads")
    rows = T.read_table(spark, tables, "upload_rows")
    m1 = {r.file_path: r.rows_landed for r in jobs.upload_landing_job(spark, rows, root).collect()}
    landed1 = spark.read.parquet(os.path.join(root, "landed")).count()
    m2 = {r.file_path: r.rows_landed for r in jobs.upload_landing_job(spark, rows, root).collect()}
    landed2 = spark.read.parquet(os.path.join(root, "landed")).count()
    assert m1 == m2 and landed1 == landed2 == sum(m1.values())


def test_machine_jobs(spark, tables, tmp_path):
    log = T.read_table(spark, tables, "machine_log")
    leak = T.read_table(spark, tables, "card_leak")
    sides = jobs.machine_rate_job(spark, log, str(tmp_path / "m"))
    assert sides.count() == sides.select("machine_name", "player_side").distinct().count()
    for name in ("rate_by_machine", "rate_daily", "kpis", "top_machines", "available_values", "rate_summary"):
        assert os.path.exists(str(tmp_path / "m" / name))
    wl = jobs.machine_watchlist_job(spark, log, leak, str(tmp_path / "w"))
    assert wl.where(F.col("severity").isNull()).count() == 0
    assert spark.read.parquet(str(tmp_path / "w" / "urgent_machines")).count() == 15
