"""Streams catch up to the batch answer, resume after a stop, and never double-count."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from venuelens.config import DEFAULT_BANK_FEEDS
from venuelens.operators import machines as M
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.sources import tables as T
from venuelens.streaming import reports, upserts


def _split(src, dst_dir, name, cuts):
    """Write a table as several files ordered by row id, so they can arrive one after another."""
    table = pq.read_table(src)
    ids = table.column("row_id")
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        mask = None
        if bounds[i] is not None:
            mask = pc.greater_equal(ids, bounds[i])
        if bounds[i + 1] is not None:
            upper = pc.less(ids, bounds[i + 1])
            mask = upper if mask is None else pc.and_(mask, upper)
        part = table.filter(mask) if mask is not None else table
        path = os.path.join(dst_dir, f"{name}_{i}.parquet")
        paths.append((path, part))
    return paths


@pytest.fixture
def staged(data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    return src, str(landing), str(tmp_path / "root")


def _quantiles(src, name):
    ids = pq.read_table(os.path.join(src, f"{name}.parquet")).column("row_id").to_pylist()
    ids.sort()
    return [ids[len(ids) // 3], ids[2 * len(ids) // 3]]


def test_sales_daily_stream_resumes(spark, staged):
    src, landing, root = staged
    parts = _split(os.path.join(src, "pos_sales.parquet"), landing, "pos_sales", _quantiles(src, "pos_sales"))
    pq.write_table(parts[0][1], parts[0][0])
    first = reports.sales_daily_stream(spark, reports.read_table_stream(spark, landing, "pos_sales"), root)
    partial = S.sales_daily(S.prepare_sales(spark.read.parquet(parts[0][0])))
    assert_same_rows(first, [tuple(r) for r in partial.collect()])
    for path, part in parts[1:]:
        pq.write_table(part, path)
    again = reports.sales_daily_stream(spark, reports.read_table_stream(spark, landing, "pos_sales"), root)
    want = S.sales_daily(S.prepare_sales(T.read_table(spark, src, "pos_sales")))
    assert_same_rows(again, [tuple(r) for r in want.select(*again.columns).collect()])
    # A restart with nothing new changes nothing.
    once_more = reports.sales_daily_stream(spark, reports.read_table_stream(spark, landing, "pos_sales"), root)
    assert_same_rows(once_more, [tuple(r) for r in want.select(*again.columns).collect()])


def test_machine_rate_stream_keeps_first_row_game_type(spark, staged):
    src, landing, root = staged
    parts = _split(os.path.join(src, "machine_log.parquet"), landing, "machine_log", _quantiles(src, "machine_log"))
    # Later row ids arrive first, so earlier rows come in a later batch.
    for path, part in reversed(parts):
        pq.write_table(part, path)
        got = reports.machine_rate_stream(
            spark, reports.read_table_stream(spark, landing, "machine_log", max_files_per_trigger=1), root
        )
    want = M.rate_by_side(M.prepare_machine_log(T.read_table(spark, src, "machine_log")))
    assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])


def test_upload_landing_stream_lands_each_file_once(spark, staged):
    src, landing, root = staged
    table = pq.read_table(os.path.join(src, "upload_rows.parquet"))
    paths = sorted(set(table.column("file_path").to_pylist()))
    first = set(paths[: len(paths) // 2])
    in_first = pc.is_in(table.column("file_path"), value_set=pa.array(sorted(first)))
    pq.write_table(table.filter(in_first), os.path.join(landing, "upload_rows_0.parquet"))
    reports.upload_landing_stream(spark, reports.read_table_stream(spark, landing, "upload_rows"), root)
    # The second delivery repeats one file already landed, next to the remaining files.
    repeat = pc.equal(table.column("file_path"), sorted(first)[0])
    rest = pa.concat_tables([table.filter(pc.invert(in_first)), table.filter(repeat)])
    pq.write_table(rest, os.path.join(landing, "upload_rows_1.parquet"))
    manifest = reports.upload_landing_stream(spark, reports.read_table_stream(spark, landing, "upload_rows"), root)
    got = {r.file_path: r.rows_landed for r in manifest.collect()}
    assert sorted(got) == paths
    landed = spark.read.parquet(os.path.join(root, "landed"))
    assert landed.count() == sum(got.values())
    assert landed.select("file_path", "row_no").distinct().count() == landed.count()


def test_channel_table_of_a_folder_is_current_after_each_batch(spark, staged, monkeypatch):
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 2)
    src, landing, root = staged
    folder = os.path.join(landing, "pos_sales.parquet")
    os.makedirs(folder)
    for path, part in _split(os.path.join(src, "pos_sales.parquet"), folder, "part", _quantiles(src, "pos_sales")):
        pq.write_table(part, path)
        got = reports.sales_channel_stream(spark, reports.read_table_stream(spark, landing, "pos_sales"), root)
        want = S.sales_by_channel(S.prepare_sales(spark.read.parquet(folder)))
        assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])
    assert os.path.isdir(os.path.join(root, "changes-compacted", "batch_id=1"))


def test_reconciliation_stream_resumes(spark, staged):
    src, landing, root = staged
    for name in ("bca_transactions", "bri_transactions"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(landing, f"{name}.parquet"))
    for path, part in _split(os.path.join(src, "pos_sales.parquet"), landing, "pos_sales", _quantiles(src, "pos_sales")):
        pq.write_table(part, path)
        pos = reports.read_table_stream(spark, landing, "pos_sales")
        banks = {f.name: reports.read_table_stream(spark, landing, f.table) for f in DEFAULT_BANK_FEEDS}
        got = reports.reconciliation_stream(spark, pos, banks, "2024-01-01", "2024-03-31", root)
    settled = T.scan_settlements(spark, src, "2024-01-01", "2024-03-31")
    want = R.reconcile_daily(spark, T.read_table(spark, src, "pos_sales"), settled, "2024-01-01", "2024-03-31")
    assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])
