"""Labels round once, and day serials keep their time of day."""

from datetime import datetime

from venuelens.functions.labels import compact_count, compact_money
from venuelens.functions.parse import sheet_timestamp


def test_labels_round_once(spark):
    rows = spark.createDataFrame([(1_249_999_600.0,), (1_250_000_000.0,), (999_499.6,), (12.5,)], "x double")
    assert [row[0] for row in rows.select(compact_money("x")).collect()] == ["Rp1.2B", "Rp1.3B", "Rp999K", "Rp13"]
    assert [row[0] for row in rows.select(compact_count("x")).collect()] == ["1250.0M", "1250.0M", "999.5K", "13"]


def test_day_serial_keeps_whole_seconds(spark):
    rows = spark.createDataFrame([("45000.333333333336",), ("45000",)], "x string")
    got = [row[0] for row in rows.select(sheet_timestamp("x", fractional_serial=True)).collect()]
    assert got == [datetime(2023, 3, 15, 8), datetime(2023, 3, 15)]
