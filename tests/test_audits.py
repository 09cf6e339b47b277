"""Name suggestions, alert spells, repeats and forecasts against plain Python and their own laws."""

import datetime as dt
import random
import re
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens.operators import machines as M
from venuelens.operators.forecast import HORIZON, forecast_outlet_sales, weekday_mean
from venuelens.operators.leak_names import suggest_leak_matches
from venuelens.operators.repeats import repeated_rows, without_repeats
from venuelens.plans import catalog as C


def edits(a: str, b: str) -> int:
    @cache
    def rest(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return len(a) - i + len(b) - j
        return min(rest(i + 1, j + 1) + (a[i] != b[j]), rest(i + 1, j) + 1, rest(i, j + 1) + 1)

    return rest(0, 0)


def test_suggestions_equal_a_comparison_of_all_names(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("abB12 é", k=draw.randint(1, 7))) for _ in range(500)]
    machines, leaks = names[:250], names[200:] + ["Nothing Like It 7"]
    log = spark.createDataFrame([(name,) for name in [*machines, None]], "machine_name string")
    leak = spark.createDataFrame([(name, i) for i, name in enumerate(leaks)], "machine_name string, ticket_leak int")
    want = {}
    for name in {*leaks} - {*machines}:
        near = [(edits(name.lower(), other.lower()), other) for other in machines if re.sub("[^0-9]", "", name) == re.sub("[^0-9]", "", other)]
        best = min((pair for pair in near if pair[0] <= 2), default=(None, None))
        own = [i for i, other in enumerate(leaks) if other == name]
        want[name] = (best[1], best[0], len(own), sum(own))
    got = suggest_leak_matches(leak, log).collect()
    assert {row.machine_name: tuple(row)[1:] for row in got} == want
    assert sum(row.edits is not None for row in got) > 50


def test_alert_spells(spark):
    # One machine's days as (day of March, tickets, coins); rates above 40 are alerts.
    days = [(1, 50, 1), (3, 90, 2), (4, 40, 1), (5, 41, 1), (9, 10, 0), (10, 80, 1), (10, 10, 1), (12, 500, 1)]
    rows = [("a", dt.date(2024, 3, day), tickets, coins) for day, tickets, coins in days] + [("b", dt.date(2024, 3, 1), 99, 1), ("b", dt.date(2024, 3, 2), 1, 1), (None, dt.date(2024, 3, 1), 99, 1), ("c", None, 99, 1)]
    log = spark.createDataFrame(rows, "machine_name string, day date, ticket_out int, coin_in int")
    got = sorted((r.machine_name, r.first_day.day, r.last_day.day, r.alert_days, r.rate, r.peak_rate, r.ongoing) for r in M.alert_spells(log).collect())
    assert got == [("a", 1, 3, 2, 46.6667, 50.0, False), ("a", 5, 5, 1, 41.0, 41.0, False), ("a", 10, 12, 2, 196.6667, 500.0, True), ("b", 1, 1, 1, 99.0, 99.0, False)]


def test_cube_has_the_figures_of_every_slice(spark, sf001):
    log = C.cleaned_log(spark, sf001)
    cube = {(r.month, r.store, r.game_type): tuple(r)[3:] for r in C.slice_kpi_cube(spark, sf001).collect()}
    assert cube[None, None, None] == tuple(M.rate_kpis(log).first())
    for month, store, game_type in random.Random(1).sample(sorted(cube, key=str), 4):
        own = log.where(F.lit(True) if month is None else F.col("month") == month)
        sliced = M.filter_machine_slice(own, None, store, [game_type] if game_type else None)
        assert cube[month, store, game_type] == tuple(M.rate_kpis(sliced).first())
    nothing = M.slice_kpi_cube(M.slice_base(log.limit(0))).collect()
    assert [tuple(row) for row in nothing] == [(None, None, None, 0.0, 0.0, 0.0, 0, 0)]


def test_repeats_name_their_original(spark):
    rows = [(5, "a", None, 1.0), (3, "a", None, 1.0), (9, "a", None, 1.0), (1, "a", "", 1.0), (2, None, None, None), (7, None, None, None), (8, "A", None, 1.0)]
    table = spark.createDataFrame(rows, "id long, name string, note string, amount double")
    assert sorted((row.id, row.original_id) for row in repeated_rows(table, "id").collect()) == [(5, 3), (7, 2), (9, 3)]
    assert sorted(row.id for row in without_repeats(table, "id").collect()) == [1, 2, 3, 8]


def test_a_null_in_another_column_makes_another_record(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "a", "a"), (4, None, "a")], "id long, name string, note string")
    assert [(row.id, row.original_id) for row in repeated_rows(table, "id").collect()] == [(4, 2)]
    assert sorted(row.id for row in without_repeats(table, "id").collect()) == [1, 2, 3]


@pytest.mark.parametrize("step", [repeated_rows, without_repeats])
def test_unused_columns_stay_where_they_are(spark, capsys, step):
    """Copies are equal in all columns, but only those that are asked for move between tasks."""
    table = spark.range(100).selectExpr("id", "id % 7 as amount", "cast(id % 7 as string) as note")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        step(table, "id").select("id", "amount").explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("amount" in columns for columns in moved) and not any("note" in columns for columns in moved)


@pytest.mark.parametrize("report", [C.outlet_occupancy, C.trace_refunds])
def test_reports_without_repeats_move_no_unused_columns(spark, sf001, capsys, report):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        report(spark, sf001).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("remarks" in columns or "_content" in columns for columns in moved)


def test_amounts_without_repeats(spark, sf001):
    """Taking the repeats' amount off a day gives the takings with each record counted once."""
    pos = C.pos_lines(spark, sf001)
    extra = {row.day: row.amount for row in C.repeated_records(spark, sf001).where("feed = 'pos'").collect()}
    by_day = lambda lines: {row.day: float(row.total or 0) for row in lines.groupBy(F.to_date("business_date").alias("day")).agg(F.sum("gross_sales_all_incl").alias("total")).collect()}
    once = by_day(pos.dropDuplicates([c for c in pos.columns if c != "row_id"]))
    for day, total in by_day(pos).items():
        assert total - extra.get(day, 0) == pytest.approx(once[day], abs=0.01)


def test_excluded_and_cleaned_lines_make_all_lines(spark, sf001):
    left_out = C.excluded_sales(spark, sf001).agg(F.sum("lines")).first()[0]
    assert left_out + C.cleaned_sales(spark, sf001).count() == C.pos_lines(spark, sf001).count()


@pytest.fixture(scope="module")
def outlet_days(spark, sf001):
    return C.cleaned_sales(spark, sf001).groupBy("outlet", F.to_date("business_date").cast("timestamp_ntz").alias("business_date")).agg(F.sum("gross_amount").alias("gross_amount")).checkpoint()


def test_forecast_beats_the_weekday_mean_and_never_looks_ahead(spark, outlet_days):
    latest = outlet_days.agg(F.max("business_date")).first()[0]
    cut = latest - dt.timedelta(days=HORIZON)
    got = {(row.outlet, row.day): row for row in forecast_outlet_sales(outlet_days).collect()}
    series: dict = {}
    for row in outlet_days.where("business_date is not null").collect():
        series.setdefault(row.outlet, {})[row.business_date.date()] = float(row.gross_amount)
    assert len(got) == HORIZON * len(series)
    plain = 0.0
    for outlet, amounts in series.items():
        known = np.array([amounts.get((cut - dt.timedelta(days=back)).date(), 0.0) for back in range(55, -1, -1)])
        for day, mean in enumerate(weekday_mean(known, np.arange(1, HORIZON + 1)), 1):
            row = got[outlet, (cut + dt.timedelta(days=day)).date()]
            assert row.actual == pytest.approx(amounts.get(row.day, 0.0))
            plain += abs(mean - row.actual)
    assert sum(abs(row.predicted - row.actual) for row in got.values()) <= 1.1 * plain
    changed = outlet_days.withColumn("gross_amount", F.when(F.col("business_date") > F.lit(cut), F.lit(1)).otherwise(F.col("gross_amount")))
    assert {(row.outlet, row.day): row.predicted for row in forecast_outlet_sales(changed).collect()} == {key: row.predicted for key, row in got.items()}


def test_forecast_of_short_and_missing_series(spark):
    day = lambda n: dt.datetime(2024, 5, 1) + dt.timedelta(days=n)
    rows = [("old", day(0), 5), ("old", day(28), 7), ("new", day(1), 9), (None, day(-3), 2), ("old", None, 1)]
    lines = spark.createDataFrame(rows, "outlet string, business_date timestamp_ntz, gross_amount int")
    got = forecast_outlet_sales(lines).collect()
    assert {row.outlet for row in got} == {"old", None} and len(got) == 2 * HORIZON
    assert all(row.predicted is not None for row in got) and sum(row.actual for row in got) == 7
    assert forecast_outlet_sales(lines.limit(0)).count() == 0
