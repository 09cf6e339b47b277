"""Hand-derived answers for machine rates, card leak and the watchlists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venuelens.operators import leak as L
from venuelens.operators import machines as M

# Made-up machine-log rows: two subtotal rows, a blank machine and a NULL machine.
LOG = [
    (1, "North", "Alpha", "1", "Racing", "2024-01-01", "300", "10"),
    (2, "North", "Alpha", "2", "Arcade", "2024-01-01", "500", "10"),
    (3, "South", "Beta", "1", "Arcade", "2024-02-01", "550", "10"),
    (4, "South", "Gamma", "1", "Arcade", "2024-02-01", "1", "32"),
    (5, "South", "Delta", "1", "Arcade", "bad", "90", "0"),
    (6, " TOTAL ", "Alpha", "1", "Arcade", "2024-01-01", "999", "9"),
    (7, "North", "total", "1", "Arcade", "2024-01-01", "999", "9"),
    (8, "North", " ", "1", "Arcade", "2024-01-01", "999", "9"),
    (9, "North", None, "1", "Arcade", "2024-01-01", "59", "38"),
]
# Made-up leak sheet rows: duplicates, a padded name, bad and infinite leak, an unknown machine.
LEAK = [
    (1, "Alpha", "1", "300"),
    (2, "Alpha", "1", "100"),
    (3, " Beta ", "1", "x"),
    (4, "Omega", "1", "100"),
    (5, None, "1", "5"),
    (6, "Gamma", "1", "inf"),
]


@pytest.fixture(scope="module")
def log(spark):
    df = spark.createDataFrame(
        LOG,
        "row_id long, store string, machine_name string, player_side string, game_type string, "
        "billing_period string, ticket_out string, coin_in string",
    )
    return M.prepare_machine_log(df).cache()


@pytest.fixture(scope="module")
def leak(spark):
    df = spark.createDataFrame(LEAK, "row_id long, machine_name string, player_side string, ticket_leak string")
    return L.prepare_leak(df).cache()


def test_cleaning_and_rates(log):
    assert sorted(r.row_id for r in log.collect()) == [1, 2, 3, 4, 5, 9]
    sides = {(r.machine_name, r.player_side): r.rate for r in M.rate_by_side(log).collect()}
    assert sides == {
        ("Alpha", "1"): 30.0,
        ("Alpha", "2"): 50.0,
        ("Beta", "1"): 55.0,
        ("Gamma", "1"): 0.0313,
        ("Delta", "1"): 0.0,
        (None, "1"): 1.5526,
    }
    k = M.rate_kpis(log).collect()[0]
    assert (k.total_ticket_out, k.total_coin_in, k.overall_rate, k.unique_machines, k.total_records) == (
        1500, 100, 15.0, 4, 6,
    )
    alpha = [r for r in M.rate_by_machine(log).collect() if r.machine_name == "Alpha"][0]
    assert (alpha.rate, alpha.game_type) == (40.0, "Racing")
    daily = {r.day: r.ticket_out for r in M.rate_daily(log).collect()}
    assert daily[None] == 90 and daily[dt.date(2024, 1, 1)] == 859


def test_bands_at_boundaries(log):
    bands = {(r.machine_name): (r.band, r.position) for r in M.ranked_rate_bands(M.rate_by_machine(log), per_game_type=False).collect()}
    assert bands["Alpha"][0] == "Medium"
    assert bands["Beta"] == ("High", 1)


def test_leak_join_and_watchlists(log, leak):
    assert leak.count() == 5
    joined = {r.row_id: r for r in L.join_leak(log, leak).collect()}
    assert sorted(joined) == [1, 2, 3, 4, 6]
    assert joined[1].rate == 60.0 and joined[2].rate == 40.0 and joined[3].rate == 55.0
    assert joined[4].rate == 0.0 and joined[6].rate == 0.0313 and joined[6].ticket_leak == 0.0
    by_m = {r.machine_name: r for r in L.leak_rate_by_machine(L.join_leak(log, leak)).collect()}
    a = by_m["Alpha"]
    assert (a.ticket_out, a.coin_in, a.ticket_leak, a.rate) == (600, 20, 400, 50.0)
    wl = {r.machine_name: r for r in L.watchlist_by_machine(M.rate_by_machine(log), L.leak_rate_by_machine(L.join_leak(log, leak))).collect()}
    assert (wl["Alpha"].rate_game, wl["Alpha"].rate_card, wl["Alpha"].max_rate, wl["Alpha"].source) == (40.0, 50.0, 50.0, "both")
    assert wl["Delta"].source == "game" and wl["Omega"].source == "card" and wl["Omega"].game_type is None
    assert wl[None].source == "game"
    ws = {(r.machine_name, r.player_side): r for r in L.watchlist_by_side(M.rate_by_side(log), L.join_leak(log, leak)).collect()}
    s1 = ws[("Alpha", "1")]
    assert (s1.rate_game, s1.rate_card, s1.max_rate) == (30.0, 40.0, 60.0)
    urgent = L.urgent_machines(L.watchlist_by_side(M.rate_by_side(log), L.join_leak(log, leak)), 5).collect()
    assert urgent[0].severity == "Critical" and urgent[0].max_rate == 60.0


def test_kpis_with_leak_ignore_slice(log, leak):
    k = L.rate_kpis_with_leak(log, leak).collect()[0]
    assert (k.total_leak, k.rate_with_leak, k.has_card_data) == (500, 20.0, True)
    feb = M.filter_machine_slice(log, month="2024-02")
    k2 = L.rate_kpis_with_leak(feb, leak).collect()[0]
    assert k2.total_leak == 500 and k2.rate_with_leak == 25.0238
    empty = L.rate_kpis_with_leak(log, leak.limit(0)).collect()[0]
    assert empty.has_card_data is False and empty.total_leak == 0


def test_card_bands_keep_the_gap(log, leak):
    bands = {r.machine_name: r.band for r in L.card_rate_bands(L.leak_rate_by_machine(L.join_leak(log, leak))).collect()}
    assert bands["Beta"] == "Unbanded" and bands["Alpha"] == "Unbanded" and bands["Omega"] == "Low"


def test_reports_from_a_fine_base(log):
    base = M.machine_base(log, ["day", "store", *M.SIDE_KEYS])
    for report in (M.rate_by_side, M.rate_by_machine, M.rate_daily, M.rate_kpis):
        a, b = report(log), report(base)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), report.__name__


def test_slice_restrictions_are_optional(log):
    everything = M.filter_machine_slice(log)
    assert everything.count() == log.count()
    assert M.filter_machine_slice(log, game_types=[]).count() == log.count()
    # A NULL day fails a month restriction; stores must match exactly.
    assert sorted(r.row_id for r in M.filter_machine_slice(log, month="2024-01").collect()) == [1, 2, 9]
    assert M.filter_machine_slice(log, store="north").count() == 0
    assert sorted(r.row_id for r in M.filter_machine_slice(log, store="South", game_types=["Arcade"]).collect()) == [3, 4, 5]


def test_top_machines_skip_null_names(log):
    top = M.top_machines(M.rate_by_machine(log), 2).collect()
    # Alpha paid 800 tickets over both sides, Beta 550; the NULL-named group (59) never ranks.
    assert [(r.rank, r.machine_name) for r in top] == [(1, "Alpha"), (2, "Beta")]


def test_ties_go_to_machine_then_side(spark):
    # Made-up sides: equal rates, one side unnamed.
    rates = spark.createDataFrame(
        [("B", "1", "Racing", 5.0, 1.0, 20.0), ("A", "2", "Racing", 5.0, 1.0, 20.0), ("A", "1", "Racing", 5.0, 1.0, 20.0), ("A", None, "Racing", 9.0, 1.0, 20.0)],
        "machine_name string, player_side string, game_type string, ticket_out double, coin_in double, rate double",
    )
    bands = M.ranked_rate_bands(rates, by="ticket_out").orderBy("position").collect()
    assert [(r.machine_name, r.player_side) for r in bands] == [("A", None), ("A", "1"), ("A", "2"), ("B", "1")]
    watch = rates.selectExpr("machine_name", "player_side", "rate AS rate_game", "0D AS rate_card", "rate AS max_rate", "'game' AS source")
    urgent = L.urgent_machines(watch, 5).orderBy("rank").collect()
    assert [(r.machine_name, r.player_side) for r in urgent] == [("A", "1"), ("A", "2"), ("A", None), ("B", "1")]
