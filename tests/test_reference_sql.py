"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from venuelens.plans import catalog as C
from venuelens.plans.reference_sql import ORACLE_SQL

# Report names whose catalog function carries a different Python name.
RENAMED = {
    "calendar_keys": C.calendar_keys_table,
    "payout_rate": C.payout_rate_rows,
    "game_rate_band": C.game_rate_band_table,
    "card_rate_band": C.card_rate_band_table,
}

# Estimates are compared with a tolerance instead of exactly.
APPROXIMATE = {"approx_distinct_bills_daily"}


def report(name):
    return RENAMED.get(name) or getattr(C, name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(set(ORACLE_SQL) - APPROXIMATE))
def test_matches_reference(spark, sf001, con, name):
    df = report(name)(spark, sf001)
    rel = con.sql(ORACLE_SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    assert_same_rows(df, rel.fetchall())


def test_distinct_bills_within_five_percent(spark, sf001, con):
    est = {(r.outlet, r.day): r.bills for r in C.approx_distinct_bills_daily(spark, sf001).collect()}
    exact = {(o, d): b for o, d, b, _ in con.sql(ORACLE_SQL["approx_distinct_bills_daily"]).fetchall()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
