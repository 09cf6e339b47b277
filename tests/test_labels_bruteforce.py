"""Chart and report labels agree with a plain-Python formatting of the same numbers."""

from decimal import ROUND_HALF_UP, Decimal

from venuelens.plans import catalog as C


def _fixed(x: Decimal, places: int) -> str:
    return str(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _money(g: float) -> str:
    g = Decimal(str(g))
    for limit, unit, places in ((Decimal("1e9"), "B", 1), (Decimal("1e6"), "M", 1), (Decimal("1e3"), "K", 0)):
        if g >= limit:
            return "Rp" + _fixed(g / limit, places) + unit
    return "Rp" + _fixed(g, 0)


def _count(q: float) -> str:
    q = Decimal(str(q))
    for limit, unit in ((Decimal("1e6"), "M"), (Decimal("1e3"), "K")):
        if q >= limit:
            return _fixed(q / limit, 1) + unit
    return _fixed(q, 0)


def _indonesian(x: float) -> str:
    q = Decimal(str(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP).normalize()
    sign = "-" if q < 0 else ""
    whole, _, fraction = f"{abs(q):f}".partition(".")
    return sign + f"{int(whole):,}".replace(",", ".") + ("," + fraction if fraction else "")


def test_compact_labels(spark, sf001):
    daily = {r.day: r for r in C.sales_daily(spark, sf001).collect()}
    labels = C.compact_labels(spark, sf001).collect()
    assert len(labels) == len(daily)
    for r in labels:
        d = daily[r.day]
        assert (r.money_label, r.qty_label) == (_money(d.gross_amount), _count(d.item_qty))


def test_report_labels(spark, sf001):
    watch = {r.machine_name: r for r in C.watchlist_with_tickets(spark, sf001).collect()}
    labels = C.report_labels(spark, sf001).collect()
    assert len(labels) == len(watch)
    for r in labels:
        w = watch[r.machine_name]
        assert r.rate_game_text == (f"{w.rate_game:.4f}" if w.rate_game > 0 else "—")
        assert r.rate_card_text == (f"{w.rate_card:.4f}" if w.rate_card > 0 else "—")
        assert r.max_rate_text == f"{w.max_rate:.4f}"
        assert r.ticket_text == _indonesian(w.ticket_out)
