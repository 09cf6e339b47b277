"""Card leak: tickets paid to lost or faulty cards, added back to the payout rate.

Leak sheets carry no date or store, so a slice of the log never shrinks the
leak. Both sides of every join here are aggregates or leak rows; the log side
is first reduced to one row per machine side, so joins never multiply log
rows and a hot machine meets exactly one matching row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_THRESHOLDS, RateThresholds
from venuelens.functions.labels import indonesian_number, rate_text
from venuelens.functions.parse import MEASURE_TYPE, normalize_side, plain_decimal
from venuelens.functions.rates import card_rate_band, game_rate_band, payout_rate, severity
from venuelens.functions.text import strip_ws
from venuelens.operators.common import as_double, require_columns
from venuelens.operators.machines import machine_base, rate_by_machine, rate_by_side, rate_kpis_exact
from venuelens.operators.ranking import numbered, top_n

LEAK_REQUIRED = ("machine_name", "player_side", "ticket_leak")


def prepare_leak(df: DataFrame) -> DataFrame:
    """Trimmed keys, side normalised, leak as a plain decimal (else 0); blank or ``nan`` names dropped.

    Duplicate sheet lines are kept, each as its own row.
    """
    require_columns(df, LEAK_REQUIRED, "leak rows")
    name = strip_ws("machine_name")
    cleaned = df.withColumns(
        {
            "machine_name": name,
            "player_side": normalize_side("player_side"),
            "ticket_leak": plain_decimal("ticket_leak"),
        }
    )
    return cleaned.where(
        F.col("machine_name").isNotNull() & (F.col("machine_name") != "") & (F.lower("machine_name") != "nan")
    )


def side_sums(log: DataFrame) -> DataFrame:
    """Exact tickets and coins per named (machine, side)."""
    return (
        machine_base(log)
        .where(F.col("machine_name").isNotNull())
        .groupBy("machine_name", "player_side")
        .agg(F.sum("ticket_out").alias("ticket_out"), F.sum("coin_in").alias("coin_in"))
    )


def join_leak_exact(log: DataFrame, leak: DataFrame) -> DataFrame:
    """One row per leak row with its side's exact log sums (0 when unmatched)."""
    sums = side_sums(log).select(
        F.col("machine_name").alias("_m"),
        F.col("player_side").alias("_s"),
        F.col("ticket_out").alias("_t"),
        F.col("coin_in").alias("_c"),
    )
    cond = (F.col("machine_name") == F.col("_m")) & F.col("player_side").eqNullSafe(F.col("_s"))
    joined = leak.join(sums, cond, "left")
    zero = F.lit(0).cast(MEASURE_TYPE)
    return joined.select(
        *[c for c in leak.columns],
        F.coalesce(F.col("_t"), zero).alias("ticket_out"),
        F.coalesce(F.col("_c"), zero).alias("coin_in"),
    ).withColumn("rate", payout_rate("ticket_out", "coin_in", "ticket_leak"))


def join_leak(log: DataFrame, leak: DataFrame) -> DataFrame:
    """Each leak row with its side's summed log and the rate including leak.

    Row count equals the leak's: duplicate leak rows each get the full sums.
    """
    return as_double(
        join_leak_exact(log, leak).select(
            "row_id", "machine_name", "player_side", "ticket_out", "coin_in", "ticket_leak", "rate"
        ),
        "ticket_out",
        "coin_in",
        "ticket_leak",
    )


def leak_rate_by_machine(joined: DataFrame) -> DataFrame:
    """Per machine, sums over its joined leak rows and the card-adjusted rate.

    A side listed twice counts twice and an unlisted side not at all.
    """
    agg = joined.groupBy("machine_name").agg(
        F.sum("ticket_out").alias("ticket_out"),
        F.sum("coin_in").alias("coin_in"),
        F.sum("ticket_leak").alias("ticket_leak"),
    )
    return as_double(
        agg.withColumn("rate", payout_rate("ticket_out", "coin_in", "ticket_leak")),
        "ticket_out",
        "coin_in",
        "ticket_leak",
    )


def _merge_sources(game: DataFrame, card: DataFrame, keys: list[str]) -> DataFrame:
    """Outer merge of game and card rows by grouping their union on the keys.

    Grouping treats NULL keys as equal, which gives the null-safe side match.
    """
    g = game.select(
        *keys,
        "game_type",
        F.col("rate").alias("rate_game"),
        F.col("ticket_out").alias("ticket_out"),
        F.lit(None).cast("double").alias("card_rate"),
        F.lit(None).cast("long").alias("card_row"),
        F.lit(1).alias("in_game"),
        F.lit(0).alias("in_card"),
    )
    c = card.select(
        *keys,
        F.lit(None).cast("string").alias("game_type"),
        F.lit(None).cast("double").alias("rate_game"),
        F.lit(None).cast("double").alias("ticket_out"),
        F.col("rate").alias("card_rate"),
        (F.col("row_id") if "row_id" in card.columns else F.lit(None)).cast("long").alias("card_row"),
        F.lit(0).alias("in_game"),
        F.lit(1).alias("in_card"),
    )
    return g.unionByName(c).groupBy(*keys).agg(
        F.max("in_game").alias("in_game"),
        F.max("in_card").alias("in_card"),
        F.max("game_type").alias("game_type"),
        F.max("rate_game").alias("rate_game"),
        F.max("ticket_out").alias("ticket_out"),
        F.max_by("card_rate", "card_row").alias("card_last"),
        F.max("card_rate").alias("card_max"),
    )


def _finish_watchlist(merged: DataFrame, keys: list[str], last_card: bool) -> DataFrame:
    in_game, in_card = F.col("in_game") == 1, F.col("in_card") == 1
    card_shown = F.col("card_last") if last_card else F.col("card_max")
    return merged.select(
        *keys,
        "game_type",
        F.when(in_game, F.col("rate_game")).otherwise(F.lit(0.0)).alias("rate_game"),
        F.when(in_card, card_shown).otherwise(F.lit(0.0)).alias("rate_card"),
        F.greatest(F.when(in_game, F.col("rate_game")), F.when(in_card, F.col("card_max"))).alias("max_rate"),
        F.when(in_game & in_card, F.lit("both")).when(in_game, F.lit("game")).otherwise(F.lit("card")).alias("source"),
        F.coalesce(F.col("ticket_out"), F.lit(0.0)).alias("ticket_out"),
    )


def watchlist_by_machine_full(by_machine: DataFrame, leak_by_machine: DataFrame) -> DataFrame:
    """Watchlist per machine, also carrying the game side's tickets for labels."""
    merged = _merge_sources(by_machine, leak_by_machine, ["machine_name"])
    return _finish_watchlist(merged, ["machine_name"], last_card=False)


def watchlist_by_machine(by_machine: DataFrame, leak_by_machine: DataFrame) -> DataFrame:
    """Game and card rates per machine; ``max_rate`` is the larger of the rates present.

    A rate absent on one side shows as 0 but does not enter ``max_rate``, so
    ``max_rate`` may be negative. Card-only machines have no game type.
    """
    return watchlist_by_machine_full(by_machine, leak_by_machine).drop("ticket_out")


def watchlist_by_side(by_side: DataFrame, joined: DataFrame) -> DataFrame:
    """Game and card rates per (machine, side).

    With repeated leak rows the card rate shown is that of the last row
    (largest row id) while ``max_rate`` covers every row.
    """
    keys = ["machine_name", "player_side"]
    merged = _merge_sources(by_side, joined, keys)
    return _finish_watchlist(merged, keys, last_card=True).drop("ticket_out")


def urgent_machines(watchlist: DataFrame, n: int = 15, t: RateThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The ``n`` watchlist rows with the worst rate, with severity; no minimum rate.

    A watchlist per side keeps its sides, and their game types if it has them; ties go to machine, then side.
    """
    if n not in (5, 10, 15, 25, 50):
        raise ValueError("n must be one of 5, 10, 15, 25, 50")
    keys = [c for c in ("machine_name", "player_side") if c in watchlist.columns]
    ranked = top_n(watchlist, n, [F.col("max_rate").desc(), *[F.col(c).asc_nulls_last() for c in keys]])
    shown = [*keys, "game_type"] if {"player_side", "game_type"} <= set(watchlist.columns) else keys
    return ranked.select(
        "rank", *shown, "rate_game", "rate_card", "max_rate", "source", severity("max_rate", t).alias("severity")
    )


def card_rate_bands(leak_by_machine: DataFrame, t: RateThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Card-rate bands (the 40-55 gap as Unbanded), numbered within each band by rate descending."""
    banded = leak_by_machine.withColumn("band", card_rate_band("rate", t))
    order = [F.col("rate").desc(), F.col("machine_name").asc_nulls_last()]
    return numbered(banded, ["band"], order, "position").select("band", "position", "machine_name", "rate")


def rate_band_tables(
    base: DataFrame, leak: DataFrame, by: str = "rate", descending: bool = True, t: RateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Game and card rates per side and per machine in one table, numbered from 1 in each source, level and band.

    ``source`` is ``game`` (the log alone) or ``card`` (leak included, at level
    ``side`` one row per leak row). Ties go to machine, side and leak row.
    """
    if by not in ("ticket_out", "coin_in", "rate"):
        raise ValueError("by must be ticket_out, coin_in or rate")
    joined = join_leak(base, leak)
    tables = [
        ("game", "side", rate_by_side(base)),
        ("game", "machine", rate_by_machine(base)),
        ("card", "side", joined),
        ("card", "machine", leak_rate_by_machine(joined)),
    ]
    absent = {"player_side": "string", "ticket_leak": "double", "row_id": "long"}
    rows = None
    for source, level, table in tables:
        table = table.withColumns({c: F.lit(None).cast(kind) for c, kind in absent.items() if c not in table.columns})
        band = game_rate_band("rate", t) if source == "game" else card_rate_band("rate", t)
        own = table.select(
            F.lit(source).alias("source"), F.lit(level).alias("level"), band.alias("band"),
            "machine_name", "player_side", "ticket_out", "coin_in", "ticket_leak", "rate", "row_id",
        )
        rows = own if rows is None else rows.unionByName(own)
    ties = [F.col(c).asc_nulls_last() for c in ("machine_name", "player_side", "row_id")]
    groups = ["source", "level", "band"]
    out = numbered(rows, groups, [F.col(by).desc() if descending else F.col(by).asc(), *ties], "position")
    return out.select(*groups, "position", "machine_name", "player_side", "ticket_out", "coin_in", "ticket_leak", "rate")


def rate_kpis_with_leak(log: DataFrame, leak: DataFrame) -> DataFrame:
    """Headline machine figures plus total leak, the rate including leak, and whether leak exists.

    The leak totals are a one-row scalar subquery, so no join is needed.
    """
    kpis = rate_kpis_exact(log)
    zero = F.lit(0).cast(MEASURE_TYPE)
    leak_stats = leak.agg(
        F.struct(
            F.coalesce(F.sum("ticket_leak"), zero).alias("total"),
            F.count(F.lit(1)).alias("n"),
        ).alias("s")
    ).scalar()
    return kpis.select(
        F.col("total_ticket_out").cast("double").alias("total_ticket_out"),
        F.col("total_coin_in").cast("double").alias("total_coin_in"),
        payout_rate("total_ticket_out", "total_coin_in").alias("overall_rate"),
        "unique_machines",
        "total_records",
        leak_stats["total"].cast("double").alias("total_leak"),
        payout_rate("total_ticket_out", "total_coin_in", leak_stats["total"]).alias("rate_with_leak"),
        (leak_stats["n"] > 0).alias("has_card_data"),
    )


def report_labels(watchlist_full: DataFrame) -> DataFrame:
    """Report text: rates to four places (a dash when not positive) and Indonesian-grouped tickets."""
    return watchlist_full.select(
        "machine_name",
        rate_text("rate_game", dash_when_not_positive=True).alias("rate_game_text"),
        rate_text("rate_card", dash_when_not_positive=True).alias("rate_card_text"),
        rate_text("max_rate").alias("max_rate_text"),
        indonesian_number(F.coalesce(F.col("ticket_out"), F.lit(0.0))).alias("ticket_text"),
    )
