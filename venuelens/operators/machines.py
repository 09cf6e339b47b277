"""Machine payout rates: clean the machine log and aggregate tickets per coin.

The log is reduced once to a base table keyed by (machine, side, game type)
holding sums, a row count and the first row id. That step is a hash
aggregate with map-side combining, so a machine with a huge share of the rows
costs one partial row per task. Every per-side and per-machine figure is then
computed from the base, where picking the first row's game type
(``min_by``) runs over a table the size of the fleet rather than the log.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_THRESHOLDS, RateThresholds
from venuelens.functions.parse import MEASURE_TYPE, normalize_side, plain_decimal, sheet_timestamp
from venuelens.functions.rates import game_rate_band, payout_rate
from venuelens.functions.text import is_blank, normalize_key, strip_ws
from venuelens.operators.common import as_double, require_columns
from venuelens.operators.ranking import numbered, top_n
from venuelens.operators.sales import month_bounds

MACHINE_REQUIRED = ("machine_name", "player_side", "ticket_out", "coin_in", "billing_period")


def drop_subtotal_rows(df: DataFrame) -> DataFrame:
    """Drop subtotal rows (store or machine reading ``total``) and rows with a blank machine.

    A NULL store or machine never causes a drop.
    """
    store_total = F.coalesce(normalize_key("store") == "total", F.lit(False)) if "store" in df.columns else F.lit(False)
    machine = strip_ws("machine_name")
    machine_bad = F.coalesce((machine == "") | (F.lower(machine) == "total"), F.lit(False))
    return df.where(~store_total & ~machine_bad)


def coerce_measures(df: DataFrame, cols: Iterable[str] = ("ticket_out", "coin_in")) -> DataFrame:
    """Parse measure cells as plain decimals with four places; anything else is 0."""
    return df.withColumns({c: plain_decimal(c) for c in cols})


def coerce_dates(df: DataFrame, col: str = "billing_period") -> DataFrame:
    """Parse the billing period into ``timestamp_ntz``; unreadable values become NULL, rows stay."""
    return df.withColumn(col, sheet_timestamp(col))


def prepare_machine_log(df: DataFrame) -> DataFrame:
    """The cleaned log every payout report reads.

    Subtotal rows dropped, machine name trimmed, side normalised (``1.0`` is
    ``1``, blank is NULL), store and game type unchanged, measures parsed as
    exact decimals (bad text 0), period parsed with ``day`` and ``month`` keys.
    Other columns pass through; repeated rows stay.
    """
    require_columns(df, MACHINE_REQUIRED, "machine log")
    for optional in ("store", "game_type"):
        if optional not in df.columns:
            df = df.withColumn(optional, F.lit(None).cast("string"))
    cleaned = (
        df.transform(drop_subtotal_rows)
        .withColumns({"machine_name": strip_ws("machine_name"), "player_side": normalize_side("player_side")})
        .transform(coerce_measures)
        .transform(coerce_dates)
    )
    return cleaned.withColumns(
        {
            "day": F.to_date("billing_period"),
            "month": F.trunc(F.to_date("billing_period"), "month"),
        }
    )


def filter_machine_slice(
    log: DataFrame,
    month: str | None = None,
    store: str | None = None,
    game_types: Iterable[str] | None = None,
) -> DataFrame:
    """Rows in ``month`` (``YYYY-MM``), at exactly ``store``, with a game type in the set.

    Each restriction is optional; an empty game-type set means all. Rows
    with a NULL day, store or game type fail a given restriction.
    """
    cond = F.lit(True)
    if month:
        first, nxt = month_bounds(month)
        cond = cond & (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(nxt))
    if store is not None:
        cond = cond & (F.col("store") == F.lit(store))
    types = list(game_types or [])
    if types:
        cond = cond & F.col("game_type").isin(types)
    return log.where(cond)


SIDE_KEYS = ("machine_name", "player_side", "game_type")


def machine_base(log: DataFrame, keys: Iterable[str] = SIDE_KEYS) -> DataFrame:
    """Sums, row count and first row id per key (machine, side and game type by default).

    Accepts cleaned log rows or an earlier base (which has ``rows`` and
    ``first_row``), so a job can build a fine base once, for example with
    the day and store added to the keys, and derive every coarser table from it.
    """
    keys = list(keys)
    if "rows" in log.columns and "first_row" in log.columns:
        counts = [F.sum("rows").alias("rows"), F.min("first_row").alias("first_row")]
    else:
        counts = [F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row")]
    return log.groupBy(*keys).agg(
        F.sum("ticket_out").alias("ticket_out"),
        F.sum("coin_in").alias("coin_in"),
        *counts,
    )


def _rate_table(base: DataFrame, keys: list[str]) -> DataFrame:
    agg = base.groupBy(*keys).agg(
        F.min_by("game_type", "first_row").alias("game_type"),
        F.sum("ticket_out").alias("ticket_out"),
        F.sum("coin_in").alias("coin_in"),
    )
    return as_double(
        agg.withColumn("rate", payout_rate("ticket_out", "coin_in")),
        "ticket_out",
        "coin_in",
    )


def rate_by_side(log: DataFrame) -> DataFrame:
    """Tickets, coins, payout rate and first-row game type per (machine, side); NULL keys are groups."""
    return _rate_table(machine_base(log), ["machine_name", "player_side"]).select(
        "machine_name", "player_side", "game_type", "ticket_out", "coin_in", "rate"
    )


def rate_by_machine(log: DataFrame) -> DataFrame:
    """The same per machine, sides combined; the rate is a ratio of sums, never an average."""
    return _rate_table(machine_base(log), ["machine_name"]).select(
        "machine_name", "game_type", "ticket_out", "coin_in", "rate"
    )


def rate_daily(log: DataFrame) -> DataFrame:
    """Tickets, coins and rate per billing day, with a NULL day for unparsed periods."""
    agg = log.groupBy("day").agg(F.sum("ticket_out").alias("ticket_out"), F.sum("coin_in").alias("coin_in"))
    return as_double(agg.withColumn("rate", payout_rate("ticket_out", "coin_in")), "ticket_out", "coin_in")


def rate_kpis_exact(log: DataFrame) -> DataFrame:
    """One row of exact totals: tickets, coins, distinct named machines and rows."""
    base = machine_base(log, ["machine_name"])
    zero = F.lit(0).cast(MEASURE_TYPE)
    return base.agg(
        F.coalesce(F.sum("ticket_out"), zero).alias("total_ticket_out"),
        F.coalesce(F.sum("coin_in"), zero).alias("total_coin_in"),
        F.count_distinct("machine_name").alias("unique_machines"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_records"),
    )


def rate_kpis(log: DataFrame) -> DataFrame:
    """Headline figures: total tickets, total coins, overall rate, distinct machines, rows."""
    k = rate_kpis_exact(log)
    return k.select(
        F.col("total_ticket_out").cast("double").alias("total_ticket_out"),
        F.col("total_coin_in").cast("double").alias("total_coin_in"),
        payout_rate("total_ticket_out", "total_coin_in").alias("overall_rate"),
        "unique_machines",
        "total_records",
    )


def top_machines(by_machine: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` named machines with the most tickets out; ties by name."""
    named = by_machine.where(F.col("machine_name").isNotNull())
    ranked = top_n(named, n, [F.col("ticket_out").desc(), F.col("machine_name").asc()])
    return ranked.select("rank", "machine_name", "ticket_out", "coin_in", "rate")


_SORTABLE = ("rate", "ticket_out", "coin_in")


def sort_rate_table(by_side: DataFrame, by: str = "rate", descending: bool = True) -> DataFrame:
    """Every per-side row once with ``position`` 1..N by the chosen measure.

    Ties go to machine then side ascending, NULLs last; the numbering runs
    distributed (see :func:`venuelens.operators.ranking.numbered`).
    """
    if by not in _SORTABLE:
        raise ValueError(f"by must be one of {', '.join(_SORTABLE)}")
    measure = F.col(by).desc() if descending else F.col(by).asc()
    order = [measure, F.col("machine_name").asc_nulls_last(), F.col("player_side").asc_nulls_last()]
    out = numbered(by_side, [], order, "position")
    return out.select("position", "machine_name", "player_side", "ticket_out", "coin_in", "rate")


def ranked_rate_bands(
    rates: DataFrame,
    per_game_type: bool = True,
    t: RateThresholds = DEFAULT_THRESHOLDS,
    by: str = "rate",
    descending: bool = True,
) -> DataFrame:
    """Game-rate bands, rows numbered from 1 in each (game type, band) by a measure, the rate unless told otherwise.

    ``rates`` has a row per machine or per side; ties go to machine, then side.
    """
    if by not in _SORTABLE:
        raise ValueError(f"by must be one of {', '.join(_SORTABLE)}")
    banded = rates.withColumn("band", game_rate_band("rate", t))
    keys = [c for c in ("machine_name", "player_side") if c in rates.columns]
    groups = ["game_type", "band"] if per_game_type else ["band"]
    order = [F.col(by).desc() if descending else F.col(by).asc(), *[F.col(c).asc_nulls_last() for c in keys]]
    out = numbered(banded, groups, order, "position")
    return out.select(*groups, "position", *keys, *([by] if by != "rate" else []), "rate")


def available_values(log: DataFrame) -> DataFrame:
    """Distinct non-blank stores and game types, reported untrimmed and case-sensitive."""
    kinds = [c for c in ("store", "game_type") if c in log.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in kinds])
    # Distinct combinations first, so only those are unfolded.
    found = log.select(*kinds).distinct().select(F.inline(pairs)).distinct()
    return found.where(F.col("value").isNotNull() & (strip_ws("value") != ""))


def approx_rate_quantiles(by_side: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per game type: number of sides and approximate median and 90th percentile of their rates.

    ``percentile_approx`` keeps a mergeable sketch per task, so no group is
    ever gathered in one place; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the group size.
    """
    q = F.percentile_approx("rate", [0.5, 0.9], accuracy)
    agg = by_side.groupBy("game_type").agg(F.count(F.lit(1)).alias("sides"), q.alias("q"))
    return agg.select(
        "game_type",
        "sides",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def row_rates(log: DataFrame) -> DataFrame:
    """Payout rate of each cleaned log row on its own tickets and coins."""
    return as_double(
        log.select("row_id", "ticket_out", "coin_in", payout_rate("ticket_out", "coin_in").alias("rate")),
        "ticket_out",
        "coin_in",
    )


def machine_month_over_month(log: DataFrame) -> DataFrame:
    """Per machine and month, the payout rate against the machine's previous calendar month.

    Monthly sums are joined to themselves shifted by one month; both sides
    have one row per machine and month, so the join never multiplies log rows.
    ``rate_change`` is NULL when the machine has no rows in the previous month.
    """
    monthly = (
        log.where(F.col("month").isNotNull())
        .groupBy("machine_name", "month")
        .agg(F.sum("ticket_out").alias("ticket_out"), F.sum("coin_in").alias("coin_in"))
        .withColumn("rate", payout_rate("ticket_out", "coin_in"))
    )
    previous = monthly.select(
        F.col("machine_name").alias("_m"),
        F.add_months("month", 1).alias("_month"),
        F.col("rate").alias("prev_rate"),
    )
    joined = monthly.join(
        previous, F.col("machine_name").eqNullSafe(F.col("_m")) & (F.col("month") == F.col("_month")), "left"
    )
    return as_double(
        joined.select(
            "machine_name",
            "month",
            "ticket_out",
            "coin_in",
            "rate",
            "prev_rate",
            (F.col("rate") - F.col("prev_rate")).alias("rate_change"),
        ),
        "ticket_out",
        "coin_in",
    )


def alert_spells(log: DataFrame, t: RateThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Unbroken runs of days on which a machine paid out at a High rate.

    Rates are those of whole machine days. Days without log rows don't break a
    run; a day with a lower rate does. ``ongoing`` means that the machine's last
    logged day belongs to the run. Rows without a machine or a day are left out.
    """
    named = log.where(F.col("machine_name").isNotNull() & F.col("day").isNotNull())
    daily = named.groupBy("machine_name", "day").agg(F.sum("ticket_out").alias("ticket_out"), F.sum("coin_in").alias("coin_in"))
    rated = daily.withColumn("rate", payout_rate("ticket_out", "coin_in")).withColumn("alert", F.col("rate") > t.game_high_above)
    own = Window.partitionBy("machine_name")
    so_far = own.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # All days of a run have the same number of calm days before them.
    runs = rated.withColumns({"calm_days": F.count_if(~F.col("alert")).over(so_far), "last_logged": F.max("day").over(own)}).where("alert")
    spells = runs.groupBy("machine_name", "calm_days").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("alert_days"),
        F.sum("ticket_out").alias("ticket_out"),
        F.sum("coin_in").alias("coin_in"),
        F.max("rate").alias("peak_rate"),
        (F.max("day") == F.max("last_logged")).alias("ongoing"),
    )
    rated_spells = spells.withColumn("rate", payout_rate("ticket_out", "coin_in"))
    columns = ["machine_name", "first_day", "last_day", "alert_days", "ticket_out", "coin_in", "rate", "peak_rate", "ongoing"]
    return as_double(rated_spells.select(*columns), "ticket_out", "coin_in")


SLICE_KEYS = ("month", "store", "game_type")


def slice_base(log: DataFrame) -> DataFrame:
    """Sums per month, store, game type and machine, which :func:`slice_kpi_cube` needs more than once."""
    return machine_base(log, [*SLICE_KEYS, "machine_name"])


def slice_kpi_cube(base: DataFrame) -> DataFrame:
    """The figures of :func:`rate_kpis` for every choice of month, store and game type; null means all.

    Rows whose value is missing or blank count under all values of that column,
    never as a value of their own. The row for everything is always there.
    Machines are counted exactly: each has one row per choice before the count.
    """
    values = base.withColumns({c: F.when(~is_blank(F.col(c).cast("string")), F.col(c)) for c in SLICE_KEYS})
    choices = [[c for i, c in enumerate(SLICE_KEYS) if bits >> i & 1] for bits in range(1, 1 << len(SLICE_KEYS))]
    per_machine = values.groupingSets([[*choice, "machine_name"] for choice in choices], *SLICE_KEYS, "machine_name").agg(
        *[F.sum(c).alias(c) for c in ("ticket_out", "coin_in", "rows")], *[F.grouping(c).alias(f"all_{c}") for c in SLICE_KEYS]
    )
    for c in SLICE_KEYS:
        per_machine = per_machine.where((F.col(f"all_{c}") == 1) | F.col(c).isNotNull())
    kpis = per_machine.groupBy(*SLICE_KEYS).agg(
        F.sum("ticket_out").alias("total_ticket_out"),
        F.sum("coin_in").alias("total_coin_in"),
        F.count("machine_name").alias("unique_machines"),
        F.sum("rows").alias("total_records"),
    )
    rated = as_double(kpis.withColumn("overall_rate", payout_rate("total_ticket_out", "total_coin_in")), "total_ticket_out", "total_coin_in")
    everything = rate_kpis(base).withColumns({c: F.lit(None).cast(base.schema[c].dataType) for c in SLICE_KEYS})
    return everything.unionByName(rated).select(*SLICE_KEYS, "total_ticket_out", "total_coin_in", "overall_rate", "unique_machines", "total_records")
