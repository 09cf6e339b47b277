"""Reference SQL for the named reports, written for DuckDB.

Each constant states in plain SQL what the report of the same name returns,
over views named after the tables (``pos_sales``, ``machine_log``, ...). The
test suite runs these in DuckDB and compares them with the Spark results, so
an optimisation in the Spark plan can never silently change an answer.
"""

from __future__ import annotations

# Unicode white space for RE2: ASCII space/tab/newlines, vertical tab, U+0085 and every separator.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(expr: str) -> str:
    t = _trim(f"CAST({expr} AS VARCHAR)")
    return (
        f"coalesce(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
        f"THEN TRY_CAST({t} AS DECIMAL(24,4)) END, 0::DECIMAL(24,4))"
    )


def _side(expr: str) -> str:
    t = _trim(expr)
    return f"CASE WHEN {t} <> '' THEN regexp_replace({t}, '^([+-]?[0-9]+)\\.0+$', '\\1') END"


def _period(expr: str) -> str:
    t = _trim(expr)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) "
        f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({t}, '%m/%d/%Y') "
        f"WHEN regexp_matches({t}, '^[0-9]{{1,7}}$') AND CAST({t} AS BIGINT) <= 2958465 "
        f"THEN TIMESTAMP '1899-12-30' + to_days(CAST({t} AS INTEGER)) END"
    )


def _rate(t: str, c: str) -> str:
    return f"CASE WHEN CAST({c} AS DOUBLE) > 0 THEN floor(CAST({t} AS DOUBLE) / CAST({c} AS DOUBLE) * 10000 + 0.5) / 10000 ELSE 0.0 END"


_KEY = f"lower({_trim('item')})"

TICKETING_SQL = f"""
SELECT *, {_KEY} AS k,
       coalesce(regexp_matches({_KEY}, '(^|[^\\pL\\pN_])(xxs|xs|s|m|l)$'), false) AS merch
FROM pos_sales WHERE category IN ('01-Ticketing', 'TC01-Ticket Cartenz')
"""

_TICKET_TYPE = f"""CASE WHEN merch THEN NULL
  WHEN regexp_matches(k, '2{_WS}*jam') THEN 'Tiket Bermain - 2 Jam'
  WHEN regexp_matches(k, '3{_WS}*jam') THEN 'Tiket Bermain - 3 Jam'
  WHEN regexp_matches(k, '1{_WS}*comp|companion{_WS}*1') THEN 'Tiket Pendamping - 1 Orang'
  WHEN regexp_matches(k, '2{_WS}*comp|companion{_WS}*2') THEN 'Tiket Pendamping - 2 Orang' END"""

_CHANNEL = f"""CASE WHEN merch THEN 'KAOS KAKI' WHEN ticket_type IS NULL THEN NULL
  WHEN regexp_matches(k, 'blibli') THEN 'BLIBLI'
  WHEN regexp_matches(k, 'tic?ket({_WS}*|\\.)com') THEN 'TIKET.COM'
  WHEN regexp_matches(k, 'web') THEN 'WEBSITE'
  WHEN regexp_matches(k, 'skye|marshall|sbsp') THEN 'KAOS KAKI'
  ELSE 'WALK IN' END"""

CLEANED_SALES_SQL = f"""
WITH t AS ({TICKETING_SQL}),
kept AS (SELECT * FROM t WHERE NOT (merch AND (gross_amount IS NULL OR gross_amount = 0))),
typed AS (SELECT *, {_TICKET_TYPE} AS ticket_type FROM kept),
chan AS (SELECT *, {_CHANNEL} AS channel FROM typed)
SELECT row_id, business_date, outlet, item, category, tender, bill_no, ticket_type, channel,
       coalesce(gross_amount, 0) AS gross_amount, coalesce(item_qty, 0) AS item_qty,
       coalesce(net_sales, 0) AS net_sales, coalesce(discount, 0) AS discount, coalesce(tax, 0) AS tax
FROM chan WHERE ticket_type IS NOT NULL OR channel IS NOT NULL
"""

PREPARE_SALES_SQL = f"""
SELECT row_id, business_date, outlet, item, category, tender, ticket_type, channel,
       CAST(gross_amount AS DOUBLE) AS gross_amount, CAST(item_qty AS DOUBLE) AS item_qty,
       CAST(net_sales AS DOUBLE) AS net_sales, CAST(discount AS DOUBLE) AS discount, CAST(tax AS DOUBLE) AS tax
FROM ({CLEANED_SALES_SQL})
"""

FILTER_TICKET_CATEGORIES_SQL = """
SELECT row_id, category, item FROM pos_sales WHERE category IN ('01-Ticketing', 'TC01-Ticket Cartenz')
"""

TAG_MERCHANDISE_SQL = f"""
SELECT row_id, merch AS is_merchandise, CASE WHEN merch THEN 'KAOS KAKI' END AS channel FROM ({TICKETING_SQL})
"""

DROP_FREE_MERCHANDISE_SQL = f"""
SELECT row_id, merch AS is_merchandise, gross_amount FROM ({TICKETING_SQL})
WHERE NOT (merch AND (gross_amount IS NULL OR gross_amount = 0))
"""

CLASSIFY_TICKET_TYPE_SQL = f"""
SELECT row_id, {_TICKET_TYPE} AS ticket_type FROM ({TICKETING_SQL}) WHERE NOT merch
"""

ATTRIBUTE_CHANNEL_SQL = f"""
SELECT row_id, {_CHANNEL} AS channel FROM (SELECT *, {_TICKET_TYPE} AS ticket_type FROM ({TICKETING_SQL}))
"""

DROP_UNCLASSIFIED_SQL = f"SELECT row_id, ticket_type, channel FROM ({CLEANED_SALES_SQL})"

SALES_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS lines, CAST(sum(gross_amount) AS DOUBLE) AS gross_amount
FROM ({CLEANED_SALES_SQL}) GROUP BY channel
"""

SALES_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(gross_amount), 0) AS DOUBLE) AS total_gross,
       count(*) AS transactions,
       CASE WHEN count(*) > 0 THEN floor(CAST(sum(gross_amount) AS DOUBLE) / count(*) * 100 + 0.5) / 100 ELSE 0.0 END
         AS avg_per_transaction,
       CAST(trunc(coalesce(sum(item_qty), 0)) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(net_sales), 0) AS DOUBLE) AS net_sales,
       CAST(coalesce(sum(discount), 0) AS DOUBLE) AS discount,
       CAST(coalesce(sum(tax), 0) AS DOUBLE) AS tax
FROM ({CLEANED_SALES_SQL})
"""

SALES_DAILY_SQL = f"""
SELECT CAST(business_date AS DATE) AS day, CAST(sum(gross_amount) AS DOUBLE) AS gross_amount,
       CAST(sum(item_qty) AS DOUBLE) AS item_qty
FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL GROUP BY 1
"""

SALES_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, strftime(business_date, '%Y-%m') AS month_label,
       CAST(sum(gross_amount) AS DOUBLE) AS gross_amount, CAST(sum(item_qty) AS DOUBLE) AS item_qty
FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL GROUP BY 1, 2
"""

SALES_BY_TICKET_TYPE_SQL = f"""
SELECT ticket_type, CAST(sum(gross_amount) AS DOUBLE) AS gross_amount, count(*) AS lines
FROM ({CLEANED_SALES_SQL}) WHERE ticket_type IS NOT NULL GROUP BY 1
"""

SALES_BY_TENDER_SQL = f"""
SELECT tender, regexp_replace(lower(tender), '[^a-z0-9]', '_', 'g') AS slug,
       CAST(sum(gross_amount) AS DOUBLE) AS gross_amount
FROM (SELECT {_trim('tender')} AS tender, gross_amount FROM ({CLEANED_SALES_SQL}))
WHERE tender IS NOT NULL AND tender <> '' GROUP BY 1
"""

SALES_BY_WEEKDAY_SQL = f"""
SELECT dayname(business_date) AS weekday, CAST(sum(net_sales) AS DOUBLE) AS net_sales, count(*) AS lines
FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL GROUP BY 1
"""

BUSIEST_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, weekday) AS INTEGER) AS rank, weekday, net_sales, lines
FROM ({SALES_BY_WEEKDAY_SQL}) ORDER BY net_sales DESC, weekday LIMIT 3
"""

_MONTHLY = f"""
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, sum(gross_amount) AS gross, sum(net_sales) AS net,
       sum(discount) AS discount, sum(tax) AS tax
FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL GROUP BY 1
"""

_PCT = """CASE WHEN p.gross IS NULL THEN NULL WHEN p.gross = 0 THEN CASE WHEN m.gross > 0 THEN 100.0 END
  ELSE (CAST(m.gross AS DOUBLE) - CAST(p.gross AS DOUBLE)) / CAST(p.gross AS DOUBLE) * 100 END"""

COMPARE_PREVIOUS_MONTH_SQL = f"""
WITH mm AS ({_MONTHLY}),
j AS (SELECT m.*, p.gross AS prev_gross, p.net AS prev_net, p.discount AS prev_discount, p.tax AS prev_tax,
             {_PCT} AS chg
      FROM mm m LEFT JOIN mm p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT month, strftime(month, '%Y-%m') || ' vs ' || strftime(CAST(month - INTERVAL 1 MONTH AS DATE), '%Y-%m') AS label,
       CAST(gross AS DOUBLE) AS gross, CAST(net AS DOUBLE) AS net, CAST(discount AS DOUBLE) AS discount,
       CAST(tax AS DOUBLE) AS tax, CAST(prev_gross AS DOUBLE) AS prev_gross, CAST(prev_net AS DOUBLE) AS prev_net,
       CAST(prev_discount AS DOUBLE) AS prev_discount, CAST(prev_tax AS DOUBLE) AS prev_tax,
       chg AS gross_change_pct,
       CASE WHEN chg > 5 THEN 'Trending up this period' WHEN chg < -5 THEN 'Trending down this period'
            WHEN chg IS NOT NULL THEN 'Relatively stable' END AS trend
FROM j
"""

PCT_CHANGE_SQL = f"SELECT month, gross, prev_gross, gross_change_pct AS change FROM ({COMPARE_PREVIOUS_MONTH_SQL})"

FILTER_MONTH_SQL = f"""
SELECT row_id, business_date, CAST(gross_amount AS DOUBLE) AS gross_amount FROM ({CLEANED_SALES_SQL})
WHERE business_date >= TIMESTAMP '2024-03-01' AND business_date < TIMESTAMP '2024-04-01'
"""

FILTER_MONTH_TO_DATE_SQL = f"""
SELECT row_id, business_date, CAST(gross_amount AS DOUBLE) AS gross_amount FROM ({CLEANED_SALES_SQL})
WHERE business_date >= TIMESTAMP '2024-03-01' AND business_date < TIMESTAMP '2024-03-16'
"""

FILTER_TRAILING_DAYS_SQL = f"SELECT * FROM ({SALES_DAILY_SQL}) WHERE day >= DATE '2024-06-30' - 90"

FILL_CALENDAR_SQL = f"""
SELECT CAST(c.d AS DATE) AS day, coalesce(s.gross_amount, 0.0) AS gross_amount, coalesce(s.item_qty, 0.0) AS item_qty
FROM generate_series(DATE '2023-12-25', DATE '2024-01-31', INTERVAL 1 DAY) AS c(d)
LEFT JOIN ({SALES_DAILY_SQL}) s ON s.day = CAST(c.d AS DATE)
"""

CALENDAR_KEYS_SQL = f"""
SELECT row_id, CAST(business_date AS DATE) AS day, CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(date_trunc('month', business_date) - INTERVAL 1 MONTH AS DATE) AS prev_month,
       dayname(business_date) AS weekday, strftime(business_date, '%b ') || CAST(day(business_date) AS VARCHAR) AS day_label
FROM ({CLEANED_SALES_SQL})
"""

NORMALIZE_KEY_SQL = f"""
SELECT row_id, s AS stripped, lower(s) AS lowered, regexp_replace(lower(s), '[^a-z0-9]', '_', 'g') AS slug
FROM (SELECT row_id, {_trim('tender')} AS s FROM pos_sales)
"""

SCAN_SALES_RANGE_SQL = """
SELECT row_id, business_date, bill_no, outlet, item, category, tender, gross_amount, gross_sales_all_incl, net_sales, item_qty
FROM pos_sales WHERE business_date >= TIMESTAMP '2024-02-01' AND business_date < TIMESTAMP '2024-03-01'
"""

APPROX_DISTINCT_BILLS_DAILY_SQL = f"""
SELECT outlet, CAST(business_date AS DATE) AS day, CAST(count(DISTINCT bill_no) AS DOUBLE) AS bills, count(*) AS lines
FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL GROUP BY 1, 2
"""

PREVIEW_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, row_id, business_date, category, item,
       ticket_type, channel, CAST(gross_amount AS DOUBLE) AS gross_amount, CAST(item_qty AS DOUBLE) AS item_qty
FROM ({CLEANED_SALES_SQL}) ORDER BY row_id LIMIT 100
"""

PAGINATE_SALES_SQL = f"""
WITH c AS ({CLEANED_SALES_SQL}),
n AS (SELECT row_number() OVER (ORDER BY row_id) AS position, row_id, item, channel,
             CAST(gross_amount AS DOUBLE) AS gross_amount FROM c)
SELECT position, row_id, item, channel, gross_amount, (SELECT count(*) FROM c) AS total_rows,
       CAST(ceil((SELECT count(*) FROM c) / 10.0) AS BIGINT) AS page_count
FROM n WHERE position > 30 AND position <= 40
"""

# --- Reconciliation --------------------------------------------------------------

_POS_DAILY = """
SELECT CAST(business_date AS DATE) AS day, sum(gross_sales_all_incl) AS pos FROM pos_sales
WHERE business_date >= TIMESTAMP '{start}' AND business_date < TIMESTAMP '{end}' + INTERVAL 1 DAY GROUP BY 1
"""

_BANKS = """
SELECT 'bca' AS bank, trx_id, process_effective_date AS settle_date, gross_amount AS amount FROM bca_transactions
WHERE process_effective_date IS NOT NULL AND process_effective_date BETWEEN DATE '{start}' AND DATE '{end}'
UNION ALL
SELECT 'bri' AS bank, trx_id, tgl_trx AS settle_date, amt_trx AS amount FROM bri_transactions
WHERE tgl_trx IS NOT NULL AND tgl_trx BETWEEN DATE '{start}' AND DATE '{end}'
"""

_RECON = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)),
p AS ({pos}), b AS (SELECT bank, settle_date AS day, sum(amount) AS amount FROM ({banks}) GROUP BY 1, 2),
j AS (SELECT cal.day, coalesce(p.pos, 0) AS pos,
             coalesce((SELECT amount FROM b WHERE b.bank = 'bca' AND b.day = cal.day), 0) AS bca,
             coalesce((SELECT amount FROM b WHERE b.bank = 'bri' AND b.day = cal.day), 0) AS bri
      FROM cal LEFT JOIN p ON p.day = cal.day)
SELECT day, CAST(pos AS DOUBLE) AS pos, CAST(bca AS DOUBLE) AS bca, CAST(bri AS DOUBLE) AS bri,
       CAST(bca + bri AS DOUBLE) AS bank_total, CAST(bca + bri - pos AS DOUBLE) AS difference,
       bca + bri - pos < 0 AS shortfall
FROM j
"""


def _recon(start: str, end: str) -> str:
    return _RECON.format(
        start=start, end=end, pos=_POS_DAILY.format(start=start, end=end), banks=_BANKS.format(start=start, end=end)
    )


POS_DAILY_TOTALS_SQL = (
    f"SELECT day, CAST(pos AS DOUBLE) AS pos FROM ({_POS_DAILY.format(start='2024-01-01', end='2024-06-30')})"
)
SCAN_SETTLEMENTS_SQL = _BANKS.format(start="2024-01-01", end="2024-06-30")
BANK_DAILY_TOTALS_SQL = (
    f"SELECT bank, settle_date AS day, CAST(sum(amount) AS DOUBLE) AS amount FROM ({SCAN_SETTLEMENTS_SQL}) GROUP BY 1, 2"
)
RECONCILE_DAILY_SQL = _recon("2024-01-01", "2024-06-30")
RECONCILIATION_TOTALS_SQL = f"""
SELECT coalesce(sum(pos), 0.0) AS pos, coalesce(sum(bca), 0.0) AS bca, coalesce(sum(bri), 0.0) AS bri,
       coalesce(sum(bank_total), 0.0) AS bank_total, coalesce(sum(difference), 0.0) AS difference,
       count(*) FILTER (WHERE shortfall) AS shortfall_days
FROM ({RECONCILE_DAILY_SQL})
"""
RECONCILIATION_MONTH_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(pos) AS pos, sum(bca) AS bca, sum(bri) AS bri,
       sum(bank_total) AS bank_total, sum(difference) AS difference, count(*) FILTER (WHERE shortfall) AS shortfall_days
FROM ({_recon('2023-01-01', '2025-06-30')}) GROUP BY 1
"""

# --- Machines ------------------------------------------------------------------

_KEEP = f"""NOT coalesce(lower({_trim('store')}) = 'total', false)
  AND NOT coalesce({_trim('machine_name')} = '' OR lower({_trim('machine_name')}) = 'total', false)"""

CLEANED_LOG_SQL = f"""
SELECT row_id, store, {_trim('machine_name')} AS machine_name, {_side('player_side')} AS player_side, game_type,
       {_period('billing_period')} AS billing_period,
       CAST({_period('billing_period')} AS DATE) AS day,
       CAST(date_trunc('month', {_period('billing_period')}) AS DATE) AS month,
       {_num('ticket_out')} AS ticket_out, {_num('coin_in')} AS coin_in
FROM machine_log WHERE {_KEEP}
"""

DROP_SUBTOTAL_ROWS_SQL = f"SELECT row_id, store, machine_name FROM machine_log WHERE {_KEEP}"
COERCE_MEASURES_SQL = f"""
SELECT row_id, CAST({_num('ticket_out')} AS DOUBLE) AS ticket_out, CAST({_num('coin_in')} AS DOUBLE) AS coin_in FROM machine_log
"""
COERCE_DATES_SQL = f"SELECT row_id, {_period('billing_period')} AS billing_period FROM machine_log"
PREPARE_MACHINE_LOG_SQL = f"""
SELECT row_id, store, machine_name, player_side, game_type, billing_period, day, month,
       CAST(ticket_out AS DOUBLE) AS ticket_out, CAST(coin_in AS DOUBLE) AS coin_in FROM ({CLEANED_LOG_SQL})
"""
PAYOUT_RATE_SQL = f"""
SELECT row_id, CAST(ticket_out AS DOUBLE) AS ticket_out, CAST(coin_in AS DOUBLE) AS coin_in,
       {_rate('ticket_out', 'coin_in')} AS rate FROM ({CLEANED_LOG_SQL})
"""

_BY_SIDE_EXACT = f"""
SELECT machine_name, player_side, (list(game_type ORDER BY row_id))[1] AS game_type,
       sum(ticket_out) AS ticket_out, sum(coin_in) AS coin_in
FROM ({CLEANED_LOG_SQL}) GROUP BY ALL
"""
RATE_BY_SIDE_SQL = f"""
SELECT machine_name, player_side, game_type, CAST(ticket_out AS DOUBLE) AS ticket_out, CAST(coin_in AS DOUBLE) AS coin_in,
       {_rate('ticket_out', 'coin_in')} AS rate FROM ({_BY_SIDE_EXACT})
"""
RATE_BY_MACHINE_SQL = f"""
SELECT machine_name, (list(game_type ORDER BY row_id))[1] AS game_type, CAST(sum(ticket_out) AS DOUBLE) AS ticket_out,
       CAST(sum(coin_in) AS DOUBLE) AS coin_in, {_rate('sum(ticket_out)', 'sum(coin_in)')} AS rate
FROM ({CLEANED_LOG_SQL}) GROUP BY machine_name
"""
RATE_DAILY_SQL = f"""
SELECT day, CAST(sum(ticket_out) AS DOUBLE) AS ticket_out, CAST(sum(coin_in) AS DOUBLE) AS coin_in,
       {_rate('sum(ticket_out)', 'sum(coin_in)')} AS rate
FROM ({CLEANED_LOG_SQL}) GROUP BY day
"""
RATE_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(ticket_out), 0) AS DOUBLE) AS total_ticket_out, CAST(coalesce(sum(coin_in), 0) AS DOUBLE) AS total_coin_in,
       {_rate('coalesce(sum(ticket_out), 0)', 'coalesce(sum(coin_in), 0)')} AS overall_rate,
       count(DISTINCT machine_name) AS unique_machines, count(*) AS total_records
FROM ({CLEANED_LOG_SQL})
"""
TOP_MACHINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ticket_out DESC, machine_name) AS INTEGER) AS rank, machine_name, ticket_out, coin_in, rate
FROM ({RATE_BY_MACHINE_SQL}) WHERE machine_name IS NOT NULL ORDER BY ticket_out DESC, machine_name LIMIT 15
"""
SORT_RATE_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY rate DESC, machine_name ASC NULLS LAST, player_side ASC NULLS LAST) AS position,
       machine_name, player_side, ticket_out, coin_in, rate FROM ({RATE_BY_SIDE_SQL})
"""
_GAME_BAND = "CASE WHEN rate > 40 THEN 'High' WHEN rate >= 30 AND rate <= 40 THEN 'Medium' WHEN rate < 30 THEN 'Low' END"
_CARD_BAND = ("CASE WHEN rate > 55 THEN 'High' WHEN rate >= 30 AND rate <= 40 THEN 'Medium' WHEN rate < 30 THEN 'Low' "
              "WHEN rate IS NOT NULL THEN 'Unbanded' END")
_SEVERITY = ("CASE WHEN max_rate > 55 THEN 'Critical' WHEN max_rate > 40 THEN 'High' WHEN max_rate > 30 THEN 'Medium' "
             "ELSE 'Normal' END")
RANKED_RATE_BANDS_SQL = f"""
SELECT game_type, band, row_number() OVER (PARTITION BY game_type, band ORDER BY rate DESC, machine_name ASC NULLS LAST) AS position,
       machine_name, rate FROM (SELECT *, {_GAME_BAND} AS band FROM ({RATE_BY_MACHINE_SQL}))
"""
GAME_RATE_BAND_SQL = f"SELECT machine_name, player_side, rate, {_GAME_BAND} AS band FROM ({RATE_BY_SIDE_SQL})"
AVAILABLE_VALUES_SQL = f"""
SELECT DISTINCT 'store' AS kind, store AS value FROM ({CLEANED_LOG_SQL}) WHERE store IS NOT NULL AND {_trim('store')} <> ''
UNION
SELECT DISTINCT 'game_type', game_type FROM ({CLEANED_LOG_SQL}) WHERE game_type IS NOT NULL AND {_trim('game_type')} <> ''
"""
AVAILABLE_MONTHS_SQL = f"""
SELECT DISTINCT 'sales' AS source, CAST(date_trunc('month', business_date) AS DATE) AS month,
       strftime(business_date, '%Y-%m') AS month_label FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL
UNION
SELECT DISTINCT 'machine', month, strftime(month, '%Y-%m') FROM ({CLEANED_LOG_SQL}) WHERE month IS NOT NULL
"""
_SLICE = f"""
SELECT * FROM ({CLEANED_LOG_SQL})
WHERE day >= DATE '2024-03-01' AND day < DATE '2024-04-01' AND store = 'Arena Lintang 001' AND game_type IN ('Racing', 'Pusher')
"""
FILTER_MACHINE_SLICE_SQL = f"SELECT row_id, store, machine_name, player_side, game_type, day FROM ({_SLICE})"
MACHINE_SLICE_REPORT_SQL = f"""
SELECT *, {_GAME_BAND} AS band FROM (
  SELECT machine_name, player_side, (list(game_type ORDER BY row_id))[1] AS game_type, CAST(sum(ticket_out) AS DOUBLE) AS ticket_out,
         CAST(sum(coin_in) AS DOUBLE) AS coin_in, {_rate('sum(ticket_out)', 'sum(coin_in)')} AS rate
  FROM ({_SLICE}) GROUP BY ALL)
"""

# --- Leak and watchlist ----------------------------------------------------------

CLEANED_LEAK_SQL = f"""
SELECT * FROM (
  SELECT row_id, {_trim('machine_name')} AS machine_name, {_side('player_side')} AS player_side,
         {_num('ticket_leak')} AS ticket_leak FROM card_leak)
WHERE machine_name IS NOT NULL AND machine_name <> '' AND lower(machine_name) <> 'nan'
"""
PREPARE_LEAK_SQL = f"SELECT row_id, machine_name, player_side, CAST(ticket_leak AS DOUBLE) AS ticket_leak FROM ({CLEANED_LEAK_SQL})"
_JOIN_EXACT = f"""
SELECT l.row_id, l.machine_name, l.player_side, coalesce(g.t, 0) AS ticket_out, coalesce(g.c, 0) AS coin_in, l.ticket_leak
FROM ({CLEANED_LEAK_SQL}) l LEFT JOIN (
  SELECT machine_name, player_side, sum(ticket_out) AS t, sum(coin_in) AS c FROM ({CLEANED_LOG_SQL})
  WHERE machine_name IS NOT NULL GROUP BY ALL) g
ON l.machine_name = g.machine_name AND l.player_side IS NOT DISTINCT FROM g.player_side
"""
JOIN_LEAK_SQL = f"""
SELECT row_id, machine_name, player_side, CAST(ticket_out AS DOUBLE) AS ticket_out, CAST(coin_in AS DOUBLE) AS coin_in,
       CAST(ticket_leak AS DOUBLE) AS ticket_leak, {_rate('ticket_out + ticket_leak', 'coin_in')} AS rate
FROM ({_JOIN_EXACT})
"""
LEAK_RATE_BY_MACHINE_SQL = f"""
SELECT machine_name, CAST(sum(ticket_out) AS DOUBLE) AS ticket_out, CAST(sum(coin_in) AS DOUBLE) AS coin_in,
       CAST(sum(ticket_leak) AS DOUBLE) AS ticket_leak, {_rate('sum(ticket_out) + sum(ticket_leak)', 'sum(coin_in)')} AS rate
FROM ({_JOIN_EXACT}) GROUP BY machine_name
"""
CARD_RATE_BAND_SQL = f"SELECT row_id, rate, {_CARD_BAND} AS band FROM ({JOIN_LEAK_SQL})"
CARD_RATE_BANDS_SQL = f"""
SELECT band, row_number() OVER (PARTITION BY band ORDER BY rate DESC, machine_name) AS position, machine_name, rate
FROM (SELECT *, {_CARD_BAND} AS band FROM ({LEAK_RATE_BY_MACHINE_SQL}))
"""
WATCHLIST_BY_MACHINE_SQL = f"""
SELECT coalesce(g.machine_name, c.machine_name) AS machine_name, g.game_type,
       CASE WHEN g.present THEN g.rate ELSE 0.0 END AS rate_game, CASE WHEN c.present THEN c.rate ELSE 0.0 END AS rate_card,
       greatest(CASE WHEN g.present THEN g.rate END, CASE WHEN c.present THEN c.rate END) AS max_rate,
       CASE WHEN g.present AND c.present THEN 'both' WHEN g.present THEN 'game' ELSE 'card' END AS source
FROM (SELECT *, true AS present FROM ({RATE_BY_MACHINE_SQL})) g
FULL OUTER JOIN (SELECT *, true AS present FROM ({LEAK_RATE_BY_MACHINE_SQL})) c ON g.machine_name = c.machine_name
"""
WATCHLIST_BY_SIDE_SQL = f"""
SELECT coalesce(g.machine_name, c.machine_name) AS machine_name, coalesce(g.player_side, c.player_side) AS player_side,
       g.game_type,
       CASE WHEN g.present THEN g.rate ELSE 0.0 END AS rate_game, CASE WHEN c.present THEN c.last_rate ELSE 0.0 END AS rate_card,
       greatest(CASE WHEN g.present THEN g.rate END, CASE WHEN c.present THEN c.max_rate END) AS max_rate,
       CASE WHEN g.present AND c.present THEN 'both' WHEN g.present THEN 'game' ELSE 'card' END AS source
FROM (SELECT *, true AS present FROM ({RATE_BY_SIDE_SQL})) g
FULL OUTER JOIN (SELECT machine_name, player_side, arg_max(rate, row_id) AS last_rate, max(rate) AS max_rate, true AS present
                 FROM ({JOIN_LEAK_SQL}) GROUP BY ALL) c
ON g.machine_name = c.machine_name AND g.player_side IS NOT DISTINCT FROM c.player_side
"""
SEVERITY_SQL = f"SELECT machine_name, max_rate, {_SEVERITY} AS severity FROM ({WATCHLIST_BY_MACHINE_SQL})"
URGENT_MACHINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_rate DESC, machine_name ASC NULLS LAST) AS INTEGER) AS rank, machine_name,
       rate_game, rate_card, max_rate, source, {_SEVERITY} AS severity
FROM ({WATCHLIST_BY_MACHINE_SQL}) ORDER BY max_rate DESC, machine_name ASC NULLS LAST LIMIT 15
"""
RATE_KPIS_WITH_LEAK_SQL = f"""
SELECT k.*, CAST(l.total AS DOUBLE) AS total_leak, {_rate('k.total_ticket_out + l.total', 'k.total_coin_in')} AS rate_with_leak,
       l.n > 0 AS has_card_data
FROM ({RATE_KPIS_SQL}) k, (SELECT coalesce(sum(ticket_leak), 0) AS total, count(*) AS n FROM ({CLEANED_LEAK_SQL})) l
"""

# --- Uploaded workbooks ------------------------------------------------------------

_FILES = """
SELECT file_path, split_part(file_path, '/', 2) AS kind,
       regexp_extract(file_path, '\\.([^./]*)$', 1) IN ('xlsx', 'xls') AS extension_ok,
       CAST(max(len(cells)) AS INTEGER) AS column_count,
       any_value(cells) FILTER (WHERE (split_part(file_path, '/', 2) = 'sales' AND row_no = 7)
                               OR (split_part(file_path, '/', 2) = 'machine' AND row_no = 1)) AS headers
FROM upload_rows GROUP BY file_path
"""
_MISSING = """CASE kind
  WHEN 'sales' THEN array_to_string(list_filter(['Category', 'Item', 'Gross Amount'],
       lambda x: NOT list_contains(coalesce(headers, []::VARCHAR[]), x)), ', ')
  WHEN 'machine' THEN array_to_string(list_filter(['Project', 'Port', 'Total ticket out', 'Total Coin Input', 'Billing Period'],
       lambda x: NOT list_contains(coalesce(headers, []::VARCHAR[]), x)), ', ')
  ELSE '' END"""
AUDIT_INPUTS_SQL = f"""
SELECT file_path, kind, extension_ok, missing_columns, column_count,
       extension_ok AND missing_columns = '' AND NOT (kind = 'leak' AND column_count < 3) AS ok
FROM (SELECT *, {_MISSING} AS missing_columns FROM ({_FILES}))
"""
DROP_UNNAMED_COLUMNS_SQL = f"""
SELECT file_path, CAST(pos AS INTEGER) AS position, header FROM (
  SELECT file_path, unnest(cells) AS header, unnest(range(1, len(cells) + 1)) AS pos FROM upload_rows
  WHERE split_part(file_path, '/', 2) = 'sales' AND row_no = 7)
WHERE header IS NOT NULL AND {_trim('header')} <> ''
"""
INGEST_LEAK_WORKBOOKS_SQL = """
SELECT r.file_path, r.row_no, r.cells[1] AS machine_name, r.cells[2] AS player_side, r.cells[3] AS ticket_leak
FROM upload_rows r JOIN (SELECT file_path FROM upload_rows GROUP BY 1 HAVING max(len(cells)) >= 3) w USING (file_path)
WHERE split_part(r.file_path, '/', 2) = 'leak' AND lower(regexp_extract(r.file_path, '\\.([^./]*)$', 1)) IN ('xlsx', 'xls')
"""
_MACHINE_COLS = {
    "machine_name": "Project", "player_side": "Port", "ticket_out": "Total ticket out", "coin_in": "Total Coin Input",
    "billing_period": "Billing Period", "store": "Store", "game_type": "Game Type",
}
INGEST_MACHINE_WORKBOOKS_SQL = f"""
SELECT r.file_path, r.row_no,
       {', '.join(f"CASE WHEN list_position(h.cells, '{hdr}') > 0 THEN r.cells[list_position(h.cells, '{hdr}')] END AS {name}" for name, hdr in _MACHINE_COLS.items())}
FROM upload_rows r LEFT JOIN (SELECT file_path, cells FROM upload_rows WHERE row_no = 1) h USING (file_path)
WHERE split_part(r.file_path, '/', 2) = 'machine' AND lower(regexp_extract(r.file_path, '\\.([^./]*)$', 1)) IN ('xlsx', 'xls')
  AND r.row_no > 1
"""

ORACLE_SQL: dict[str, str] = {
    "prepare_sales": PREPARE_SALES_SQL,
    "filter_ticket_categories": FILTER_TICKET_CATEGORIES_SQL,
    "tag_merchandise": TAG_MERCHANDISE_SQL,
    "drop_free_merchandise": DROP_FREE_MERCHANDISE_SQL,
    "classify_ticket_type": CLASSIFY_TICKET_TYPE_SQL,
    "attribute_channel": ATTRIBUTE_CHANNEL_SQL,
    "drop_unclassified": DROP_UNCLASSIFIED_SQL,
    "sales_kpis": SALES_KPIS_SQL,
    "sales_daily": SALES_DAILY_SQL,
    "sales_monthly": SALES_MONTHLY_SQL,
    "sales_by_ticket_type": SALES_BY_TICKET_TYPE_SQL,
    "sales_by_channel": SALES_BY_CHANNEL_SQL,
    "sales_by_tender": SALES_BY_TENDER_SQL,
    "sales_by_weekday": SALES_BY_WEEKDAY_SQL,
    "busiest_days": BUSIEST_DAYS_SQL,
    "compare_previous_month": COMPARE_PREVIOUS_MONTH_SQL,
    "pct_change": PCT_CHANGE_SQL,
    "preview_sales": PREVIEW_SALES_SQL,
    "paginate_sales": PAGINATE_SALES_SQL,
    "filter_month": FILTER_MONTH_SQL,
    "filter_month_to_date": FILTER_MONTH_TO_DATE_SQL,
    "filter_trailing_days": FILTER_TRAILING_DAYS_SQL,
    "fill_calendar": FILL_CALENDAR_SQL,
    "calendar_keys": CALENDAR_KEYS_SQL,
    "normalize_key": NORMALIZE_KEY_SQL,
    "scan_sales_range": SCAN_SALES_RANGE_SQL,
    "approx_distinct_bills_daily": APPROX_DISTINCT_BILLS_DAILY_SQL,
    "available_months": AVAILABLE_MONTHS_SQL,
    "pos_daily_totals": POS_DAILY_TOTALS_SQL,
    "scan_settlements": SCAN_SETTLEMENTS_SQL,
    "bank_daily_totals": BANK_DAILY_TOTALS_SQL,
    "reconcile_daily": RECONCILE_DAILY_SQL,
    "reconciliation_totals": RECONCILIATION_TOTALS_SQL,
    "reconciliation_month_summary": RECONCILIATION_MONTH_SUMMARY_SQL,
    "drop_subtotal_rows": DROP_SUBTOTAL_ROWS_SQL,
    "coerce_measures": COERCE_MEASURES_SQL,
    "coerce_dates": COERCE_DATES_SQL,
    "prepare_machine_log": PREPARE_MACHINE_LOG_SQL,
    "payout_rate": PAYOUT_RATE_SQL,
    "rate_by_side": RATE_BY_SIDE_SQL,
    "rate_by_machine": RATE_BY_MACHINE_SQL,
    "rate_daily": RATE_DAILY_SQL,
    "rate_kpis": RATE_KPIS_SQL,
    "top_machines": TOP_MACHINES_SQL,
    "sort_rate_table": SORT_RATE_TABLE_SQL,
    "ranked_rate_bands": RANKED_RATE_BANDS_SQL,
    "game_rate_band": GAME_RATE_BAND_SQL,
    "available_values": AVAILABLE_VALUES_SQL,
    "filter_machine_slice": FILTER_MACHINE_SLICE_SQL,
    "machine_slice_report": MACHINE_SLICE_REPORT_SQL,
    "prepare_leak": PREPARE_LEAK_SQL,
    "join_leak": JOIN_LEAK_SQL,
    "leak_rate_by_machine": LEAK_RATE_BY_MACHINE_SQL,
    "card_rate_band": CARD_RATE_BAND_SQL,
    "card_rate_bands": CARD_RATE_BANDS_SQL,
    "watchlist_by_machine": WATCHLIST_BY_MACHINE_SQL,
    "watchlist_by_side": WATCHLIST_BY_SIDE_SQL,
    "severity": SEVERITY_SQL,
    "urgent_machines": URGENT_MACHINES_SQL,
    "rate_kpis_with_leak": RATE_KPIS_WITH_LEAK_SQL,
    "audit_inputs": AUDIT_INPUTS_SQL,
    "drop_unnamed_columns": DROP_UNNAMED_COLUMNS_SQL,
    "ingest_leak_workbooks": INGEST_LEAK_WORKBOOKS_SQL,
    "ingest_machine_workbooks": INGEST_MACHINE_WORKBOOKS_SQL,
}

# --- Reports whose answer equals another report's -----------------------------------

COMPARE_LATEST_MONTHS_SQL = f"""
WITH mm AS (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, sum(gross_amount) AS gross, sum(net_sales) AS net,
         sum(discount) AS discount, sum(tax) AS tax, count(*) AS n
  FROM ({CLEANED_SALES_SQL}) GROUP BY 1),
dated AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rk FROM mm WHERE month IS NOT NULL),
s AS (SELECT (SELECT count(*) FROM dated) AS n_months, (SELECT sum(n) FROM mm) AS n_lines),
c AS (SELECT * FROM dated WHERE rk = 1), p AS (SELECT * FROM dated WHERE rk = 2),
a AS (SELECT sum(gross) AS gross, sum(net) AS net, sum(discount) AS discount, sum(tax) AS tax FROM mm)
SELECT c.month AS cur_month,
       CASE WHEN s.n_months >= 2 THEN p.month END AS prev_month,
       CASE WHEN s.n_months >= 2 THEN strftime(c.month, '%Y-%m') || ' vs ' || strftime(p.month, '%Y-%m') END AS label,
       CAST(CASE WHEN s.n_months >= 2 THEN c.gross ELSE a.gross END AS DOUBLE) AS gross,
       CAST(CASE WHEN s.n_months >= 2 THEN c.net ELSE a.net END AS DOUBLE) AS net,
       CAST(CASE WHEN s.n_months >= 2 THEN c.discount ELSE a.discount END AS DOUBLE) AS discount,
       CAST(CASE WHEN s.n_months >= 2 THEN c.tax ELSE a.tax END AS DOUBLE) AS tax,
       CAST(CASE WHEN s.n_months >= 2 THEN p.gross END AS DOUBLE) AS prev_gross,
       CAST(CASE WHEN s.n_months >= 2 THEN p.net END AS DOUBLE) AS prev_net,
       CAST(CASE WHEN s.n_months >= 2 THEN p.discount END AS DOUBLE) AS prev_discount,
       CAST(CASE WHEN s.n_months >= 2 THEN p.tax END AS DOUBLE) AS prev_tax,
       CASE WHEN s.n_months < 2 THEN NULL WHEN p.gross = 0 THEN CASE WHEN c.gross > 0 THEN 100.0 END
            ELSE (CAST(c.gross AS DOUBLE) - CAST(p.gross AS DOUBLE)) / CAST(p.gross AS DOUBLE) * 100 END AS gross_change_pct,
       NULL AS trend
FROM s CROSS JOIN a LEFT JOIN c ON true LEFT JOIN p ON true
WHERE s.n_lines > 0
"""
COMPARE_LATEST_MONTHS_SQL = f"""
SELECT * EXCLUDE (trend), CASE WHEN gross_change_pct > 5 THEN 'Trending up this period'
  WHEN gross_change_pct < -5 THEN 'Trending down this period'
  WHEN gross_change_pct IS NOT NULL THEN 'Relatively stable' END AS trend
FROM ({COMPARE_LATEST_MONTHS_SQL})
"""

TREND_LABEL_SQL = f"""
SELECT month, change,
       CASE WHEN change > 5 THEN 'Trending up this period' WHEN change < -5 THEN 'Trending down this period'
            WHEN change IS NOT NULL THEN 'Relatively stable' END AS label,
       CASE WHEN change IS NOT NULL THEN change >= 0 END AS is_up,
       CASE WHEN change IS NOT NULL THEN (CASE WHEN change >= 0 THEN '+' ELSE '' END) || printf('%.1f', change) || '%' END
         AS change_text
FROM ({PCT_CHANGE_SQL})
"""

SALES_REPORT_JOB_SQL = f"""
SELECT * FROM ({PREPARE_SALES_SQL})
WHERE business_date >= TIMESTAMP '2024-01-01' AND business_date < TIMESTAMP '2024-07-01'
"""
RECONCILIATION_JOB_SQL = RECONCILE_DAILY_SQL
RECONCILIATION_STREAM_SQL = RECONCILE_DAILY_SQL
MACHINE_RATE_JOB_SQL = RATE_BY_SIDE_SQL
MACHINE_RATE_STREAM_SQL = RATE_BY_SIDE_SQL
SALES_CHANNEL_STREAM_SQL = SALES_BY_CHANNEL_SQL
SALES_DAILY_STREAM_SQL = SALES_DAILY_SQL
MACHINE_WATCHLIST_JOB_SQL = f"SELECT *, {_SEVERITY} AS severity FROM ({WATCHLIST_BY_MACHINE_SQL})"
EXPORT_RATE_SUMMARY_SQL = f"SELECT machine_name, player_side, ticket_out, coin_in, rate FROM ({RATE_BY_SIDE_SQL})"
EXPORT_SALES_SQL = f"""
SELECT strftime(business_date, '%Y-%m') AS month, count(*) AS lines FROM ({CLEANED_SALES_SQL}) GROUP BY 1
"""
EXPORT_JSON_RECORDS_SQL = f"""
SELECT row_id, coalesce(store, '') AS store, coalesce(machine_name, '') AS machine_name,
       coalesce(player_side, '') AS player_side, coalesce(game_type, '') AS game_type,
       coalesce(strftime(billing_period, '%Y-%m-%d'), '') AS billing_period,
       CAST(ticket_out AS DOUBLE) AS ticket_out, CAST(coin_in AS DOUBLE) AS coin_in
FROM ({CLEANED_LOG_SQL})
"""
UPLOAD_LANDING_JOB_SQL = f"""
WITH f AS (SELECT *, {_MISSING} AS missing_columns FROM ({_FILES})),
d AS (SELECT file_path, count(*) FILTER (WHERE (split_part(file_path, '/', 2) = 'sales' AND row_no > 7)
                                          OR (split_part(file_path, '/', 2) = 'machine' AND row_no > 1)
                                          OR split_part(file_path, '/', 2) NOT IN ('sales', 'machine')) AS n
      FROM upload_rows GROUP BY 1)
SELECT f.file_path, kind, extension_ok, missing_columns, kind = 'leak' AND column_count < 3 AS too_narrow,
       extension_ok AND missing_columns = '' AND NOT (kind = 'leak' AND column_count < 3) AS accepted,
       CASE WHEN extension_ok AND missing_columns = '' AND NOT (kind = 'leak' AND column_count < 3) THEN d.n ELSE 0 END
         AS rows_landed
FROM f JOIN d USING (file_path)
"""
UPLOAD_LANDING_STREAM_SQL = UPLOAD_LANDING_JOB_SQL
LEAK_WORKBOOK_JOB_SQL = f"""
SELECT * FROM (
  SELECT file_path, row_no, {_trim('machine_name')} AS machine_name, {_side('player_side')} AS player_side,
         CAST({_num('ticket_leak')} AS DOUBLE) AS ticket_leak
  FROM ({INGEST_LEAK_WORKBOOKS_SQL}))
WHERE machine_name IS NOT NULL AND machine_name <> '' AND lower(machine_name) <> 'nan'
"""
MACHINE_WORKBOOK_JOB_SQL = f"""
WITH ok AS (SELECT file_path FROM ({AUDIT_INPUTS_SQL}) WHERE ok AND kind = 'machine'),
m AS (SELECT * FROM ({INGEST_MACHINE_WORKBOOKS_SQL}) WHERE file_path IN (SELECT file_path FROM ok))
SELECT file_path, row_no, store, {_trim('machine_name')} AS machine_name, {_side('player_side')} AS player_side, game_type,
       CAST({_period('billing_period')} AS DATE) AS day,
       CAST({_num('ticket_out')} AS DOUBLE) AS ticket_out, CAST({_num('coin_in')} AS DOUBLE) AS coin_in
FROM m WHERE {_KEEP}
"""

ORACLE_SQL.update(
    {
        "compare_latest_months": COMPARE_LATEST_MONTHS_SQL,
        "trend_label": TREND_LABEL_SQL,
        "sales_report_job": SALES_REPORT_JOB_SQL,
        "reconciliation_job": RECONCILIATION_JOB_SQL,
        "reconciliation_stream": RECONCILIATION_STREAM_SQL,
        "machine_rate_job": MACHINE_RATE_JOB_SQL,
        "machine_rate_stream": MACHINE_RATE_STREAM_SQL,
        "sales_channel_stream": SALES_CHANNEL_STREAM_SQL,
        "sales_daily_stream": SALES_DAILY_STREAM_SQL,
        "machine_watchlist_job": MACHINE_WATCHLIST_JOB_SQL,
        "export_rate_summary": EXPORT_RATE_SUMMARY_SQL,
        "export_sales": EXPORT_SALES_SQL,
        "export_json_records": EXPORT_JSON_RECORDS_SQL,
        "upload_landing_job": UPLOAD_LANDING_JOB_SQL,
        "upload_landing_stream": UPLOAD_LANDING_STREAM_SQL,
        "leak_workbook_job": LEAK_WORKBOOK_JOB_SQL,
        "machine_workbook_job": MACHINE_WORKBOOK_JOB_SQL,
    }
)

# --- Sales workbooks -----------------------------------------------------------------

_SALES_COLS = {
    "business_date": "Business Date", "item": "Item", "category": "Category", "tender": "Tender",
    "gross_amount": "Gross Amount", "item_qty": "Item Qty",
}


def _num_or_null(expr: str) -> str:
    t = _trim(f"CAST({expr} AS VARCHAR)")
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST({t} AS DECIMAL(24,4)) END"
    )


def _sales_cell_time(expr: str) -> str:
    t = _trim(expr)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?)?$') "
        f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?$') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y %H:%M:%S'), try_strptime({t}, '%m/%d/%Y %H:%M'), try_strptime({t}, '%m/%d/%Y')) "
        f"WHEN regexp_matches({t}, '^[0-9]{{1,7}}(\\.[0-9]+)?$') AND CAST({t} AS DOUBLE) <= 2958465 "
        f"THEN TIMESTAMP '1899-12-30' + to_microseconds(CAST(round(CAST({t} AS DECIMAL(20,10)) * 86400000000) AS BIGINT)) END"
    )


_SALES_RAW = f"""
SELECT r.file_path, r.row_no,
       {', '.join(f"CASE WHEN list_position(h.cells, '{hdr}') > 0 THEN r.cells[list_position(h.cells, '{hdr}')] END AS {name}" for name, hdr in _SALES_COLS.items())}
FROM upload_rows r LEFT JOIN (SELECT file_path, cells FROM upload_rows WHERE row_no = 7) h USING (file_path)
WHERE split_part(r.file_path, '/', 2) = 'sales' AND lower(regexp_extract(r.file_path, '\\.([^./]*)$', 1)) IN ('xlsx', 'xls')
  AND r.row_no > 7
"""

INGEST_SALES_WORKBOOKS_SQL = f"""
SELECT file_path, row_no, {_sales_cell_time('business_date')} AS business_date, item, category, tender,
       gross_amount AS gross_amount_text
FROM ({_SALES_RAW})
"""

SALES_WORKBOOK_JOB_SQL = f"""
WITH acc AS (SELECT file_path FROM ({AUDIT_INPUTS_SQL}) WHERE ok AND kind = 'sales'),
raw AS (SELECT * FROM ({_SALES_RAW}) WHERE file_path IN (SELECT file_path FROM acc)),
t AS (SELECT *, {_KEY} AS k, coalesce(regexp_matches({_KEY}, '(^|[^\\pL\\pN_])(xxs|xs|s|m|l)$'), false) AS merch
      FROM raw WHERE category IN ('01-Ticketing', 'TC01-Ticket Cartenz')),
kept AS (SELECT * FROM t WHERE NOT (merch AND (gross_amount IS NULL OR {_trim('gross_amount')} = ''
                                         OR coalesce({_num_or_null('gross_amount')} = 0, false)))),
typed AS (SELECT *, {_TICKET_TYPE} AS ticket_type FROM kept),
chan AS (SELECT *, {_CHANNEL} AS channel FROM typed)
SELECT file_path, row_no, {_sales_cell_time('business_date')} AS business_date, item, category, ticket_type, channel,
       CAST({_num('gross_amount')} AS DOUBLE) AS gross_amount, CAST({_num('item_qty')} AS DOUBLE) AS item_qty
FROM chan WHERE ticket_type IS NOT NULL OR channel IS NOT NULL
"""

APPROX_RATE_QUANTILES_SQL = f"""
WITH r AS (SELECT game_type, rate, row_number() OVER (PARTITION BY game_type ORDER BY rate) AS rk,
                  count(*) OVER (PARTITION BY game_type) AS n FROM ({RATE_BY_SIDE_SQL}))
SELECT game_type, max(n) AS sides, max(rate) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(rate) FILTER (WHERE rk = ceil(0.9 * n)) AS p90
FROM r GROUP BY game_type
"""

ORACLE_SQL.update(
    {
        "ingest_sales_workbooks": INGEST_SALES_WORKBOOKS_SQL,
        "sales_workbook_job": SALES_WORKBOOK_JOB_SQL,
        "approx_rate_quantiles": APPROX_RATE_QUANTILES_SQL,
    }
)

# --- Further reports -------------------------------------------------------------------

OUTLET_CHANNEL_MIX_SQL = f"""
WITH m AS (
  SELECT outlet, CAST(date_trunc('month', business_date) AS DATE) AS month, channel, count(*) AS lines,
         sum(gross_amount) AS gross
  FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL GROUP BY ALL)
SELECT outlet, month, channel, lines, CAST(gross AS DOUBLE) AS gross_amount,
       CASE WHEN sum(gross) OVER w <> 0 THEN CAST(gross AS DOUBLE) / CAST(sum(gross) OVER w AS DOUBLE) END AS gross_share,
       lines / sum(lines) OVER w AS line_share
FROM m WINDOW w AS (PARTITION BY outlet, month)
"""

MACHINE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT machine_name, month, sum(ticket_out) AS t, sum(coin_in) AS c FROM ({CLEANED_LOG_SQL})
  WHERE month IS NOT NULL GROUP BY ALL),
r AS (SELECT *, {_rate('t', 'c')} AS rate FROM m)
SELECT a.machine_name, a.month, CAST(a.t AS DOUBLE) AS ticket_out, CAST(a.c AS DOUBLE) AS coin_in, a.rate,
       b.rate AS prev_rate, a.rate - b.rate AS rate_change
FROM r a LEFT JOIN r b
  ON a.machine_name IS NOT DISTINCT FROM b.machine_name AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

ORACLE_SQL.update(
    {
        "outlet_channel_mix": OUTLET_CHANNEL_MIX_SQL,
        "machine_month_over_month": MACHINE_MONTH_OVER_MONTH_SQL,
    }
)

SETTLEMENT_LAG_PROFILE_SQL = """
SELECT 'bca' AS bank, CAST(process_effective_date - CAST(trx_datetime AS DATE) AS INTEGER) AS lag_days,
       count(*) AS transactions, CAST(sum(gross_amount) AS DOUBLE) AS amount
FROM bca_transactions WHERE trx_datetime IS NOT NULL AND process_effective_date IS NOT NULL GROUP BY 1, 2
"""
ORACLE_SQL["settlement_lag_profile"] = SETTLEMENT_LAG_PROFILE_SQL

# --- Audits and planning ---------------------------------------------------------------

MACHINE_ALERT_SPELLS_SQL = f"""
WITH d AS (SELECT machine_name, day, sum(ticket_out) AS t, sum(coin_in) AS c FROM ({CLEANED_LOG_SQL})
           WHERE machine_name IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
r AS (SELECT *, {_rate('t', 'c')} AS rate, row_number() OVER (PARTITION BY machine_name ORDER BY day) AS nth,
             max(day) OVER (PARTITION BY machine_name) AS newest FROM d),
a AS (SELECT *, nth - row_number() OVER (PARTITION BY machine_name ORDER BY day) AS island FROM r WHERE rate > 40)
SELECT machine_name, min(day) AS first_day, max(day) AS last_day, count(*) AS alert_days, CAST(sum(t) AS DOUBLE) AS ticket_out,
       CAST(sum(c) AS DOUBLE) AS coin_in, {_rate('sum(t)', 'sum(c)')} AS rate, max(rate) AS peak_rate, max(day) = max(newest) AS ongoing
FROM a GROUP BY machine_name, island
"""

SLICE_KPI_CUBE_SQL = f"""
WITH l AS (SELECT month, CASE WHEN {_trim('store')} <> '' THEN store END AS store,
                  CASE WHEN {_trim('game_type')} <> '' THEN game_type END AS game_type, machine_name, ticket_out, coin_in
           FROM ({CLEANED_LOG_SQL})),
c AS (SELECT month, store, game_type, grouping(month) AS m, grouping(store) AS s, grouping(game_type) AS g, coalesce(sum(ticket_out), 0) AS t,
             coalesce(sum(coin_in), 0) AS c, count(DISTINCT machine_name) AS machines, count(*) AS n FROM l GROUP BY CUBE (month, store, game_type))
SELECT month, store, game_type, CAST(t AS DOUBLE) AS total_ticket_out, CAST(c AS DOUBLE) AS total_coin_in, {_rate('t', 'c')} AS overall_rate,
       machines AS unique_machines, n AS total_records
FROM c WHERE (m = 1 OR month IS NOT NULL) AND (s = 1 OR store IS NOT NULL) AND (g = 1 OR game_type IS NOT NULL)
"""

SUGGEST_LEAK_MATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT machine_name AS name FROM ({CLEANED_LOG_SQL}) WHERE machine_name IS NOT NULL),
u AS (SELECT machine_name, count(*) AS leak_rows, CAST(sum(ticket_leak) AS DOUBLE) AS ticket_leak FROM ({CLEANED_LEAK_SQL})
      WHERE machine_name NOT IN (SELECT name FROM m) GROUP BY machine_name),
p AS (SELECT machine_name, name, levenshtein(lower(machine_name), lower(name)) AS edits FROM u, m
      WHERE regexp_replace(machine_name, '[^0-9]', '', 'g') = regexp_replace(name, '[^0-9]', '', 'g')),
b AS (SELECT machine_name, name, edits FROM p WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY machine_name ORDER BY edits, name) = 1)
SELECT machine_name, name AS suggestion, CAST(edits AS INTEGER) AS edits, leak_rows, ticket_leak FROM u LEFT JOIN b USING (machine_name)
"""

# Why a line is missing from the cleaned sales, or NULL if it isn't.
_LEFT_OUT = f"""
SELECT p.*, CASE
  WHEN category IN ('01-Ticketing', 'TC01-Ticket Cartenz') THEN
    CASE WHEN t.merch AND coalesce(p.gross_amount, 0) = 0 THEN 'free_merchandise' WHEN c.row_id IS NULL THEN 'unclassified' END
  WHEN lower({_trim('category')}) IN ('01-ticketing', 'tc01-ticket cartenz') THEN 'category_spelling'
  ELSE 'other_category' END AS reason, c.ticket_type, c.row_id IS NOT NULL AS kept
FROM pos_sales p LEFT JOIN (SELECT row_id, merch FROM ({TICKETING_SQL})) t USING (row_id)
LEFT JOIN (SELECT row_id, ticket_type FROM ({CLEANED_SALES_SQL})) c USING (row_id)
"""
EXCLUDED_SALES_SQL = f"""
SELECT reason, category, {_KEY} AS item, count(*) AS lines, CAST(coalesce(sum(gross_amount), 0) AS DOUBLE) AS gross_amount
FROM ({_LEFT_OUT}) WHERE reason IS NOT NULL GROUP BY ALL
"""
BILL_BASKETS_SQL = f"""
WITH b AS (
  SELECT outlet, bill_no, CAST(date_trunc('month', min(business_date)) AS DATE) AS month, coalesce(sum(gross_amount), 0) AS gross,
         coalesce(bool_or(kept AND ticket_type LIKE 'Tiket Bermain%'), false) AS play,
         coalesce(bool_or(kept AND ticket_type LIKE 'Tiket Pendamping%'), false) AS companion,
         coalesce(bool_or(kept AND ticket_type IS NULL), false) AS merchandise,
         coalesce(bool_or(reason = 'other_category' AND category IS NOT NULL), false) AS other
  FROM ({_LEFT_OUT}) WHERE outlet IS NOT NULL AND bill_no IS NOT NULL GROUP BY outlet, bill_no)
SELECT outlet, month, count(*) AS play_bills, count(*) FILTER (WHERE companion) AS with_companion, count(*) FILTER (WHERE merchandise) AS with_merchandise,
       count(*) FILTER (WHERE other) AS with_other, CAST(sum(gross) AS DOUBLE) / count(*) AS gross_per_bill
FROM b WHERE play GROUP BY outlet, month
"""


def _repeats(feed: str, table: str, key: str, day: str, amount: str) -> str:
    return f"""SELECT '{feed}' AS feed, CAST({day} AS DATE) AS day, n - 1 AS repeats, (n - 1) * coalesce({amount}, 0) AS amount
    FROM (SELECT * EXCLUDE ({key}), count(*) AS n FROM {table} GROUP BY ALL) WHERE n > 1"""


REPEATED_RECORDS_SQL = f"""
SELECT feed, day, CAST(sum(repeats) AS BIGINT) AS repeats, CAST(sum(amount) AS DOUBLE) AS amount FROM (
  {_repeats('pos', 'pos_sales', 'row_id', 'business_date', 'gross_sales_all_incl')}
  UNION ALL {_repeats('bca', 'bca_transactions', 'trx_id', 'process_effective_date', 'gross_amount')}
  UNION ALL {_repeats('bri', 'bri_transactions', 'trx_id', 'tgl_trx', 'amt_trx')}) GROUP BY feed, day
"""

STORE_RECONCILIATION_JOB_SQL = """
WITH r AS (
  SELECT right(outlet, 3) AS code, business_date AS day, gross_sales_all_incl AS pos, NULL AS bca, NULL AS bri FROM pos_sales
  UNION ALL SELECT substr(terminal_id, 2, 3), process_effective_date, NULL, gross_amount, NULL FROM bca_transactions
  UNION ALL SELECT substr(tid, 2, 3), tgl_trx, NULL, NULL, amt_trx FROM bri_transactions),
s AS (SELECT CASE WHEN regexp_full_match(code, '[0-9]{3}') THEN code END AS store_code, CAST(date_trunc('month', day) AS DATE) AS month,
             coalesce(sum(pos), 0) AS pos, coalesce(sum(bca), 0) AS bca, coalesce(sum(bri), 0) AS bri FROM r WHERE day IS NOT NULL GROUP BY ALL)
SELECT store_code, month, CAST(pos AS DOUBLE) AS pos, CAST(bca AS DOUBLE) AS bca, CAST(bri AS DOUBLE) AS bri, CAST(bca + bri AS DOUBLE) AS bank_total,
       CAST(bca + bri - pos AS DOUBLE) AS difference, bca + bri - pos < 0 AS shortfall
FROM s
"""

ORACLE_SQL.update(
    {
        "machine_alert_spells": MACHINE_ALERT_SPELLS_SQL,
        "slice_kpi_cube": SLICE_KPI_CUBE_SQL,
        "suggest_leak_matches": SUGGEST_LEAK_MATCHES_SQL,
        "excluded_sales": EXCLUDED_SALES_SQL,
        "bill_baskets": BILL_BASKETS_SQL,
        "repeated_records": REPEATED_RECORDS_SQL,
        "store_reconciliation_job": STORE_RECONCILIATION_JOB_SQL,
    }
)

URGENT_MACHINE_SIDES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_rate DESC, machine_name ASC NULLS LAST, player_side ASC NULLS LAST) AS INTEGER) AS rank,
       machine_name, player_side, game_type, rate_game, rate_card, max_rate, source, {_SEVERITY} AS severity
FROM ({WATCHLIST_BY_SIDE_SQL}) ORDER BY rank LIMIT 15
"""
EXPORT_RATE_WORKBOOK_SQL = f"SELECT machine_name, player_side, ticket_out, coin_in, rate FROM ({RATE_BY_SIDE_SQL})"
RATE_BAND_TABLES_SQL = f"""
WITH r AS (
  SELECT 'game' AS source, 'side' AS level, {_GAME_BAND} AS band, machine_name, player_side, ticket_out, coin_in, NULL AS ticket_leak, rate, NULL AS row_id
  FROM ({RATE_BY_SIDE_SQL})
  UNION ALL SELECT 'game', 'machine', {_GAME_BAND}, machine_name, NULL, ticket_out, coin_in, NULL, rate, NULL FROM ({RATE_BY_MACHINE_SQL})
  UNION ALL SELECT 'card', 'side', {_CARD_BAND}, machine_name, player_side, ticket_out, coin_in, ticket_leak, rate, row_id FROM ({JOIN_LEAK_SQL})
  UNION ALL SELECT 'card', 'machine', {_CARD_BAND}, machine_name, NULL, ticket_out, coin_in, ticket_leak, rate, NULL FROM ({LEAK_RATE_BY_MACHINE_SQL}))
SELECT source, level, band,
       row_number() OVER (PARTITION BY source, level, band ORDER BY ticket_out, machine_name NULLS LAST, player_side NULLS LAST, row_id) AS position,
       machine_name, player_side, ticket_out, coin_in, ticket_leak, rate
FROM r
"""
ORACLE_SQL.update(
    {
        "urgent_machine_sides": URGENT_MACHINE_SIDES_SQL,
        "export_rate_workbook": EXPORT_RATE_WORKBOOK_SQL,
        "rate_band_tables": RATE_BAND_TABLES_SQL,
    }
)

_CODE = "CASE WHEN regexp_full_match({0}, '[0-9]{{3}}') THEN {0} END"
MISSING_FEED_DAYS_SQL = f"""
WITH l AS (SELECT CAST(max(business_date) AS DATE) AS last FROM pos_sales),
p AS (SELECT DISTINCT * FROM (
  SELECT {_CODE.format('right(outlet, 3)')} AS code, 'pos' AS feed, CAST(business_date AS DATE) AS day FROM pos_sales
  UNION ALL SELECT {_CODE.format('substr(terminal_id, 2, 3)')}, 'bca', process_effective_date FROM bca_transactions
  UNION ALL SELECT {_CODE.format('substr(tid, 2, 3)')}, 'bri', tgl_trx FROM bri_transactions
  UNION ALL SELECT {_CODE.format(f"right({_trim('store')}, 3)")}, 'machine', day FROM ({CLEANED_LOG_SQL})) WHERE code IS NOT NULL AND day IS NOT NULL),
due AS (SELECT code, feed, CAST(unnest(generate_series(min(day), max(last), INTERVAL 1 DAY)) AS DATE) AS day FROM p, l GROUP BY code, feed),
gone AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY code, feed ORDER BY day) AS INTEGER) AS island FROM due ANTI JOIN p USING (code, feed, day))
SELECT code AS store_code, feed, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(day) = max(last) AS ongoing
FROM gone, l GROUP BY code, feed, island
"""
SHORTFALL_CAUSES_JOB_SQL = f"""
WITH pos AS (SELECT * EXCLUDE (row_id) FROM pos_sales GROUP BY ALL), bca AS (SELECT * EXCLUDE (trx_id) FROM bca_transactions GROUP BY ALL),
c AS (
  SELECT day, CASE WHEN feed = 'pos' THEN -amount ELSE amount END AS r, 0 AS c, 0 AS t FROM ({REPEATED_RECORDS_SQL})
  UNION ALL SELECT CAST(business_date AS DATE), 0, -coalesce(gross_sales_all_incl, 0), 0 FROM pos WHERE lower({_trim('tender')}) = 'cash'
  UNION ALL SELECT process_effective_date, 0, 0, coalesce(gross_amount, 0) FROM bca
  UNION ALL SELECT CAST(trx_datetime AS DATE), 0, 0, -coalesce(gross_amount, 0) FROM bca),
s AS (SELECT day, sum(r) AS r, sum(c) AS c, sum(t) AS t FROM c GROUP BY day)
SELECT day, difference, CAST(coalesce(r, 0) AS DOUBLE) AS repeats, CAST(coalesce(c, 0) AS DOUBLE) AS cash, CAST(coalesce(t, 0) AS DOUBLE) AS timing,
       difference - coalesce(r, 0) - coalesce(c, 0) - coalesce(t, 0) AS unexplained
FROM ({RECONCILE_DAILY_SQL}) LEFT JOIN s USING (day)
"""
ORACLE_SQL.update({"missing_feed_days": MISSING_FEED_DAYS_SQL, "shortfall_causes_job": SHORTFALL_CAUSES_JOB_SQL})

MONTH_CLOSE_JOB_SQL = f"""
WITH l AS (SELECT row_id, outlet, CAST(date_trunc('month', business_date) AS DATE) AS month, gross_amount FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL),
f AS (SELECT outlet, month, min(row_id) AS first FROM l GROUP BY ALL),
c AS (SELECT a.outlet, a.month, min(b.first) AS closing FROM f a LEFT JOIN f b ON a.outlet IS NOT DISTINCT FROM b.outlet AND b.month > a.month GROUP BY ALL)
SELECT l.outlet, l.month, bool_or(closing IS NOT NULL) AS closed,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE closing IS NULL OR row_id < closing), 0) AS DOUBLE) AS closed_gross,
       count(*) FILTER (WHERE row_id > closing) AS late_lines, CAST(coalesce(sum(gross_amount) FILTER (WHERE row_id > closing), 0) AS DOUBLE) AS late_gross
FROM l JOIN c ON l.outlet IS NOT DISTINCT FROM c.outlet AND l.month = c.month GROUP BY l.outlet, l.month
"""
OUTLET_OCCUPANCY_SQL = f"""
WITH once AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM pos_sales GROUP BY ALL),
t AS (SELECT outlet, CAST(business_date AS DATE) AS day, business_date AS begun, item_qty,
             business_date + to_hours(CAST(regexp_extract(ticket_type, '([0-9]+) Jam', 1) AS INTEGER)) AS ended
      FROM ({CLEANED_SALES_SQL}) WHERE business_date IS NOT NULL AND item_qty > 0 AND ticket_type LIKE 'Tiket Bermain%' AND row_id IN (SELECT row_id FROM once)),
m AS (SELECT a.outlet, a.day, a.begun, (SELECT sum(b.item_qty) FROM t b WHERE a.outlet IS NOT DISTINCT FROM b.outlet AND a.day = b.day
                                         AND b.begun <= a.begun AND b.ended > a.begun) AS inside
      FROM (SELECT DISTINCT outlet, day, begun FROM t) a),
p AS (SELECT outlet, day, sum(item_qty) AS players FROM t GROUP BY ALL)
SELECT p.outlet, p.day, CAST(players AS DOUBLE) AS players, CAST(max(inside) AS DOUBLE) AS peak_players, arg_min(begun, (-inside, begun)) AS peak_start
FROM p JOIN m ON p.outlet IS NOT DISTINCT FROM m.outlet AND p.day = m.day GROUP BY p.outlet, p.day, players
"""
ORACLE_SQL.update({"month_close_job": MONTH_CLOSE_JOB_SQL, "outlet_occupancy": OUTLET_OCCUPANCY_SQL})
