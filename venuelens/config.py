"""Business rules of the venue reports, kept as configuration.

Every literal the reports depend on (ticketing categories, item patterns,
rate thresholds, bank feed columns, workbook headers) lives here so that a
venue with different naming can pass its own rules instead of editing code.
Patterns are Java regular expressions evaluated by Spark on the trimmed,
lower-cased item text; ``(?U)`` makes ``\\s`` and ``\\b`` Unicode-aware.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SalesRules:
    """How POS lines are filtered and classified into ticket types and channels."""

    # POS categories that hold ticket sales; matched exactly, case and spaces included.
    ticket_categories: tuple[str, ...] = ("01-Ticketing", "TC01-Ticket Cartenz")

    # An item whose key ends in one of these sock sizes is merchandise.
    merchandise_pattern: str = r"(?U)\b(xxs|xs|s|m|l)$"
    merchandise_channel: str = "KAOS KAKI"

    # Ticket types: (pattern, label); the first match wins.
    ticket_types: tuple[tuple[str, str], ...] = (
        (r"(?U)2\s*jam", "Tiket Bermain - 2 Jam"),
        (r"(?U)3\s*jam", "Tiket Bermain - 3 Jam"),
        (r"(?U)1\s*comp|companion\s*1", "Tiket Pendamping - 1 Orang"),
        (r"(?U)2\s*comp|companion\s*2", "Tiket Pendamping - 2 Orang"),
    )

    # Sales channels for lines with a ticket type: (pattern, label); first match wins.
    channels: tuple[tuple[str, str], ...] = (
        (r"blibli", "BLIBLI"),
        (r"(?U)tic?ket(\s*|\.)com", "TIKET.COM"),
        (r"web", "WEBSITE"),
        (r"skye|marshall|sbsp", "KAOS KAKI"),
    )
    default_channel: str = "WALK IN"

    # How the labels of tickets for players and for their companions begin.
    play_ticket: str = "Tiket Bermain"
    companion_ticket: str = "Tiket Pendamping"


@dataclass(frozen=True)
class RateThresholds:
    """Payout-rate thresholds (tickets per coin) for bands and inspection severity."""

    # Game-rate band: above high_above is High, [medium_low, medium_high] Medium, below Low.
    game_high_above: float = 40.0
    medium_low: float = 30.0
    medium_high: float = 40.0
    # Card-rate band: High only above 55; (40, 55] belongs to no band and is shown as Unbanded.
    card_high_above: float = 55.0
    # Severity of the worst rate: above 55 Critical, above 40 High, above 30 Medium, else Normal.
    critical_above: float = 55.0
    high_above: float = 40.0
    medium_above: float = 30.0


@dataclass(frozen=True)
class BankFeed:
    """Column names of one bank's settlement table, or of the POS lines it is compared with."""

    name: str
    table: str
    date_col: str
    amount_col: str
    id_col: str = "trx_id"
    terminal_col: str = ""


# The two settlement feeds reconciled against the POS.
DEFAULT_BANK_FEEDS: tuple[BankFeed, ...] = (
    BankFeed("bca", "bca_transactions", "process_effective_date", "gross_amount", terminal_col="terminal_id"),
    BankFeed("bri", "bri_transactions", "tgl_trx", "amt_trx", terminal_col="tid"),
)

POS_FEED = BankFeed("pos", "pos_sales", "business_date", "gross_sales_all_incl", "row_id")


@dataclass(frozen=True)
class WorkbookLayout:
    """Where the header sits in an uploaded workbook and which headers it must carry."""

    kind: str
    header_row: int | None
    required: tuple[str, ...] = ()
    min_columns: int = 0
    # Header text -> our column name, for the columns the jobs read.
    columns: dict[str, str] = field(default_factory=dict)


# Sales exports: six banner rows, headers in row 7 under report names.
SALES_HEADERS: dict[str, str] = {
    "Business Date": "business_date",
    "Bill No.": "bill_no",
    "Outlet": "outlet",
    "Item": "item",
    "Category": "category",
    "Tender": "tender",
    "Remarks": "remarks",
    "Bill Closed Date": "bill_closed_date",
    "Bill Created Date": "bill_created_date",
    "Bill Duration(Mins)": "bill_duration_mins",
    "Gross Amount Excl.": "gross_amount_excl",
    "Gross Amount": "gross_amount",
    "Discount": "discount",
    "Net Sales": "net_sales",
    "Net Amount": "net_amount",
    "Tax": "tax",
    "Charge": "charge",
    "Gross Sales (All Incl.)": "gross_sales_all_incl",
    "Net Sales (With Charges)": "net_sales_with_charges",
    "Item Qty": "item_qty",
}

# Machine logs: headers in row 1; Project is the machine and Port the player side.
MACHINE_HEADERS: dict[str, str] = {
    "Project": "machine_name",
    "Port": "player_side",
    "Total ticket out": "ticket_out",
    "Total Coin Input": "coin_in",
    "Billing Period": "billing_period",
    "Store": "store",
    "Game Type": "game_type",
}

SALES_LAYOUT = WorkbookLayout(
    kind="sales",
    header_row=7,
    required=("Category", "Item", "Gross Amount"),
    columns=SALES_HEADERS,
)
MACHINE_LAYOUT = WorkbookLayout(
    kind="machine",
    header_row=1,
    required=("Project", "Port", "Total ticket out", "Total Coin Input", "Billing Period"),
    columns=MACHINE_HEADERS,
)
# Leak sheets have no header; the first three cells are name, side and leak.
LEAK_LAYOUT = WorkbookLayout(kind="leak", header_row=None, min_columns=3)

WORKBOOK_LAYOUTS: dict[str, WorkbookLayout] = {
    layout.kind: layout for layout in (SALES_LAYOUT, MACHINE_LAYOUT, LEAK_LAYOUT)
}

# File extensions accepted as workbooks.
WORKBOOK_EXTENSIONS: tuple[str, ...] = ("xlsx", "xls")

# Report column names used by the exports.
SALES_EXPORT_NAMES: dict[str, str] = {
    **{ours: header for header, ours in SALES_HEADERS.items()},
    "ticket_type": "New Category",
    "channel": "Source",
}
RATE_SUMMARY_NAMES: dict[str, str] = {
    "machine_name": "Machine Name",
    "player_side": "Player Side",
    "ticket_out": "Ticket Out",
    "coin_in": "Coin In",
    "rate": "Rate",
}

DEFAULT_SALES_RULES = SalesRules()
DEFAULT_THRESHOLDS = RateThresholds()
