"""Business constants of the close: groups, orders, sentinels, formats, tolerances.

Values that define report semantics live here, in one place, in natural order.
"""

from __future__ import annotations

from decimal import Decimal

# Scenario tags of fact_pnl.
ACTUAL = "Actual"
BUDGET = "Budget"

# P&L groups of the chart of accounts, plus the sentinel for unmapped accounts.
REVENUE = "Revenue"
COGS = "COGS"
STORE_OPEX = "Store Opex"
GA = "G&A"
DA = "D&A"
BELOW_EBIT = "Below EBIT"
UNMAPPED = "UNMAPPED"

# Groups booked as credits in the ledger; their sign is flipped so they read positive.
CREDIT_GROUPS = (REVENUE,)

# Group order of the account dimension (D&A before UNMAPPED).
GROUP_ORDER = {
    "Revenue": 1,
    "COGS": 2,
    "Store Opex": 3,
    "G&A": 4,
    "D&A": 5,
    "UNMAPPED": 6,
    "Below EBIT": 7,
}

# Line order of the P&L statement (UNMAPPED before D&A).
STATEMENT_LINES = ("Revenue", "COGS", "Store Opex", "G&A", "UNMAPPED", "D&A", "Below EBIT")

# EBIT weights per group: revenue adds, operating costs (unmapped included) subtract,
# Below EBIT and any other group count 0.
EBIT_WEIGHTS = {
    "Revenue": 1,
    "COGS": -1,
    "Store Opex": -1,
    "G&A": -1,
    "UNMAPPED": -1,
    "D&A": -1,
}

# Spreadsheet null tokens: a raw ledger value exactly equal to one of these is missing.
NULL_TOKENS = (
    "", "N/A", "NA", "NULL", "nan", "NaN", "null", "n/a", "None", "<NA>", "#N/A",
    "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# Raw ledger text columns; a re-sent copy is equal in all of them.
LEDGER_TEXT_COLUMNS = ("document_no", "posting_date", "cost_center", "account_name", "amount_vnd", "memo")

# Posting date formats of the ledger extract, tried in this order (day first).
POSTING_DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy", "dd-MMM-yyyy")

# Cost centre sentinels.
UNASSIGNED = "UNASSIGNED"
HEAD_OFFICE = "HQ"

# Fixed members of the cost-centre dimension:
# (cost_center, store_name, region, format, open_date).
FIXED_COST_CENTERS = (
    ("HQ", "Head Office", "HQ", "HQ", None),
    ("UNASSIGNED", "Unassigned", "Unknown", "Unknown", None),
)

# English month abbreviations, January first, for budget column labels.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Two-digit years from this value up belong to the 1900s, as with strptime's %y.
TWO_DIGIT_YEAR_PIVOT = 69

# Defaults of a close run.
DEFAULT_CLOSE_PERIOD = "2026-09"
DEFAULT_BUDGET_YEAR = 2026
DEFAULT_TOP_K = 3
MILLION = 1_000_000

# Revenue tie-out passes when the total absolute difference is below this many VND.
TIE_OUT_TOLERANCE = Decimal("1")

# A commentary figure is supported when an allowed payload value lies within this distance.
FIGURE_TOLERANCE = Decimal("0.15")

# Commentary figure patterns, in the order applied: store codes, dates and years are
# blanked (each match replaced by one space), then numbers are extracted.
CODE_PATTERN = r"\b(ST|HQ)-\d{1,3}\b"
DATE_PATTERN = r"\b\d{1,2}/\d{4}\b|\btháng\s+\d{1,2}\b"  # case-insensitive
YEAR_PATTERN = r"\b(19|20)\d{2}\b"
NUMBER_PATTERN = r"-?\d{1,3}(?:\.\d{3})*(?:,\d+)?%?"
