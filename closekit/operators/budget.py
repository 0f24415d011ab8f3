"""Wide monthly budget -> Budget scenario of the fact."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.cleaning import normalize_account
from closekit.operators.mapping import apply_sign_convention, map_accounts
from closekit.schemas import AMOUNT, BUDGET_ID_COLUMNS

_LABEL = re.compile(r"^([A-Za-z]{3})[_-](\d{2})$")


def month_label_period(label: str) -> str:
    """Budget column label -> 'yyyy-MM': 'sep_26' (or 'Sep-26') gives '2026-09'.

    Two-digit years 00 to 68 are 20yy, 69 to 99 are 19yy.  Anything that is not a
    month raises ValueError, which stops the load before any job runs.
    """
    m = _LABEL.match(label)
    if not m or m.group(1).lower() not in config.MONTH_ABBREVIATIONS:
        raise ValueError(f"budget column {label!r} is not a month label")
    month = config.MONTH_ABBREVIATIONS.index(m.group(1).lower()) + 1
    yy = int(m.group(2))
    year = 1900 + yy if yy >= config.TWO_DIGIT_YEAR_PIVOT else 2000 + yy
    return f"{year:04d}-{month:02d}"


def unpivot_budget(wide: DataFrame, ids: tuple[str, ...] = BUDGET_ID_COLUMNS) -> DataFrame:
    """One row per budget row and month column: ids, period, budget_amount; blank cells kept as null rows."""
    months = [c for c in wide.columns if c not in ids]
    if not months:
        raise ValueError("budget table has no month columns")
    periods = {c: month_label_period(c) for c in months}
    if len(set(periods.values())) != len(periods):
        raise ValueError("budget table has two columns for the same month")
    by_period = wide.select(*ids, *[F.col(c).cast(AMOUNT).alias(p) for c, p in periods.items()])
    return by_period.unpivot(list(ids), list(periods.values()), "period", "budget_amount")


def budget_fact_rows(wide: DataFrame, lookup: DataFrame) -> DataFrame:
    """The Budget scenario of the fact: unpivoted, account normalised, mapped and signed like actuals.

    Budget cost centres are copied unchanged.
    """
    long = unpivot_budget(wide).select(
        "period", "cost_center", normalize_account("account_name").alias("account"), F.col("budget_amount").alias("amount"))
    signed = apply_sign_convention(map_accounts(long, lookup))
    return signed.select("period", "cost_center", "account", "pnl_group", "amount", F.lit(config.BUDGET).alias("scenario"))
