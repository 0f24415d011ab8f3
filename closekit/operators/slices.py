"""Slices of the fact, its totals and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_fact(df: DataFrame, period: str | None = None, scenario: str | None = None,
               groups: Iterable[str] | None = None, year: int | str | None = None,
               cost_center: str | None = None) -> DataFrame:
    """Rows of one period, scenario, set of P&L groups, year (period prefix) and/or cost centre.

    Plain column predicates, so on a warehouse table partitioned by period the
    period and year filters prune partitions at the scan.
    """
    cond = F.lit(True)
    if period is not None:
        cond = cond & (F.col("period") == period)
    if scenario is not None:
        cond = cond & (F.col("scenario") == scenario)
    if groups is not None:
        cond = cond & F.col("pnl_group").isin(list(groups))
    if year is not None:
        cond = cond & F.col("period").startswith(str(year))
    if cost_center is not None:
        cond = cond & (F.col("cost_center") == cost_center)
    return df.where(cond)
