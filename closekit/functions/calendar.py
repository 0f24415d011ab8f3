"""Calendar and ordering attributes derived from a 'yyyy-MM' period or a P&L group."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from closekit import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(period: Column | str) -> Column:
    return F.substring(_col(period), 1, 4).cast("int")


def period_month(period: Column | str) -> Column:
    return F.substring(_col(period), 6, 2).cast("int")


def month_name(period: Column | str) -> Column:
    """English three-letter month name with a capital first letter, Jan to Dec."""
    return F.date_format(F.to_date(F.concat(_col(period), F.lit("-01")), "yyyy-MM-dd"), "MMM")


def quarter_label(period: Column | str) -> Column:
    """Calendar quarter Q1 to Q4."""
    return F.concat(F.lit("Q"), (F.floor((period_month(period) - 1) / 3) + 1).cast("int").cast("string"))


def calendar_attributes(period: Column | str) -> list[Column]:
    """year, month, month_name and quarter columns of a period."""
    return [
        period_year(period).alias("year"),
        period_month(period).alias("month"),
        month_name(period).alias("month_name"),
        quarter_label(period).alias("quarter"),
    ]


def group_order(group: Column | str) -> Column:
    """Report order of a P&L group in the account dimension; null for an unknown or null group."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(config.GROUP_ORDER.items())])
    return F.try_element_at(mapping, _col(group)).cast("int")


def parse_period_label(c: Column | str) -> Column:
    """Month label text -> 'yyyy-MM': 'Sep-26' or 'sep_26' gives '2026-09'; anything else gives null.

    Two-digit years from config.TWO_DIGIT_YEAR_PIVOT up are 19yy, the rest 20yy.
    """
    c = _col(c)
    parts = F.regexp_extract(c, r"^([A-Za-z]{3})[-_](\d{2})$", 1), F.regexp_extract(c, r"^([A-Za-z]{3})[-_](\d{2})$", 2)
    months = F.create_map(*[F.lit(x) for i, m in enumerate(config.MONTH_ABBREVIATIONS) for x in (m, i + 1)])
    month = F.try_element_at(months, F.lower(parts[0]))
    yy = F.when(parts[1] != "", parts[1].cast("int"))
    year = F.when(yy >= config.TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.when(month.isNotNull() & yy.isNotNull(), F.format_string("%04d-%02d", year, month))
