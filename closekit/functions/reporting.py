"""Reporting expressions: EBIT weights, variance percentages, rounding and labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from closekit import config
from closekit.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ebit_weight(group: Column | str) -> Column:
    """+1 for Revenue, -1 for operating cost groups (UNMAPPED included), 0 for anything else."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(config.EBIT_WEIGHTS.items())])
    return F.coalesce(F.try_element_at(mapping, _col(group)), F.lit(0))


def weighted_amount(amount: Column | str, group: Column | str) -> Column:
    """Amount times its EBIT weight, exact, with a null amount counting 0."""
    return (F.coalesce(_col(amount), F.lit(0)) * ebit_weight(group)).cast(MONEY)


def variance_pct(actual: Column | str, budget: Column | str) -> Column:
    """100 * (actual - budget) / budget over the signed budget, as a double; null when budget is 0."""
    a, b = _col(actual), _col(budget)
    return F.try_divide((a - b).cast("double") * 100.0, b.cast("double"))


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double") * 100.0, _col(denominator).cast("double"))


def report_round(c: Column | str, unit: int = config.MILLION, digits: int = 0) -> Column:
    """Half-to-even rounding to digits decimals of unit: money to whole millions, percentages to one decimal.

    For a power-of-ten unit the value is rounded at that unit first (bround with a
    negative scale is exact on decimals) and only then divided, so a value just
    below a half never becomes a tie through the division's own rounding.
    """
    c = _col(c)
    if unit == 1:
        return F.bround(c, digits)
    scale = len(str(unit)) - 1
    if unit != 10 ** scale:
        return F.bround(c / F.lit(unit), digits)
    return F.bround(c, digits - scale) / F.lit(unit)


def millions(c: Column | str) -> Column:
    """Exact VND -> whole millions, half to even, as BIGINT."""
    return report_round(c, config.MILLION, 0).cast("bigint")


def pct_1dp(c: Column | str) -> Column:
    """A percentage rounded half to even to one decimal, as a double."""
    return F.bround(_col(c), 1).cast("double")


def format_figure(c: Column | str, signed: bool = False, pct: bool = False) -> Column:
    """Report label: millions with comma grouping, or a one-decimal percentage with '%'.

    The value is rounded half to even first and the label written from the rounded
    number.  A negative value carries a leading '-'; with signed=True a '+' is added
    unless the unrounded value is negative.  Null gives null.
    """
    c = _col(c)
    if pct:
        rounded = F.bround(c.cast("double"), 1)
        body = F.format_string("%.1f", F.abs(rounded))
        suffix = F.lit("%")
    else:
        rounded = report_round(c, config.MILLION, 0)
        body = F.format_number(F.abs(rounded).cast("decimal(38,0)"), 0)
        suffix = F.lit("")
    negative = c < 0
    if signed:
        sign = F.when(negative, F.lit("-")).otherwise(F.lit("+"))
    else:
        sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body, suffix))
