"""Cleaning expressions for raw ledger text: null tokens, amounts, dates, accounts, cost centres."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from closekit import config
from closekit.schemas import AMOUNT

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_null_tokens(c: Column | str, tokens: Iterable[str] = config.NULL_TOKENS) -> Column:
    """Null out a value exactly equal to a spreadsheet null token; everything else is kept byte for byte."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tab and no-break space included)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def parse_amount(c: Column | str) -> Column:
    """Drop every comma and read the text as DECIMAL(20,2); unreadable or blank text gives null.

    A number with more decimals than two is unreadable too, unless they are zeros: it would be booked rounded.
    """
    text = F.regexp_replace(_col(c), ",", "")
    amount = text.try_cast(AMOUNT)
    return F.when(amount == text.try_cast("decimal(38,16)"), amount)


def amount_unreadable(raw: Column | str) -> Column:
    """True when a non-null raw amount cannot be read as DECIMAL(20,2)."""
    raw = _col(raw)
    return raw.isNotNull() & parse_amount(raw).isNull()


def parse_posting_date(c: Column | str, formats: Iterable[str] = config.POSTING_DATE_FORMATS) -> Column:
    """Parse a posting date with the first of the given formats that reads it; impossible days give null.

    For the default formats each text is sent straight to the one format that
    could read it: only d/M/yyyy has a '/', only yyyy-MM-dd has '-' as its fifth
    character, the rest can only be dd-MMM-yyyy.  The formats cannot both read
    one text, so this equals trying them in order while sparing the failed
    parse attempts.
    """
    c = _col(c)
    formats = tuple(formats)
    if formats == config.POSTING_DATE_FORMATS:
        iso, day_first, month_name = formats
        return (F.when(c.contains("/"), F.try_to_date(c, day_first))
                .when(F.substring(c, 5, 1) == "-", F.try_to_date(c, iso))
                .otherwise(F.try_to_date(c, month_name)))
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def to_period(d: Column | str) -> Column:
    """Date -> 'yyyy-MM' text; text order is time order."""
    return F.date_format(_col(d), "yyyy-MM")


def title_case(c: Column | str) -> Column:
    """Python-style title case: each run of letters starts upper case, the rest lower case.

    When every letter follows a letter, an ASCII space or the start of the text,
    initcap (words split on spaces) gives the same result, so only texts with
    a letter after another character (digit, '&', '-', tab, mark, ...) take the
    general path over letter runs.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|\P{L}+"), 0)
    general = F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    )
    return F.when(c.rlike(r"[^\p{L} ]\p{L}"), general).otherwise(F.initcap(c))


def normalize_account(c: Column | str) -> Column:
    """Account name as the chart keys it.

    Strip white space at both ends (inner spaces kept), start each run of letters
    upper case with the rest lower case (so 'g&a' gives 'G&A' and 'IT SERVICES'
    gives 'It Services'), then write every 'Cogs' as 'COGS'.
    """
    return F.replace(title_case(strip_whitespace(c)), F.lit("Cogs"), F.lit("COGS"))


def normalize_cost_center(c: Column | str) -> Column:
    """Cleaned cost centre: null -> empty, strip, empty -> UNASSIGNED, ST-<one digit> -> ST-0<digit>; case kept."""
    stripped = strip_whitespace(F.coalesce(_col(c), F.lit("")))
    return F.when(stripped == "", F.lit(config.UNASSIGNED)).otherwise(
        F.regexp_replace(stripped, r"^ST-(\p{Nd})$", "ST-0$1")
    )
