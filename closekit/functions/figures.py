"""Figures in written commentary: masking of non-figures, tokenising and Vietnamese number format.

The patterns in closekit.config are written in Python's regex dialect, where
\\b, \\d and \\s follow Unicode.  Java's dialect differs (\\b there treats
combining marks as word characters), so each pattern is translated into an
explicit equivalent: a word character is a Unicode letter, digit or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closekit import config
from closekit.schemas import FIGURE

_WORD = r"[\p{L}\p{Nd}_]"


def to_java_regex(pattern: str) -> str:
    """Translate a Python-dialect pattern whose \\b sits next to word characters only.

    \\b becomes a look-around on the word class above, \\d becomes \\p{Nd} and \\s the
    Unicode white-space class.  The patterns of the guardrail start and end every
    \\b-delimited branch with a word character, so 'not preceded / not followed by a
    word character' is exactly Python's boundary there.
    """
    out = []
    i = 0
    while i < len(pattern):
        if pattern.startswith(r"\b", i):
            # Boundary before a word character: nothing word-like before it; after one: nothing after.
            prev = pattern[i - 1] if i > 0 else "|"
            if prev in "|(":
                out.append(rf"(?<!{_WORD})")
            else:
                out.append(rf"(?!{_WORD})")
            i += 2
        elif pattern.startswith(r"\d", i):
            out.append(r"\p{Nd}")
            i += 2
        elif pattern.startswith(r"\s", i):
            out.append(r"[\s\x{1C}-\x{1F}]")
            i += 2
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


CODE_REGEX = "(?U)" + to_java_regex(config.CODE_PATTERN)
DATE_REGEX = "(?iU)" + to_java_regex(config.DATE_PATTERN)
YEAR_REGEX = "(?U)" + to_java_regex(config.YEAR_PATTERN)
NUMBER_REGEX = "(?U)" + to_java_regex(config.NUMBER_PATTERN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_non_figures(text: Column | str) -> Column:
    """Blank store codes, then dates, then years; each match becomes one space."""
    t = F.regexp_replace(_col(text), CODE_REGEX, " ")
    t = F.regexp_replace(t, DATE_REGEX, " ")
    return F.regexp_replace(t, YEAR_REGEX, " ")


def extract_figure_tokens(text: Column | str) -> Column:
    """Every number token of the masked text, leftmost non-overlapping, in text order, repeats kept."""
    return F.regexp_extract_all(mask_non_figures(text), F.lit(NUMBER_REGEX), 0)


def parse_vn_number(token: Column | str) -> Column:
    """Vietnamese number format: drop '%' and the thousands dots, read the comma as decimal point.

    Only the ASCII hyphen is a minus.  A token that does not fit DECIMAL(38,6) gives null.
    """
    return F.translate(_col(token), ",.%", ".").try_cast(FIGURE)


def figure_values(text: Column | str) -> Column:
    """ARRAY<DECIMAL(38,6)> of the figures of a text, in order."""
    return F.transform(extract_figure_tokens(text), lambda t: F.translate(t, ",.%", ".").try_cast(FIGURE))
