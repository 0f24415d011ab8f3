"""License statements in texts, found by ordered signature rules in Spark SQL expressions.

A cheap keyword test keeps nearly all texts away from the regular expressions.  The rules run from the most to
the least specific.  A rule claims the stretches it matches, and later rules do not see them: a license's bare
name inside "licensed under <name> version <n>" is no second finding.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.sources.tables import read_table

# Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, name as a pattern over lower-case words parted by one space, word beginnings of which the name must hold
# one, versions.  A space at the end of a beginning closes the word; short names stay open, as in "gplv3".
FAMILIES = (
    ("agpl", "(?:gnu )?affero general public licen[cs]e|agpl", "agpl|affero general", ("1.0", "3.0")),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public licen[cs]e|lgpl", "lgpl|general public", ("2.0", "2.1", "3.0")),
    ("gpl", "(?:gnu )?general public licen[cs]e|gnu gpl|gpl", "gpl|general public", ("1.0", "2.0", "3.0")),
    ("gfdl", "(?:gnu )?free documentation licen[cs]e|gfdl", "gfdl|free documentation", ("1.1", "1.2", "1.3")),
    ("apache", "apache (?:software )?licen[cs]e|apache", "apache", ("1.0", "1.1", "2.0")),
    ("cc-by-nc-sa", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)", "cc by|cc attribution|creative commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv\\w*)", "cc by|cc attribution|creative commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)", "cc by|cc attribution|creative commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "(?:cc|creative commons) (?:by nd|attribution no ?deriv\\w*)", "cc by|cc attribution|creative commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "(?:cc|creative commons) (?:by sa|attribution share ?alike)", "cc by|cc attribution|creative commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by", "(?:cc|creative commons) (?:by|attribution)", "cc by|cc attribution|creative commons", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc0", "cc0|(?:cc|creative commons) zero", "cc0|cc zero|creative commons", ("1.0",)),
    ("mpl", "mozilla public licen[cs]e|mpl", "mozilla public|mpl", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public licen[cs]e|epl", "eclipse public|epl", ("1.0", "2.0")),
    ("eupl", "european union public licen[cs]e|eupl", "union public|eupl", ("1.0", "1.1", "1.2")),
    ("cddl", "common development and distribution licen[cs]e|cddl", "development and distribution|cddl", ("1.0", "1.1")),
    ("cpl", "common public licen[cs]e", "common public", ("1.0",)),
    ("osl", "open software licen[cs]e", "open software", ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("afl", "academic free licen[cs]e", "academic free", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic licen[cs]e", "artistic licen", ("1.0", "2.0")),
    ("ofl", "(?:sil )?open font licen[cs]e", "open font", ("1.0", "1.1")),
    ("lppl", "latex project public licen[cs]e|lppl", "latex project|lppl", ("1.0", "1.1", "1.2", "1.3")),
    ("bsl", "boost software licen[cs]e", "boost software", ("1.0",)),
    ("odbl", "open database licen[cs]e|odbl", "open database|odbl", ("1.0",)),
    ("php", "php licen[cs]e", "php licen", ("3.0", "3.01")),
    ("psf", "python software foundation licen[cs]e", "python software", ("2.0",)),
    ("zpl", "zope public licen[cs]e", "zope ", ("1.1", "2.0", "2.1")),
    ("bsd-2-clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?", "bsd ", ()),
    ("bsd-3-clause", "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)(?: licen[cs]e)?", "bsd ", ()),
    ("bsd", "bsd(?: style)? licen[cs]e", "bsd ", ()),
    ("mit", "(?:mit|expat|x11)(?: style)? licen[cs]e", "mit licen|mit style|expat |x11 ", ()),
    ("isc", "isc licen[cs]e", "isc licen", ()),
    ("zlib", "zlib(?: libpng)? licen[cs]e", "zlib ", ()),
    ("unlicense", "the unlicen[cs]e|unlicen[cs]e org", "unlicen", ()),
    ("public-domain", "(?:released|placed|dedicated|is) (?:into|in|to) the public domain", "public domain", ()),
    ("proprietary", "all rights reserved", "all rights reserved", ()),
)

_GRANT = ("(?:licen[cs]ed|released|distributed|published|available|provided|used|redistributed?) (?:\\w+ ){0,2}?under "
          "(?:the )?(?:terms (?:and conditions )?of )?(?:the )?")
_TAG = "spdx license identifier"


class Signature(NamedTuple):
    """A rule: one of keywords must begin a word before the pattern is tried; score is how sure a match is."""

    label: str
    keywords: list[str]
    pattern: str
    score: float


def signatures() -> list[Signature]:
    """All rules in order: grants with a version, grants, names with a version, tags, names alone."""
    rules = []
    for form, score in (("grant version", 1.0), ("grant", 0.9), ("version", 0.8), ("tag", 0.8), ("name", 0.6)):
        for label, name, keywords, versions in FAMILIES:
            # "2.1" goes before "2.0", which also reads as a plain "2".
            for version in sorted(versions, key=lambda v: v.endswith(".0")) if "version" in form else ("",):
                number = version.removesuffix(".0").replace(".", " ") + "(?: 0)?" * version.endswith(".0")
                words, needed = f"(?:{name})", keywords.split("|")
                if form == "tag":
                    words, needed = f"{_TAG} {label.replace('-', ' ')}", [_TAG]
                elif version:
                    words += f"(?: licen[cs]e)?(?: international| unported)?(?: version| v)? ?v?{number}(?: or (?:any )?later(?: version)?)?"
                rules.append(Signature(f"{label}-{version}" if version else label, needed,
                                       f"(?<= ){_GRANT if 'grant' in form else ''}{words}(?= )", score))
    return rules


def normal_words(text: str | Column) -> Column:
    """Lower-cased words of digits, ASCII letters and non-ASCII characters, each between single spaces."""
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7f]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests)


def _phrase_starts(words: Column) -> Column:
    """Numbers of the words at which one of PHRASES starts."""
    def starts(listed: Column, i: Column) -> Column:
        return _any([reduce(lambda a, b: a & b, [F.get(listed, i + k) == w for k, w in enumerate(p.split())]) for p in PHRASES])

    # The outer transform, over a list of one, cuts the text into words once and not for every place.
    return F.get(F.transform(F.array(F.split(F.trim(words), " ")), lambda listed: F.filter(
        F.sequence(F.lit(0), F.size(listed) - 1), lambda i: F.coalesce(starts(listed, i), F.lit(False)))), F.lit(0))


def _findings(words: Column, rules: list[Signature]) -> Column:
    """Apply the rules in order; each replaces what it matches, so that later rules pass over it."""
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.array(*[F.lit(f" {k}") for k in r.keywords]).alias("keywords"),
                               F.lit(r.pattern).alias("pattern"), F.lit(r.score).alias("score")) for r in rules])
    nothing = F.array().cast("array<struct<label:string,match:string,score:double>>")

    def apply(state: Column, rule: Column) -> Column:
        match = F.regexp_extract_all(state["rest"], rule["pattern"], F.lit(0))
        found = F.struct(rule["label"].alias("label"), F.get(match, F.lit(0)).alias("match"), rule["score"].alias("score"))
        hit = F.exists(rule["keywords"], lambda k: F.contains(state["rest"], k)) & F.regexp_like(state["rest"], rule["pattern"])
        return F.when(hit, F.struct(F.regexp_replace(state["rest"], rule["pattern"], F.lit("\x01")).alias("rest"),
                                    F.concat(state["found"], F.array(found)).alias("found"))).otherwise(state)

    return F.aggregate(table, F.struct(words.alias("rest"), nothing.alias("found")), apply, lambda s: s["found"])


def find_licenses(documents: DataFrame, text: str = "text", rules: list[Signature] | None = None) -> DataFrame:
    """Find license statements in every whole text.

    Returns (row, n_words, phrases, findings): row holds all columns of documents, so no name can clash;
    phrases are the word numbers where one of PHRASES starts, findings the label, first match and score of each
    rule that found something.  Null and empty texts have no words and no findings.
    """
    rules = signatures() if rules is None else rules
    keywords = "|".join(sorted({k for r in rules for k in r.keywords}))
    texts = documents.select(F.struct("*").alias("row"), normal_words(text).alias("words"))
    blank = F.trim("words") == ""
    n_words = F.when(blank, 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1)
    has_phrase = _any([F.contains("words", F.lit(f" {p} ")) for p in PHRASES])
    gated = F.regexp_like("words", F.lit(f" (?:{keywords})"))
    return texts.select(
        "row", "words", n_words.cast("bigint").alias("n_words"),
        F.when(has_phrase, _phrase_starts(F.col("words"))).otherwise(F.array().cast("array<int>")).alias("phrases"),
        F.when(gated, _findings(F.col("words"), rules)).otherwise(
            F.array().cast("array<struct<label:string,match:string,score:double>>")).alias("findings"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: words, places of the fixed phrases, their labels, all labels and a score."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), label) for p, label in PHRASES.items()]))
    scores = F.concat(F.transform("findings", lambda f: f["score"]), F.transform("phrases", lambda _: F.lit(0.5)))
    return found.select(
        "row.doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases").cast("bigint").alias("first_word"), F.array_max("phrases").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform("findings", lambda f: f["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
