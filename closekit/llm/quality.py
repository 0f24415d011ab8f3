"""Quality rules for documents whose thresholds adapt to each language and source.

Fixed cut-offs suit one language and harm another.  Here every measure's distribution is kept in a mergeable
quantile sketch per language and source; fences drawn from its quantiles replace the cut-offs, and each
document is joined with the fences of its group.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Documents that the fences of the larger group count for: a source with this many of its own has fences half its own
# and half its language's, and a language likewise with all documents.  Sources of one language are much alike, so a
# small source of junk must not set its own fences.  Languages differ by nature, so some hundred documents set theirs.
SOURCE_PRIOR = 200
LANGUAGE_PRIOR = 5

# Shorter documents count as this long when their repeated words are judged: one repeated sentence is a large share of
# a short document, and nothing unusual.
REPEAT_BASE = 200

# A document is an outlier when a measure leaves the middle half by this many times its width.
FENCE_WIDTHS = 10.0


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The MEASURES of one UTF-8 text; null has no words, lines or symbols."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    letters = b"".join(words)
    chars = len(letters) - len(letters.translate(None, bytes(range(128, 192))))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        count, reach = Counter(windows), 0
        for i, window in enumerate(windows):
            if count[window] > 1:
                repeated += i + REPEAT_WORDS - max(i, reach)
                reach = i + REPEAT_WORDS
    return len(words), len(letters) - chars, symbols, sum(lines.values()) - len(lines), repeated


def measures(text: str | Column) -> Column:
    """MEASURES of a text column, as a struct."""

    @F.arrow_udf("struct<" + ", ".join(f"{m} bigint" for m in MEASURES) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        found = list(zip(*map(measure, texts.cast(pa.binary()).to_pylist()))) or [()] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], list(MEASURES))

    # Marked so that Spark doesn't measure a text once for each filter and column that uses the result.
    return measured.asNondeterministic()(text)


def rates(m: str) -> dict[str, Column]:
    """What the fences judge, from the struct column m of measures."""
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    return {"word_length": F.col(f"{m}.word_chars") / words, "symbols_per_word": F.col(f"{m}.n_symbols") / words,
            "repeated_share": F.col(f"{m}.n_repeat_words") / F.greatest(words, F.lit(REPEAT_BASE)),
            "repeated_lines_per_word": F.col(f"{m}.n_dup_lines") / words}


# The least width that the middle half of a rate counts as, so a rate that is 0 nearly everywhere has some room.
# Good documents repeat up to 0.2 of their words (of REPEAT_BASE, if shorter) even where most repeat none, and up to
# 0.02 lines a word; the fences start above that, and below what the fixed rules reject.
LEAST_WIDTH = {"word_length": 0.1, "symbols_per_word": 0.02, "repeated_share": 0.03, "repeated_lines_per_word": 0.005}


def fixed_failure(m: str) -> Column:
    """Too short, or more than half of the words in repeated windows, from the struct column m of measures."""
    return ((F.col(f"{m}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{m}.n_words")))


def fences(measured: DataFrame, lang: str, source: str, m: str = "m") -> DataFrame:
    """Lower and upper fence of each rate for every language and source, over all documents that pass the fixed rules.

    Sketches of single groups are merged for each language and for all documents.  The fences of a small group lean on
    those of its language, and those of a small language on those of all documents, the less the more documents it has.
    """
    judged = measured.where(~fixed_failure(m)).select(F.col(lang).alias("lang"), F.col(source).alias("source"),
                                                      *[c.alias(k) for k, c in rates(m).items()])
    groups = stage_table(judged.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in LEAST_WIDTH]), "quality-sketches")
    merged = groups.agg(*[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in LEAST_WIDTH])
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in LEAST_WIDTH])

    def fence(k: str) -> Column:
        def ends(sketch: Column) -> list[Column]:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            width = FENCE_WIDTHS * F.greatest(high - low, F.lit(LEAST_WIDTH[k]))
            return [low - width, high + width]

        def leaning(own: list[Column], n: str, larger: list[Column], prior: int) -> list[Column]:
            return [(a * F.col(n) + b * prior) / (F.col(n) + prior) for a, b in zip(own, larger)]

        of_language = leaning(ends(F.col(f"lang_{k}")), "lang_n", ends(merged.select(f"all_{k}").scalar()), LANGUAGE_PRIOR)
        low, high = leaning(ends(F.col(k)), "n", of_language, SOURCE_PRIOR)
        return F.struct(low.alias("low"), high.alias("high")).alias(k)

    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    return stage_table(joined.select("lang", "source", *[fence(k) for k in LEAST_WIDTH]), "quality-fences")


def judge_documents(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Measure every document and judge it by the fixed rules and by the fences of its language and source.

    Returns (row, m, base_failed, kept): row holds all columns of documents, so no name can clash, and m the
    MEASURES.  Null and empty texts have no words and fail.  Null languages and sources form groups of their
    own.  Repeated rows are judged alike and all returned.
    """
    measured = documents.select(F.struct("*").alias("row"), measures(text).alias("m"))
    limits = fences(measured, f"row.{lang}", f"row.{source}")
    inside = F.lit(True)
    for k, rate in rates("m").items():
        inside = inside & F.coalesce(rate.between(F.col(f"{k}.low"), F.col(f"{k}.high")), F.lit(True))
    joined = measured.join(limits, F.col(f"row.{lang}").eqNullSafe(F.col("lang"))
                           & F.col(f"row.{source}").eqNullSafe(F.col("source")), "left")
    return joined.select("row", "m", fixed_failure("m").alias("base_failed"), (~fixed_failure("m") & inside).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of the folder."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge_documents(documents).select("row.doc_id", "m.*", "base_failed", "kept")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    return judge_documents(documents).where("kept").select("row.*")
