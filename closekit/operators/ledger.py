"""Ledger operators: re-sent copy removal, its audit, line cleaning and parse validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.cleaning import (
    amount_unreadable,
    normalize_account,
    normalize_cost_center,
    parse_amount,
    parse_posting_date,
    to_period,
)

DEDUP_KEY = list(config.LEDGER_TEXT_COLUMNS)

# Text columns that the fact is made from; the others only tell copies apart.
FACT_COLUMNS = ("posting_date", "cost_center", "account_name", "amount_vnd")


def text_digest(columns: Sequence[str]) -> Column:
    """A SHA-256 of text columns that differs when any of them does; null differs from every text."""
    parts = [F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def dedup_ledger(raw: DataFrame, columns: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """Keep one line of each set of re-sent copies, before any cleaning.

    Copies are equal in every raw text column (null equals null); line_id and
    extracted_at are not compared.  The kept line is the one with the lowest
    line_id, all its columns unchanged.  The partial aggregation collapses a set of
    copies inside each input partition before the shuffle, so a set holding a large
    share of the rows never lands whole on one task.

    With fewer columns only those come back, and a digest stands for the others, so long memos aren't shuffled.
    """
    others = [c for c in DEDUP_KEY if c not in columns]
    keys = [*columns, *([text_digest(others).alias("_others")] if others else [])]
    return (raw.groupBy(*keys)
            .agg(F.min("line_id").alias("line_id"), F.min_by("extracted_at", "line_id").alias("extracted_at"))
            .select("line_id", *columns, "extracted_at"))


def dedup_audit(raw: DataFrame) -> DataFrame:
    """rows_before, rows_after and removed of the copy removal, from one aggregation over digests."""
    sets = raw.groupBy(text_digest(DEDUP_KEY).alias("line")).count()
    return sets.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def clean_ledger(lines: DataFrame, strict: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Parse amount and posting date and normalise account and cost centre of each line.

    With strict=True a non-null amount or any posting date that cannot be read
    raises inside the plan, so no job built on it can publish half-read figures.
    Document and memo are kept if the lines have them, and the columns named in also as they are.
    """
    amount = parse_amount("amount_vnd")
    posting_day = parse_posting_date("posting_date")
    if strict:
        amount = F.when(
            amount_unreadable("amount_vnd"),
            F.raise_error(F.concat(F.lit("unreadable amount_vnd on ledger line "), F.col("line_id").cast("string"))),
        ).otherwise(amount)
        posting_day = F.when(
            posting_day.isNull(),
            F.raise_error(F.concat(F.lit("unreadable posting_date on ledger line "), F.col("line_id").cast("string"))),
        ).otherwise(posting_day)
    as_is = [c for c in ("document_no", "memo") if c in lines.columns]
    return lines.select(
        "line_id",
        *as_is[:1],
        posting_day.alias("posting_day"),
        to_period(posting_day).alias("period"),
        normalize_cost_center("cost_center").alias("cost_center"),
        normalize_account("account_name").alias("account"),
        amount.alias("amount"),
        *as_is[1:],
        *also,
    )


def parse_failures(lines: DataFrame) -> DataFrame:
    """One row per line and field whose amount or posting date cannot be read, in one pass."""
    checks = F.array(
        F.struct(F.lit("amount_vnd").alias("field"), F.col("amount_vnd").alias("raw_value"),
                 amount_unreadable("amount_vnd").alias("bad")),
        F.struct(F.lit("posting_date").alias("field"), F.col("posting_date").alias("raw_value"),
                 parse_posting_date("posting_date").isNull().alias("bad")),
    )
    return (lines.select("line_id", F.explode(F.filter(checks, lambda s: s["bad"])).alias("f"))
            .select("line_id", "f.field", "f.raw_value"))
