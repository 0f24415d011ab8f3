"""Finds ledger lines that need an accountant's hand: hidden double bookings and lines without a store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.operators.mapping import apply_sign_convention, map_accounts
from closekit.schemas import MONEY

BOOKING = ["document_no", "posting_day", "period", "cost_center", "account", "amount", "memo"]


def hidden_copies(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sets of cleaned ledger lines that book the same thing, with the amount that all but the first overstate.

    Cleaning has evened out spelling and format, so lines that copy removal saw as different can be equal here; null
    equals null.  Returns one row per set: its lowest line_id, the others in ascending order, and what the lines share.
    """
    sets = (clean.groupBy(*BOOKING).agg(F.sort_array(F.collect_list("line_id")).alias("ids")).where(F.size("ids") > 1))
    signed = apply_sign_convention(map_accounts(sets, lookup))
    others = F.slice("ids", 2, F.size("ids"))
    return signed.select(
        F.get("ids", F.lit(0)).alias("line_id"), others.alias("other_line_ids"),
        "document_no", "period", "cost_center", "account", "pnl_group", "amount",
        F.coalesce(F.col("amount") * F.size(others), F.lit(0)).cast(MONEY).alias("overstated"))


def document_series(document_no: Column | str) -> Column:
    """A document number up to its last hyphen; null without one."""
    number = F.col(document_no) if isinstance(document_no, str) else document_no
    return F.when(number.contains("-"), F.regexp_extract(number, r"(?s)^(.*)-", 1))


def _only_cost_center() -> Column:
    return F.when(F.col("lowest") == F.col("highest"), F.col("lowest"))


def witness_documents(witnesses: DataFrame) -> DataFrame:
    """(document_no, n, lowest, highest): the number of lines of known cost centres in each document and their range."""
    return witnesses.where("document_no is not null").groupBy("document_no").agg(
        F.count("*").alias("n"), F.min("cost_center").alias("lowest"), F.max("cost_center").alias("highest"))


def propose_cost_centers(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Add proposed_cost_center, basis and witnesses to lines booked without a cost centre.

    documents are witness_documents.  If those of the same document name a single cost centre, it is proposed; else that
    of the same document series, if single; else none, and witnesses is 0.  A series is summed up from its documents,
    so neither is gathered in one task.
    """
    series = documents.groupBy(document_series("document_no").alias("series")).agg(
        F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    by_document = documents.select("document_no", F.struct(
        _only_cost_center().alias("cost_center"), F.lit("document").alias("basis"), "n").alias("by_document"))
    by_series = series.where("series is not null").select("series", F.struct(
        _only_cost_center().alias("cost_center"), F.lit("series").alias("basis"), "n").alias("by_series"))
    found = (lines.withColumn("series", document_series("document_no"))
             .join(by_document.where("by_document.cost_center is not null"), "document_no", "left")
             .join(by_series.where("by_series.cost_center is not null"), "series", "left")
             .withColumn("best", F.coalesce("by_document", "by_series")))
    return found.select(*[F.col(c) for c in lines.columns], F.col("best.cost_center").alias("proposed_cost_center"),
                        F.col("best.basis").alias("basis"), F.coalesce("best.n", F.lit(0)).cast("bigint").alias("witnesses"))
