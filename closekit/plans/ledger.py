"""Ledger loading jobs: raw load, copy removal, cleaning, mapping and their audits.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.cleaning import amount_unreadable, normalize_account, normalize_cost_center, parse_posting_date
from closekit.operators import ledger as ledger_ops
from closekit.operators import mapping, tracing
from closekit.operators.lookup import lookup_join
from closekit.plans.model import CloseModel
from closekit.plans.workspace import stage_table
from closekit.sources.tables import CloseSources


def ledger_raw_load(spark: SparkSession, root: str) -> DataFrame:
    """The raw ledger with its all-text schema, null tokens turned into nulls, other dirt intact."""
    return CloseSources(spark, root).gl_lines()


def volume_price_load(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale volume/price rows with their declared 64-bit schema."""
    return CloseSources(spark, root).volume_price()


def ledger_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One ledger line per set of re-sent copies, the lowest line_id kept."""
    return CloseModel.at(spark, root).dedup


def ledger_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after copy removal, and the number removed."""
    return ledger_ops.dedup_audit(CloseSources(spark, root).gl_lines())


def ledger_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each deduplicated line with amount, posting day, period, account and cost centre cleaned."""
    return CloseModel.at(spark, root).clean


def ledger_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated lines whose amount or posting date cannot be read, one row per field."""
    return ledger_ops.parse_failures(CloseModel.at(spark, root).dedup)


def actual_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The Actual scenario: cleaned lines mapped to P&L groups and signed."""
    return CloseModel.at(spark, root).actual


def budget_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The Budget scenario: the wide budget unpivoted, mapped and signed."""
    return CloseModel.at(spark, root).budget


def unmapped_account_audit(spark: SparkSession, root: str) -> DataFrame:
    """Number of Actual rows outside the chart and their distinct accounts in code-point order.

    Reduced to one row per unmapped account before the single-row summary.
    """
    actual = CloseModel.at(spark, root).actual
    per_account = (actual.where(F.col("pnl_group") == config.UNMAPPED)
                   .groupBy("account").agg(F.count(F.lit(1)).alias("n")))
    return per_account.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unmapped_rows"),
        F.sort_array(F.collect_list("account")).alias("unmapped_accounts"),
    )


def accounts_missing_from_chart(spark: SparkSession, root: str) -> DataFrame:
    """Fact accounts of either scenario that the normalised chart lacks."""
    return CloseModel.at(spark, root).missing_accounts


def unassigned_cost_center_lines(spark: SparkSession, root: str) -> DataFrame:
    """Actual lines booked without a cost centre, with document and memo, for tracing to stores."""
    model = CloseModel.at(spark, root)
    lines = model.clean.where(F.col("cost_center") == config.UNASSIGNED)
    signed = mapping.apply_sign_convention(mapping.map_accounts(lines, model.lookup))
    return signed.select("line_id", "document_no", "period", "account", "pnl_group", "amount", "memo")


def unassigned_line_tracing(spark: SparkSession, root: str) -> DataFrame:
    """Each line booked without a cost centre, with the one that other lines of its document or series point to."""
    model = CloseModel.at(spark, root)
    lines = ledger_ops.clean_ledger(ledger_ops.dedup_ledger(model.raw_ledger, ["document_no", *ledger_ops.FACT_COLUMNS]))
    unassigned = mapping.apply_sign_convention(mapping.map_accounts(
        lines.where(F.col("cost_center") == config.UNASSIGNED), model.lookup))
    members = model.dim_costcenter.where(F.col("cost_center") != config.UNASSIGNED).select("cost_center")
    witnesses = lines.join(members, "cost_center", "left_semi").select("document_no", "cost_center")
    # Written once, as both documents and their series are looked up in it.
    documents = stage_table(tracing.witness_documents(witnesses), "witness-documents")
    return tracing.propose_cost_centers(unassigned.select("line_id", "document_no", "period", "pnl_group", "amount"), documents)


def ledger_hidden_copies(spark: SparkSession, root: str) -> DataFrame:
    """Lines booked twice that copy removal misses because only spelling or format differs; unreadable lines are left out."""
    model = CloseModel.at(spark, root)
    # A digest tells memos apart as well as their text does, and is shorter.
    lines = ledger_ops.dedup_ledger(model.raw_ledger.withColumn("memo", F.sha2("memo", 256)))
    readable = lines.where(~amount_unreadable("amount_vnd") & parse_posting_date("posting_date").isNotNull())
    return tracing.hidden_copies(ledger_ops.clean_ledger(readable, strict=False), model.lookup)


def actual_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Actual row count, distinct periods, accounts and cost centres, and the latest period.

    The fact is reduced to its (period, account, cost centre) combinations first,
    so the distinct counts run over a key-sized table.
    """
    return load_profile(CloseModel.at(spark, root).fact)


def load_profile(fact: DataFrame) -> DataFrame:
    combos = (fact.where(F.col("scenario") == config.ACTUAL)
              .groupBy("period", "account", "cost_center").agg(F.count(F.lit(1)).alias("n")))
    return combos.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.count_distinct("period").cast("bigint").alias("periods"),
        F.count_distinct("account").cast("bigint").alias("accounts"),
        F.count_distinct("cost_center").cast("bigint").alias("cost_centers"),
        F.max("period").alias("latest_period"),
    )


def account_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each raw account spelling with its normalised account, mapped group and line count.

    Lines are counted per spelling first, so normalisation and mapping run once per spelling.
    """
    model = CloseModel.at(spark, root)
    spellings = model.dedup.groupBy("account_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    normalised = spellings.withColumn("account", normalize_account("account_name"))
    mapped = mapping.map_accounts(normalised, model.lookup)
    return mapped.select("account_name", "account", "pnl_group", "lines")


def cost_center_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each raw cost-centre value with its cleaned code, whether that code is a dimension member, and its lines."""
    model = CloseModel.at(spark, root)
    raw = model.dedup.groupBy(F.col("cost_center").alias("raw_cost_center")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    cleaned = raw.withColumn("cost_center", normalize_cost_center("raw_cost_center"))
    members = model.dim_costcenter.select("cost_center").distinct().withColumn("in_dimension", F.lit(True))
    joined = lookup_join(cleaned, members, "cost_center", "left")
    return joined.select("raw_cost_center", "cost_center", F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
                         "lines")


def late_postings(lines: DataFrame, lookup: DataFrame, grace_days: int = 0) -> DataFrame:
    """Per posting period: lines extracted after the period's cut-off (month end + grace days).

    A late line changes a month that may already be closed, so each period with
    late lines is a candidate for re-closing.  late_amount is the signed fact
    amount those lines carry (revenue positive); last_extracted is the latest
    extract time among them.  Lines are cleaned and mapped as for the fact.
    """
    dated = lines.withColumn("_day", parse_posting_date("posting_date"))
    cutoff = F.date_add(F.last_day("_day"), grace_days + 1)
    # Lines without a readable date stay in and fail the strict cleaning.
    late = dated.where(F.coalesce(F.col("extracted_at") >= F.to_timestamp(cutoff), F.lit(True))).drop("_day")
    clean = ledger_ops.clean_ledger(late, strict=True, also=["extracted_at"])
    signed = mapping.apply_sign_convention(mapping.map_accounts(clean, lookup))
    return signed.groupBy("period").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("late_amount"),
        F.max("extracted_at").alias("last_extracted"),
    )


def late_postings_by_period(spark: SparkSession, root: str, grace_days: int = 0) -> DataFrame:
    """Posting periods that received ledger lines after their cut-off, with count, amount and last extract."""
    model = CloseModel.at(spark, root)
    return late_postings(model.dedup, model.lookup, grace_days)
