"""Chart-of-accounts mapping, sign convention and fact shaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.cleaning import normalize_account, strip_whitespace
from closekit.operators.lookup import lookup_join
from closekit.schemas import AMOUNT


def chart_lookup(coa: DataFrame) -> DataFrame:
    """One row per normalised chart account: account, pnl_group, sub_group, pnl_order.

    Exact repeats count once.  Two rows that share a normalised account but
    differ otherwise raise when the lookup is evaluated, so a conflicting chart
    can neither multiply nor silently re-route money.  One aggregation: the
    distinct rows of each account are gathered (a handful at most).
    """
    rows = coa.select(normalize_account("account_name").alias("account"),
                      F.struct("pnl_group", "sub_group", "pnl_order").alias("row"))
    per_account = rows.groupBy("account").agg(F.collect_set("row").alias("rows"))
    conflict = F.when(
        F.size("rows") > 1,
        F.raise_error(F.concat(F.lit("conflicting chart of accounts rows for account "), F.col("account"))),
    )
    first = F.col("rows")[0]
    return per_account.select(
        "account",
        F.coalesce(conflict.cast("string"), first["pnl_group"]).alias("pnl_group"),
        first["sub_group"].alias("sub_group"),
        first["pnl_order"].alias("pnl_order"),
    )


def chart_conflicts(coa: DataFrame) -> DataFrame:
    """Normalised accounts that appear in the chart with more than one distinct row."""
    rows = coa.select(normalize_account("account_name").alias("account"), "pnl_group", "sub_group", "pnl_order").distinct()
    return rows.groupBy("account").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")


def map_accounts(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach pnl_group by account; no match, a null or blank chart group, or a null account gives UNMAPPED.

    A left lookup join, so no row is dropped or multiplied (the lookup has one row per account).
    """
    joined = lookup_join(df, lookup, "account", "left", columns=["account", F.col("pnl_group").alias("_chart_group")])
    group = F.when(
        F.col("_chart_group").isNull() | (strip_whitespace("_chart_group") == ""), F.lit(config.UNMAPPED)
    ).otherwise(F.col("_chart_group"))
    return joined.withColumn("pnl_group", group).drop("_chart_group")


def apply_sign_convention(df: DataFrame, credit_groups: tuple[str, ...] = config.CREDIT_GROUPS) -> DataFrame:
    """Negate amounts of credit groups (Revenue) so revenue reads positive and refunds negative."""
    amount = F.when(F.col("pnl_group").isin(list(credit_groups)), -F.col("amount")).otherwise(F.col("amount"))
    return df.withColumn("amount", amount.cast(AMOUNT))


def actual_fact_rows(clean: DataFrame, lookup: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The Actual scenario of the fact: one row per cleaned ledger line, mapped and signed."""
    signed = apply_sign_convention(map_accounts(clean, lookup))
    return signed.select("line_id", "period", "cost_center", "account", "pnl_group", "amount",
                         F.lit(config.ACTUAL).alias("scenario"), *also)


def to_fact(df: DataFrame) -> DataFrame:
    """The six fact_pnl columns."""
    return df.select("period", "cost_center", "account", "pnl_group", F.col("amount").cast(AMOUNT), "scenario")


def union_scenarios(actual: DataFrame, budget: DataFrame) -> DataFrame:
    """fact_pnl: Actual rows without line_id followed by Budget rows, repeats kept."""
    return to_fact(actual).unionByName(to_fact(budget))
