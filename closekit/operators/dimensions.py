"""Dimension builders of the star schema: accounts, cost centres and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closekit import config, schemas
from closekit.functions.calendar import calendar_attributes, group_order


def missing_accounts(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct non-null fact accounts (either scenario) that equal no normalised chart account.

    The fact is reduced to its distinct accounts (partial aggregation keeps the
    shuffle tiny) before the anti-join with the chart.
    """
    used = fact.select("account").where(F.col("account").isNotNull()).distinct()
    return used.join(lookup.select("account"), "account", "left_anti")


def number_missing_accounts(missing: DataFrame, lookup: DataFrame) -> DataFrame:
    """Missing accounts in code-point order get pnl_order values continuing after the chart's greatest."""
    # The chart's greatest order is one scalar, read once on the driver.
    top = lookup.agg(F.max("pnl_order")).first()[0] or 0
    # Accounts without a chart row are few, so one task numbers them.
    place = F.row_number().over(Window.orderBy("account"))
    return missing.select("account", (F.lit(int(top)) + place).cast("int").alias("pnl_order"))


def dim_account(lookup: DataFrame, missing: DataFrame) -> DataFrame:
    """Chart accounts, then an UNMAPPED member for every missing account (sub_group = account), with group_order."""
    chart_rows = lookup.select("account", "pnl_group", "sub_group", F.col("pnl_order").cast("int"))
    extra = number_missing_accounts(missing, lookup).select(
        "account", F.lit(config.UNMAPPED).alias("pnl_group"), F.col("account").alias("sub_group"), "pnl_order")
    return chart_rows.unionByName(extra).withColumn("group_order", group_order("pnl_group"))


def dim_costcenter(store_master: DataFrame) -> DataFrame:
    """Store master rows as cost centres, plus head office and unassigned members when absent."""
    spark = store_master.sparkSession
    stores = store_master.select(F.col("store_code").alias("cost_center"), "store_name", "region", "format", "open_date")
    # Written as literals, whose size Spark knows, so that lookups of this dimension can be broadcast.
    fixed = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schemas.DIM_COSTCENTER)])
        for row in config.FIXED_COST_CENTERS])))
    absent = fixed.join(stores.select("cost_center"), "cost_center", "left_anti")
    return stores.unionByName(absent)


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per distinct non-null fact period with year, month, month name and quarter."""
    periods = fact.select("period").where(F.col("period").isNotNull()).distinct()
    return periods.select("period", *calendar_attributes("period"))
