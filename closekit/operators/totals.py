"""Monthly totals of the fact: the one small table that reports, checks and the search for changed months share.

Totals add up.  Those of a month depend on its own rows only, so a month can be replaced without reading others, and
coarser figures are sums of finer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.schemas import MONEY

KEYS = ("period", "scenario", "cost_center", "account", "pnl_group")


def month_totals(fact: DataFrame) -> DataFrame:
    """Rows, amount and mark of each period, scenario, cost centre, account and group.

    n counts rows.  The mark is a sum of hashes of the single amounts: it differs when the rows do, also if their
    number and sum are the same, whatever their order.
    """
    return fact.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY).alias("amount"),
        F.sum(F.xxhash64("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("mark"))


def count_rows(rows: DataFrame, condition: Column | None = None) -> Column:
    """How many fact rows meet a condition, whether rows are those of the fact or its totals."""
    n = F.col("n") if "n" in rows.columns else F.lit(1).cast("bigint")
    return F.coalesce(F.sum(n if condition is None else F.when(condition, n)), F.lit(0)).cast("bigint")


def changed_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Periods whose fact rows differ between two tables of totals, repeats counted and order ignored."""
    exact = "decimal(38,0)"
    values = lambda t, sign: t.select(*KEYS, (F.col("n") * sign).alias("n"), (F.col("mark") * sign).cast(exact).alias("mark"))
    differences = values(before, -1).unionByName(values(after, 1)).groupBy(*KEYS).agg(
        F.sum("n").alias("n"), F.sum("mark").alias("mark"))
    return differences.where("n <> 0 or mark <> 0").select("period").distinct()
