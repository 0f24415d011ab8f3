"""Store revenue variance, its ranking and the top-k misses and beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.reporting import millions
from closekit.operators.lookup import lookup_join
from closekit.operators.pivots import scenario_pivot
from closekit.schemas import MONEY


def attach_store_names(df: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    """Left lookup of store_name by cost_center; unknown or null cost centres keep a null name."""
    return lookup_join(df, dim_costcenter, "cost_center", "left", columns=["cost_center", "store_name"])


def store_revenue_variance(fact: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    """Revenue actual, budget and variance per period and cost centre, with the store name.

    Aggregated before the name lookup, so the join sees one row per (period, cost centre).
    """
    revenue = fact.where(F.col("pnl_group") == config.REVENUE)
    pivot = scenario_pivot(revenue, by=("cost_center",))
    return attach_store_names(pivot, dim_costcenter).select(
        "period", "cost_center", "store_name", "actual", "budget", "variance")


def rank_stores(variance: DataFrame) -> DataFrame:
    """Rank cost centres within each period by exact variance, worst first (ties by cost centre)."""
    w = Window.partitionBy("period").orderBy(F.col("variance").asc(), F.col("cost_center").asc())
    return variance.select("period", F.row_number().over(w).alias("rank"), "cost_center", "store_name",
                           "variance", millions("variance").alias("var_m"))


def _top(variance: DataFrame, k: int, ascending: bool) -> DataFrame:
    var_m = variance.select("period", "cost_center", millions("variance").alias("var_m"))
    order = [F.col("var_m").asc(), F.col("cost_center").asc()] if ascending else \
        [F.col("var_m").desc(), F.col("cost_center").desc()]
    w = Window.partitionBy("period").orderBy(*order)
    return (var_m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("period", "rank", "cost_center", "var_m"))


def top_misses(variance: DataFrame, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """The k lowest variances in whole millions per period, rounded before ordering; no sign filter."""
    return _top(variance, k, ascending=True)


def top_beats(variance: DataFrame, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """The k highest variances in whole millions per period, best first; a beat may be negative."""
    return _top(variance, k, ascending=False)


def restated_variance(revenue: DataFrame, volume_price: DataFrame) -> DataFrame:
    """Ledger and point-of-sale revenue per period and cost centre, and the variance of the latter to budget.

    missing is the revenue booked elsewhere in the ledger.  Cost centres with sales or a revenue budget are
    ranked within their period, lowest restated variance first; others, such as UNASSIGNED, take no place.
    """
    booked = scenario_pivot(revenue, by=("cost_center",)).select("period", "cost_center", "actual", "budget")
    budgeted = revenue.where(F.col("scenario") == config.BUDGET).select("period", "cost_center").distinct()
    sales = volume_price.groupBy("period", F.col("store").alias("cost_center")).agg(
        F.sum(F.col("revenue").cast("decimal(20,0)")).cast(MONEY).alias("pos_revenue"))
    ranked = sales.select("period", "cost_center").union(budgeted).distinct().withColumn("ranked", F.lit(True))
    keys = ["period", "cost_center"]
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY)
    rows = booked.join(sales, keys, "full").join(ranked, keys, "left").select(
        *keys, money("actual").alias("ledger_revenue"), money("pos_revenue").alias("pos_revenue"),
        money("budget").alias("budget"), "ranked")
    rows = rows.withColumns({
        "missing": (F.col("pos_revenue") - F.col("ledger_revenue")).cast(MONEY),
        "restated_variance": (F.col("pos_revenue") - F.col("budget")).cast(MONEY)})
    place = F.row_number().over(Window.partitionBy("period", "ranked").orderBy("restated_variance", "cost_center"))
    return rows.select(*keys, "ledger_revenue", "pos_revenue", "budget", "missing", "restated_variance",
                       F.when(F.col("ranked"), place).alias("rank"))
