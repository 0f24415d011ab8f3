"""Reporting jobs of the close: cross-tabs, statement, KPIs, store variance, bridge and labels.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.reporting import format_figure
from closekit.operators import bridge, growth, pivots, star, stores
from closekit.plans.model import CloseModel
from closekit.plans.workspace import job_folder
from closekit.sources.tables import CloseSources

BRIDGE_COLUMNS = ["store", "period", "category", "units", "revenue", "avg_price", "budget_units", "budget_price",
                  "budget_revenue", "volume_effect", "price_effect"]


def scenario_pivot_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Actual, budget and variance per period and P&L group."""
    return CloseModel.at(spark, root).pivot


def account_variance(spark: SparkSession, root: str) -> DataFrame:
    """Actual, budget and variance per period and account, beneath each P&L line."""
    return pivots.scenario_pivot(CloseModel.at(spark, root).fact, by=("account", "pnl_group"))


def store_pnl_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Actual, budget and variance per period, cost centre and P&L group."""
    return pivots.scenario_pivot(CloseModel.at(spark, root).fact, by=("cost_center", "pnl_group"))


def pnl_statement(spark: SparkSession, root: str) -> DataFrame:
    """The seven statement lines of every period in report order."""
    return pivots.pnl_statement(CloseModel.at(spark, root).pivot)


def pnl_statement_millions(spark: SparkSession, root: str) -> DataFrame:
    """The statement in whole millions of VND."""
    return pivots.pnl_statement_millions(pivots.pnl_statement(CloseModel.at(spark, root).pivot))


def revenue_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Revenue actual, budget, variance and variance % per period."""
    return pivots.revenue_kpi(CloseModel.at(spark, root).headline)


def gross_margin_pct(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin % of actual and budget per period."""
    return pivots.gross_margin(CloseModel.at(spark, root).headline)


def ebit_summary(spark: SparkSession, root: str) -> DataFrame:
    """EBIT of actual and budget per period, with variance and variance %."""
    return pivots.ebit_summary(CloseModel.at(spark, root).headline)


def ebit_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    """EBIT actual against budget per period and cost centre."""
    return pivots.ebit_by(CloseModel.at(spark, root).fact, ("period", "cost_center"))


def _star(model: CloseModel) -> DataFrame:
    return star.star_fact_view(model.fact, model.lookup, model.dim_costcenter)


def ebit_by_region_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Actual EBIT by calendar quarter and store region over the star model."""
    return star.ebit_by_region_quarter(_star(CloseModel.at(spark, root)))


def region_pnl_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Actual against budget by quarter, region and P&L group."""
    return star.region_pnl_by_quarter(_star(CloseModel.at(spark, root)))


def dashboard_drilldown_cube(spark: SparkSession, root: str) -> DataFrame:
    """Actual against budget with subtotals at every level of calendar, store and account hierarchy."""
    model = CloseModel.at(spark, root)
    return star.drilldown_cube(star.star_fact_view(model.totals, model.lookup, model.dim_costcenter))


def store_revenue_variance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue actual against budget per period and cost centre, with the store name."""
    return CloseModel.at(spark, root).store_variance


def store_variance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Cost centres ranked within each period by revenue variance, worst first."""
    return stores.rank_stores(CloseModel.at(spark, root).store_variance)


def top_store_misses(spark: SparkSession, root: str, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """The k lowest revenue variances in millions per period."""
    return stores.top_misses(CloseModel.at(spark, root).store_variance, k)


def top_store_beats(spark: SparkSession, root: str, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """The k highest revenue variances in millions per period."""
    return stores.top_beats(CloseModel.at(spark, root).store_variance, k)


def bridge_line_effects(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale actuals aligned with budget drivers, with each line's volume and price effect."""
    return CloseModel.at(spark, root).bridge_effects.select(*BRIDGE_COLUMNS)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Budget revenue to actual revenue per period through volume and price effects."""
    return bridge.bridge_totals(CloseModel.at(spark, root).bridge_effects)


def revenue_bridge_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The revenue bridge per period and product category."""
    return bridge.bridge_by_category(CloseModel.at(spark, root).bridge_effects)


def like_for_like_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Growth on the same month a year before: opened and closed stores, volume and price in the others."""
    return growth.like_for_like(CloseSources(spark, root).volume_price())


def pnl_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Month and year-to-date figures of every period and P&L group, beside the same month a year earlier."""
    return pivots.year_to_date(CloseModel.at(spark, root).fact)


def store_variance_restated(spark: SparkSession, root: str) -> DataFrame:
    """Ledger against point-of-sale revenue per store, and stores ranked by point-of-sale revenue against budget."""
    model = CloseModel.at(spark, root)
    return stores.restated_variance(model.revenue_fact, model.sources.volume_price())


def headline_frame(model: CloseModel) -> DataFrame:
    """revenue_kpi, gross margin and EBIT of every fact period side by side."""
    return pivots.headline_figures(model.headline)


def headline_kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """Report labels of each period's headline figures."""
    k = headline_frame(CloseModel.at(spark, root, staged=True))
    return k.select(
        "period",
        format_figure("revenue_actual").alias("revenue_actual_label"),
        format_figure("revenue_budget").alias("revenue_budget_label"),
        format_figure("revenue_variance", signed=True).alias("revenue_var_label"),
        format_figure("revenue_var_pct", signed=True, pct=True).alias("revenue_var_pct_label"),
        format_figure("gm_actual", pct=True).alias("gm_actual_label"),
        format_figure("gm_budget", pct=True).alias("gm_budget_label"),
        format_figure("ebit_actual").alias("ebit_actual_label"),
        format_figure("ebit_budget").alias("ebit_budget_label"),
        format_figure("ebit_variance", signed=True).alias("ebit_var_label"),
        format_figure("ebit_var_pct", signed=True, pct=True).alias("ebit_var_pct_label"),
    )


def variance_analysis(model: CloseModel) -> DataFrame:
    """One row per fact period: revenue, margin, EBIT and the revenue bridge (null when no bridge rows)."""
    totals = bridge.bridge_totals(model.bridge_effects).select(
        "period", F.col("budget_revenue").alias("bridge_budget_revenue"), "volume_effect", "price_effect",
        F.col("actual_revenue").alias("bridge_actual_revenue"), "residual")
    return headline_frame(model).join(totals, "period", "left").select(
        "period", "revenue_actual", "revenue_budget", "revenue_variance", "revenue_var_pct", "gm_actual", "gm_budget",
        "ebit_actual", "ebit_budget", "ebit_variance", "bridge_budget_revenue", "volume_effect", "price_effect",
        "bridge_actual_revenue", "residual")


def variance_analysis_outputs(model: CloseModel) -> dict[str, DataFrame]:
    """The analysis and its side outputs for every period."""
    return {
        "close_variance_analysis": variance_analysis(model),
        "pnl_statement_millions": pivots.pnl_statement_millions(pivots.pnl_statement(model.pivot)),
        "store_variance_ranking": stores.rank_stores(model.store_variance),
        "revenue_bridge_by_category": bridge.bridge_by_category(model.bridge_effects),
    }


def write_variance_analysis(model: CloseModel, out_root: str) -> dict[str, str]:
    """Write the analysis and its side outputs as Parquet under out_root; returns their paths."""
    paths = {}
    for name, df in variance_analysis_outputs(model).items():
        paths[name] = os.path.join(out_root, name)
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def close_variance_analysis(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Monthly close analysis; statement, store ranking and category bridge are written beside it."""
    out_root = out_root or job_folder(spark, "analysis")
    model = CloseModel.at(spark, root, staged=True)
    paths = write_variance_analysis(model, out_root)
    return spark.read.parquet(paths["close_variance_analysis"])
