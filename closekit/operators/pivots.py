"""Actual-versus-budget cross-tabs, the P&L statement and the headline KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.reporting import ebit_weight, ratio_pct, variance_pct
from closekit.schemas import MONEY


def _scenario_sum(scenario: str, amount: str = "amount") -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("scenario") == scenario, F.col(amount))), F.lit(0)).cast(MONEY)


def scenario_pivot(fact: DataFrame, by: Sequence[str] = ("pnl_group",)) -> DataFrame:
    """Sum the fact by period and keys into actual, budget and variance = actual - budget.

    Conditional sums in one hash aggregation (a pivot would shuffle twice);
    null amounts and an absent scenario count 0.
    """
    return (fact.groupBy("period", *by)
            .agg(_scenario_sum(config.ACTUAL).alias("actual"), _scenario_sum(config.BUDGET).alias("budget"))
            .withColumn("variance", (F.col("actual") - F.col("budget")).cast(MONEY)))


def pnl_statement(pivot: DataFrame, layout: Sequence[str] = config.STATEMENT_LINES) -> DataFrame:
    """Seven fixed statement lines per period in report order; a line with no fact rows is null.

    Each period row is expanded by a literal layout array (a generator, not a join),
    then the group sums are attached with an equi-join on (period, pnl_group).
    """
    lines = F.array(*[F.struct(F.lit(i + 1).alias("line_order"), F.lit(g).alias("pnl_group"))
                      for i, g in enumerate(layout)])
    grid = pivot.select("period").distinct().select("period", F.inline(lines))
    return (grid.join(pivot, ["period", "pnl_group"], "left")
            .select("period", F.col("line_order").cast("int"), "pnl_group", "actual", "budget", "variance"))


def pnl_statement_millions(statement: DataFrame) -> DataFrame:
    """The statement in whole millions, each figure rounded half to even from its exact value."""
    from closekit.functions.reporting import millions
    return statement.select("period", "line_order", "pnl_group", millions("actual").alias("actual_m"),
                            millions("budget").alias("budget_m"), millions("variance").alias("var_m"))


def _group_sum(group: str, column: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("pnl_group") == group, F.col(column))), F.lit(0)).cast(MONEY)


def headline_sums(pivot: DataFrame) -> DataFrame:
    """Per period: revenue, COGS and EBIT of both scenarios from the group cross-tab, absent groups 0."""
    weighted = lambda c: F.coalesce(F.sum(F.col(c) * ebit_weight("pnl_group")), F.lit(0)).cast(MONEY)
    return pivot.groupBy("period").agg(
        _group_sum(config.REVENUE, "actual").alias("revenue_actual"),
        _group_sum(config.REVENUE, "budget").alias("revenue_budget"),
        _group_sum(config.COGS, "actual").alias("cogs_actual"),
        _group_sum(config.COGS, "budget").alias("cogs_budget"),
        weighted("actual").alias("ebit_actual"),
        weighted("budget").alias("ebit_budget"),
    )


def _revenue_columns() -> list[Column]:
    return [F.col("revenue_actual"), F.col("revenue_budget"),
            (F.col("revenue_actual") - F.col("revenue_budget")).cast(MONEY).alias("revenue_variance"),
            variance_pct("revenue_actual", "revenue_budget").alias("revenue_var_pct")]


def _margin_columns() -> list[Column]:
    return [ratio_pct(F.col("revenue_actual") - F.col("cogs_actual"), "revenue_actual").alias("gm_actual"),
            ratio_pct(F.col("revenue_budget") - F.col("cogs_budget"), "revenue_budget").alias("gm_budget")]


def _ebit_columns() -> list[Column]:
    return [F.col("ebit_actual"), F.col("ebit_budget"),
            (F.col("ebit_actual") - F.col("ebit_budget")).cast(MONEY).alias("ebit_variance"),
            variance_pct("ebit_actual", "ebit_budget").alias("ebit_var_pct")]


def revenue_kpi(headline: DataFrame) -> DataFrame:
    """Revenue actual, budget, variance and variance % (over the signed budget, null when it is 0)."""
    return headline.select("period", *_revenue_columns())


def gross_margin(headline: DataFrame) -> DataFrame:
    """100 * (Revenue - COGS) / Revenue per scenario; null when that scenario's revenue is 0."""
    return headline.select("period", *_margin_columns())


def ebit_summary(headline: DataFrame) -> DataFrame:
    """EBIT = Revenue - COGS - Store Opex - G&A - UNMAPPED - D&A per scenario, with variance and variance %."""
    return headline.select("period", *_ebit_columns())


def headline_figures(headline: DataFrame) -> DataFrame:
    """Revenue, gross margin and EBIT figures side by side, from one pass over the headline sums."""
    return headline.select("period", *_revenue_columns(), *_margin_columns(), *_ebit_columns())


def ebit_by(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """EBIT of both scenarios over any slice of the fact; a null amount counts 0."""
    w = F.coalesce(F.col("amount"), F.lit(0)) * ebit_weight("pnl_group")
    total = lambda s: F.coalesce(F.sum(F.when(F.col("scenario") == s, w)), F.lit(0)).cast(MONEY)
    return (fact.groupBy(*by).agg(total(config.ACTUAL).alias("ebit_actual"), total(config.BUDGET).alias("ebit_budget"))
            .withColumn("ebit_variance", (F.col("ebit_actual") - F.col("ebit_budget")).cast(MONEY)))


def year_to_date(fact: DataFrame) -> DataFrame:
    """Month, year-to-date and prior-year figures for every pairing of a period and a P&L group of the fact.

    The fact is aggregated first; the pairings are then as few as report cells.  A month a year earlier is
    found by its month number, so gaps between periods don't matter.
    """
    sums = fact.groupBy("period", "pnl_group").agg(
        _scenario_sum(config.ACTUAL).alias("actual"), _scenario_sum(config.BUDGET).alias("budget"),
        F.count_if(F.col("scenario") == config.ACTUAL).alias("actual_rows"))
    # One row per period with its groups; each group then takes its place in every period.
    by_period = sums.groupBy("period").agg(
        F.map_from_entries(F.collect_list(F.struct("pnl_group", F.struct("actual", "budget")))).alias("groups"),
        (F.sum("actual_rows") > 0).alias("has_actual"))
    every = Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = F.array_distinct(F.flatten(F.collect_list(F.map_keys("groups")).over(every)))
    cells = by_period.withColumn("names", names).select("period", "groups", "has_actual", F.explode("names").alias("pnl_group"))
    value = lambda name: F.coalesce(F.try_element_at("groups", F.col("pnl_group"))[name], F.lit(0)).cast(MONEY)
    year, month = F.substring("period", 1, 4).cast("int"), F.substring("period", 6, 2).cast("int")
    cells = cells.select("period", "pnl_group", "has_actual", value("actual").alias("actual"), value("budget").alias("budget"),
                         year.alias("year"), (year * 12 + month).alias("month"))
    to_date = Window.partitionBy("pnl_group", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    year_before = Window.partitionBy("pnl_group").orderBy("month").rangeBetween(-12, -12)
    prior = F.max(F.when(F.col("has_actual"), F.col("actual"))).over(year_before)
    return cells.withColumns({
        "ytd_actual": F.sum("actual").over(to_date).cast(MONEY),
        "ytd_budget": F.sum("budget").over(to_date).cast(MONEY),
        "prior_actual": prior,
    }).select(
        "period", "pnl_group", "actual", "budget", "ytd_actual", "ytd_budget",
        (F.col("ytd_actual") - F.col("ytd_budget")).cast(MONEY).alias("ytd_variance"),
        variance_pct("ytd_actual", "ytd_budget").alias("ytd_var_pct"), "prior_actual",
        F.when(F.col("has_actual"), variance_pct("actual", "prior_actual")).alias("yoy_pct"))
