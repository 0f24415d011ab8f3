"""Warehouse checks: revenue tie-out, row count, null keys and budget completeness, and the gate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit import config
from closekit.operators.slices import slice_fact
from closekit.operators.totals import count_rows
from closekit.schemas import MONEY


def tie_out_by_period(fact: DataFrame, volume_price: DataFrame) -> DataFrame:
    """Actual ledger revenue against point-of-sale revenue per period present on both sides.

    Both sides are aggregated to one row per period before the join.
    """
    fact_rev = (slice_fact(fact, scenario=config.ACTUAL, groups=[config.REVENUE])
                .groupBy("period").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("fact_revenue")))
    source_rev = volume_price.groupBy("period").agg(
        F.sum(F.col("revenue").cast("decimal(20,0)")).cast(MONEY).alias("source_revenue"))
    return (fact_rev.join(source_rev, "period", "inner")
            .withColumn("diff", (F.col("fact_revenue") - F.col("source_revenue")).cast(MONEY)))


def tie_out_all_periods(fact: DataFrame, volume_price: DataFrame) -> DataFrame:
    """The revenue tie-out over every period on either side, flagging periods present on one side only.

    The stricter companion of the shared-period tie-out: a period the ledger
    lacks, or one the point-of-sale extract lacks, shows with a null side.
    """
    fact_rev = (slice_fact(fact, scenario=config.ACTUAL, groups=[config.REVENUE])
                .groupBy("period").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("fact_revenue")))
    source_rev = volume_price.groupBy("period").agg(
        F.sum(F.col("revenue").cast("decimal(20,0)")).cast(MONEY).alias("source_revenue"))
    joined = fact_rev.join(source_rev, "period", "full")
    return joined.select(
        "period", "fact_revenue", "source_revenue",
        (F.col("fact_revenue") - F.col("source_revenue")).cast(MONEY).alias("diff"),
        F.col("fact_revenue").isNotNull().alias("in_fact"),
        F.col("source_revenue").isNotNull().alias("in_source"),
    )


def budget_missing_pairs(fact: DataFrame, budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """Cost centre and account pairs with Actual rows in the budget year but no Budget row at all.

    Both sides are reduced to distinct pairs before the anti-join; the month
    coverage check cannot see these pairs because it starts from the budget.
    """
    in_year = F.col("period").startswith(str(budget_year))
    actual = (fact.where((F.col("scenario") == config.ACTUAL) & in_year)
              .groupBy("cost_center", "account").agg(count_rows(fact).alias("actual_lines"),
                                                      F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY)
                                                      .alias("actual_amount")))
    budgeted = fact.where((F.col("scenario") == config.BUDGET) & in_year).select("cost_center", "account").distinct()
    return actual.join(budgeted, ["cost_center", "account"], "left_anti")


def tie_out_check(tie_out: DataFrame, tolerance=config.TIE_OUT_TOLERANCE) -> DataFrame:
    """One row: shared periods, total absolute difference (0 when none) and whether it is below tolerance."""
    return tie_out.agg(
        F.count(F.lit(1)).cast("bigint").alias("common_periods"),
        F.coalesce(F.sum(F.abs("diff")), F.lit(0)).cast(MONEY).alias("abs_diff_total"),
    ).withColumn("passed", F.col("abs_diff_total") < F.lit(tolerance))


def budget_month_coverage(fact: DataFrame, budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """Distinct budgeted months per cost centre and account in the budget year, null amounts included."""
    budget = slice_fact(fact, scenario=config.BUDGET, year=budget_year)
    return (budget.groupBy("cost_center", "account").agg(F.count_distinct("period").cast("bigint").alias("months"))
            .withColumn("complete", F.col("months") == 12))


def quality_report(fact: DataFrame, volume_price: DataFrame, expected_rows: int,
                   budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """The six warehouse checks as rows (check_id, check, passed, observed), all evaluated.

    fact may be the fact itself or its monthly totals.  The four counts come from a single aggregation.
    """
    actual = F.col("scenario") == config.ACTUAL
    stats = fact.agg(
        count_rows(fact, actual).alias("actual_rows"),
        count_rows(fact, actual & F.col("period").isNull()).alias("null_period"),
        count_rows(fact, F.col("pnl_group").isNull()).alias("null_group"),
        count_rows(fact, F.col("cost_center").isNull()).alias("null_cost_center"),
    )
    row = lambda i, name, passed, observed: F.struct(
        F.lit(i).alias("check_id"), F.lit(name).alias("check"), passed.alias("passed"),
        observed.cast(MONEY).alias("observed"))
    fact_checks = stats.select(F.inline(F.array(
        row(2, "actual_row_count", F.col("actual_rows") == F.lit(expected_rows), F.col("actual_rows")),
        row(3, "actual_period_not_null", F.col("null_period") == 0, F.col("null_period")),
        row(4, "group_not_null", F.col("null_group") == 0, F.col("null_group")),
        row(6, "cost_center_not_null", F.col("null_cost_center") == 0, F.col("null_cost_center")),
    )))
    tie = tie_out_check(tie_out_by_period(fact, volume_price)).select(
        F.lit(1).alias("check_id"), F.lit("revenue_tie_out").alias("check"), "passed",
        F.col("abs_diff_total").cast(MONEY).alias("observed"))
    gaps = budget_month_coverage(fact, budget_year).agg(F.count_if(~F.col("complete")).alias("n")).select(
        F.lit(5).alias("check_id"), F.lit("budget_complete").alias("check"), (F.col("n") == 0).alias("passed"),
        F.col("n").cast(MONEY).alias("observed"))
    return (tie.unionByName(fact_checks).unionByName(gaps)
            .select(F.col("check_id").cast("int"), "check", "passed", "observed"))


class QualityGateFailed(RuntimeError):
    """The warehouse failed at least one check; nothing may be published."""

    def __init__(self, results: list[CheckResult]):
        self.results = results
        failed = ", ".join(r.check for r in results if not r.passed)
        super().__init__(f"quality gate failed: {failed}")


@dataclass(frozen=True)
class CheckResult:
    check_id: int
    check: str
    passed: bool
    observed: object
