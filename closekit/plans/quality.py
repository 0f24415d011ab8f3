"""Quality jobs: revenue tie-out, budget completeness and the six-check gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from closekit import config, schemas
from closekit.operators import quality
from closekit.plans.model import CloseModel
from closekit.sources.tables import CloseSources


def revenue_tie_out_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Ledger revenue in the warehouse against point-of-sale revenue, per shared period."""
    model = CloseModel.at(spark, root)
    return quality.tie_out_by_period(model.revenue_fact, model.sources.volume_price())


def revenue_tie_out_check(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of the revenue tie-out over shared periods."""
    return quality.tie_out_check(revenue_tie_out_by_period(spark, root))


def revenue_tie_out_all_periods(spark: SparkSession, root: str) -> DataFrame:
    """Ledger against point-of-sale revenue over every period on either side, one-sided periods flagged."""
    model = CloseModel.at(spark, root)
    return quality.tie_out_all_periods(model.revenue_fact, model.sources.volume_price())


def budget_missing_pairs(spark: SparkSession, root: str, budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """Cost centre and account pairs with actuals in the budget year but no budget row."""
    return quality.budget_missing_pairs(CloseModel.at(spark, root).fact, budget_year)


def budget_month_coverage(spark: SparkSession, root: str, budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """Budgeted months per cost centre and account in the budget year."""
    return quality.budget_month_coverage(CloseModel.at(spark, root).budget, budget_year)


def expected_actual_rows(spark: SparkSession, root: str) -> int:
    """Actual row count the load must reach: the ledger's distinct lines, counted apart from the fact build."""
    from closekit.operators.ledger import dedup_audit
    return int(dedup_audit(CloseSources(spark, root).gl_lines()).first()["rows_after"])


def close_quality_gate(spark: SparkSession, root: str, expected_rows: int | None = None,
                       budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """Run the six checks over fact_pnl, report all of them, and raise when any fails.

    expected_rows defaults to the distinct ledger lines, counted independently of
    the fact build, which is what the load reports.
    """
    model = CloseModel.at(spark, root, staged=True)
    if expected_rows is None:
        expected_rows = expected_actual_rows(spark, root)
    rows = run_checks(model.totals, model.sources.volume_price(), expected_rows, budget_year)
    return spark.createDataFrame(rows, quality_report_schema())


def run_checks(totals: DataFrame, volume_price: DataFrame, expected_rows: int,
               budget_year: int = config.DEFAULT_BUDGET_YEAR) -> list[Row]:
    """Evaluate all six checks on the fact's monthly totals, report them, and raise QualityGateFailed when any failed."""
    rows = quality.quality_report(totals, volume_price, expected_rows, budget_year).orderBy("check_id").collect()
    for r in rows:
        print(f"[{'PASS' if r.passed else 'FAIL'}] {r.check_id}. {r.check} observed={r.observed}")
    failed = [r for r in rows if not r.passed]
    if failed:
        raise quality.QualityGateFailed([quality.CheckResult(r.check_id, r.check, r.passed, r.observed) for r in rows])
    return rows


def quality_report_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("check_id", T.IntegerType()),
        T.StructField("check", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", schemas.MONEY),
    ])
