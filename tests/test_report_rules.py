"""Reporting rules: statement layout, EBIT, margins, rounding, top-k, bridge and tie-out, on rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from closekit.functions.reporting import format_figure, millions
from closekit.operators import bridge, pivots, quality, stores
from closekit.operators.totals import month_totals

FACT = "period string, cost_center string, account string, pnl_group string, amount decimal(20,2), scenario string"


def fact(spark, rows):
    return spark.createDataFrame([(p, cc, g, g, Decimal(a) if a is not None else None, s) for p, cc, g, a, s in rows], FACT)


def test_statement_missing_scenario_is_zero_and_missing_group_is_null(spark):
    f = fact(spark, [("2026-09", "ST-01", "Revenue", "100", "Actual"), ("2026-09", "ST-01", "Revenue", "90", "Budget"),
                     ("2026-09", "ST-01", "COGS", "40", "Actual"), ("2026-09", "ST-01", "Other", "1", "Actual"),
                     ("2026-09", "ST-01", "UNMAPPED", None, "Budget")])
    stmt = {r.pnl_group: r for r in pivots.pnl_statement(pivots.scenario_pivot(f)).collect()}
    assert [stmt[g].line_order for g in ("Revenue", "UNMAPPED", "D&A")] == [1, 5, 6]
    assert (stmt["COGS"].actual, stmt["COGS"].budget, stmt["COGS"].variance) == (Decimal("40"), 0, Decimal("40"))
    assert stmt["Store Opex"].actual is None and stmt["Store Opex"].variance is None
    assert stmt["UNMAPPED"].actual == 0 and stmt["UNMAPPED"].budget == 0
    assert "Other" not in stmt and len(stmt) == 7


def test_ebit_and_margin(spark):
    f = fact(spark, [("2026-09", "A", "Revenue", "100", "Actual"), ("2026-09", "A", "COGS", "40", "Actual"),
                     ("2026-09", "A", "UNMAPPED", "10", "Actual"), ("2026-09", "A", "Below EBIT", "5", "Actual")])
    h = pivots.headline_sums(pivots.scenario_pivot(f))
    e = pivots.ebit_summary(h).first()
    g = pivots.gross_margin(h).first()
    k = pivots.revenue_kpi(h).first()
    assert e.ebit_actual == Decimal("50") and e.ebit_budget == 0 and e.ebit_var_pct is None
    assert g.gm_actual == 60.0 and g.gm_budget is None
    assert k.revenue_var_pct is None
    by_cc = pivots.ebit_by(f, ("period", "cost_center")).first()
    assert by_cc.ebit_actual == Decimal("50")


def test_variance_pct_over_signed_budget(spark):
    f = fact(spark, [("p", "A", "Revenue", "-50", "Actual"), ("p", "A", "Revenue", "-100", "Budget")])
    k = pivots.revenue_kpi(pivots.headline_sums(pivots.scenario_pivot(f))).first()
    assert k.revenue_variance == Decimal("50") and k.revenue_var_pct == -50.0


def test_million_rounding_half_even_and_labels(spark):
    vals = ["2500000", "3500000", "3499999.99", "-306400000", "10505911200", "-419000000"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "v decimal(38,2)")
    rows = df.select(millions("v").alias("m"), format_figure("v").alias("l"), format_figure("v", signed=True).alias("s")).collect()
    assert [r.m for r in rows] == [2, 4, 3, -306, 10506, -419]
    assert rows[4].l == "10,506" and rows[5].s == "-419" and rows[0].s == "+2"
    pct = spark.createDataFrame([(-3.8347,), (43.9,), (None,)], "p double")
    labels = pct.select(format_figure("p", signed=True, pct=True).alias("s"), format_figure("p", pct=True).alias("u")).collect()
    assert [r.s for r in labels] == ["-3.8%", "+43.9%", None]
    assert labels[1].u == "43.9%"


def test_top_k_rounds_first_and_has_no_sign_filter(spark):
    f = fact(spark, [("p", cc, "Revenue", str(a), "Actual") for cc, a in [("S1", 1e6), ("S2", 2e6), ("S3", 3e6), ("S4", 4e6)]]
             + [("p", cc, "Revenue", "10000000", "Budget") for cc in ("S1", "S2", "S3", "S4")])
    dim = spark.createDataFrame([("S1", "One")], "cost_center string, store_name string")
    var = stores.store_revenue_variance(f, dim)
    misses = [(r.rank, r.cost_center, r.var_m) for r in stores.top_misses(var).orderBy("rank").collect()]
    beats = [(r.rank, r.cost_center, r.var_m) for r in stores.top_beats(var).orderBy("rank").collect()]
    assert misses == [(1, "S1", -9), (2, "S2", -8), (3, "S3", -7)]
    assert beats == [(1, "S4", -6), (2, "S3", -7), (3, "S2", -8)]
    ranking = {r.cost_center: (r.rank, r.store_name) for r in stores.rank_stores(var).collect()}
    assert ranking["S1"] == (1, "One") and ranking["S4"] == (4, None)


def test_top_k_ties_broken_by_cost_center(spark):
    f = fact(spark, [("p", cc, "Revenue", "1400000", "Actual") for cc in ("B", "A", "C")]
             + [("p", "D", "Revenue", "1000000", "Actual")])
    var = stores.store_revenue_variance(f, spark.createDataFrame([], "cost_center string, store_name string"))
    assert [r.cost_center for r in stores.top_misses(var, 4).orderBy("rank").collect()] == ["A", "B", "C", "D"]
    # All four round to 1 million, so the order is by cost centre alone.
    assert [r.cost_center for r in stores.top_beats(var, 2).orderBy("rank").collect()] == ["D", "C"]


DRIVERS = "store string, period string, category string, budget_units bigint, budget_price decimal(20,2), budget_revenue decimal(20,2)"
SALES = "store string, period string, category string, units bigint, revenue bigint, avg_price bigint"


def test_bridge_effects_without_mix(spark):
    sales = spark.createDataFrame([("S", "p", "Food", 12, 132, 11), ("S", "p", "New", 5, 35, 7)], SALES)
    plan = spark.createDataFrame([("S", "p", "Food", 10, Decimal(10), Decimal(100)), ("S", "p", "Gone", 5, Decimal(7), Decimal(35))],
                                 DRIVERS)
    eff = {r.category: (r.volume_effect, r.price_effect) for r in bridge.bridge_effects(bridge.align_drivers(sales, plan)).collect()}
    assert eff == {"Food": (Decimal(20), Decimal(12)), "New": (Decimal(0), Decimal(35)), "Gone": (Decimal(-35), Decimal(0))}


def test_bridge_residual_reported(spark):
    sales = spark.createDataFrame([("S", "p", "Food", 3, 100, 33)], SALES)
    plan = spark.createDataFrame([("S", "p", "Food", 3, Decimal(33), Decimal(99))], DRIVERS)
    eff = bridge.bridge_effects(bridge.align_drivers(sales, plan))
    tot = bridge.bridge_totals(eff).first()
    assert tot.residual == Decimal(1)
    by_cat = bridge.bridge_by_category(eff).agg(F.sum("actual_revenue")).first()[0]
    assert by_cat == tot.actual_revenue


def test_tie_out_and_coverage_checks(spark):
    f = fact(spark, [("p1", "A", "Revenue", "101", "Actual"), ("p2", "A", "Revenue", "99", "Actual")])
    vp = spark.createDataFrame([("A", "p1", "Food", 1, 100, 100), ("A", "p2", "Food", 1, 100, 100)], SALES)
    check = quality.tie_out_check(quality.tie_out_by_period(f, vp)).first()
    assert (check.common_periods, check.abs_diff_total, check.passed) == (2, Decimal(2), False)
    none_shared = quality.tie_out_check(quality.tie_out_by_period(f, vp.where("period = 'x'"))).first()
    assert (none_shared.common_periods, none_shared.abs_diff_total, none_shared.passed) == (0, 0, True)
    months = [(f"2026-{m:02d}", "A", "Rent", "Rent", None, "Budget") for m in range(1, 12)]
    budget = spark.createDataFrame(months, FACT)
    cov = quality.budget_month_coverage(budget, 2026).first()
    assert (cov.months, cov.complete) == (11, False)
    report = {r.check_id: (r.check, r.passed) for r in quality.quality_report(f.unionByName(budget), vp, 2, 2026).collect()}
    assert report == {1: ("revenue_tie_out", False), 2: ("actual_row_count", True), 3: ("actual_period_not_null", True),
                      4: ("group_not_null", True), 5: ("budget_complete", False), 6: ("cost_center_not_null", True)}


def test_checks_of_the_totals_equal_those_of_the_fact(spark):
    f = fact(spark, [("p1", "A", "Revenue", "101", "Actual"), ("p1", "A", "Revenue", "7", "Actual"), (None, "A", "COGS", None, "Actual"),
                     ("p1", None, "COGS", "1", "Budget"), ("2026-01", "B", None, "5", "Budget")])
    vp = spark.createDataFrame([("A", "p1", "Food", 1, 100, 100)], SALES)
    assert sorted(quality.quality_report(month_totals(f), vp, 3, 2026).collect()) == sorted(quality.quality_report(f, vp, 3, 2026).collect())
