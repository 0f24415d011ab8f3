"""Year-to-date, restated store variance and payload restatement, against figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from closekit.operators import guardrail, pivots, stores
from closekit.plans import commentary
from closekit.schemas import FACT_PNL, VOLUME_PRICE
from tests.conftest import data_dir


def _fact(spark, rows):
    return spark.createDataFrame([(p, c, "x", g, None if a is None else Decimal(a), s) for p, c, g, a, s in rows], FACT_PNL)


def test_year_to_date_fills_pairings_and_looks_back_one_year(spark):
    fact = _fact(spark, [
        ("2025-02", "A", "Revenue", 50, "Actual"), ("2026-01", "A", "Revenue", 10, "Actual"),
        ("2026-01", "A", "COGS", 4, "Budget"), ("2026-02", "A", "Revenue", 75, "Actual"),
        ("2026-02", "A", "Revenue", 100, "Budget"), ("2026-02", "A", "Revenue", None, "Actual"),
        ("2027-02", "A", "COGS", 8, "Budget")])
    got = {(r.period, r.pnl_group): tuple(None if v is None else float(v) for v in r[2:])
           for r in pivots.year_to_date(fact).collect()}
    assert len(got) == 8
    assert got["2026-02", "Revenue"] == (75, 100, 85, 100, -15, -15, 50, 50)
    assert got["2026-02", "COGS"] == (0, 0, 0, 4, -4, -100, 0, None)
    assert got["2026-01", "Revenue"] == (10, 0, 10, 0, 10, None, None, None)
    assert got["2027-02", "Revenue"] == (0, 0, 0, 0, 0, None, 75, None)


def test_restated_variance_ranks_only_stores_with_sales_or_budget(spark):
    revenue = _fact(spark, [
        ("2026-01", "ST-01", "Revenue", 60, "Actual"), ("2026-01", "UNASSIGNED", "Revenue", 40, "Actual"),
        ("2026-01", "ST-01", "Revenue", 90, "Budget"), ("2026-01", "ST-03", "Revenue", 0, "Budget")])
    sales = spark.createDataFrame([("ST-01", "2026-01", "Food", 1, 70, 70), ("ST-02", "2026-01", "Food", 1, 30, 30)], VOLUME_PRICE)
    rows = {r.cost_center: r for r in stores.restated_variance(revenue, sales).collect()}
    assert {c: (int(r.missing), int(r.restated_variance), r["rank"]) for c, r in rows.items()} == {
        "ST-01": (10, -20, 1), "ST-02": (30, 30, 3), "ST-03": (0, 0, 2), "UNASSIGNED": (-40, 0, None)}
    assert sum(r.missing for r in rows.values()) == 0


def test_written_payload_holds_the_numbers_of_the_computed_one(spark):
    root = data_dir("sf0.001")
    written = commentary.payload_json_round_trip(spark, root).collect()
    computed = guardrail.payload_struct_values(commentary.variance_payload(spark, root)).where("value is not null").collect()
    assert sorted((r.period, r.value) for r in written) == sorted((r.period, r.value) for r in computed)
    assert len({(r.period, r.path) for r in written}) == len(written)


def test_restatement_compares_twelve_figures_of_every_published_period(spark):
    root = data_dir("sf0.001")
    rows = commentary.published_figures_restatement(spark, root).collect()
    periods = spark.read.parquet(f"{root}/payload_docs.parquet").count()
    assert len(rows) == 12 * periods
    assert all(r.restated == (r.published != r.current) for r in rows)
    assert all((r.difference is None) == (r.published is None or r.current is None) for r in rows)
