"""Each close job against its DuckDB statement of the expected result, on the shipped tables."""

from __future__ import annotations

import os

import pytest

from closekit.plans import close_run, commentary, ledger, quality, reporting, warehouse
from closekit.plans.expected_sql import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = {
    "ledger_raw_load": ledger.ledger_raw_load,
    "volume_price_load": ledger.volume_price_load,
    "ledger_dedup": ledger.ledger_dedup,
    "ledger_dedup_audit": ledger.ledger_dedup_audit,
    "ledger_clean_lines": ledger.ledger_clean_lines,
    "ledger_parse_failures": ledger.ledger_parse_failures,
    "actual_fact_rows": ledger.actual_fact_rows,
    "budget_fact_rows": ledger.budget_fact_rows,
    "unmapped_account_audit": ledger.unmapped_account_audit,
    "accounts_missing_from_chart": ledger.accounts_missing_from_chart,
    "unassigned_cost_center_lines": ledger.unassigned_cost_center_lines,
    "actual_load_profile": ledger.actual_load_profile,
    "account_name_variants": ledger.account_name_variants,
    "cost_center_variants": ledger.cost_center_variants,
    "dim_costcenter_build": warehouse.dim_costcenter_build,
    "dim_date_build": warehouse.dim_date_build,
    "dim_account_build": warehouse.dim_account_build,
    "star_fact_view": warehouse.star_fact_view,
    "star_key_coverage": warehouse.star_key_coverage,
    "ebit_by_region_quarter": reporting.ebit_by_region_quarter,
    "region_pnl_by_quarter": reporting.region_pnl_by_quarter,
    "scenario_pivot_by_group": reporting.scenario_pivot_by_group,
    "account_variance": reporting.account_variance,
    "store_pnl_pivot": reporting.store_pnl_pivot,
    "pnl_statement": reporting.pnl_statement,
    "pnl_statement_millions": reporting.pnl_statement_millions,
    "revenue_kpi": reporting.revenue_kpi,
    "gross_margin_pct": reporting.gross_margin_pct,
    "ebit_summary": reporting.ebit_summary,
    "ebit_by_cost_center": reporting.ebit_by_cost_center,
    "store_revenue_variance": reporting.store_revenue_variance,
    "store_variance_ranking": reporting.store_variance_ranking,
    "top_store_misses": reporting.top_store_misses,
    "top_store_beats": reporting.top_store_beats,
    "bridge_line_effects": reporting.bridge_line_effects,
    "revenue_bridge": reporting.revenue_bridge,
    "revenue_bridge_by_category": reporting.revenue_bridge_by_category,
    "revenue_tie_out_by_period": quality.revenue_tie_out_by_period,
    "revenue_tie_out_check": quality.revenue_tie_out_check,
    "budget_month_coverage": quality.budget_month_coverage,
    "close_warehouse_build": warehouse.close_warehouse_build,
    "reclose_period": warehouse.reclose_period,
    "close_variance_analysis": reporting.close_variance_analysis,
    "headline_kpi_labels": reporting.headline_kpi_labels,
    "close_quality_gate": quality.close_quality_gate,
    "payload_numeric_leaves": commentary.payload_numeric_leaves,
    "payload_allowed_numbers": commentary.payload_allowed_numbers,
    "late_postings_by_period": ledger.late_postings_by_period,
    "revenue_tie_out_all_periods": quality.revenue_tie_out_all_periods,
    "budget_missing_pairs": quality.budget_missing_pairs,
    "ledger_hidden_copies": ledger.ledger_hidden_copies,
    "unassigned_line_tracing": ledger.unassigned_line_tracing,
    "like_for_like_revenue": reporting.like_for_like_revenue,
}

# The stream is checked against the batch rows in test_streaming.py.
SKIP = {"incremental_ledger_ingest"}


@pytest.mark.parametrize("name", sorted(set(oracle_queries()) - SKIP))
def test_job_matches_expected_sql(spark, duck, name):
    folder = data_dir(os.environ.get("CLOSEKIT_SQL_SCALE", "sf0.001"))
    expected = duck(folder).execute(oracle_queries()[name]).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert_same_rows(got, expected, name)


@pytest.mark.parametrize("name", ["payload_numeric_leaves", "payload_allowed_numbers"])
def test_payload_leaves_match_sql_on_odd_shapes(spark, duck, name):
    folder = data_dir("odd")
    expected = duck(folder).execute(oracle_queries()[name]).fetchall()
    assert_same_rows(JOBS[name](spark, folder).collect(), expected, name)


def test_every_expected_sql_has_a_job():
    assert set(oracle_queries()) - SKIP <= set(JOBS)
