"""Physical plans: lookups are broadcast, no Python runs in the batch jobs, scans are pruned."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from closekit.plans import commentary, ledger, reporting, warehouse
from closekit.plans.model import CloseModel
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [ledger.actual_fact_rows, reporting.pnl_statement, reporting.store_variance_ranking,
                                 reporting.revenue_bridge, warehouse.star_fact_view, commentary.commentary_suspect_numbers,
                                 commentary.payload_allowed_numbers])
def test_batch_jobs_run_without_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [ledger.actual_fact_rows, warehouse.star_fact_view, reporting.store_revenue_variance,
                                 commentary.commentary_suspect_numbers])
def test_lookups_are_broadcast(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_ledger_scan_reads_only_needed_columns(spark):
    plan = plan_of(reporting.revenue_kpi(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "line_id" in line]
    assert schemas and all("extracted_at" not in line for line in schemas)


def test_period_filter_prunes_warehouse_partitions(spark, scratch):
    out = tempfile.mkdtemp(prefix="plan-wh-", dir=scratch)
    model = CloseModel.at(spark, data_dir("sf0.001"))
    warehouse.build_warehouse(model, out).publish()
    fact = warehouse.read_warehouse(spark, out, "fact_pnl").where("period = '2026-09'")
    plan = plan_of(fact)
    assert "PartitionFilters: [isnotnull(period" in plan and "2026-09" in plan
    assert fact.count() == model.fact.where("period = '2026-09'").count() > 0


def test_fact_build_moves_no_memos(spark):
    plan = plan_of(warehouse.CloseModel.at(spark, data_dir("sf0.001")).fact)
    exchanged = [part.split("\n\n")[0] for part in plan.split(") Exchange")[1:]]
    assert exchanged and all("memo" not in part and "document_no" not in part for part in exchanged)


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(reporting.top_store_beats(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_copy_removal_aggregates_partially_before_the_shuffle(spark):
    plan = plan_of(ledger.ledger_dedup(spark, data_dir("sf0.001")))
    assert "partial_min(line_id" in plan
