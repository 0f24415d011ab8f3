"""Warehouse build, write, re-close and the gated close run."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from closekit import schemas
from closekit.operators.quality import QualityGateFailed
from closekit.plans import close_run, ledger, versions, warehouse
from closekit.plans.model import CloseModel
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir


def fresh(scratch, label):
    return tempfile.mkdtemp(prefix=f"{label}-", dir=scratch)


def test_build_writes_partitioned_fact_and_dimensions(spark, scratch):
    root = data_dir("sf0.001")
    out = fresh(scratch, "wh")
    fact = warehouse.close_warehouse_build(spark, root, warehouse_root=out)
    assert sorted(os.listdir(out)) == ["dim_account", "dim_costcenter", "dim_date", "fact_pnl", "month_totals", "published"]
    assert any(d.startswith("period=2026-09") for d in os.listdir(os.path.join(out, "fact_pnl")))
    lazy = CloseModel.at(spark, root).fact
    assert_same_rows(fact.collect(), lazy.collect(), "fact_pnl")
    # Law: Actual revenue equals minus the cleaned ledger amounts on revenue accounts.
    model = CloseModel.at(spark, root)
    rev_accounts = model.lookup.where("pnl_group = 'Revenue'").select("account")
    ledger_rev = model.clean.join(rev_accounts, "account").agg(F.sum("amount")).first()[0]
    fact_rev = fact.where("scenario = 'Actual' AND pnl_group = 'Revenue'").agg(F.sum("amount")).first()[0]
    assert fact_rev == -ledger_rev


def test_build_fails_on_wrong_close_period(spark, scratch):
    with pytest.raises(warehouse.CloseBuildFailed, match="latest Actual period"):
        warehouse.build_warehouse(CloseModel.at(spark, data_dir("sf0.001")), fresh(scratch, "wh"), close_period="2026-08")


def test_build_fails_on_conflicting_chart(spark, scratch):
    # The odd tables carry a chart account listed under two groups.
    with pytest.raises(warehouse.CloseBuildFailed, match="conflicting"):
        warehouse.build_warehouse(CloseModel.at(spark, data_dir("odd")), fresh(scratch, "wh"))


def test_reclose_replaces_only_its_period(spark, scratch):
    root = data_dir("sf0.001")
    out = fresh(scratch, "reclose")
    model = CloseModel.at(spark, root)
    warehouse.build_warehouse(model, out).publish()
    fact_dir = os.path.join(out, "fact_pnl")
    before = {d: sorted(os.listdir(os.path.join(fact_dir, d))) for d in os.listdir(fact_dir) if d.startswith("period=")}
    rows = warehouse.reclose_period(spark, root, "2026-09", warehouse_root=out)
    after = {d: sorted(os.listdir(os.path.join(fact_dir, d))) for d in os.listdir(fact_dir) if d.startswith("period=")}
    assert before.keys() == after.keys()
    changed = [d for d in before if before[d] != after[d]]
    assert changed == ["period=2026-09"]
    expected = model.fact.where("period = '2026-09'")
    assert_same_rows(rows.collect(), expected.collect(), "reclose")


def _copy_tables(src: str, dst: str) -> None:
    for t in TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))


def test_close_run_stops_at_failed_gate(spark, scratch):
    root = data_dir("sf0.001")
    out = fresh(scratch, "close-fail")
    with pytest.raises(QualityGateFailed) as info:
        close_run.month_end_close_run(spark, root, expected_rows=1, out_root=out)
    assert [r.check_id for r in info.value.results] == [1, 2, 3, 4, 5, 6]
    assert [r.check for r in info.value.results if not r.passed] == ["actual_row_count"]
    assert not os.path.exists(os.path.join(out, "variance_payload"))
    assert not os.path.exists(os.path.join(out, "commentary_verdicts"))


def test_close_run_publishes_payload_and_verdicts(spark, scratch):
    root = data_dir("sf0.001")
    out = fresh(scratch, "close")
    verdicts = close_run.month_end_close_run(spark, root, out_root=out)
    docs = spark.read.parquet(os.path.join(root, "commentary.parquet"))
    assert verdicts.count() == docs.count()
    lines = []
    for name in os.listdir(os.path.join(out, "variance_payload")):
        if name.endswith(".json"):
            with open(os.path.join(out, "variance_payload", name), encoding="utf-8") as f:
                lines += [x for x in f if x.strip()]
    periods = CloseModel.at(spark, root).fact.select("period").distinct().count()
    assert len(lines) == periods
    assert '"var_pct":null' in "".join(lines) or all('"var_pct"' in x for x in lines)
    for sub in ("close_variance_analysis", "pnl_statement_millions", "store_variance_ranking", "revenue_bridge_by_category"):
        assert os.path.isdir(os.path.join(out, "analysis", sub))


def folder_with_ledger(spark, scratch, change):
    """A copy of the smallest tables whose ledger is replaced by change(ledger)."""
    src, dst = data_dir("sf0.001"), fresh(scratch, "tables")
    for t in TABLES:
        if t != "gl_lines":
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    change(spark.read.parquet(os.path.join(src, "gl_lines.parquet"))).write.parquet(os.path.join(dst, "gl_lines.parquet"))
    return dst


def test_reclose_stops_at_unreadable_date_and_changes_nothing(spark, scratch):
    out = fresh(scratch, "wh")
    before = warehouse.close_warehouse_build(spark, data_dir("sf0.001"), warehouse_root=out).count()
    root = folder_with_ledger(spark, scratch, lambda g: g.withColumn(
        "posting_date", F.when(F.col("line_id") == g.agg(F.min("line_id")).first()[0], "31/09/2026").otherwise(F.col("posting_date"))))
    with pytest.raises(Exception, match="unreadable posting_date"):
        warehouse.reclose_period(spark, root, "2026-09", warehouse_root=out)
    assert warehouse.read_warehouse(spark, out, "fact_pnl").count() == before


def test_reclose_empties_a_month_without_rows(spark, scratch):
    out = fresh(scratch, "wh")
    fact = warehouse.close_warehouse_build(spark, data_dir("sf0.001"), warehouse_root=out)
    others = fact.where("period <> '2025-03'").count()
    root = folder_with_ledger(spark, scratch, lambda g: g.where("NOT (posting_date LIKE '2025-03%' OR posting_date LIKE '%/3/2025' OR posting_date LIKE '%Mar-2025')"))
    assert warehouse.reclose_period(spark, root, "2025-03", warehouse_root=out).count() == 0
    assert warehouse.read_warehouse(spark, out, "fact_pnl").count() == others


def test_rebuild_leaves_no_old_period(spark, scratch):
    out = fresh(scratch, "wh")
    warehouse.close_warehouse_build(spark, data_dir("sf0.001"), warehouse_root=out)
    root = folder_with_ledger(spark, scratch, lambda g: g.where("posting_date LIKE '2026-09%'"))
    again = warehouse.close_warehouse_build(spark, root, warehouse_root=out).where("scenario = 'Actual'")
    assert [r.period for r in again.select("period").distinct().collect()] == ["2026-09"]


def tables_of(spark, out):
    return {name: sorted(map(repr, warehouse.read_warehouse(spark, out, name).collect())) for name in warehouse.WAREHOUSE_SCHEMAS}


@pytest.mark.parametrize("written", [0, 1, 2, 4])
def test_stopped_build_leaves_the_old_warehouse(spark, scratch, monkeypatch, written):
    out = fresh(scratch, "wh")
    warehouse.close_warehouse_build(spark, data_dir("sf0.001"), warehouse_root=out)
    before = tables_of(spark, out)
    calls = []

    def stopping(write):
        def step(*args, **kwargs):
            if len(calls) == written:
                raise OSError("disk full")
            calls.append(args[1])
            return write(*args, **kwargs)
        return step

    for step in ("write", "write_periods"):
        monkeypatch.setattr(versions.NewVersion, step, stopping(getattr(versions.NewVersion, step)))
    root = folder_with_ledger(spark, scratch, lambda g: g.where("cost_center = 'HQ'"))
    with pytest.raises(OSError, match="disk full"):
        warehouse.close_warehouse_build(spark, root, warehouse_root=out)
    assert len(calls) == written and tables_of(spark, out) == before


def test_unpublished_folder_is_not_a_warehouse(spark, scratch):
    with pytest.raises(versions.NothingPublished):
        warehouse.read_warehouse(spark, fresh(scratch, "none"), "fact_pnl")


def line(number, day, account, amount, extracted="2026-10-01", memo="m"):
    return (number, f"D{number}", day, "ST-01", account, amount, memo, datetime.fromisoformat(extracted))


def test_catch_up_recloses_exactly_the_changed_months(spark, scratch):
    lines = [line(1, "2026-07-01", "SALES - FOOD", "-100"), line(2, "2026-08-01", "SALES - FOOD", "-50"),
             line(3, "2026-09-01", "SALES - FOOD", "-70"), line(4, "2026-06-01", "NEW ACCOUNT", "5")]
    late = "2026-10-20"
    later = [(9, *lines[0][1:7], datetime.fromisoformat(late)),                                     # a copy changes nothing
             line(5, "2026-08-02", "SALES - FOOD", "-30", late), line(6, "2026-08-03", "SALES - FOOD", "30", late),  # cancel out
             line(7, "2026-05-02", "OTHER NEW ACCOUNT", "8", late)]                                  # a month of its own
    schema = schemas.GL_LINES
    root = folder_with_ledger(spark, scratch, lambda g: spark.createDataFrame(lines + later, schema))
    out = fresh(scratch, "wh")
    warehouse.build_warehouse(CloseModel.at(spark, root, as_of="2026-10-10T00:00:00Z"), out, None).publish()
    kept = {p: sorted(os.listdir(os.path.join(out, "fact_pnl", p))) for p in ("period=2026-07", "period=2026-09")}
    found = {r.period: r for r in warehouse.catch_up(CloseModel.at(spark, root), out).collect()}
    assert {p: (r.rows_before, r.rows_after) for p, r in found.items()} == {"2026-08": (1, 3), "2026-05": (0, 1)}
    assert found["2026-05"].ebit_after == -8 and found["2026-05"].ebit_before == 0
    assert found["2026-08"].revenue_before == found["2026-08"].revenue_after
    assert kept == {p: sorted(os.listdir(os.path.join(out, "fact_pnl", p))) for p in kept}
    anew = fresh(scratch, "wh")
    warehouse.close_warehouse_build(spark, root, warehouse_root=anew)
    assert tables_of(spark, out) == tables_of(spark, anew)
    assert warehouse.catch_up(CloseModel.at(spark, root), out).count() == 0


def test_amounts_with_more_decimals_stop_the_build(spark, scratch):
    lines = [line(1, "2026-09-01", "SALES - FOOD", "12.345"), line(2, "2026-09-01", "SALES - FOOD", "1,012.3400")]
    root = folder_with_ledger(spark, scratch, lambda g: spark.createDataFrame(lines, schemas.GL_LINES))
    assert [(r.line_id, r.raw_value) for r in ledger.ledger_parse_failures(spark, root).collect()] == [(1, "12.345")]
    with pytest.raises(warehouse.CloseBuildFailed, match="1 unreadable .*1:amount_vnd='12.345'"):
        warehouse.close_warehouse_build(spark, root, warehouse_root=fresh(scratch, "wh"))
