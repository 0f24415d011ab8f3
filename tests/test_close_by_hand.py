"""A close small enough to work out by hand: payload, store lists, verdicts and the drill-down cube."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from closekit import config, schemas
from closekit.plans import close_run, commentary, reporting

M = 1_000_000
PERIOD = "2026-09"


@pytest.fixture(scope="module")
def books(spark, scratch):
    """Made-up books of two stores; ST-02's lines of 30 million lack their store in the ledger."""
    folder = tempfile.mkdtemp(prefix="by-hand-", dir=scratch)
    line = lambda i, store, account, amount: (
        i, f"D{i}", "2026-09-05", store, account, str(amount), None, datetime(2026, 9, 6))
    months = [f"{m}_26" for m in config.MONTH_ABBREVIATIONS]
    plan = lambda store, account, amount: (store, account, *[Decimal(amount) if m == "sep_26" else None for m in months])
    tables = {
        "gl_lines": ([line(1, "ST-01", "Sales", -120 * M), line(2, "ST-02", "SALES", -50 * M), line(3, None, "Sales", -30 * M),
                      line(4, "ST-01", "Cost of Goods", 70 * M), line(5, "ST-01", "Store Rent", 20_400_000)], schemas.GL_LINES),
        "coa_accounts": ([("Sales", "Revenue", "Food", 1), ("Cost of Goods", "COGS", "Food", 2),
                          ("Store Rent", "Store Opex", "Rent", 3)], schemas.COA_ACCOUNTS),
        "store_master": ([("ST-01", "One", "North", "Mall", None), ("ST-02", "Two", "South", "Mall", None)], schemas.STORE_MASTER),
        "budget_wide": ([plan("ST-01", "Sales", -110 * M), plan("ST-02", "Sales", -100 * M), plan("ST-01", "Cost of Goods", 60 * M)],
                        "cost_center string, account_name string, " + ", ".join(f"{m} decimal(20,2)" for m in months)),
        "volume_price": ([("ST-01", PERIOD, "Food", 10, 120 * M, 12 * M), ("ST-02", PERIOD, "Food", 8, 80 * M, 10 * M)],
                         schemas.VOLUME_PRICE),
        "budget_drivers": ([("ST-01", PERIOD, "Food", 11, Decimal(10 * M), Decimal(110 * M)),
                            ("ST-02", PERIOD, "Food", 10, Decimal(10 * M), Decimal(100 * M))], schemas.BUDGET_DRIVERS),
        "commentary": ([(1, PERIOD, "Doanh thu 200 triệu, thấp hơn ngân sách 10 triệu (-4,8%)."), (2, PERIOD, "EBIT 112 triệu, biên gộp 65%."),
                        (3, None, "Doanh thu 200 triệu."), (4, PERIOD, "Không có số.")], schemas.COMMENTARY),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


HEADLINE = {
    # 120 + 50 + 30 against 110 + 100
    "revenue": {"actual_m": 200, "budget_m": 210, "var_m": -10, "var_pct": -4.8},
    # (200 - 70) / 200 and (210 - 60) / 210
    "gross_margin_pct": {"actual": 65.0, "budget": 71.4},
    # 200 - 70 - 20.4 = 109.6 and 210 - 60 = 150
    "ebit": {"actual_m": 110, "budget_m": 150, "var_m": -40, "var_pct": -26.9},
    # (10 - 11) * 10 + (8 - 10) * 10 and (12 - 10) * 10
    "revenue_bridge": {"volume_effect_m": -30, "price_effect_m": 20},
}


def payload_of(payload):
    return {name: value for name, value in payload.where(f"period = '{PERIOD}'").first().asDict(recursive=True).items() if name != "period"}


def stores(*pairs):
    return [{"store": store, "var_m": var_m} for store, var_m in pairs]


def test_payload(spark, books):
    assert payload_of(commentary.variance_payload(spark, books)) == HEADLINE | {
        "top_store_misses": stores(("ST-02", -50), ("ST-01", 10), ("UNASSIGNED", 30)),
        "top_store_beats": stores(("UNASSIGNED", 30), ("ST-01", 10), ("ST-02", -50))}


def test_restated_payload_credits_the_store_that_earned_it(spark, books):
    assert payload_of(commentary.variance_payload_restated(spark, books)) == HEADLINE | {
        "top_store_misses": stores(("ST-02", -20), ("ST-01", 10)), "top_store_beats": stores(("ST-01", 10), ("ST-02", -20)),
        "unassigned_revenue_m": 30}


@pytest.mark.parametrize("job", [commentary.close_commentary_check, close_run.month_end_close_run])
def test_verdicts(spark, books, job):
    found = {r.doc_id: (r.numbers_found, [float(s) for s in r.suspects], r.passed) for r in job(spark, books).collect()}
    assert found == {1: (3, [], True), 2: (2, [112.0], False), 3: (1, [200.0], False), 4: (0, [], True)}


def test_drilldown_cube(spark, books):
    rows = [r.asDict() for r in reporting.dashboard_drilldown_cube(spark, books).collect()]
    find = lambda *levels, **keys: [(int(r["actual"] / M), int(r["budget"] / M)) for r in rows if levels == (
        r["time_level"], r["place_level"], r["line_level"]) and all(r[k] == v for k, v in keys.items())]
    assert len({(r["time_level"], r["place_level"], r["line_level"]) for r in rows}) == 27
    assert find("year", "company", "pnl_group", pnl_group="Revenue", region=None, period=None) == [(200, 210)]
    assert find("quarter", "region", "pnl_group", pnl_group="Revenue", quarter="Q3", region="South") == [(50, 100)]
    assert find("period", "cost_center", "account", period=PERIOD, cost_center="UNASSIGNED") == [(30, 0)]
    for coarse, fine in (("year", "quarter"), ("quarter", "period")):
        total = lambda level: sum(r["variance"] for r in rows if (r["time_level"], r["place_level"], r["line_level"]) == (level, "region", "account"))
        assert total(coarse) == total(fine)
