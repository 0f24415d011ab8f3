"""Workbook sheets read back equal the tables they were written from."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from closekit import schemas
from closekit.sources.workbook import read_workbook_sheet
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.xlsx import write_xlsx


def test_sheets_round_trip_across_workbooks(spark, scratch):
    folder = tempfile.mkdtemp(prefix="books-", dir=scratch)
    root = data_dir("sf0.001")
    coa = spark.read.parquet(f"{root}/coa_accounts.parquet").collect()
    stores = spark.read.parquet(f"{root}/store_master.parquet").collect()
    header = ["account_name", "pnl_group", "sub_group", "pnl_order"]
    half = len(coa) // 2
    epoch = dt.date(1899, 12, 30)
    store_rows = [["store_code", "store_name", "region", "format", "open_date"]] + [
        [s.store_code, s.store_name, s.region, s.format, (s.open_date - epoch).days if s.open_date else None]
        for s in stores]
    write_xlsx(os.path.join(folder, "master_a.xlsx"),
               {"Chart_of_Accounts": [header] + [list(r) for r in coa[:half]], "Store_Master": store_rows})
    write_xlsx(os.path.join(folder, "master_b.xlsx"), {"Chart_of_Accounts": [header] + [list(r) for r in coa[half:]]})
    got = read_workbook_sheet(spark, folder, "Chart_of_Accounts", schemas.COA_ACCOUNTS).collect()
    assert_same_rows(got, coa, "chart sheet")
    got_stores = read_workbook_sheet(spark, folder, "Store_Master", schemas.STORE_MASTER).collect()
    assert_same_rows(got_stores, stores, "store sheet")


def test_budget_sheet_with_month_labels_feeds_the_unpivot(spark, scratch):
    from closekit.operators.budget import unpivot_budget
    folder = tempfile.mkdtemp(prefix="budget-", dir=scratch)
    write_xlsx(os.path.join(folder, "budget.xlsx"),
               {"Budget_by_Month": [["cost_center", "account_name", "Sep-26", "Oct-26"],
                                    ["ST-01", "Store Rent", 1000.5, None], ["ST-02", " cogs - food", -20, 7]]})
    wide = read_workbook_sheet(spark, folder, "Budget_by_Month")
    typed = wide.select("cost_center", "account_name", *[wide[c].cast("decimal(20,2)").alias(c) for c in ("Sep-26", "Oct-26")])
    cells = sorted((r.cost_center, r.period, r.budget_amount) for r in unpivot_budget(typed).collect())
    assert cells == [("ST-01", "2026-09", Decimal("1000.50")), ("ST-01", "2026-10", None),
                     ("ST-02", "2026-09", Decimal("-20.00")), ("ST-02", "2026-10", Decimal("7.00"))]
