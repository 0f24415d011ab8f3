"""Cleaning, mapping and budget rules on small rows built here, odd values included."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.cleaning import (
    blank_null_tokens, normalize_account, normalize_cost_center, parse_amount, parse_posting_date, to_period,
)
from closekit.operators import budget, dimensions, ledger, mapping
from closekit.sources.files import read_ledger_csv

LEDGER_COLS = "line_id bigint, document_no string, posting_date string, cost_center string, account_name string, " \
              "amount_vnd string, memo string, extracted_at timestamp"


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact_match_only(spark):
    got = one_col(spark, ["N/A", " N/A", "  ", "", "NULL", "null", "#N/A N/A", "-1.#QNAN", "ok", None], blank_null_tokens)
    assert got == [None, " N/A", "  ", None, None, None, None, None, "ok", None]


def test_cost_center_cleaning(spark):
    got = one_col(spark, [None, "  ", " ST-7 ", "st-7", "ST-12", " HQ\t", "ST-7x", ""], normalize_cost_center)
    assert got == ["UNASSIGNED", "UNASSIGNED", "ST-07", "st-7", "ST-12", "HQ", "ST-7x", "UNASSIGNED"]


def test_account_title_case_matches_python(spark):
    samples = [" cogs - food ", "g&a costs", "owner's draw", "\t IT SERVICES ", "Head-Office Salaries",
               "2nd floor", "a\tb", "ÁBC đường", "REVENUE - BEVERAGE", "cogs cogs", "x  y", "   "]
    got = one_col(spark, samples, normalize_account)
    assert got == [s.strip().title().replace("Cogs", "COGS") for s in samples]
    assert got[:3] == ["COGS - Food", "G&A Costs", "Owner'S Draw"]


def test_amount_parsing(spark):
    got = one_col(spark, ["1,234,567", "1234500.00", "-98,000", None, "(12)", "1.2.3"], parse_amount)
    assert got == [Decimal("1234567"), Decimal("1234500"), Decimal("-98000"), None, None, None]


def test_posting_date_formats(spark):
    values = ["2026-01-05", "5/1/2026", "05-Jan-2026", "05-JAN-2026", "31/02/2026", "01/13/2026", "2026-1-5", None]
    got = one_col(spark, values, lambda c: to_period(parse_posting_date(c)))
    assert got == ["2026-01", "2026-01", "2026-01", "2026-01", None, None, None, None]
    generic = one_col(spark, values, lambda c: to_period(parse_posting_date(c, list(config.POSTING_DATE_FORMATS) + ["x"])))
    assert generic == got


def test_csv_extract_null_tokens_and_blank_cost_centres(spark, scratch):
    path = os.path.join(scratch, "ledger_csv")
    os.makedirs(path, exist_ok=True)
    # Made-up ledger lines for the test.
    with open(os.path.join(path, "extract.csv"), "w", encoding="utf-8") as f:
        f.write("line_id,document_no,posting_date,cost_center,account_name,amount_vnd,memo,extracted_at\n")
        f.write('1,D1,2026-09-01,N/A,Store Rent,"1,000",,2026-09-02 10:00:00\n')
        f.write('2,D2,2026-09-01,,Store Rent,5,x,2026-09-02 10:00:00\n')
        f.write('3,D3,2026-09-01,"  ",Store Rent,5,x,2026-09-02 10:00:00\n')
        f.write('4,D4,2026-09-01," ST-7 ",Store Rent,5,x,2026-09-02 10:00:00\n')
        f.write('5,D5,2026-09-01,st-7,Store Rent,5,x,2026-09-02 10:00:00\n')
    raw = read_ledger_csv(spark, path)
    rows = raw.orderBy("line_id").select("cost_center", normalize_cost_center("cost_center").alias("cc"),
                                         parse_amount("amount_vnd").alias("amt")).collect()
    assert [r.cc for r in rows] == ["UNASSIGNED", "UNASSIGNED", "UNASSIGNED", "ST-07", "st-7"]
    assert rows[0].cost_center is None and rows[0].amt == Decimal("1000")


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_COLS)


def test_dedup_before_cleaning_keeps_lowest_line_and_is_idempotent(spark):
    import datetime as dt
    t = dt.datetime(2026, 9, 1)
    # Made-up ledger lines for the test: re-sent copies, a case variant and null cost centres.
    rows = [
        (3, "D", "2026-09-01", "ST-01", "Store Rent", "10", None, t),
        (1, "D", "2026-09-01", "ST-01", "Store Rent", "10", None, t + dt.timedelta(days=30)),
        (2, "D", "2026-09-01", "ST-01", "STORE RENT", "10", None, t),
        (4, "D", "2026-09-01", None, "Store Rent", "10", None, t),
        (5, "D", "2026-09-01", None, "Store Rent", "10", None, t),
    ]
    raw = _ledger(spark, rows)
    once = ledger.dedup_ledger(raw)
    got = sorted(r.line_id for r in once.collect())
    assert got == [1, 2, 4]
    kept = once.where("line_id = 1").first()
    assert kept.extracted_at == t + dt.timedelta(days=30)
    twice = ledger.dedup_ledger(once)
    assert sorted(r.line_id for r in twice.collect()) == got
    audit = ledger.dedup_audit(raw).first()
    assert (audit.rows_before, audit.rows_after, audit.removed) == (5, 3, 2)


def test_parse_failures_listed_and_strict_cleaning_raises(spark):
    import datetime as dt
    t = dt.datetime(2026, 9, 1)
    # Made-up ledger lines with deliberately unreadable values for the test.
    rows = [(1, "D", "2026-09-01", "ST-01", "Store Rent", "(12)", None, t),
            (2, "D", "31/02/2026", "ST-01", "Store Rent", "5", None, t),
            (3, "D", "2026-09-02", "ST-01", "Store Rent", None, None, t)]
    raw = _ledger(spark, rows)
    failures = sorted((r.line_id, r.field, r.raw_value) for r in ledger.parse_failures(raw).collect())
    assert failures == [(1, "amount_vnd", "(12)"), (2, "posting_date", "31/02/2026")]
    with pytest.raises(Exception):
        ledger.clean_ledger(raw, strict=True).collect()
    lenient = {r.line_id: r.amount for r in ledger.clean_ledger(raw, strict=False).collect()}
    assert lenient == {1: None, 2: Decimal("5.00"), 3: None}


def _coa(spark, rows):
    return spark.createDataFrame(rows, "account_name string, pnl_group string, sub_group string, pnl_order int")


def test_mapping_sign_and_unmapped(spark):
    coa = _coa(spark, [("Revenue - Food", "Revenue", "Net Sales", 2), ("  revenue - food", "Revenue", "Net Sales", 2),
                       ("Other Income", None, "Other", 17), ("Blank Group", " ", "Other", 18)])
    lookup = mapping.chart_lookup(coa)
    lines = spark.createDataFrame(
        [(1, "Revenue - Food", Decimal("-100")), (2, "Revenue - Food", Decimal("20")), (3, "Unknown", Decimal("-50")),
         (4, "Other Income", Decimal("7")), (5, None, Decimal("1")), (6, "Blank Group", Decimal("2")),
         (7, "Revenue - Food", None)],
        "line_id bigint, account string, amount decimal(20,2)")
    mapped = mapping.apply_sign_convention(mapping.map_accounts(lines, lookup))
    got = {r.line_id: (r.pnl_group, r.amount) for r in mapped.collect()}
    assert got == {1: ("Revenue", Decimal("100")), 2: ("Revenue", Decimal("-20")), 3: ("UNMAPPED", Decimal("-50")),
                   4: ("UNMAPPED", Decimal("7")), 5: ("UNMAPPED", Decimal("1")), 6: ("UNMAPPED", Decimal("2")),
                   7: ("Revenue", None)}


def test_conflicting_chart_rows_fail(spark):
    coa = _coa(spark, [("Utilities", "Store Opex", "Occupancy", 8), ("UTILITIES ", "Revenue", "Net Sales", 1)])
    with pytest.raises(Exception, match="conflicting"):
        mapping.chart_lookup(coa).collect()
    assert [r.account for r in mapping.chart_conflicts(coa).collect()] == ["Utilities"]


def test_month_labels():
    assert budget.month_label_period("sep_26") == "2026-09"
    assert budget.month_label_period("Sep-98") == "1998-09"
    assert budget.month_label_period("jan_69") == "1969-01"
    assert budget.month_label_period("dec_68") == "2068-12"
    with pytest.raises(ValueError):
        budget.month_label_period("total")


def test_budget_unpivot_keeps_blank_cells_and_repeats(spark):
    wide = spark.createDataFrame([("ST-01", "Store Rent", Decimal("5"), None), ("ST-01", "Store Rent", Decimal("5"), None)],
                                 "cost_center string, account_name string, sep_26 decimal(20,2), oct_26 decimal(20,2)")
    long = budget.unpivot_budget(wide).collect()
    assert len(long) == 4
    assert sorted((r.period, r.budget_amount) for r in long)[0] == ("2026-09", Decimal("5.00"))
    bad = spark.createDataFrame([("ST-01", "x", Decimal("1"))], "cost_center string, account_name string, total decimal(20,2)")
    with pytest.raises(ValueError):
        budget.unpivot_budget(bad)


def test_missing_accounts_numbered_after_chart(spark):
    coa = _coa(spark, [("Store Rent", "Store Opex", "Occupancy", 19), ("Other Income", None, "Other", 3)])
    lookup = mapping.chart_lookup(coa)
    fact = spark.createDataFrame([("B",), ("A",), ("Store Rent",), ("Other Income",), (None,), ("A",)], "account string")
    missing = dimensions.missing_accounts(fact, lookup)
    dim = {r.account: r for r in dimensions.dim_account(lookup, missing).collect()}
    assert (dim["A"].pnl_order, dim["B"].pnl_order) == (20, 21)
    assert (dim["A"].group_order, dim["A"].pnl_group, dim["A"].sub_group) == (6, "UNMAPPED", "A")
    assert dim["Other Income"].pnl_group is None and dim["Other Income"].group_order is None
    assert dim["Store Rent"].group_order == 3


def test_cost_center_dimension_fixed_members_only_when_absent(spark):
    stores = spark.createDataFrame([("ST-01", "A ", "North", "Mall", None), ("HQ", "Main", "X", "Y", None)],
                                   "store_code string, store_name string, region string, format string, open_date date")
    dim = {r.cost_center: r for r in dimensions.dim_costcenter(stores).collect()}
    assert set(dim) == {"ST-01", "HQ", "UNASSIGNED"}
    assert dim["HQ"].store_name == "Main" and dim["ST-01"].store_name == "A "
    assert dim["UNASSIGNED"].region == "Unknown"


def test_global_numbering_is_exact_across_ranges(spark):
    from closekit.operators.numbering import number_in_order
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("key"))
    got = number_in_order(df, "key", "n", partitions=7).orderBy("key").collect()
    assert [r.n for r in got] == list(range(1, 5001))
    assert got[0].key == "k00000"



def test_period_labels_as_column(spark):
    from closekit.functions.calendar import parse_period_label
    got = one_col(spark, ["Sep-26", "sep_26", "Jan-69", "DEC_68", "Total", None, "Sept-26"], parse_period_label)
    assert got == ["2026-09", "2026-09", "1969-01", "2068-12", None, None, None]


def test_slices(spark):
    from closekit.operators.slices import slice_fact
    f = spark.createDataFrame([("2026-09", "Actual", "Revenue"), ("2026-08", "Budget", "COGS"), ("2025-09", "Actual", "COGS"),
                               (None, "Actual", "COGS")], "period string, scenario string, pnl_group string")
    assert slice_fact(f, period="2026-09").count() == 1
    assert slice_fact(f, year=2026, scenario="Budget").count() == 1
    assert slice_fact(f, groups=["COGS"], scenario="Actual").count() == 2


def test_late_postings_cut_off_at_month_end(spark):
    import datetime as dt
    from closekit.plans.ledger import late_postings
    coa = _coa(spark, [("Revenue - Food", "Revenue", "Net Sales", 2)])
    # Made-up ledger lines for the test: one extracted on time, two after the month closed.
    rows = [(1, "D1", "2026-08-31", "ST-01", "Revenue - Food", "-100", None, dt.datetime(2026, 8, 31, 23, 59)),
            (2, "D2", "31/8/2026", "ST-01", "Revenue - Food", "-40", None, dt.datetime(2026, 9, 1, 0, 0)),
            (3, "D3", "15-Aug-2026", "ST-02", "Store Rent", "7", None, dt.datetime(2026, 10, 3)),
            (4, "D4", "2026-09-02", "ST-02", "Store Rent", "5", None, dt.datetime(2026, 9, 3))]
    got = {r.period: r for r in late_postings(_ledger(spark, rows), mapping.chart_lookup(coa)).collect()}
    assert set(got) == {"2026-08"}
    assert (got["2026-08"].late_lines, got["2026-08"].late_amount) == (2, Decimal("47"))
    assert got["2026-08"].last_extracted == dt.datetime(2026, 10, 3)
    graced = {r.period for r in late_postings(_ledger(spark, rows), mapping.chart_lookup(coa), grace_days=40).collect()}
    assert graced == set()
