"""Laws that tie the reports together, and results that must not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closekit.operators import ledger, pivots, star, stores
from closekit.plans.model import CloseModel
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return CloseModel.at(spark, data_dir("sf0.01"))


def _by_period(rows, key, value):
    out = defaultdict(int)
    for r in rows:
        out[r[key]] += r[value]
    return dict(out)


def test_store_variances_add_up_to_revenue_variance(model):
    kpi = {r.period: r.revenue_variance for r in pivots.revenue_kpi(model.headline).collect()}
    per_store = _by_period(model.store_variance.collect(), "period", "variance")
    assert {p: v for p, v in per_store.items()} == {p: v for p, v in kpi.items() if p in per_store}
    assert all(v == 0 for p, v in kpi.items() if p not in per_store)


def test_ebit_slices_add_up(model):
    summary = {r.period: r.ebit_actual for r in pivots.ebit_summary(model.headline).collect()}
    by_cc = _by_period(pivots.ebit_by(model.fact, ("period", "cost_center")).collect(), "period", "ebit_actual")
    assert by_cc == summary
    view = star.star_fact_view(model.fact, model.lookup, model.dim_costcenter)
    by_quarter = defaultdict(int)
    for r in star.ebit_by_region_quarter(view).collect():
        by_quarter[(r.year, r.quarter)] += r.ebit_actual
    expected = defaultdict(int)
    for p, v in summary.items():
        y, m = int(p[:4]), int(p[5:7])
        expected[(y, f"Q{(m - 1) // 3 + 1}")] += v
    assert {k: v for k, v in expected.items() if v or k in by_quarter} == dict(by_quarter)


def test_account_and_store_pivots_add_up_to_group_pivot(model):
    group = {(r.period, r.pnl_group): (r.actual, r.budget) for r in model.pivot.collect()}
    for keys in (("account", "pnl_group"), ("cost_center", "pnl_group")):
        sums = defaultdict(lambda: [0, 0])
        for r in pivots.scenario_pivot(model.fact, by=keys).collect():
            sums[(r.period, r.pnl_group)][0] += r.actual
            sums[(r.period, r.pnl_group)][1] += r.budget
        assert {k: tuple(v) for k, v in sums.items()} == group


def test_every_account_spelling_maps_like_its_normal_form(spark):
    from closekit.plans.ledger import account_name_variants
    groups = defaultdict(set)
    for r in account_name_variants(spark, data_dir("sf0.01")).collect():
        groups[r.account].add(r.pnl_group)
    assert all(len(g) == 1 for g in groups.values())


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    root = data_dir("sf0.001")
    base = CloseModel.at(spark, root)
    expected = pivots.pnl_statement(base.pivot).collect()
    ranks = stores.rank_stores(base.store_variance).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        m = CloseModel.at(spark, root)
        raw = m.raw_ledger.repartition(int(partitions))
        dedup = ledger.dedup_ledger(raw)
        assert dedup.count() == base.dedup.count()
        assert_same_rows(pivots.pnl_statement(m.pivot).collect(), expected, "statement")
        assert_same_rows(stores.rank_stores(m.store_variance).collect(), ranks, "ranking")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


_text = st.sampled_from([None, "", "a", "A", " a", "x,1"])
_line = st.tuples(st.sampled_from(["D1", "D2"]), st.sampled_from(["2026-09-01", "1/9/2026"]), _text, _text,
                  st.sampled_from(["1", "1,0", None]), st.sampled_from([None, "m"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=30))
def test_dedup_equals_brute_force(spark, lines):
    t = dt.datetime(2026, 9, 1)
    rows = [(i + 1, *line, t + dt.timedelta(minutes=i)) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, document_no string, posting_date string, cost_center string, "
                                     "account_name string, amount_vnd string, memo string, extracted_at timestamp")
    expected = {}
    for r in rows:
        expected.setdefault(r[1:7], r)
    got = ledger.dedup_ledger(df).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected.values())


_accounts = st.sampled_from(["Revenue - Food", " revenue - food", "Store Rent", "Unknown", None, "Other Income"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_accounts, st.integers(-1000, 1000) | st.none()), min_size=1, max_size=25))
def test_mapping_keeps_every_row_and_the_total_up_to_sign(spark, lines):
    from decimal import Decimal
    from closekit.operators import mapping
    coa = spark.createDataFrame([("Revenue - Food", "Revenue", "Net Sales", 2), ("Store Rent", "Store Opex", "Occupancy", 7),
                                 ("Other Income", None, "Other", 17)],
                                "account_name string, pnl_group string, sub_group string, pnl_order int")
    rows = [(i, a if a is None else a.strip().title(), None if v is None else Decimal(v)) for i, (a, v) in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, account string, amount decimal(20,2)")
    mapped = mapping.apply_sign_convention(mapping.map_accounts(df, mapping.chart_lookup(coa))).collect()
    assert sorted(r.line_id for r in mapped) == list(range(len(rows)))
    by_id = {r.line_id: r for r in mapped}
    for i, account, amount in rows:
        expected = None if amount is None else (-amount if account == "Revenue - Food" else amount)
        assert by_id[i].amount == expected
        assert by_id[i].pnl_group == {"Revenue - Food": "Revenue", "Store Rent": "Store Opex"}.get(account, "UNMAPPED")
