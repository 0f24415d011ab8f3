"""Tracing of figures and ledger lines, growth by hand, and the release of the report pack."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from closekit.operators import growth, tracing
from closekit.operators.guardrail import CommentaryRejected
from closekit.plans import commentary, release, versions
from closekit.sources.tables import CloseSources
from tests.conftest import data_dir


def test_figures_are_traced_like_a_search_over_all_published_numbers(spark):
    folder = data_dir("sf0.001")
    leaves = defaultdict(list)
    for period, path, value in commentary.payload_numeric_leaves(spark, folder).collect():
        leaves[period].append((path, value))
    periods = {r.doc_id: r.period for r in CloseSources(spark, folder).commentary().collect()}
    want = set()
    for doc, pos, token, value in commentary.commentary_numbers(spark, folder).collect():
        best = min(((("pct" in path) != token.endswith("%"), distance, path, number)
                    for path, number in leaves[periods[doc]] if number is not None and value is not None
                    if (distance := min(abs(value - number), abs(value - abs(number)))) <= Decimal("0.15")), default=None)
        want.add((doc, pos, token, value, *((best[2], best[3], not best[0]) if best else (None, None, None))))
    got = [tuple(r) for r in commentary.commentary_figure_trace(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
    suspects = {tuple(r) for r in commentary.commentary_suspect_numbers(spark, folder).collect()}
    assert {(r[0], r[3]) for r in got if r[4] is None} == suspects


def test_release_parts_all_documents_and_appears_at_once(spark, tmp_path, monkeypatch):
    folder, out = data_dir("sf0.001"), str(tmp_path / "pack")

    def stopped(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions.NewVersion, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            release.report_pack_release(spark, folder, out)
    with pytest.raises(versions.NothingPublished):
        versions.read_published(spark, out, release.RELEASED, spark.createDataFrame([], "doc_id bigint").schema)
    verdicts = {r.doc_id: r for r in commentary.commentary_guardrail(spark, folder).collect()}
    released = release.report_pack_release(spark, folder, out)
    payloads = dict(CloseSources(spark, folder).payload_docs().select("period", "payload").collect())
    texts = {r.doc_id: r.text for r in CloseSources(spark, folder).commentary().collect()}
    want = {(d, r.period, r.numbers_found, texts[d], payloads[r.period]) for d, r in verdicts.items() if r.passed and r.period in payloads}
    assert {tuple(r) for r in versions.read_published(spark, out, release.RELEASED, released.schema).collect()} == want
    held = versions.read_published(spark, out, release.HELD, spark.createDataFrame([], "doc_id bigint, suspects array<decimal(38,6)>").schema)
    assert {r.doc_id: r.suspects for r in held.collect()} == {d: r.suspects for d, r in verdicts.items() if d not in {w[0] for w in want}}
    with pytest.raises(CommentaryRejected):
        release.report_pack_release(spark, folder, out, enforce=True)


def test_proposed_cost_centers(spark):
    witnesses = spark.createDataFrame(
        [("A-1-1", "ST-01"), ("A-1-1", "ST-01"), ("A-1-2", "ST-01"), ("B-1", "ST-01"), ("B-1", "ST-02"), ("C-1", "HQ"), ("plain", "HQ"),
         ("D-1", "ST-01"), ("D-1", "ST-02"), (None, "HQ")], "document_no string, cost_center string")
    lines = spark.createDataFrame([(i, d) for i, d in enumerate(["A-1-1", "A-1-9", "B-1", "C-1\n-2", "C-7", "plain", "other", None])],
                                  "line_id bigint, document_no string")
    got = {r.line_id: tuple(r)[2:] for r in tracing.propose_cost_centers(lines, tracing.witness_documents(witnesses)).collect()}
    nothing = (None, None, 0)
    assert got == {0: ("ST-01", "document", 2), 1: ("ST-01", "series", 3), 2: nothing, 3: nothing, 4: ("HQ", "series", 1),
                   5: ("HQ", "document", 1), 6: nothing, 7: nothing}


def test_like_for_like_by_hand(spark):
    sales = spark.createDataFrame(
        [("2025-01", "old", "Food", 10, 5, 50), ("2025-01", "shut", "Food", 1, 7, 7), ("2025-01", "old", "Drinks", 2, 3, 6),
         ("2026-01", "old", "Food", 12, 6, 72), ("2026-01", "new", "Food", 4, 5, 20), ("2026-02", "old", "Food", 1, 1, 1)],
        "period string, store string, category string, units bigint, avg_price bigint, revenue bigint")
    row, = growth.like_for_like(sales).collect()
    assert tuple(row)[:8] == ("2026-01", 63, 20, -7, 10 - 6, 12, 0, 92)
    assert row.comparable_growth_pct == pytest.approx(100 * (72 - 56) / 56)
    assert growth.like_for_like(sales.limit(0)).count() == 0
