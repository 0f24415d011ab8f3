"""Commentary guardrail: figure extraction and verdicts against a payload."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from closekit import config
from closekit.operators import guardrail
from closekit.plans import commentary
from tests.conftest import data_dir

# A payload made up for the test, shaped like a published one.
PAYLOAD = {
    "period": "2026-09",
    "revenue": {"actual_m": 20417, "budget_m": 21030, "var_m": -613, "var_pct": -2.9},
    "gross_margin_pct": {"actual": 38.1, "budget": 40.6},
    "ebit": {"actual_m": 728, "budget_m": 951, "var_m": -223, "var_pct": -23.4},
    "revenue_bridge": {"volume_effect_m": -571, "price_effect_m": -42},
    "top_store_misses": [{"store": "ST-04", "var_m": -271}, {"store": "ST-09", "var_m": -96}],
    "top_store_beats": [{"store": "ST-02", "var_m": 147}, {"store": "ST-06", "var_m": 58}],
    "notes": {"count": "12", "restated": True, "reviewer": None, "history_m": [[1, 2], []]},
}

# Made-up commentary sentences for the test: (text, numbers found, suspects).
CASES = [
    ("20.417 triệu (−2,9%)", ["20417", "2.9"], []),
    ("ST-01 tháng 9/2026", [], []),
    ("1,3", ["1.3"], ["1.3"]),
    ("999 và 999", ["999", "999"], ["999"]),
    ("+613, 728%, 38%, 3,05", ["613", "728", "38", "3.05"], []),
    ("-147 và 38,3%", ["-147", "38.3"], ["-147", "38.3"]),
    ("20417 và 40.6", ["204", "17", "40", "6"], ["6", "17", "40", "204"]),
    ("2050 triệu", [], []),
    ("2026-09, 30/09/2026, st-01", ["-9", "30", "-1"], ["-9", "-1", "30"]),
    ("THÁNG 10 và Tháng 3", [], []),
    ("Không có số nào.", [], []),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    docs = spark.createDataFrame([(i, "2026-09", t) for i, (t, _, _) in enumerate(CASES)]
                                 + [(100, None, "1,3 và 728"), (101, "2026-10", "728")],
                                 "doc_id bigint, period string, text string")
    payload = spark.createDataFrame([("2026-09", json.dumps(PAYLOAD, ensure_ascii=False))], "period string, payload string")
    allowed = guardrail.allowed_sets(guardrail.allowed_numbers(guardrail.numeric_leaves(payload)))
    return docs, {r.doc_id: r for r in guardrail.document_verdicts(docs, allowed).collect()}


def test_numbers_and_suspects(verdicts):
    _, got = verdicts
    for i, (text, numbers, suspects) in enumerate(CASES):
        r = got[i]
        assert r.numbers_found == len(numbers), text
        assert r.suspects == sorted(Decimal(s) for s in suspects), text
        assert r.passed == (not suspects), text


def test_missing_payload_makes_every_figure_suspect(verdicts):
    _, got = verdicts
    assert got[100].suspects == [Decimal("1.3"), Decimal("728")] and not got[100].passed
    assert got[101].suspects == [Decimal("728")]


def test_numeric_leaves_paths(spark):
    payload = spark.createDataFrame([("2026-09", json.dumps(PAYLOAD))], "period string, payload string")
    leaves = {r.path: r.value for r in guardrail.numeric_leaves(payload).collect()}
    assert leaves["$.revenue.var_pct"] == Decimal("-2.9")
    assert leaves["$.top_store_misses[1].var_m"] == Decimal("-96")
    assert leaves["$.notes.restated"] == 1
    assert leaves["$.notes.history_m[0][1]"] == 2
    assert "$.notes.count" not in leaves and "$.notes.reviewer" not in leaves


def test_struct_payload_values_match_json_walk(spark):
    rows = spark.createDataFrame(
        [("p", (1, -2.5), [("S1", -3), ("S2", None)])],
        "period string, a struct<x:bigint,y:double>, top array<struct<store:string,var_m:bigint>>")
    flat = sorted(r.value for r in guardrail.payload_struct_values(rows).collect() if r.value is not None)
    assert flat == [Decimal("-3"), Decimal("-2.5"), Decimal("1")]


def _python_numbers(text: str) -> list[str]:
    """The figure rules evaluated with Python's own regex engine."""
    t = re.sub(config.CODE_PATTERN, " ", text)
    t = re.sub(config.DATE_PATTERN, " ", t, flags=re.IGNORECASE)
    t = re.sub(config.YEAR_PATTERN, " ", t)
    return re.findall(config.NUMBER_PATTERN, t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_match_python_regex_on_shipped_commentary(spark, scale):
    root = data_dir(scale)
    docs = spark.read.parquet(f"{root}/commentary.parquet")
    got = {}
    for r in guardrail.commentary_numbers(docs).collect():
        got.setdefault(r.doc_id, []).append((r.pos, r.token, r.value))
    for d in docs.collect():
        expected = _python_numbers(d.text)
        mine = [t for _, t, _ in sorted(got.get(d.doc_id, []))]
        assert mine == expected, d.text
        for _, token, value in got.get(d.doc_id, []):
            assert value == Decimal(token.rstrip("%").replace(".", "").replace(",", "."))


def _published_numbers(document: str) -> set[Decimal]:
    """Every number of a JSON text and its absolute value, noted by the parser's hooks; flags count 1 or 0."""
    found: list[Decimal] = []

    def note(digits: str) -> Decimal:
        found.append(Decimal(digits))
        return found[-1]

    json.loads(document, parse_int=note, parse_float=note,
               object_pairs_hook=lambda pairs: found.extend(Decimal(v) for _, v in pairs if isinstance(v, bool)))
    return {*found, *map(abs, found)}


def test_guardrail_matches_brute_force_on_shipped_tables(spark):
    root = data_dir("sf0.01")
    payloads = {r.period: r.payload for r in spark.read.parquet(f"{root}/payload_docs.parquet").collect()}
    allowed = {}
    for p, doc in payloads.items():
        allowed[p] = _published_numbers(doc)
    got = {r.doc_id: r for r in commentary.commentary_guardrail(spark, root).collect()}
    tol = config.FIGURE_TOLERANCE
    for d in spark.read.parquet(f"{root}/commentary.parquet").collect():
        values = [Decimal(t.rstrip("%").replace(".", "").replace(",", ".")) for t in _python_numbers(d.text)]
        ok = allowed.get(d.period) if d.period is not None else None
        suspects = sorted({v for v in values if ok is None or not any(abs(v - a) <= tol for a in ok)})
        r = got[d.doc_id]
        assert r.numbers_found == len(values)
        assert r.suspects == suspects, d.text
        assert r.passed == (not suspects)


def test_banded_anti_join_equals_per_document_verdicts(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/commentary.parquet")
    allowed = guardrail.allowed_numbers(guardrail.numeric_leaves(spark.read.parquet(f"{root}/payload_docs.parquet")))
    found = guardrail.commentary_numbers(docs).join(docs.select("doc_id", "period"), "doc_id")
    banded = {(r.doc_id, r.value) for r in guardrail.unsupported_numbers(found, allowed).collect()}
    per_doc = {(r.doc_id, r.value) for r in commentary.commentary_suspect_numbers(spark, root).collect()}
    assert banded == per_doc and banded


def test_band_edges_are_inclusive(spark):
    found = spark.createDataFrame([(1, "p", Decimal("3.95")), (2, "p", Decimal("3.96")), (3, "p", Decimal("-3.65")),
                                   (4, None, Decimal("3.8")), (5, "p", None)],
                                  "doc_id bigint, period string, value decimal(38,6)")
    allowed = spark.createDataFrame([("p", Decimal("3.8"))], "period string, value decimal(38,6)")
    assert sorted(r.doc_id for r in guardrail.unsupported_numbers(found, allowed).collect()) == [2, 3, 4, 5]


def test_band_join_on_exact_boundaries(spark):
    values = [Decimal(n) / 100 for n in range(-60, 61, 5)]
    found = spark.createDataFrame([(i, "p", v) for i, v in enumerate(values)], "doc_id bigint, period string, value decimal(38,6)")
    allowed_vals = [Decimal("0.15"), Decimal("-0.30"), Decimal("0.45")]
    allowed = spark.createDataFrame([("p", a) for a in allowed_vals], "period string, value decimal(38,6)")
    got = sorted(r.doc_id for r in guardrail.unsupported_numbers(found, allowed).collect())
    expected = [i for i, v in enumerate(values) if not any(abs(v - a) <= Decimal("0.15") for a in allowed_vals)]
    assert got == expected


def test_enforced_guardrail_signals_failing_documents(spark):
    root = data_dir("sf0.001")
    verdicts = commentary.commentary_guardrail(spark, root)
    assert verdicts.where("NOT passed").count() > 0
    with pytest.raises(guardrail.CommentaryRejected):
        commentary.commentary_guardrail(spark, root, enforce=True)
    passing = spark.createDataFrame([(1, "p", 0, [], True)], verdicts.schema)
    assert guardrail.enforce_verdicts(passing) == 1


def test_numbers_at_great_depth(spark):
    payload = spark.createDataFrame([("p", '{"a":' * 150 + "7" + "}" * 150)], "period string, payload string")
    assert [r.value for r in guardrail.numeric_leaves(payload).collect()] == [7]
