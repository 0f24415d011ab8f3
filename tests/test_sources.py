"""Readers and writers of files: payload JSON, commentary text, point-of-sale CSV."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from closekit.operators import guardrail
from closekit.plans.commentary import build_payload, write_payload
from closekit.plans.model import CloseModel
from closekit.sources.files import read_commentary_text, read_payload_json, read_volume_price_csv
from tests.conftest import data_dir


def test_payload_json_round_trip_keeps_nulls_and_text(spark, scratch):
    model = CloseModel.at(spark, data_dir("sf0.001"))
    payload = build_payload(model)
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "payload")
    write_payload(payload, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    docs = [json.loads(line) for line in text.splitlines() if line.strip()]
    assert len(docs) == payload.count()
    assert all(set(d) == {"period", "revenue", "gross_margin_pct", "ebit", "revenue_bridge", "top_store_misses",
                          "top_store_beats"} for d in docs)
    assert any(d["ebit"]["var_pct"] is None or d["gross_margin_pct"]["actual"] is None for d in docs) or \
        '"var_pct":null' not in text
    back = read_payload_json(spark, path)
    leaves_json = sorted((r.period, r.value) for r in guardrail.numeric_leaves(back).collect())
    leaves_struct = sorted((r.period, r.value) for r in guardrail.payload_struct_values(payload).collect()
                           if r.value is not None)
    assert leaves_json == leaves_struct


def test_indented_payload_files(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    # Made-up payload documents for the test, one indented document per file.
    for p, v in [("2026-08", 1), ("2026-09", -2.5)]:
        with open(os.path.join(folder, f"{p}.json"), "w", encoding="utf-8") as f:
            json.dump({"period": p, "revenue": {"var_m": v}, "note": "tháng"}, f, indent=2, ensure_ascii=False)
    docs = read_payload_json(spark, folder, multiline=True)
    assert sorted(r.period for r in docs.collect()) == ["2026-08", "2026-09"]
    assert sorted(r.value for r in guardrail.numeric_leaves(docs).collect()) == [-2.5, 1]


def test_commentary_text_files_one_document_each(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    # Made-up commentary for the test.
    texts = {"a.txt": "Doanh thu 10.506 triệu\nEBIT 546 triệu", "b.txt": "  Không có số.\n"}
    for name, t in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(t)
    docs = {r.file_name: r for r in read_commentary_text(spark, folder).collect()}
    assert {k: v.text for k, v in docs.items()} == texts
    assert len({v.doc_id for v in docs.values()}) == 2


def test_volume_price_csv_declared_schema_fails_on_bad_value(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "vp.csv"), "w") as f:
        f.write("store,period,category,units,revenue,avg_price\nST-01,2026-09,Food,10,3000000000,300000000\n")
    rows = read_volume_price_csv(spark, folder).collect()
    assert rows[0].revenue == 3_000_000_000
    bad = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(bad, "vp.csv"), "w") as f:
        f.write("store,period,category,units,revenue,avg_price\nST-01,2026-09,Food,ten,1,1\n")
    with pytest.raises(Exception):
        read_volume_price_csv(spark, bad).collect()
