"""The corpus pipeline from documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from closekit.llm.packing import pack, tokenize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(draw: random.Random, words: int = 120) -> str:
    vocabulary = ["river", "market", "winter", "garden", "letter", "bridge", "window", "teacher", "morning", "village", "paper",
                  "stone", "music", "harbour", "kitchen", "forest", "the", "of", "and", "near", "under", "small", "quiet", "old"]
    return " ".join(draw.choice(vocabulary) for _ in range(words))


def write_tables(spark, folder: str, documents: list[tuple], items: list[tuple]) -> str:
    spark.createDataFrame(documents, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_take_effect_in_order(spark, tmp_path):
    draw = random.Random(5)
    texts = {i: prose(draw) for i in range(40)}
    question = prose(draw, 14)
    texts |= {50: texts[3], 51: texts[3], 52: prose(draw) + " " + question + " " + prose(draw), 53: "too short", 54: None, 55: ""}
    # A made-up password.
    texts[7] += " password = hunter2hunter2"
    folder = write_tables(spark, str(tmp_path), [(i, t, "en", "web", len(t or "")) for i, t in texts.items()], [("q", question)])
    packed = corpus_pipeline.run(spark, folder).collect()

    assert {r.doc_id for r in packed} == set(range(40))
    masked = corpus_pipeline.mask_secrets(spark, spark.createDataFrame([(7, texts[7], "en", "web", 0)], SCHEMA), folder)
    assert "hunter2" not in masked.first().text
    want = {(r.doc_id, r.ids_crc32) for r in pack(tokenize(masked)).collect()}
    assert want == {(r.doc_id, r.ids_crc32) for r in packed if r.doc_id == 7}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0),
                                       (None, "word " * 200_000, None, "web", None)]])
def test_every_stage_takes_odd_and_empty_tables(spark, tmp_path, rows):
    folder = write_tables(spark, str(tmp_path), rows, [])
    documents = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns, name
        assert kept.count() <= len(rows), name
    assert corpus_pipeline.run(spark, folder).count() == 0
