"""Streaming ingest and guardrail: the final rows equal the batch jobs, across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closekit.plans import commentary, ledger
from closekit.plans.model import CloseModel
from closekit.plans.versions import NewVersion
from closekit.sources.tables import null_token_ledger, read_table
from closekit.streaming import commentary_stream, ledger_ingest
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _split(spark, df, order, parts, folder):
    """Write df as numbered Parquet files in order, one folder of arriving extracts."""
    staged = os.path.join(folder, "_staged")
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, f) for f in files]


def _arrive(src: str, dst: str, order: int) -> None:
    """Copy one extract into the incoming folder with a modification time that fixes its arrival order."""
    shutil.copy(src, dst)
    stamp = 1_700_000_000 + order * 60
    os.utime(dst, (stamp, stamp))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_equals_batch_load_across_restart(spark, scratch):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    # The latest extracts arrive first, so originals replace copies that were loaded before them.
    files = _split(spark, read_table(spark, root, "gl_lines"), "line_id", 4, work)[::-1]
    source = os.path.join(work, "incoming")
    os.makedirs(source)
    coa = read_table(spark, root, "coa_accounts")
    fact_path, checkpoint = os.path.join(work, "fact"), os.path.join(work, "checkpoint")
    for i, f in enumerate(files[:2]):
        _arrive(f, os.path.join(source, f"part-{i:03d}.parquet"), i)
    _run(ledger_ingest.start_ingest(spark, source, coa, fact_path, checkpoint, files_per_trigger=1))
    partial = ledger_ingest.read_ingested(spark, fact_path).count()
    for i, f in enumerate(files[2:], start=2):
        _arrive(f, os.path.join(source, f"part-{i:03d}.parquet"), i)
    _run(ledger_ingest.start_ingest(spark, source, coa, fact_path, checkpoint, files_per_trigger=1))
    final = ledger_ingest.read_ingested(spark, fact_path)
    batch = ledger.actual_fact_rows(spark, root)
    assert 0 < partial < final.count()
    assert_same_rows(final.collect(), batch.collect(), "ingest")
    # A restart with nothing new adds nothing.
    _run(ledger_ingest.start_ingest(spark, source, coa, fact_path, checkpoint, files_per_trigger=1))
    assert ledger_ingest.read_ingested(spark, fact_path).count() == batch.count()


def test_guardrail_stream_equals_batch_across_restart(spark, scratch):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="guard-", dir=scratch)
    files = _split(spark, read_table(spark, root, "commentary"), "doc_id", 3, work)
    source = os.path.join(work, "incoming")
    os.makedirs(source)
    payload = read_table(spark, root, "payload_docs")
    out, checkpoint = os.path.join(work, "verdicts"), os.path.join(work, "checkpoint")
    _arrive(files[0], os.path.join(source, "a.parquet"), 0)
    _run(commentary_stream.start_guardrail(spark, source, payload, out, checkpoint))
    for i, f in enumerate(files[1:]):
        _arrive(f, os.path.join(source, f"b{i}.parquet"), i + 1)
    _run(commentary_stream.start_guardrail(spark, source, payload, out, checkpoint))
    got = spark.read.parquet(out).select(*commentary.VERDICT_COLUMNS).collect()
    expected = commentary.commentary_guardrail(spark, root).collect()
    assert_same_rows(got, expected, "guardrail stream")
    assert len({r.doc_id for r in got}) == len(got)


def test_interrupted_batch_leaves_no_trace_and_runs_again(spark, scratch):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="again-", dir=scratch)
    lines, coa = read_table(spark, root, "gl_lines"), read_table(spark, root, "coa_accounts")
    early, late = lines.where("line_id % 2 = 1"), lines.where("line_id % 2 = 0")
    ledger_ingest.merge_batch(spark, early, 0, coa, folder)
    before = ledger_ingest.read_ingested(spark, folder).collect()
    # A chart with two groups for one account stops the batch.
    conflicting = coa.unionByName(coa.withColumn("pnl_group", F.lit("COGS")))
    with pytest.raises(Exception, match="conflicting chart"):
        ledger_ingest.merge_batch(spark, late, 1, conflicting, folder)
    assert_same_rows(ledger_ingest.read_ingested(spark, folder).collect(), before, "after a failed batch")
    for _ in range(2):
        ledger_ingest.merge_batch(spark, late, 1, coa, folder)
    assert_same_rows(ledger_ingest.read_ingested(spark, folder).collect(), ledger.actual_fact_rows(spark, root).collect(),
                     "after the batch ran again")


def _stored(folder):
    """(folders, rows) of all additions on disk, listed or not."""
    found = {os.path.dirname(os.path.join(path, f)) for path, _, files in os.walk(os.path.join(folder, "lines"))
             for f in files if f.endswith(".parquet")}
    return found, sum(pq.read_metadata(os.path.join(d, f)).num_rows for d in found for f in os.listdir(d) if f.endswith(".parquet"))


def test_small_batches_are_merged_and_replaced_files_removed(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger_ingest, "MERGED_AT", 3)
    folder = tempfile.mkdtemp(prefix="small-", dir=scratch)
    root = data_dir("sf0.001")
    coa = read_table(spark, root, "coa_accounts")
    lines = read_table(spark, root, "gl_lines").where("posting_date LIKE '2026-0_-1_'").cache()
    batches = 12
    for number in range(batches):
        # A third of each batch comes again in the next one.
        part = lines.where((F.col("line_id") % batches == number) | ((F.col("line_id") % batches == number - 1) & (F.col("line_id") % 3 == 0)))
        if number == 7:
            # The run stops while it merges; the batch then runs again.
            with monkeypatch.context() as stop:
                stop.setattr(NewVersion, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
                with pytest.raises(OSError, match="stopped"):
                    ledger_ingest.merge_batch(spark, part, number, coa, folder)
        ledger_ingest.merge_batch(spark, part, number, coa, folder)
    found = ledger_ingest.read_ingested(spark, folder)
    batch = CloseModel.at(spark, root)
    batch.raw_ledger = null_token_ledger(lines)
    assert_same_rows(found.collect(), batch.actual.collect(), "merged")
    folders, rows = _stored(folder)
    months = found.select("period").distinct().count()
    assert len(folders) <= months * 2 * 6 and rows <= 3 * found.count()
    assert len(os.listdir(os.path.join(folder, "published"))) == 2
