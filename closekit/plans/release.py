"""Releases written commentary together with the figures it cites."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config
from closekit.operators import guardrail
from closekit.plans.commentary import published_allowed_sets
from closekit.plans.versions import NewVersion
from closekit.plans.workspace import job_folder, stage_table
from closekit.sources.tables import CloseSources

RELEASED, HELD = "released", "held"


def report_pack_release(spark: SparkSession, root: str, out_root: str | None = None, tolerance=config.FIGURE_TOLERANCE,
                        enforce: bool = False) -> DataFrame:
    """Release every commentary whose figures are all published, beside its period's payload; return those released.

    Texts with an unsupported number, without a period or with a period that has no payload are held back and written
    apart with their unsupported numbers.  Both tables are published under out_root as one version, so a run that stops
    midway releases nothing.  Held texts don't keep others from release, but are reported; with enforce=True the job
    then raises CommentaryRejected, so that later steps stop.
    """
    sources = CloseSources(spark, root)
    payloads = sources.payload_docs().groupBy("period").agg(F.min("payload").alias("payload"))
    texts = sources.commentary().join(payloads, "period", "left")
    verdicts = guardrail.document_verdicts(texts, published_allowed_sets(sources), tolerance, also=["text", "payload"])
    judged = stage_table(verdicts.withColumn("release", F.col("passed") & F.col("payload").isNotNull()), "report-pack")

    version = NewVersion(spark, out_root or os.path.join(job_folder(spark, "report-pack"), "pack"))
    released = version.write(RELEASED, judged.where("release").select("doc_id", "period", "numbers_found", "text", "payload"))
    held = version.write(HELD, judged.where("not release").select("doc_id", "period", "numbers_found", "suspects", "text"))
    version.publish()

    count = held.count()
    print(f"[{'FAIL' if count else 'PASS'}] {count} commentary documents are held back")
    if enforce and count:
        raise guardrail.CommentaryRejected(f"{count} commentary documents are held back")
    return released
