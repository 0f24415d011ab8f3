"""Commentary guardrail on arrival: a verdict per document as documents stream in.

Each document's verdict depends only on its own text and the published payload
of its period, so the stream is stateless: a stream-static join with the
per-period allowed sets (a checked broadcast) and per-row array functions.
Verdicts go to Spark's file sink, whose commit log and the query checkpoint
make a restart resume without losing or repeating a verdict.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from closekit import config, schemas
from closekit.operators import guardrail
from closekit.plans.commentary import VERDICT_COLUMNS
from closekit.plans.workspace import job_folder, stage_table
from closekit.sources.tables import read_table, stream_glob, table_path



def start_guardrail(spark: SparkSession, source: str, payload_docs: DataFrame, verdict_path: str, checkpoint: str,
                    tolerance=config.FIGURE_TOLERANCE, files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Start the guardrail query over commentary files under source; returns the query."""
    reader = spark.readStream.schema(schemas.COMMENTARY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    allowed = stage_table(guardrail.allowed_sets(guardrail.allowed_numbers(guardrail.numeric_leaves(payload_docs))),
                          "allowed-numbers")
    verdicts = guardrail.document_verdicts(reader.parquet(source), allowed, tolerance).select(*VERDICT_COLUMNS)
    writer = verdicts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(verdict_path)


def commentary_guardrail_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the commentary of root through the guardrail until caught up; returns every verdict written."""
    out_root = out_root or job_folder(spark, "guardrail")
    path = os.path.join(out_root, "verdicts")
    query = start_guardrail(spark, stream_glob(table_path(root, "commentary")), read_table(spark, root, "payload_docs"), path,
                            os.path.join(out_root, "_checkpoint"))
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(path).select(*VERDICT_COLUMNS)
