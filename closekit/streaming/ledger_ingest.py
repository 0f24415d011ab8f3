"""Continuous ledger ingest: copies removed against everything loaded before, fact kept current.

Ledger extract files are read as a stream.  A batch adds its own lines, cleaned and mapped, and rewrites no month.  A
line carries a digest of its raw text.  A re-sent copy can arrive months later and in any order, but it has the same
digest and posting date as its original, so readers keep the lowest line_id of each digest within a month.

What batches added to a month is merged step by step: when it has MERGED_AT additions of similar size, they become
one.  A line is thus rewritten once for each size, not for each batch, and a month never has many additions.  A batch
and its merges become visible together, with the number of the batch.  One that stopped half-way runs again as if it
had never begun, and one that is already in changes nothing, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit import schemas
from closekit.operators.ledger import DEDUP_KEY, clean_ledger, text_digest
from closekit.operators.mapping import actual_fact_rows, chart_lookup
from closekit.plans.versions import NewVersion, Part, read_published
from closekit.plans.workspace import job_folder
from closekit.sources.tables import null_token_ledger, read_table, stream_glob, table_path

FACT_ROWS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("pnl_group", T.StringType()),
    T.StructField("amount", schemas.AMOUNT),
    T.StructField("scenario", T.StringType()),
])

STORED_LINES = T.StructType([T.StructField("digest", T.BinaryType()), *FACT_ROWS.fields])

# So many additions of similar size to a month become one; also the ratio between sizes.
MERGED_AT = 8


def _without_copies(lines: DataFrame) -> DataFrame:
    """One line of each digest, the one with the lowest line_id; copies are equal in all else."""
    others = [c for c in STORED_LINES.fieldNames() if c != "line_id"]
    return lines.groupBy(*others).agg(F.min("line_id").alias("line_id")).select(*STORED_LINES.fieldNames())


def _additions_to_merge(parts: dict[Part, int]) -> list[Part]:
    """The additions of each month and size that have become too many."""
    alike = defaultdict(list)
    for part, n in parts.items():
        size = 0
        while n >= MERGED_AT:
            n, size = n // MERGED_AT, size + 1
        alike[part.period, size].append(part)
    return [part for own in alike.values() if len(own) >= MERGED_AT for part in own]


def merge_batch(spark: SparkSession, arrived: DataFrame, number: int, coa: DataFrame, folder: str) -> None:
    """Add newly arrived raw lines to those loaded before; a batch that is already in changes nothing."""
    version = NewVersion(spark, folder, keep=True)
    if version.note is not None and int(version.note) >= number:
        return
    raw = null_token_ledger(arrived).withColumn("digest", text_digest(DEDUP_KEY))
    rows = actual_fact_rows(clean_ledger(raw, strict=True, also=["digest"]), chart_lookup(coa), also=["digest"])
    version.add_periods("lines", _without_copies(rows))
    # A merge may complete a set of the next size.
    while many := _additions_to_merge(version.parts):
        version.replace("lines", many, _without_copies(version.read("lines", STORED_LINES, many)))
    version.publish(note=str(number))


def start_ingest(spark: SparkSession, source: str, coa: DataFrame, folder: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest query from ledger extract files under source into folder; returns the query.

    Extracts may arrive in any order.  A folder and its checkpoint belong together: start a new one with a new one.
    """
    reader = spark.readStream.schema(schemas.GL_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda arrived, number: merge_batch(spark, arrived, number, coa, folder)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """The Actual fact rows of all lines loaded so far."""
    return _without_copies(read_published(spark, folder, "lines", STORED_LINES)).select(*FACT_ROWS.fieldNames())


def incremental_ledger_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Ingest the ledger extract of root as a stream until caught up; returns the Actual fact rows loaded."""
    out_root = out_root or job_folder(spark, "ingest")
    folder = os.path.join(out_root, "ledger")
    query = start_ingest(spark, stream_glob(table_path(root, "gl_lines")), read_table(spark, root, "coa_accounts"),
                         folder, os.path.join(out_root, "_checkpoint"))
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_ingested(spark, folder)
