"""Readers for text files a close receives: ledger CSV extracts, point-of-sale CSV,
payload JSON documents and commentary text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import schemas
from closekit.sources.large_csv import read_large_csv
from closekit.sources.tables import null_token_ledger


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw ledger from one CSV file of any size, with the columns and null tokens of the ledger table.

    All other text stays as it is in the file.  A line_id or extracted_at that can't be read fails the load.
    """
    typed = ("line_id", "extracted_at")
    raw = read_large_csv(spark, path, [f.name for f in schemas.GL_LINES])
    return null_token_ledger(raw.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) if f.name in typed else f.name
        for f in schemas.GL_LINES]))


def read_volume_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Point-of-sale volume/price CSV with its declared schema; a value that does not fit fails the load."""
    return (spark.read.schema(schemas.VOLUME_PRICE).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path))


def read_payload_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Payload JSON documents of any shape as (period, payload) with the document kept as JSON text.

    One document per line by default; multiline=True reads one indented document per file.
    """
    docs = spark.read.text(path, wholetext=multiline)
    docs = docs.withColumnRenamed("value", "payload").where(F.trim("payload") != "")
    return docs.select(F.get_json_object("payload", "$.period").alias("period"), "payload")


def read_commentary_text(spark: SparkSession, path: str) -> DataFrame:
    """Commentary text files, one document per file: (doc_id, file_name, text).

    doc_id is a stable 64-bit hash of the file path.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    return docs.select(F.xxhash64("file_path").alias("doc_id"), F.element_at(F.split("file_path", "/"), -1)
                       .alias("file_name"), "text")
