"""From raw documents to packed training sequences: the stages in order, each on all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm import decontaminate, packing, quality, secrets, simhash
from closekit.plans.workspace import job_folder
from closekit.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed rules and the fences of their language and source."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with near fingerprints."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the folder's benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced and n_chars counted anew."""
    found = secrets.find_secrets(docs)
    row = F.col("row").withField("text", F.col("found.masked"))
    changed = ~F.col("found.masked").eqNullSafe(F.col("row.text"))
    row = row.withField("n_chars", F.when(changed, F.length("found.masked")).otherwise(F.col("row.n_chars")).cast("bigint"))
    return found.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(packing.tokenize(docs))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents table; each result is written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    out = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(out, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
