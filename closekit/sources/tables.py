"""Parquet tables of a close: one dataset per input, named after the table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit import config, schemas
from closekit.functions.cleaning import blank_null_tokens

_DECLARED = {
    "gl_lines": schemas.GL_LINES,
    "coa_accounts": schemas.COA_ACCOUNTS,
    "store_master": schemas.STORE_MASTER,
    "budget_drivers": schemas.BUDGET_DRIVERS,
    "volume_price": schemas.VOLUME_PRICE,
    "commentary": schemas.COMMENTARY,
    "payload_docs": schemas.PAYLOAD_DOCS,
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder: '<root>/<name>.parquet' (a file or a folder)."""
    return os.path.join(root, f"{name}.parquet")


def stream_glob(path: str) -> str:
    """A glob matching exactly path, so a streaming file source accepts a single-file table too.

    The file source lists a directory or expands a glob; a one-character class on
    the last character turns a plain path into a glob without widening it.
    """
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one input table with its declared schema, so a value that does not fit its type fails the read."""
    schema = schema or _DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def null_token_ledger(raw: DataFrame) -> DataFrame:
    """The raw ledger with spreadsheet null tokens turned into nulls in the text columns; all other dirt kept."""
    return raw.withColumns({c: blank_null_tokens(c) for c in config.LEDGER_TEXT_COLUMNS})


@dataclass(frozen=True)
class CloseSources:
    """The input tables of a close under one folder."""

    spark: SparkSession
    root: str

    def gl_lines(self) -> DataFrame:
        """Raw ledger lines, null tokens already turned into nulls."""
        return null_token_ledger(read_table(self.spark, self.root, "gl_lines"))

    def coa_accounts(self) -> DataFrame:
        return read_table(self.spark, self.root, "coa_accounts")

    def store_master(self) -> DataFrame:
        return read_table(self.spark, self.root, "store_master")

    def budget_wide(self) -> DataFrame:
        """Wide budget: cost_center, account_name, then one DECIMAL column per month."""
        df = read_table(self.spark, self.root, "budget_wide")
        ids = list(schemas.BUDGET_ID_COLUMNS)
        months = [c for c in df.columns if c not in ids]
        return df.select(*[F.col(c).cast("string") for c in ids], *[F.col(c).cast(schemas.AMOUNT) for c in months])

    def budget_drivers(self) -> DataFrame:
        return read_table(self.spark, self.root, "budget_drivers")

    def volume_price(self) -> DataFrame:
        return read_table(self.spark, self.root, "volume_price")

    def commentary(self) -> DataFrame:
        return read_table(self.spark, self.root, "commentary")

    def payload_docs(self) -> DataFrame:
        return read_table(self.spark, self.root, "payload_docs")
