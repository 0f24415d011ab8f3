"""The files a close starts from, as received: a table of paths below the close folder and file contents.

Ledger and sales extracts are CSV files whose columns are taken by header name; the chart, stores and budget
come from workbook sheets.  FileSources offers them under the same names as the tables of a close.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config, schemas
from closekit.functions.cleaning import blank_null_tokens
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table
from closekit.sources.workbook import MissingColumns, sheet_rows, sheet_table

LEDGER_COLUMNS = ("line_id", *config.LEDGER_TEXT_COLUMNS, "extracted_at")

# Sheets of a close and the columns each must have.
SHEETS = {
    "Chart_of_Accounts": schemas.COA_ACCOUNTS.fieldNames(),
    "Store_Master": schemas.STORE_MASTER.fieldNames(),
    "Budget_by_Month": schemas.BUDGET_ID_COLUMNS,
    "Budget_Drivers": schemas.BUDGET_DRIVERS.fieldNames(),
}

# CSV records handed to Spark at a time.
RECORDS_PER_BATCH = 10_000


def read_close_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of every file of the close folder."""
    return read_table(spark, root, "close_files").select("path", "content")


def files_in(files: DataFrame, folder: str, ending: str) -> DataFrame:
    """The files below a folder whose names have the given ending."""
    return files.where(F.col("path").startswith(f"{folder}/") & F.col("path").endswith(ending))


def csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(path, *columns) of every record of CSV files, as text, taken by header name.

    Quoted fields may hold commas and line breaks, which is why a file is read by one task, in batches; the
    files are spread over tasks.  A byte-order mark, the line ends and further columns don't matter; a missing
    column fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                records = csv.reader(io.TextIOWrapper(io.BytesIO(content.as_py()), "utf-8-sig", newline=""))
                header = next(records, [])
                missing = [c for c in columns if c not in header]
                if missing:
                    raise MissingColumns(f"{path} lacks the columns {missing}")
                places, full = [header.index(c) for c in columns], filter(None, records)
                while chunk := list(islice(full, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(chunk)), *[pa.array([r[i] for r in chunk], pa.string()) for i in places]],
                        ["path", *columns])

    return files.select("path", "content").repartition("path").mapInArrow(read, ", ".join(f"{c} string" for c in ("path", *columns)))


def ledger_extracts(files: DataFrame) -> DataFrame:
    """Every record of the ledger's CSV extracts as text, spreadsheet null tokens turned into nulls."""
    raw = csv_records(files_in(files, "ledger", ".csv"), LEDGER_COLUMNS)
    return raw.withColumns({c: blank_null_tokens(c) for c in LEDGER_COLUMNS})


def commentary_files(files: DataFrame) -> DataFrame:
    """(path, period, text) of each commentary file; the period is the yyyy-MM its name begins with, else null."""
    name = F.element_at(F.split("path", "/"), -1)
    period = F.regexp_extract(name, r"^([0-9]{4}-(0[1-9]|1[0-2]))", 1)
    return files_in(files, "commentary", ".txt").select(
        "path", F.when(period != "", period).alias("period"), F.decode("content", "UTF-8").alias("text"))


class FileSources:
    """The inputs of a close read from its files, under the names of the tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.files = read_close_files(spark, root)

    @cached_property
    def sheets(self) -> DataFrame:
        """Rows of all needed sheets, written once to the shared folder; a sheet found in no workbook is an error."""
        rows = stage_table(sheet_rows(files_in(self.files, "workbooks", ".xlsx"), SHEETS), "sheets")
        absent = set(SHEETS) - {"Budget_Drivers"} - {r.sheet for r in rows.select("sheet").distinct().collect()}
        if absent:
            raise MissingColumns(f"no workbook has rows in the sheets {sorted(absent)}")
        return rows

    def gl_lines(self) -> DataFrame:
        return ledger_extracts(self.files).select(
            F.col("line_id").cast("bigint"), *config.LEDGER_TEXT_COLUMNS, F.col("extracted_at").cast("timestamp"))

    def coa_accounts(self) -> DataFrame:
        return sheet_table(self.sheets, "Chart_of_Accounts", schemas.COA_ACCOUNTS)

    def store_master(self) -> DataFrame:
        return sheet_table(self.sheets, "Store_Master", schemas.STORE_MASTER)

    def budget_wide(self) -> DataFrame:
        wide = sheet_table(self.sheets, "Budget_by_Month")
        return wide.select(*schemas.BUDGET_ID_COLUMNS, *[
            F.col(c).cast(schemas.AMOUNT) for c in wide.columns if c not in schemas.BUDGET_ID_COLUMNS])

    def budget_drivers(self) -> DataFrame:
        return sheet_table(self.sheets, "Budget_Drivers", schemas.BUDGET_DRIVERS)

    def volume_price(self) -> DataFrame:
        names = schemas.VOLUME_PRICE.fieldNames()
        sales = csv_records(files_in(self.files, "sales", ".csv"), names)
        return sales.select(*[F.col(f.name).cast(f.dataType) for f in schemas.VOLUME_PRICE.fields])
