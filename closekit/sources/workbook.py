"""Named sheets of spreadsheet workbooks (.xlsx), read into tables.

Each workbook is one file, so one task reads it: a small per-file step unzips the workbook once and gives
every row of the wanted sheets as a map from header to text.  Everything after that is Spark.  Files are
spread over tasks, so many workbooks read in parallel.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day zero of spreadsheet serial dates (the 1900 date system).
SERIAL_DATE_EPOCH = "1899-12-30"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_TEXT = f"{{{_NS['m']}}}t"
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


class MissingColumns(ValueError):
    """A file or sheet lacks a column that its reader needs."""


def _joined_text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(_TEXT))


def _rows_of_sheet(root: ET.Element, shared: list[str]) -> Iterator[tuple[int, dict[str, str]]]:
    """(row number, {column letters: text}) of each row with a value."""
    for row in root.iterfind("m:sheetData/m:row", _NS):
        cells = {}
        for c in row.iterfind("m:c", _NS):
            v = c.find("m:v", _NS)
            if c.get("t") == "inlineStr":
                value = _joined_text(c)
            elif v is None or v.text is None:
                continue
            else:
                value = shared[int(v.text)] if c.get("t") == "s" else v.text
            cells[re.match("[A-Z]+", c.get("r")).group()] = value
        if cells:
            yield int(row.get("r")), cells


def workbook_rows(content: bytes, sheets: Mapping[str, Sequence[str]]) -> Iterator[tuple[str, int, dict[str, str | None]]]:
    """(sheet, row, {header: text or None}) below the header row of each wanted sheet that the workbook has."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_joined_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        for sheet in ET.fromstring(z.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", _NS):
            name = sheet.get("name")
            if name not in sheets:
                continue
            target = posixpath.join("/xl", targets[sheet.get(_REL_ID)]).lstrip("/")
            rows = _rows_of_sheet(ET.fromstring(z.read(target)), shared)
            headers = next(rows, (1, {}))[1]
            missing = [c for c in sheets[name] if c not in headers.values()]
            if missing:
                raise MissingColumns(f"sheet {name} lacks the columns {missing}")
            for number, cells in rows:
                yield name, number, {header: cells.get(column) for column, header in headers.items()}


def sheet_rows(workbooks: DataFrame, sheets: Mapping[str, Sequence[str]]) -> DataFrame:
    """(workbook, sheet, row, cells) of the named sheets in workbooks (path, content), each unzipped once.

    sheets maps a sheet's name to the columns it must have; a workbook without the sheet adds no rows.
    Blank cells are null values in the map of their row.
    """
    kinds = {"workbook": pa.string(), "sheet": pa.string(), "row": pa.int32(), "cells": pa.map_(pa.string(), pa.string())}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(path, sheet, row, list(cells.items())) for sheet, row, cells in workbook_rows(content.as_py(), sheets)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    return workbooks.select("path", "content").repartition("path").mapInArrow(
        read, "workbook string, sheet string, row int, cells map<string,string>")


def _cast(value: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DateType):
        serial = value.try_cast("double")
        return F.when(serial.isNotNull(), F.date_add(F.lit(SERIAL_DATE_EPOCH).cast("date"), F.floor(serial).cast("int"))
                      ).otherwise(F.try_to_date(value, "yyyy-MM-dd"))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # Integers may be stored as '12' or '12.0'.
        return value.cast("decimal(38,6)").cast(dtype)
    return value.cast(dtype)


def sheet_table(rows: DataFrame, sheet: str, schema: T.StructType | None = None) -> DataFrame:
    """One sheet of sheet_rows() as a table over all workbooks, columns named by the headers.

    With a schema, its fields are taken by name and cast (spreadsheet serial numbers become dates for DATE
    fields); without one, every header becomes a text column.  A header that a workbook lacks gives nulls.
    """
    own = rows.where(F.col("sheet") == sheet)
    if schema is None:
        names = own.select(F.explode(F.map_keys("cells")).alias("name")).distinct().orderBy("name").collect()
        schema = T.StructType([T.StructField(r["name"], T.StringType()) for r in names])
    return own.select(*[_cast(F.col("cells")[f.name], f.dataType).alias(f.name) for f in schema.fields])


def read_workbook_sheet(spark: SparkSession, folder: str, sheet: str, schema: T.StructType | None = None) -> DataFrame:
    """The named sheet of every .xlsx file in folder as one table; see sheet_table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return sheet_table(sheet_rows(files, {sheet: schema.fieldNames() if schema else ()}), sheet, schema)
