"""One CSV file of any size, read by many tasks.

A line break ends a record only outside quotes, so a task that starts in the middle of the file can't tell records
apart by itself.  Whether a block of the file starts inside quotes follows from the number of quotation marks before
it: one scan counts them for each block, and running sums over the blocks give the answer.  Each task then finds its
records.  What is left of a record at a block's end, and at the start of the next, is put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closekit.plans.workspace import stage_table
from closekit.sources.workbook import MissingColumns

# Records handed to Spark at a time.
RECORDS_PER_BATCH = 10_000


def _fields(records: Iterable[str]) -> Iterator[list[str]]:
    """The fields of whole records, without line ends; blank records are passed over."""
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(record.removesuffix("\r") for record in records))


def _columns_batch(rows: list[list[str]], places: list[int], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], pa.string()) for i in places]
    empty = pa.nulls(len(rows), pa.string())
    return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int32()), empty], names)


def read_large_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The given columns of every record of one UTF-8 CSV file with a header line, as text.

    path is the file, or a folder with only this file.  Columns are taken by header name; further columns don't matter
    and a missing one is an error.  Fields may be quoted, with quotation marks doubled inside, and then hold commas and
    line breaks; quotation marks stand in quoted fields only.  An empty field is empty text.  Records end with \\n or
    \\r\\n; a byte-order mark and blank lines are passed over.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("block"))
    first = lines.where("block = 0").limit(1).collect()
    header = next(_fields([first[0].value.removeprefix("﻿")]), []) if first else []
    missing = [c for c in columns if c not in header]
    if missing:
        raise MissingColumns(f"{path} lacks the columns {missing}")
    places = [header.index(c) for c in columns]
    names = [*[f"c{i}" for i in range(len(columns))], "block", "part", "piece"]

    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("block").agg(F.sum(marks).alias("marks"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block, whose size is set by spark.sql.files.maxPartitionBytes.
    starts = blocks.select("block", (F.coalesce(F.sum("marks").over(before), F.lit(0)) % 2 == 1).alias("quoted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, quoted, started, held, records, pieces = None, False, True, [], [], []

        def close_block():
            # The rest of an unfinished record: part 2 begins one, part 1 goes on with it through the whole block.
            if held:
                pieces.append((block, 2 if started else 1, "\n".join(held)))

        for batch in batches:
            for value, at, starts_quoted in zip(*(column.to_pylist() for column in batch.columns)):
                if at != block:
                    close_block()
                    if starts_quoted is None:
                        raise RuntimeError(f"{path} was split differently between two scans; run the job again")
                    block, quoted, started, held = at, starts_quoted, not starts_quoted, []
                    if at == 0:
                        # The header line.
                        continue
                held.append(value)
                quoted ^= value.count('"') & 1
                if not quoted:
                    if started:
                        records.append("\n".join(held))
                    else:
                        pieces.append((block, 0, "\n".join(held)))
                    started, held = True, []
                if len(records) == RECORDS_PER_BATCH:
                    yield _columns_batch(list(_fields(records)), places, names)
                    records = []
        close_block()
        yield _columns_batch(list(_fields(records)), places, names)
        if pieces:
            empty = pa.nulls(len(pieces), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*[empty] * len(columns), *[pa.array(c, k) for c, k in zip(zip(*pieces), (pa.int64(), pa.int32(), pa.string()))]], names)

    text = ", ".join(f"{name} string" for name in names[:-3])
    read_once = stage_table(lines.join(F.broadcast(starts), "block", "left").select("value", "block", "quoted").mapInArrow(
        read, f"{text}, block bigint, part int, piece string"), "large-csv")

    # At most two pieces for each block: an end of the record before (0), or its middle (1), and a beginning (2).
    order = Window.orderBy("block", "part")
    pieces = read_once.where("block is not null").withColumn("record", F.count_if(F.col("part") == 2).over(order))
    joined = pieces.groupBy("record").agg(F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("block", "part", "piece"))), lambda p: p["piece"]), "\n").alias("record_text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_fields(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in places], names[:-3])

    whole = read_once.where("block is null").select(*names[:-3])
    return whole.unionByName(joined.select("record_text").mapInArrow(parse, text)).toDF(*columns)
