"""Packing tokenised documents into training sequences by minimum bin slack.

Only the number of pieces of each length matters for a packing, and there are at most as many lengths as a
sequence has tokens.  So the plan is made on that small histogram: per sequence, a subset-sum over the lengths
still available, held as the bits of one integer, finds the fullest combination; it is taken as often as the
counts allow.  Spark counts the lengths, numbers the pieces of each length and looks up each piece's place.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closekit.llm.subwords import vocabulary_path, word_ids
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths (length: copies) whose sum is the largest that fits into room; longer ones first."""
    sums, steps, all_sums = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if counts[n] and n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(copies, left)
            steps.append((length, take, sums))
            sums |= sums << take * length & all_sums
            left, copies = left - take, copies * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Fill sequences one pattern at a time: the longest piece left, and the fullest combination beside it.

    Returns rows (length, first piece, first sequence, copies per sequence, offset), sorted: from its first
    piece on, the pieces of that length go to successive sequences, so many to each.
    """
    left, given, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            pattern = fullest(left, size - longest)
            left[longest] += 1
            pattern[longest] = pattern.get(longest, 0) + 1
            times, offset = min(left[n] // copies for n, copies in pattern.items()), 0
            for length, copies in sorted(pattern.items(), reverse=True):
                rows.append((length, given[length], sequence, copies, offset))
                given[length] += copies * times
                left[length] -= copies * times
                offset += copies * length
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def tokenize(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS,
             tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, closed by END_ID, into pieces of at most size ids.

    Columns: the id, piece, start, length, ids_crc32, the piece's number among those of its length in its
    batch, and ids (little-endian 32-bit) if asked for.  Null and empty texts give the closing id alone.
    """
    path = vocabulary_path(tokenizer_dir)
    end = np.array([END_ID], "<u4").tobytes()
    columns = {"doc": pa.int32(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
               "ids_crc32": pa.int64(), "batch": pa.int64(), "nth": pa.int64()} | ({"ids": pa.binary()} if with_ids else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(path).of
        for number, batch in enumerate(batches):
            rows, seen, name = [], {}, TaskContext.get().partitionId() << 32 | number
            for doc, x in enumerate(batch.column(1).cast(pa.binary())):
                ids = ids_of(x.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    length = len(part) // 4
                    seen[length] = seen.get(length, -1) + 1
                    rows.append((doc, piece, at // 4, length, crc32(part), name, seen[length], *[part] * with_ids))
            values = zip(*rows) if rows else [()] * len(columns)
            doc, *arrays = (pa.array(v, kind) for v, kind in zip(values, columns.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(doc), *arrays], [doc_id, *list(columns)[1:]])

    kinds = "piece int, start bigint, length bigint, ids_crc32 bigint, batch bigint, nth bigint" + ", ids binary" * with_ids
    id_kind = documents.select(doc_id).schema[0].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(cut, f"`{doc_id}` {id_kind}, {kinds}")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of tokenize() its sequence_id and its offset there; an empty table stays empty.

    Pieces of equal length are numbered from counts per batch, so copies of one document in any number
    never meet in one task.
    """
    pieces = stage_table(pieces, "pieces")
    counts = stage_table(pieces.groupBy("length", "batch").agg(F.count("*").alias("n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(totals, size)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1))
    first = counts.select("length", "batch", F.coalesce(before, F.lit(0)).alias("first"))

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(plan[:, 0] << 48 | plan[:, 1], length << 48 | number, side="right") - 1].reshape(-1, 5)
        nth = number - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)], ["sequence_id", "offset"])

    placed = pieces.join(first, ["length", "batch"]).withColumn("at", place("length", F.col("first") + F.col("nth")))
    kept = [c for c in pieces.columns if c not in ("batch", "nth")]
    return placed.select(*kept, "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder in sequences of 4096 tokens: one row per piece with its place."""
    return pack(tokenize(read_table(spark, folder, "documents")))
