"""Draws the documents that look most like a target text collection, by importance resampling.

A text's features are its words and runs of words, hashed into buckets.  How much more frequent a bucket is in the
target than in the documents is its gain; a document's weight is the mean gain of its features.  Documents are
drawn without replacement in proportion to their weights: each gets its weight plus Gumbel noise made from its
id, and the highest sums win.  The same ids and seed always give the same draw.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.words import letter_words
from closekit.operators.numbering import number_in_order
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024


def count_features(words: list[bytes], longest: int, found: Counter) -> int:
    """Add the checksum of every run of 1 to longest words, joined by spaces, to found; returns how many there are.

    The checksum of a run goes on from that of the run without its last word.
    """
    sums = list(map(crc32, words))
    found.update(sums)
    total = len(sums)
    following = [b" " + w for w in words] if longest > 1 else []
    for length in range(1, min(longest, len(words))):
        sums = list(map(crc32, following[length:], sums))
        found.update(sums)
        total += len(sums)
    return total


def _in_buckets(found: Counter, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and the count of each checksum."""
    sums = np.fromiter(found.keys(), np.int64, len(found))
    return sums % buckets, np.fromiter(found.values(), np.int64, len(found))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket; only one sum for each bucket comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = Counter()
            for text in batch.column(0).cast(pa.binary()):
                count_features(letter_words(text.as_py()), longest, found)
            np.add.at(total, *_in_buckets(found, buckets))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    sums = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for row in sums.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents, add-one smoothed."""
    buckets, of_documents, of_target = len(documents), sum(documents), sum(target)
    return np.array([math.floor(1000 * math.log(float(t + 1) * (of_documents + buckets) / (float(s + 1) * (of_target + buckets))))
                     for s, t in zip(documents, target)], np.int64)


def _weigh(gains, longest: int):
    """A column function: words, features and mean gain of a text."""

    @F.arrow_udf("struct<n_words bigint, n_features bigint, weight bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        known, rows = gains.value, []
        for text in texts.cast(pa.binary()):
            words, found = letter_words(text.as_py()), Counter()
            total = count_features(words, longest, found)
            places, times = _in_buckets(found, len(known))
            rows.append((len(words), total, int(known[places] @ times) // total if total else 0))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def draw_like_target(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     target_text: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS,
                     least_words: int = LEAST_WORDS, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to the target texts and draw a share of them.

    Returns one row per input row: the id, n_features, weight, score (weight plus noise) and rank, which is 1, 2, 3,
    ... for the drawn documents, highest score first and smaller ids first among equal scores, and null for the
    others.  The share is taken of the documents with least_words words or more; only those can be drawn.  Null,
    empty and blank texts have no features and weight 0.  Repeated rows are drawn apart; they have equal scores.  A
    null id counts as empty text in the noise.  With an empty target all gains come from the documents alone.
    """
    gains = bucket_gains(bucket_counts(documents.select(text), longest, buckets),
                         bucket_counts(target.select(target_text), longest, buckets))
    weigh = _weigh(documents.sparkSession.sparkContext.broadcast(gains), longest)
    weighed = stage_table(documents.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text)).alias("found")), "importance")
    scored = weighed.select("doc_id", "found.*", (F.col("found.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"))
    drawn = scored.agg(F.count_if(F.col("n_words") >= least_words)).first()[0] * percent // 100
    # Documents that can't be drawn come last, so that a place up to the number drawn is a rank.
    order = F.struct(F.col("n_words") < least_words, -F.col("score"), "doc_id")
    placed = number_in_order(scored.withColumn("order", order), "order", "place")
    return placed.select(F.col("doc_id").alias(doc_id), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the folder's documents that is drawn for its likeness to the benchmark, among all documents."""
    return draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
