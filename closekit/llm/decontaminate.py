"""Benchmark decontamination: which documents repeat passages of benchmark items.

A prefix-filtered set join.  Each item is cut into windows of consecutive words; a window is the set of its
word pairs, ordered from the rarest in the documents to the most common.  Containment asks for every pair of a
window, so one necessary prefix token, its rarest pair, finds all candidates.  Position bounds drop places
where the window would not fit around that pair, and the words themselves are compared before a hit counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.words import letter_words
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

WINDOW_WORDS = 10

# Benchmark text that one scan of the documents compares, in characters; a longer benchmark takes several scans.
BLOCK_CHARS = 16_000_000

FOUND = "struct<n_words bigint, n_hit bigint, spans array<int>, items array<string>>"


def item_windows(items: list[tuple[str | None, bytes | None]], size: int) -> dict[tuple[bytes, ...], set[str]]:
    """The distinct windows of size words, each with the ids of its items; a shorter item is one window."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        words = letter_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i:i + size])].update([item_id] if item_id is not None else [])
    return dict(windows)


def _tokens(words: list[bytes] | tuple[bytes, ...]) -> list[tuple[bytes, ...]]:
    """The word pairs of a window; a window of one word has that word."""
    return list(zip(words, words[1:])) or [tuple(words)]


def _pair_counts(documents: DataFrame, text: str, tokens) -> dict[tuple[bytes, ...], int]:
    """How often each word pair of the benchmark block occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, seen = tokens.value, Counter()
        known = numbers.keys()
        for batch in batches:
            for x in batch.column(0).cast(pa.binary()):
                words = letter_words(x.as_py())
                seen.update(g for g in zip(words, words[1:]) if g in known)
        yield pa.RecordBatch.from_arrays(
            [pa.array([numbers[g] for g in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())], ["token", "n"])

    counted = documents.select(text).mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    by_number = {r["token"]: r["n"] for r in counted.toLocalIterator()}
    return {g: by_number.get(i, 0) for g, i in tokens.value.items()}


def prefix_index(windows: dict[tuple[bytes, ...], set[str]], counts: dict[tuple[bytes, ...], int]) -> dict:
    """For each window's rarest token: the token's place in the window, the window and its items."""
    index = defaultdict(list)
    for window, items in windows.items():
        at, token = min(enumerate(_tokens(window)), key=lambda x: (counts.get(x[1], 0), x[1], x[0]))
        index[token].append((at, window, tuple(sorted(items))))
    return dict(index)


def find_windows(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges where an indexed window occurs, and the items of those windows."""
    spans, items = [], set()
    candidates = [(i, g) for i, g in enumerate(zip(words, words[1:])) if g in index]
    if any(len(g) == 1 for g in index):
        candidates += [(i, (w,)) for i, w in enumerate(words) if (w,) in index]
    for i, token in candidates:
        for at, window, owners in index[token]:
            start = i - at
            end = start + len(window)
            if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                spans.append((start, end))
                items.update(owners)
    return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping word ranges joined, as start, end, start, end."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _scan(index):
    """A column function that adds the hits of one benchmark block to those found before."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        found, known = [], index.value
        for text, earlier in zip(texts.cast(pa.binary()).to_pylist(), before.to_pylist()):
            words = letter_words(text)
            spans, items = find_windows(words, known)
            if earlier:
                spans += zip(earlier["spans"][::2], earlier["spans"][1::2])
                items.update(earlier["items"])
            flat = _merged(spans)
            found.append((len(words), sum(flat[1::2]) - sum(flat[::2]), flat, sorted(items)))
        n_words, n_hit, flat, items = zip(*found) if found else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(flat, pa.list_(pa.int32())),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "n_hit", "spans", "items"])

    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window_words: int = WINDOW_WORDS,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Search every document for every window of the benchmark items.

    Returns (row, found): row holds all columns of documents as they are, so no name can clash, and found has
    n_words, n_hit (words inside an occurrence), spans (their merged word ranges: start, end, ...) and items
    (ids as text, sorted as text).  Null and empty texts have no words and no hits; items without words match
    nothing; an item without an id still marks words but is not named.  An empty benchmark finds nothing.

    The benchmark is the query set.  It is taken in blocks of about block_chars, and each block's index is
    sent to the executors in turn, so memory stays bounded however many items there are.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    rows = documents.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        windows = item_windows([(r["id"], r["text"]) for r in part.toLocalIterator()], window_words)
        tokens = dict.fromkeys(g for w in windows for g in _tokens(w))
        numbers = spark.sparkContext.broadcast({g: i for i, g in enumerate(tokens)})
        index = prefix_index(windows, _pair_counts(documents, text, numbers))
        rows = stage_table(rows, "benchmark-hits") if block else rows
        rows = rows.select("row", _scan(spark.sparkContext.broadcast(index))(F.col("row")[text], "found").alias("found"))
    return rows


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: words, words shared with benchmark passages, and the items concerned."""
    found = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, with their columns as they were."""
    return find_benchmark_passages(documents, benchmark).where("found.n_hit = 0").select("row.*")
