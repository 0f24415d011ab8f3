"""Ranked word search: the best documents for each of many queries, found through hashed max-sketches.

What a word adds to a document's score is the word's weight times its impact there, which depends on how often the
document has it and on the document's length.  A document's impacts are folded into a short sketch: each word has a
coordinate by its hash, which keeps the largest impact that falls there.  Looking up a query's words in the sketch
can only overstate them, so this gives an upper bound, for a whole batch of documents and queries at once.  Exact
scores are then worked out in descending order of the bounds, until no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closekit.llm.words import letter_words
from closekit.sources.tables import read_table

RESULTS = 10

# Percent of an average document's length penalty that does not depend on the length.
FLAT_PERCENT = 10

COORDINATES = 1024

# Documents whose sketches are held at a time.
SKETCHED_DOCUMENTS = 512

# Query text that one scan of the documents answers, in bytes; more queries take several scans.
BLOCK_BYTES = 2_000_000


class Queries:
    """The distinct words of a block of queries and, once the corpus is counted, their weights."""

    def __init__(self, queries: list[tuple[object, bytes | None]]):
        self.ids = [query_id for query_id, _ in queries]
        words = [dict.fromkeys(letter_words(text)) for _, text in queries]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for own in words for w in own))}
        self.words = [[self.numbers[w] for w in own] for own in words]
        self.coordinate = np.array([crc32(w) % COORDINATES for w in self.numbers], np.int64)

    def weigh(self, documents: int, total_words: int, holding: dict[int, int]) -> None:
        """Weigh each word by its rarity: documents with words, words in all of them, documents holding each word."""
        self.documents, self.total_words = documents, total_words
        self.weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(self.numbers))]
        # What each query asks of each coordinate.
        self.asked = np.zeros((COORDINATES, len(self.ids)))
        for query, own in enumerate(self.words):
            for word in own:
                self.asked[self.coordinate[word], query] += self.weights[word]

    def impacts(self, words: list[bytes]) -> dict[int, int]:
        """The impact of each query word that a document has."""
        found = Counter(map(self.numbers.get, words))
        found.pop(None, None)
        length = FLAT_PERCENT + (100 - FLAT_PERCENT) * len(words) * self.documents // self.total_words if words else 0
        return {word: 1_000_000_000 * n // (1000 * n + 8 * length) for word, n in found.items()}


class Best:
    """The best results of each query so far, as (-score, id is null, id), best first."""

    def __init__(self, queries: Queries, results: int):
        self.queries, self.results = queries, results
        self.found: list[list[tuple[int, bool, object]]] = [[] for _ in queries.ids]
        # The score that a document must reach; 1 until a query has all its results.
        self.least = np.ones(len(queries.ids))

    def add(self, ids: list, impacts: list[dict[int, int]]) -> None:
        """Rank some more documents."""
        sketches = np.zeros((len(ids), COORDINATES))
        row = np.repeat(np.arange(len(ids)), [len(x) for x in impacts])
        words = np.array([w for x in impacts for w in x], np.int64)
        np.maximum.at(sketches, (row, self.queries.coordinate[words]), np.array([v for x in impacts for v in x.values()], float))
        # All terms are whole numbers below 2**53, so the bounds are exact.
        bounds = sketches @ self.queries.asked
        for query in np.flatnonzero((bounds >= self.least).any(axis=0)).tolist():
            own, words, of_query = self.found[query], self.queries.words[query], bounds[:, query]
            reached = np.flatnonzero(of_query >= self.least[query])
            for i in reached[np.argsort(-of_query[reached])].tolist():
                if of_query[i] < self.least[query]:
                    break
                impact = impacts[i]
                score = sum(self.queries.weights[w] * impact[w] for w in words if w in impact)
                if score > 0:
                    insort(own, (-score, ids[i] is None, ids[i]))
                    del own[self.results:]
                    if len(own) == self.results:
                        self.least[query] = -own[-1][0]


def _count_words(documents: DataFrame, queries: Queries) -> None:
    """Weigh the words of the queries by a scan of all documents (id, text)."""
    known = documents.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, holding, n_documents, n_words = known.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column(1).cast(pa.binary()):
                words = letter_words(text.as_py())
                n_documents += bool(words)
                n_words += len(words)
                holding.update(numbers.keys() & set(words))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, -2, *map(numbers.get, holding)], pa.int64()), pa.array([n_documents, n_words, *holding.values()], pa.int64())],
            ["word", "n"])

    counted = documents.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {row["word"]: row["n"] for row in counted.toLocalIterator()}
    queries.weigh(counts.pop(-1, 0), counts.pop(-2, 0), counts)


def _search_block(documents: DataFrame, queries: Queries, query_type: str, results: int) -> DataFrame:
    """The best documents of each task for each query of the block: (number, query_id, doc_id, score)."""
    _count_words(documents, queries)
    known = documents.sparkSession.sparkContext.broadcast(queries)
    query_kind = pa.string() if query_type == "string" else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind = Best(known.value, results), None
        for batch in batches:
            kind = batch.column(0).type
            texts = batch.column(1).cast(pa.binary())
            for at in range(0, len(texts), SKETCHED_DOCUMENTS):
                part = texts.slice(at, SKETCHED_DOCUMENTS)
                best.add(batch.column(0).slice(at, SKETCHED_DOCUMENTS).to_pylist(),
                         [best.queries.impacts(letter_words(text.as_py())) for text in part])
        rows = [(number, best.queries.ids[number], doc_id, -score)
                for number, own in enumerate(best.found) for score, _, doc_id in own]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), query_kind, kind, pa.int64()))],
                ["number", "query_id", "doc_id", "score"])

    doc_type = documents.schema[0].dataType.simpleString()
    return documents.mapInArrow(search, f"number int, query_id {query_type}, doc_id {doc_type}, score bigint")


def search_documents(documents: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text", results: int = RESULTS,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the documents that match each query best.

    Returns (query id, rank, doc id, score) with up to so many results for each row of queries, highest score first
    and smaller ids first among equal scores; documents that share no word of weight with a query are no results.
    Null and empty texts have no words.  Repeated documents take a place each, null ids come last among equal
    scores, and each repeated query gets its own results.  Other columns are not read, whatever their names.

    Queries are taken in blocks of about block_bytes of text, each sent to all tasks in turn, so memory doesn't grow
    with them.  A task returns only its best results for each query.
    """
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).cast("binary").alias("text"))
    query_type = asked.schema["query_id"].dataType.simpleString()
    read = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # A query without text takes room as well.
    total = asked.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 500)).first()[0] or 0
    blocks = 1 + total // block_bytes
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block)
        of_block = _search_block(read, Queries([(r["query_id"], r["text"]) for r in part.toLocalIterator()]), query_type, results)
        ranked = of_block.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
        found.append(ranked.select(F.col("query_id").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score"))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the folder that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
