"""Scores documents with a word-pair language model, kept as a weighted backoff automaton.

Each known word is a state; its arcs are the words seen after it, weighted by smoothed log-probabilities, and its
failure arc leads to the root, where every word has an arc.  Reading a text left to right, a word without an arc
takes the failure arc and then the root's; the weights passed add up to the text's log-probability.

No task holds the whole model.  Documents are dealt into blocks of bounded size.  A block sends the hashes of its
words and word pairs, with its training counts, to the shards that add them up over the corpus; the sums come
back in the same order and are all that the block's part of the automaton needs.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.words import space_words
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

# Weight of the word's own probability against the counts after a state, in words.
SMOOTHING = 5.0

# Text per block of documents and per shard of the counts, in bytes; bounds the memory of a task.
BLOCK_BYTES = 12_000_000

FOLDS = 5
HELD_OUT_FOLD = 1

# White space, so no word can be equal to it.
_END = b"\n"


class Block:
    """The words of some documents as numbers, each text closed by an end mark, and its distinct words and pairs.

    Distinct words and pairs are sorted by hash, so a block built twice from the same rows has the same order.
    """

    def __init__(self, texts: list[bytes | None]):
        stream: list[bytes] = []
        lengths = []
        for text in texts:
            words = space_words(text)
            stream += words
            stream.append(_END)
            lengths.append(len(words) + 1)
        numbers = {w: i for i, w in enumerate(dict.fromkeys(stream))}
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        word = np.fromiter(map(numbers.__getitem__, stream), np.int64, len(stream))
        del stream
        self.lengths = np.array(lengths, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.concatenate(([0], word[:-1]))
        before[self.starts] = numbers[_END]
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.word, self.before, self.word_keys = rank[word], rank[before], hashes[order]
        pairs, pair = np.unique(self.before * len(order) + self.word, return_inverse=True)
        first, second = np.divmod(pairs, len(order))
        mixed = (self.word_keys[first] * np.uint64(0x9E3779B97F4A7C15)) ^ self.word_keys[second]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        order = np.argsort(mixed)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.pair, self.pair_keys = rank[pair], mixed[order]

    def counts(self, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each distinct word and pair occurs in the documents that are not held out."""
        train = np.repeat(~held_out, self.lengths)
        return (np.bincount(self.word[train], minlength=len(self.word_keys)).astype(np.uint32),
                np.bincount(self.pair[train], minlength=len(self.pair_keys)).astype(np.uint32))

    def scores(self, words: np.ndarray, pairs: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, ...]:
        """Known words, base score and automaton score of each text, from the corpus counts of words and pairs."""
        chance = (words + 0.5) / (total + 0.5 * (distinct + 1))
        root = np.log10(chance)
        # A state is the word before; its outgoing counts sum up to its own count, the end mark leading to first words.
        failure = np.log10(SMOOTHING / (words + SMOOTHING))
        steps = failure[self.before] + root[self.word]
        seen = np.flatnonzero(pairs[self.pair])
        state, word = self.before[seen], self.word[seen]
        steps[seen] = np.log10((pairs[self.pair[seen]] + SMOOTHING * chance[word]) / (words[state] + SMOOTHING))
        known = np.add.reduceat((words > 0)[self.word].astype(np.int64), self.starts)
        return known, np.add.reduceat(root[self.word], self.starts), np.add.reduceat(steps, self.starts)


def _requests(shard_bits: int):
    """Cut a block's keys and training counts by the leading bits of the keys: one row per shard with any."""
    def cut(table: pa.Table) -> pa.Table:
        block = Block(table["text"].cast(pa.binary()).to_pylist())
        word_counts, pair_counts = block.counts(table["held_out"].to_numpy())
        edges = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits)
        w, p = (np.append(np.searchsorted(k, edges), len(k)) for k in (block.word_keys, block.pair_keys))
        rows = [(s, table["block"][0].as_py(), block.word_keys[w[s]:w[s + 1]].tobytes(), word_counts[w[s]:w[s + 1]].tobytes(),
                 block.pair_keys[p[s]:p[s + 1]].tobytes(), pair_counts[p[s]:p[s + 1]].tobytes())
                for s in range(1 << shard_bits) if w[s] < w[s + 1] or p[s] < p[s + 1]]
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                    ["shard", "block", "words", "word_counts", "pairs", "pair_counts"])
    return cut


def _sums(keys: list[bytes], counts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Add up counts of equal keys; return the sums for each list of keys in its order, and once per distinct key."""
    distinct, at = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
    sums = np.bincount(at, np.frombuffer(b"".join(counts), np.uint32), len(distinct)).astype(np.uint64)
    parts = np.split(sums[at], np.cumsum([len(k) // 8 for k in keys])[:-1])
    return [p.tobytes() for p in parts], sums


def _answer(table: pa.Table) -> pa.Table:
    """The corpus counts for every block's keys in one shard; the first row also carries the shard's totals."""
    words, sums = _sums(table["words"].to_pylist(), table["word_counts"].to_pylist())
    pairs, _ = _sums(table["pairs"].to_pylist(), table["pair_counts"].to_pylist())
    rest = [0] * (len(words) - 1)
    return pa.table({"shard": table["shard"], "block": table["block"], "words": pa.array(words, pa.binary()),
                     "pairs": pa.array(pairs, pa.binary()), "total": pa.array([int(sums.sum()), *rest], pa.int64()),
                     "distinct": pa.array([int((sums > 0).sum()), *rest], pa.int64())})


def score_documents(documents: DataFrame, held_out: str | Column, doc_id: str = "doc_id", text: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text under the model of the documents where held_out is not true.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score (words on their own) and score.  Null and
    empty texts hold the end mark alone.  Repeated rows are counted and scored each.  Without training documents
    every word is unknown.  An empty table gives an empty result.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    shard_bits = max(1, int(blocks).bit_length())
    flag = F.col(held_out) if isinstance(held_out, str) else held_out
    id_kind = documents.select(doc_id).schema[0].dataType.simpleString()
    rows = documents.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(flag, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(blocks)).alias("block"))
    asked = rows.groupBy("block").applyInArrow(
        _requests(shard_bits), "shard bigint, block bigint, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = stage_table(asked.groupBy("shard").applyInArrow(
        _answer, "shard bigint, block bigint, words binary, pairs binary, total bigint, distinct bigint"), "ngram-counts")
    total, distinct = (x or 0 for x in answers.agg(F.sum("total"), F.sum("distinct")).first())

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("shard")
        words, pairs = (np.frombuffer(b"".join(counts[c].to_pylist()), np.uint64).astype(np.float64) for c in ("words", "pairs"))
        block = Block(texts["text"].cast(pa.binary()).to_pylist())
        known, base, full = block.scores(words, pairs, total, distinct)
        return pa.table({doc_id: texts["id"], "held_out": texts["held_out"], "n_tokens": block.lengths, "n_known": known,
                         "train_tokens": np.full(len(known), total), "base_score": base, "score": full})

    return rows.groupBy("block").cogroup(answers.select("shard", "block", "words", "pairs").groupBy("block")).applyInArrow(
        score, f"`{doc_id}` {id_kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's documents; one fold in five, by a checksum of the id, is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return score_documents(read_table(spark, folder, "documents"), fold == HELD_OUT_FOLD)
