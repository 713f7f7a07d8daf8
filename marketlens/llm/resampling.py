"""Drawing documents that resemble a target collection: importance resampling of hashed n-grams.

Each run of one to three words falls into a bucket by the CRC-32 of its bytes. A bucket that the
target's texts fill more than the documents do has a positive gain, one that they fill less a
negative one. A document weighs the sum of the gains of its runs, and the draw takes the highest
weights with a pseudo-random (Gumbel) term added, which draws without replacement in proportion to
the weights' exponentials.

The vocabulary has a head and a tail. The head is the most frequent words of all documents, a
fixed number of them, and is sent to every task with the words' CRC states: the checksum of a run
follows from the state of its first word and those of the next, without a look at the bytes. Pairs
of the most frequent words have their states and buckets in a table. Runs with a word outside the
head take the CRC of their bytes. Both ways give the same bucket, so the totals are exact, and the
size of the head decides the speed alone.

Documents are read three times: for word counts, for bucket totals and for weights. Tasks add up
their own rows first, so only counts are shuffled. The draw sorts narrow rows over all tasks and
numbers them by adding the row counts of the partitions before.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import slices
from marketlens.llm.frequent import most_frequent
from marketlens.llm.tables import read, stored
from marketlens.llm.words import words_of

BUCKETS = 10_000
ORDERS = 3
HEAD_WORDS = 32_768
PAIRED_WORDS = 1_024
LONGEST_HEAD_WORD = 40
MAX_COUNTED = 1_000_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42


def _zero_bytes(longest: int) -> np.ndarray:
    """What 0 to ``longest`` zero bytes make of a CRC, for each value of each of its four bytes.

    A CRC is linear, so that of a text with another after it is the first's CRC, moved on by as
    many zero bytes as the other text has, xor the other's CRC.
    """
    step = np.array([crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)
    moved = [np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(longest):
        moved.append((moved[-1] >> 8) ^ step[moved[-1] & 255])
    return np.stack(moved).ravel()


class RunBuckets:
    """The buckets of the word runs of texts, with ``head`` as the frequent words, best first."""

    def __init__(self, head: list[bytes], buckets: int = BUCKETS):
        self.buckets, self.tail = buckets, len(head)
        self.ids = {word: i for i, word in enumerate(head)}
        self.alone = np.array([*map(crc32, head), 0], np.uint32)
        self.after_space = np.array([*(crc32(b" " + word) for word in head), 0], np.uint32)
        self.moves = np.array([*(len(word) + 1 for word in head), 0], np.int64) * 1024
        self.zeros = _zero_bytes(max(map(len, head), default=0) + 1)
        paired = np.arange(min(PAIRED_WORDS, len(head)))
        self.paired = len(paired)
        self.pair_states = self._followed(np.repeat(self.alone[paired], self.paired),
                                          np.tile(paired, self.paired))
        self.pair_buckets = (self.pair_states % buckets).astype(np.int32)

    def _followed(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The CRC of the runs with ``states``, each with a space and a head word added."""
        out, moves = self.after_space[words], self.moves[words]
        for byte in range(4):
            out ^= self.zeros[moves + (byte * 256 + ((states >> (8 * byte)) & 255))]
        return out

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        """A row per order with the bucket of the run that starts at each word.

        ``texts`` are lists of words. Runs that would pass a text's end get ``buckets``, one
        more than the last bucket.
        """
        words = list(chain.from_iterable(texts))
        ids = np.fromiter(map(self.ids.get, words, repeat(self.tail)), np.int64, len(words))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
        out = np.full((ORDERS, len(words)), self.buckets, np.int32)
        states, known = self.alone[ids], ids < self.tail
        out[0, known] = states[known] % self.buckets
        for order in range(1, ORDERS):
            known = known[:-1] & (ids[order:] < self.tail)
            states, next_words = states[:-1], ids[order:]
            rest = known
            if order == 1:
                frequent = np.flatnonzero((ids[:-1] < self.paired) & (next_words < self.paired))
                pairs = ids[frequent] * self.paired + next_words[frequent]
                out[1, frequent] = self.pair_buckets[pairs]
                rest = known.copy()
                rest[frequent] = False
            rest = np.flatnonzero(rest)
            found = self._followed(states[rest], next_words[rest])
            out[order, rest] = found % self.buckets
            states = states.copy()
            states[rest] = found
            if order == 1:
                states[frequent] = self.pair_states[pairs]
        self._add_tail(out, words, ids, left)
        for order in range(1, ORDERS):
            out[order, left <= order] = self.buckets
        return out

    def _add_tail(self, out: np.ndarray, words: list[bytes], ids: np.ndarray,
                  left: np.ndarray) -> None:
        """Fill in the runs that hold a word outside the head, from the CRC of their bytes."""
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if words else ends
        tail = ids == self.tail
        for order in range(ORDERS):
            if order:
                tail = tail[:-1] | (ids[order:] == self.tail)
            at = np.flatnonzero(tail & (left[:len(tail)] > order))
            spans = zip(starts[at].tolist(), ends[at + order].tolist())
            out[order, at] = np.fromiter((crc32(joined[a:b]) for a, b in spans), np.int64,
                                         len(at)) % self.buckets


def head_words(docs: DataFrame, n_words: int = HEAD_WORDS) -> list[bytes]:
    """The most frequent words of all of ``docs`` (text), at most ``n_words``, best first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows():
            return pa.record_batch([pa.array(counts.keys(), pa.binary()),
                                    pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
            if len(counts) > MAX_COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    counted = docs.select("text").mapInArrow(run, "word binary, n long")
    counts = stored(counted.where(F.octet_length("word") <= LONGEST_HEAD_WORD).groupBy("word")
                    .agg(F.sum("n").alias("n")), "words")
    top = most_frequent(counts, n_words).select("n", "word").collect()
    return [bytes(word) for _, word in sorted(top, key=lambda row: (-row.n, row.word))]


def bucket_totals(docs: DataFrame, head: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts of ``docs`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, totals = RunBuckets(head, buckets), np.zeros(buckets + 1, np.int64)
        for batch in slices(batches):
            found = finder.of([words_of(text) for text in batch["text"].to_pylist()])
            totals += np.bincount(found.ravel(), minlength=buckets + 1)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(totals[:-1])],
                              names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of the smoothed share in the target over that in the
    documents, rounded down."""
    smooth = len(own)
    n_own, n_target = int(own.sum()) + smooth, int(target.sum()) + smooth
    return np.array([math.floor(1000 * math.log((t + 1) * n_own / ((s + 1) * n_target)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row of ``docs`` (doc_id, text).

    ``target`` (text) holds the texts to resemble. A text without words, or null, has weight 0.
    """
    head = head_words(docs)
    gains = np.append(bucket_gains(bucket_totals(docs, head), bucket_totals(target, head)), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunBuckets(head)
        for batch in slices(batches):
            texts = [words_of(text) for text in batch["text"].to_pylist()]
            sums = np.concatenate([[0], np.cumsum(gains[finder.of(texts)].sum(axis=0))])
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            ends = np.cumsum(sizes)
            features = sum(np.maximum(sizes - order, 0) for order in range(ORDERS))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes), pa.array(features),
                                   pa.array(sums[ends] - sums[ends - sizes])],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw(rows: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
         seed: int = SEED) -> DataFrame:
    """``rows`` of :func:`weighted` with their ``score`` and their ``rank`` in the draw.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn, highest
    scores first, ties by doc_id. The others' rank is null. The random part of a score depends on
    the seed and doc_id alone; a null doc_id counts as an empty one. Rows that share a doc_id are
    ranked one by one.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    enough = F.col("n_words") >= min_words
    place = F.monotonically_increasing_id()
    order = [F.desc(enough), F.desc("score"), "doc_id", "n_features", "weight"]
    ordered = stored(scored.orderBy(*order).withColumn("place", place).select(
        "*", F.shiftright("place", 33).alias("part"),
        F.col("place").bitwiseAND((1 << 33) - 1).alias("at")).drop("place"), "resampling")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(enough).alias("eligible"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.expr(f"{percent} * sum(eligible) over () div 100").alias("n_drawn"))
    rank = F.col("before") + F.col("at") + 1
    return ordered.join(F.broadcast(offsets), "part").select(
        *scored.columns, F.when(rank <= F.col("n_drawn"), rank).alias("rank"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw of documents that resemble the benchmark's texts, with all documents' scores."""
    docs = read(spark, data_dir, "documents")
    return draw(weighted(docs, read(spark, data_dir, "benchmark"))).drop("n_words")
