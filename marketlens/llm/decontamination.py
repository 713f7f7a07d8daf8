"""Benchmark passages in documents, found by greedy string tiling.

A test item counts as leaked into a document when enough of its words are covered by tiles:
runs of at least ``SEED_WORDS`` words that stand in both texts. Tiles are chosen greedily, the
longest first, and don't overlap in either text. Their order is free, so an item whose
sentences were reordered is found as well.

Documents are joined with an index of the items' runs of ``SEED_WORDS`` words. Only items whose
shared runs could cover enough of them are tiled. Each step of the tiling finds the longest
unmarked run that both texts hold by comparing Karp-Rabin hashes of runs of one length, which
takes a few lengths, as any longer run holds the shorter ones.

The index goes to all tasks. It holds the items of a block of bounded size; a larger benchmark is
searched for block by block. Documents are never shuffled or joined with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.llm.words import words_of

SEED_WORDS = 5
COVERAGE = 0.8
INDEX_BYTES = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _words(text: str | None) -> list[bytes]:
    """The words of a text without regard to case, also that of letters beyond ASCII."""
    return words_of((text or "").lower())


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` ids, modulo 2 to the power 64."""
    if len(ids) < length:
        return np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.full(len(ids), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids.astype(np.uint64) * powers)])
    shift = np.cumprod(np.full(len(ids) - length + 1, _INVERSE))
    return (sums[length:] - sums[:-length]) * shift


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """(start in item, start in text, length) of greedily chosen common runs, longest first.

    Ids must be positive. Ties go to the first run of the item, then of the text.
    """
    item, text = item.astype(np.int64), text.astype(np.int64)
    item_marks, text_marks, found = -1, -2, []
    longest = min(len(item), len(text))
    while longest >= least:
        low, high, match = least, longest, None
        while low <= high:
            length = (low + high) // 2
            own, others = run_hashes(item, length), run_hashes(text, length)
            shared = np.flatnonzero(np.isin(own, others))
            if len(shared):
                match = int(shared[0]), int(np.argmax(others == own[shared[0]])), length
                low = length + 1
            else:
                high = length - 1
        if match is None:
            break
        a, b, longest = match
        found.append(match)
        item[a:a + longest], text[b:b + longest] = item_marks, text_marks
    return found


class ItemIndex:
    """The runs of ``SEED_WORDS`` words of some test items, by hash."""

    def __init__(self, items: list[tuple[object, str | None]], coverage: float):
        self.coverage = coverage
        self.ids: dict[bytes, int] = {}
        self.items = []
        for item_id, text in items:
            words = [self.ids.setdefault(word, len(self.ids) + 1) for word in _words(text)]
            if len(words) >= SEED_WORDS:
                self.items.append((item_id, np.array(words)))
        hashes = [run_hashes(words, SEED_WORDS) for _, words in self.items]
        owners = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        places = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else owners
        seeds = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.places = seeds[order], owners[order], places[order]

    def leaks(self, text: str | None) -> list[tuple[object, float, list[tuple[int, int, int]]]]:
        """(item_id, coverage, tiles) of each item that ``text`` leaks; tiles count words."""
        words = _words(text)
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), dtype=np.int64, count=len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        at = np.flatnonzero(unknown[SEED_WORDS:] == unknown[:-SEED_WORDS])
        if not len(at) or not len(self.seeds):
            return []
        hashes = run_hashes(ids, SEED_WORDS)[at]
        first = np.searchsorted(self.seeds, hashes, side="left")
        counts = np.searchsorted(self.seeds, hashes, side="right") - first
        at, first, counts = at[counts > 0], first[counts > 0], counts[counts > 0]
        if not len(at):
            return []
        skipped = np.repeat(np.cumsum(counts) - counts, counts)
        seeds = np.repeat(first, counts) + np.arange(counts.sum()) - skipped
        owners, places, starts = self.owners[seeds], self.places[seeds], np.repeat(at, counts)
        found = []
        for owner in np.unique(owners):
            item_id, item = self.items[owner]
            own = owners == owner
            reach = np.arange(SEED_WORDS)
            covered = np.unique(places[own][:, None] + reach)
            if len(covered) < self.coverage * len(item):
                continue
            near = np.unique(starts[own][:, None] + reach)
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            positions = np.insert(near, gaps, -1)
            part = np.where(positions < 0, len(self.ids) + 1, ids[positions])
            matched = [(a, int(positions[b]), n) for a, b, n in tiles(item, part)]
            share = sum(n for _, _, n in matched) / len(item)
            if share >= self.coverage:
                found.append((item_id, share, matched))
        return found


def indexes(benchmark: DataFrame, coverage: float = COVERAGE) -> Iterator[ItemIndex]:
    """Indexes over ``benchmark`` (item_id, text), each of about ``INDEX_BYTES`` of text at most."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / INDEX_BYTES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield ItemIndex([tuple(row) for row in own.collect()], coverage)


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for each row of ``docs`` and each item it leaks.

    ``tiles`` lists the starts in the item and in the document and the length, in words. Null
    and empty texts leak nothing. Items of fewer than ``SEED_WORDS`` words are too short to
    tell. Repeated documents and repeated items each return their rows.
    """
    rows = docs.select("doc_id", "text")
    kinds = [frame.schema[name].dataType.simpleString()
             for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    tile = pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "n_words")])

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *leak) for i, text in enumerate(batch["text"])
                         for leak in index.leaks(text.as_py())]
                at, items, shares, matched = zip(*found) if found else ((), (), (), ())
                spans = [[dict(zip(("item_start", "doc_start", "n_words"), t)) for t in own]
                         for own in matched]
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(items, item_type),
                     pa.array(shares, pa.float64()), pa.array(spans, pa.list_(tile))],
                    names=["doc_id", "item_id", "coverage", "tiles"])

        return rows.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles "
                               "array<struct<item_start: int, doc_start: int, n_words: int>>")

    item_type = pa.string() if kinds[1] == "string" else pa.int64()
    return reduce(DataFrame.unionByName, map(search, indexes(benchmark, coverage)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text leaks no item of ``benchmark``."""
    def clean(rows: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.leaks(t.as_py()) for t in batch["text"]],
                                            pa.bool_()))

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean, indexes(benchmark, coverage), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that it leaks, with the share of the item's words."""
    found = leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"),
                        F.expr("aggregate(tiles, 0, (n, tile) -> n + tile.n_words)").alias("n_words"))
