"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A text's fingerprint has 64 bits. Each run of three words is hashed, and a bit of the
fingerprint is set if it is set in over half of these hashes. Similar texts get fingerprints
that differ in few bits.

All pairs of fingerprints within a few bits of each other are found with vantage-point trees.
Each node of a tree holds a fingerprint, the vantage point, and a radius that halves the
fingerprints by their distance from it. Two fingerprints that differ in at most ``slack`` bits
have distances to any vantage point that differ by no more than that, so fingerprints inside
the radius but within ``slack`` of it also go to the outer branch. Every close pair then meets
in some leaf, whatever the tree: it is fitted on a sample, which sets only the cost.

Over all 64 bits, random fingerprints lie so near to every radius that many go both ways. So the
bits are divided into parts with a tree for each. Of four parts, one has no differing bit if there
are three in all; in that part's tree the slack is 0, and no fingerprint goes both ways.

Leaves are compared in blocks of bounded size, also if one leaf holds many fingerprints. Equal
fingerprints are reduced to one before the search. A block returns one link for each member at
most, not its pairs, and connected components of these links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.links import merge_linked
from marketlens.llm.tables import read, stored
from marketlens.operators.graph import star_components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
PARTS = 4
LEAF_ROWS = 1 << 12
BLOCK_ROWS = 1 << 16
COMPARED_AT_ONCE = 1 << 22
MAX_DEPTH = 14
SAMPLE_PER_LEAF = 8
TEXT_BLOCK = 1 << 20


def word_blocks(text: str, size: int = TEXT_BLOCK) -> Iterator[list[bytes]]:
    """The words of ``text`` with A-Z in lower case, in lists from about ``size`` bytes each.

    Words are divided by ASCII white space. The lists keep memory bounded on long texts.
    """
    data = text.encode("utf-8", "surrogatepass").lower()
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` over runs of ``width`` words; 0 if it has no words.

    Repeated runs count each time. A text with fewer words is one run.
    """
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for block in word_blocks(text or ""):
        words = tail + block
        runs = zip(*(islice(words, i, None) for i in range(width)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)),
                             dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[-(width - 1):] if width > 1 else []
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, code) for each row of ``docs``: the fingerprint as a signed 64-bit integer."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py()) for t in batch["text"]], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(codes.view(np.int64))],
                                  names=["doc_id", "code"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code long")


def distances(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The number of bits in which ``codes`` and ``others`` differ."""
    return np.bitwise_count((codes ^ others).view(np.uint64))


class VantageTree:
    """A complete vantage-point tree whose nodes are numbered as in a heap, from 1.

    Only the bits of ``mask`` count. Codes that differ in at most ``slack`` of them share a leaf.
    """

    def __init__(self, sample: np.ndarray, depth: int, slack: int, mask: int = -1):
        self.depth, self.slack, self.mask = depth, slack, np.int64(mask)
        sample = sample & self.mask
        self.points = np.zeros(1 << depth, dtype=np.int64)
        self.radii = np.zeros(1 << depth, dtype=np.int64)
        members = {1: sample}
        for node in range(1, 1 << depth):
            own = members.pop(node, sample[:0])
            if len(own):
                self.points[node] = own[0]
                away = distances(own, own[0])
                self.radii[node] = np.median(away)
                members[2 * node] = own[away <= self.radii[node]]
                members[2 * node + 1] = own[away > self.radii[node]]

    def leaves(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes`` and a leaf for each; a position comes once for each leaf."""
        codes = codes & self.mask
        at, node = np.arange(len(codes)), np.ones(len(codes), dtype=np.int64)
        for _ in range(self.depth):
            away = distances(codes[at], self.points[node]).astype(np.int64)
            outer = away > self.radii[node]
            near = ~outer & (away > self.radii[node] - self.slack)
            at, node = np.append(at, at[near]), np.append(2 * node + outer, 2 * node[near] + 1)
        return at, node


def vantage_trees(sample: np.ndarray, depth: int, max_bits: int) -> list[VantageTree]:
    """A tree for each part of the bits; codes within ``max_bits`` bits share a leaf in one."""
    bits = np.arange(64).reshape(PARTS, -1)
    masks = np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64), axis=1).view(np.int64)
    return [VantageTree(sample, depth, max_bits // PARTS, mask) for mask in masks]


def close_codes(codes: np.ndarray, blocks: np.ndarray, vantage: int, max_bits: int) -> np.ndarray:
    """A label for each of ``codes``: the position of the first one it is linked with.

    With two different values in ``blocks``, only pairs across them are compared. The codes
    must be in order of their distance from ``vantage``: a code is compared only with those
    whose distance is within ``max_bits`` of its own.
    """
    labels, away = np.arange(len(codes)), distances(codes, vantage).astype(np.int64)
    across = len(codes) and blocks.min() != blocks.max()
    step = max(1, COMPARED_AT_ONCE // max(1, len(codes)))
    for start in range(0, len(codes), step):
        part = slice(start, start + step)
        end = np.searchsorted(away, away[part][-1] + max_bits, side="right")
        linked = np.zeros((len(codes[part]), len(codes)), dtype=bool)
        linked[:, start:end] = distances(codes[part, None], codes[None, start:end]) <= max_bits
        if across:
            linked[:, start:end] &= blocks[part, None] != blocks[None, start:end]
            linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = True
        merge_linked(labels, linked)
    return labels


def close_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) links that connect all distinct ``code`` values within ``max_bits`` bits.

    Not every close pair is a link of its own, but it is connected by links.
    """
    total = codes.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, total) / LEAF_ROWS))))
    share = min(1.0, SAMPLE_PER_LEAF * 2.0 ** depth / max(1, total))
    sample = codes.sample(share, seed=SEED).toPandas()["code"].to_numpy(np.int64) if depth else []
    sample = np.random.default_rng(SEED).permutation(np.sort(np.array(sample, dtype=np.int64)))
    trees = vantage_trees(sample, depth, max_bits) if depth else [VantageTree(sample, 0, max_bits)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["code"].to_numpy(zero_copy_only=False)
            for part, tree in enumerate(trees):
                at, leaf = tree.leaves(own)
                yield pa.record_batch([pa.array(leaf * len(trees) + part), pa.array(own[at])],
                                      names=["leaf", "code"])

    def compare(table: pa.Table) -> pa.Table:
        own = table["code"].to_numpy()
        order = np.argsort(distances(own, own[0]), kind="stable")
        first, own, blocks = own[0], own[order], table["block"].to_numpy()[order]
        labels = close_codes(own, blocks, first, max_bits)
        joined = labels != np.arange(len(own))
        return pa.table({"src": own[joined], "dst": own[labels[joined]]})

    routed = codes.mapInArrow(route, "leaf long, code long")
    sizes = routed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocks = routed.join(F.broadcast(sizes), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("code"), "blocks"))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.col("blocks") - 1)))
    return pairs.groupBy("leaf", F.least("block", "other").alias("a"),
                         F.greatest("block", "other").alias("b")).applyInArrow(
        compare, "src long, dst long")


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, code, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that is reachable through documents whose
    fingerprints differ in at most ``max_bits`` bits. Texts without words, null ones included,
    have fingerprint 0 and are linked like any other. Repeated rows each return a row. Rows
    without a doc_id take part; a group of only such rows has no component_id.
    """
    coded = stored(fingerprints(docs), "simhash")
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("least_id"))
    groups = star_components(close_links(codes.select("code"), max_bits))
    grouped = codes.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    named = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return coded.join(grouped.join(named, "component").select("code", "component_id"), "code"
                      ).select("doc_id", "code", "component_id")


def one_of_each(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all columns, less all but one of each near-duplicate group.

    The row with the smallest doc_id stays, of several such rows any one. Rows without a doc_id
    come last. The rows are stored with a number each, so that rows with the same doc_id, or with
    none, are told apart.
    """
    rows = stored(docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"),
        F.monotonically_increasing_id().alias("row_id")), "numbered")
    ranked = rows.select(F.struct(
        F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "row_id"
    ).alias("doc_id"), F.col("row.text").alias("text"))
    least = near_duplicates(ranked, max_bits).where(F.col("doc_id") == F.col("component_id"))
    return rows.join(least.select("doc_id.row_id"), "row_id", "left_semi").select("row.*")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits and the smallest doc_id of its group."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        "component_id")
