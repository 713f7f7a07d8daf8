"""Passages that repeat across documents, by a sparse suffix array.

A suffix is a document's text from some word on. Suffixes that are neighbours in sorted order
share the longest beginnings, so repeated passages show there. Only suffixes at chosen places are
kept: of every ``MIN_WORDS - HEAD_WORDS + 1`` places in a row, the one whose first ``HEAD_WORDS``
words have the smallest hash. The choice depends on those words alone, so two copies of a passage
of ``MIN_WORDS`` words have a suffix chosen at the same place.

The kept suffixes are sorted by the hash of their first words, and each is compared with its
nearest neighbours from other documents. Matches that overlap within a document make a passage.
Its ends are extended in the same way: the suffixes near them are sorted by the words that follow
their first ones, and by the words before them, the nearest first. The neighbours in these orders
agree with a suffix for longer than any other document does.

So every passage of at least ``MIN_WORDS`` words that stands in two documents is found whole.
Repeats of ``HEAD_WORDS`` words or more may be found. The sorts deal rows by their whole keys, so a
passage that very many documents share is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import slices
from marketlens.llm.decontamination import run_hashes
from marketlens.llm.tables import read, stored
from marketlens.llm.words import words_of

MIN_WORDS = 50
HEAD_WORDS = 40
REACH = MIN_WORDS - HEAD_WORDS
#: How many sorted suffixes are compared at a time.
CHUNK_ROWS = 200_000
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text."""
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def chosen_suffixes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The places of the suffixes to keep, in words, and the hashes of their first words."""
    heads = run_hashes(word_hashes(text), HEAD_WORDS)
    heads = (heads ^ (heads >> np.uint64(32))) * _MIXER
    if not len(heads):
        return np.zeros(0, np.int64), heads
    windows = np.lib.stride_tricks.sliding_window_view(heads, min(len(heads), REACH + 1))
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return places, heads[places]


def suffixes(docs: DataFrame) -> DataFrame:
    """(head, doc_id, at) for each kept suffix of ``docs`` (doc_id, text)."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chosen_suffixes(text.as_py()) for text in batch["text"]]
            owner = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
            places, heads = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            yield pa.record_batch([pa.array(heads.view(np.int64)), batch["doc_id"].take(pa.array(owner)),
                                   pa.array(places.astype(np.int32))], names=["head", "doc_id", "at"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"head long, doc_id {kind}, at int")


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (doc_id, head, at, span, side) with the hashes of the ``words`` next to them.

    ``side`` is -1 for the words before a suffix, the nearest first, and 1 for those after its
    first ``HEAD_WORDS``.
    """
    wanted = places.groupBy("doc_id").agg(
        F.collect_set(F.struct("head", "at", "span", "side")).alias("places"))
    rows = docs.select("doc_id", "text").join(wanted, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners, own, near = [], [], []
            for i, (text, places) in enumerate(zip(batch["text"], batch["places"])):
                hashes = word_hashes(text.as_py()).view(np.int64)
                for place in places.as_py():
                    at = place["at"]
                    end = at + HEAD_WORDS
                    near.append(hashes[end:end + REACH] if place["side"] > 0
                                else hashes[max(0, at - REACH):at][::-1])
                    owners.append(i), own.append(place)
            columns = [pa.array([place[name] for place in own], kind) for name, kind in
                       (("head", pa.int64()), ("at", pa.int32()), ("span", pa.int32()), ("side", pa.int32()))]
            yield pa.record_batch([batch["doc_id"].take(pa.array(owners, pa.int64())), *columns,
                                   pa.array(near, pa.list_(pa.int64()))],
                                  names=["doc_id", "head", "at", "span", "side", "words"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, head long, at int, span int, side int, words array<long>")


def _compare(rows: pa.Table) -> pa.Table:
    """Sorted suffixes, each with its better neighbour from another document.

    ``more`` says how many of their ``words`` agree; it is null where no other document has the
    same ``head``. Rows whose neighbours may lie beyond the ends of ``rows`` are ``open``, as are
    the outermost rows that suffixes beyond the ends may need.
    """
    n = len(rows)
    heads = rows["head"].to_numpy()
    owners = rows["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    lists = rows["words"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    words = np.zeros((n, sizes.max()), np.int64)
    words[np.arange(words.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()

    starts = np.flatnonzero(np.r_[True, (heads[1:] != heads[:-1]) | (owners[1:] != owners[:-1])])
    stretch = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    more, other = np.full(n, -1), np.zeros(n, np.int64)
    is_open = (stretch == 0) | (stretch == stretch[-1])
    for neighbours, end in ((starts[stretch] - 1, n - 1), (np.r_[starts[1:], n][stretch], 0)):
        real = (neighbours >= 0) & (neighbours < n)
        real[real] = heads[neighbours[real]] == heads[real]
        if real[end]:
            is_open[neighbours[end]] = True
        mine, theirs = np.flatnonzero(real), neighbours[real]
        agreeing = np.logical_and.accumulate(words[mine] == words[theirs], axis=1).sum(axis=1)
        agreeing = np.minimum(agreeing, np.minimum(sizes[mine], sizes[theirs]))
        better = agreeing > more[mine]
        more[mine[better]], other[mine[better]] = agreeing[better], theirs[better]
    found = pa.array(other, mask=more < 0)
    return rows.drop_columns(["words"]).append_column(
        "more", pa.array(more.astype(np.int32), mask=more < 0)).append_column(
        "other_doc_id", rows["doc_id"].take(found)).append_column(
        "other_at", rows["at"].take(found)).append_column("open", pa.array(is_open))


def with_neighbours(rows: DataFrame, job: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The suffixes ``rows`` (head, words, doc_id, at, ...) whose head another document has too.

    Adds ``more``, the most ``words`` that one agrees on with a suffix of another document, and
    that suffix as ``other_doc_id`` and ``other_at``. A suffix may come twice, then once with its
    largest ``more``. Tasks go through sorted rows in chunks; the few suffixes at the ends of chunks are
    compared once more among themselves.
    """
    order = ["head", "words", "doc_id", "at"]
    added = ["more", "other_doc_id", "other_at"]

    def schema(rows: DataFrame) -> str:
        kinds = {name: rows.schema[name].dataType.simpleString() for name in rows.columns if name != "words"}
        kinds |= {"more": "int", "other_doc_id": kinds["doc_id"], "other_at": "int", "open": "boolean"}
        return ", ".join(f"{name} {kind}" for name, kind in kinds.items())

    def run(most: float, keep_open: bool):
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunk, size = [], 0
            for batch in batches:
                chunk.append(batch)
                size += len(batch)
                if size >= most:
                    yield from compared(chunk)
                    chunk, size = [], 0
            if size:
                yield from compared(chunk)

        def compared(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(chunk)
            found = _compare(table)
            wanted = pc.is_valid(found["more"])
            if keep_open:
                found = found.append_column("words", pc.if_else(
                    found["open"], table["words"], pa.scalar(None, table["words"].type)))
                wanted = pc.or_(wanted, found["open"])
            return found.filter(wanted).to_batches()

        return compare

    first = stored(rows.sort(*order).mapInArrow(
        run(chunk_rows, True), f"{schema(rows)}, words array<long>"), job)
    ends = first.where("open").select(*rows.columns)
    # A document may repeat a line very often. Its suffixes that agree in all words are compared once.
    alike = ends.groupBy("head", "words", "doc_id").agg(F.min("at").alias("at")).withColumn(
        "same_words", F.col("words"))
    found = alike.repartition("head").sortWithinPartitions(*order).mapInArrow(
        run(float("inf"), False), schema(alike)).select(
        "head", F.col("same_words").alias("words"), "doc_id", *added)
    return first.where("more is not null").drop("words", "open").unionByName(
        ends.join(found, ["head", "words", "doc_id"]).drop("words"))


def repeated_passages(docs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(doc_id, start, n_words, other_doc_id, other_start) for each passage of ``docs``
    (doc_id, text) that stands in another document too.

    Places count words from 0. ``other_doc_id`` is one of the documents that share the passage's
    first words. Repeats within one document don't count. Rows that share a doc_id are taken for
    one document. Rows without a doc_id are left out, as nothing could name them.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    kept = stored(suffixes(named), "suffixes")
    matches = with_neighbours(kept.withColumn("words", F.array().cast("array<long>")), "matches",
                              chunk_rows).select("doc_id", "head", "at")

    order = Window.partitionBy("doc_id").orderBy("at")
    opens = F.coalesce(F.col("at") > F.lag("at").over(order) + HEAD_WORDS, F.lit(True))
    span = Window.partitionBy("doc_id", "number")
    spans = stored(matches.withColumn("number", F.sum(opens.cast("int")).over(order)).select(
        "doc_id", "head", "at", F.min("at").over(span).alias("span"),
        F.max("at").over(span).alias("last")), "passages")

    # An end may be reached from any suffix near it, and compared with suffixes anywhere.
    sides = F.array_compact(F.array(F.when(F.col("at") < F.col("span") + REACH, -1),
                                    F.when(F.col("at") > F.col("last") - REACH, 1)))
    wanted = spans.select("head", F.explode(sides).alias("side")).distinct()
    near = _surroundings(named, spans.join(wanted, "head").drop("last"))
    grown = with_neighbours(near.withColumn("head", F.xxhash64("head", "side")), "extensions", chunk_rows)
    start = F.when(F.col("side") < 0, F.col("at") - F.col("more"))
    end = F.when(F.col("side") > 0, F.col("at") + HEAD_WORDS + F.col("more"))
    other = F.struct("other_doc_id", (F.col("other_at") - F.col("more")).alias("other_start"))
    return grown.groupBy("doc_id", "span").agg(
        F.min(F.when(start.isNotNull(), F.struct(start.alias("start"), other.alias("other")))).alias("first"),
        F.max(end).alias("end")).select(
        "doc_id", "first.start", (F.col("end") - F.col("first.start")).alias("n_words"), "first.other.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passage of a document that other documents repeat."""
    return repeated_passages(read(spark, data_dir, "documents"))
