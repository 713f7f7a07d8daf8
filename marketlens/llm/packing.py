"""Packing documents into token sequences of one length: concatenate and cut.

The token ids of all documents, each with a separator id after it, form one long run, which is
cut into windows of ``length`` tokens. No token is dropped or repeated, and only the last
window needs padding.

The first pass tokenizes each document once and stores its ids with its offset among the tokens
of its partition. The partitions' totals, one row each, are then summed up in order, which gives
every partition, and so every document, its offset in the whole run. The second pass cuts each
document where a window ends: a document that crosses ends has a piece in each of the windows.
No step sorts documents or brings more than one row per partition together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import slices
from marketlens.llm.tables import read, stored
from marketlens.llm.tokens import ID, TextEncoder, WordEncoder

LENGTH = 4096
SEPARATOR_ID = 2
VOCABULARY = "word_bpe_49k.json"

_encoders: dict[tuple[str, bool], TextEncoder | WordEncoder] = {}


def _encoder(definition: str, by_word: bool) -> TextEncoder | WordEncoder:
    """The worker's own encoder, which keeps its words from task to task."""
    key = definition, by_word
    if key not in _encoders:
        _encoders[key] = (WordEncoder if by_word else TextEncoder)(definition)
    return _encoders[key]


def tokenized(docs: DataFrame, definition: str, separator: int = SEPARATOR_ID,
              by_word: bool = False) -> DataFrame:
    """(doc_id, ids, part, part_offset) for each row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids and ``separator`` as little-endian unsigned 32-bit integers,
    ``part_offset`` the number of ids before them in partition ``part``.
    """
    rows = docs.select("doc_id", "text")
    end = ID.type(separator).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = _encoder(definition, by_word), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [found + end for found in
                   encoder.encode([t or "" for t in batch["text"].to_pylist()])]
            offsets = []
            for own in ids:
                offsets.append(offset)
                offset += len(own) // ID.itemsize
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()),
                                   pa.array([part] * len(ids), pa.int32()),
                                   pa.array(offsets, pa.int64())],
                                  names=["doc_id", "ids", "part", "part_offset"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, part int, part_offset long")


def pack(docs: DataFrame, definition: str, length: int = LENGTH, separator: int = SEPARATOR_ID,
         by_word: bool = False) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text), placed in sequences of ``length`` tokens.

    ``definition`` is a tokenizer's JSON definition; ``by_word`` says that it suits
    :class:`~marketlens.llm.tokens.WordEncoder`. Each piece has the doc_id, ``start`` (tokens of
    its document before it), ``n_tokens``, ``ids`` (bytes, as in :func:`tokenized`),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Sequences are numbered from
    0 and have no gaps. A null or empty text is the separator alone. Repeated rows and rows
    without a doc_id are packed like any other.
    """
    tokens = stored(tokenized(docs, definition, separator, by_word), "packing").withColumn(
        "doc_tokens", F.expr(f"octet_length(ids) div {ID.itemsize}"))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = totals.select("part", F.coalesce(
        F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").withColumn(
        "at", F.col("before") + F.col("part_offset"))
    first, last = F.expr(f"at div {length}"), F.expr(f"(at + doc_tokens - 1) div {length}")
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    end = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("at"))
    pieces = cut.withColumn("start", start).withColumn("n_tokens", end - start)
    return pieces.select(
        "doc_id", "start", "n_tokens",
        F.expr(f"substring(ids, cast(start * {ID.itemsize} + 1 as int), "
               f"cast(n_tokens * {ID.itemsize} as int))").alias("ids"),
        "doc_tokens", "sequence_id", (F.col("at") + F.col("start")
                                      - F.col("sequence_id") * length).alias("offset"))


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer's JSON definition; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", F.col("n_tokens").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the packed sequences."""
    return piece_checksums(pack(read(spark, data_dir, "documents"), read_definition(),
                                by_word=True))
