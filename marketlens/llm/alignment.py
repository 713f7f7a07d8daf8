"""Aligning the tokens of two tokenizers over the same texts, by where their tokens end.

Both tokenizers cut the same bytes. Where tokens of both end at one place, the text falls into
groups that hold whole tokens of either side; within them, tokens are linked where their bytes
overlap. The shorter list of ends is looked up in the longer one by galloping: steps that double
from the place of an end found before, then a binary search between the last two. The places
found give both results: ends that meet exactly close the groups, and the differences between
successive places are the ranges of tokens that each token overlaps. A batch of documents is
aligned in one go, as if it were one text.

How often each pair of ids is linked is counted over all documents, and documents are then scored
by these counts. The most frequent pairs, a fixed number of them, are broadcast to the scoring
tasks. Links of rarer pairs are joined to the table of counts instead; being rare, none of them can
fill a task. A document's tokens are stored once and read twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sized
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.batches import slices
from marketlens.llm.frequent import most_frequent
from marketlens.llm.tables import read, stored

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SPACE = "▁"
HEAD_PAIRS = 1_000_000
KEPT_WORDS = 300_000
TEXT_AT_ONCE = 2 << 20
IDS_AT_ONCE = 1 << 20
WORDS_PER_CALL = 1_000
#: Below this character all versions of Unicode agree on what is a letter or a number.
STABLE = "\u0250"
#: How byte-level tokenizers split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a space isn't followed by a word at once, words can't be encoded one by one.
ODD = re.compile(rf" (?:\s|\Z)|{SPACE}")


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others follow from U+0100 on in their order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass(frozen=True)
class Tokenizers:
    """Definitions of a byte-level tokenizer (a, JSON) and of a piece tokenizer (b, a model)."""

    a_definition: str
    b_model: bytes

    @cached_property
    def a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.a_definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def a_merges(self) -> tiktoken.Encoding:
        """The same merges in a library that applies them much faster."""
        special = self.a.get_added_tokens_decoder()
        return tiktoken.Encoding("a", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            own: i for i, own in enumerate(self.a_bytes) if i not in special})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        known = _byte_characters()
        names = {i: name for name, i in self.a.get_vocab().items()}
        return [bytes(known[c] for c in name) if all(c in known for c in name) else name.encode()
                for name in (names.get(i, "") for i in range(max(names) + 1))]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        return [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i)
                else piece.replace(SPACE, " ").encode() for i, piece in pieces]

    def __getstate__(self):
        return self.a_definition, self.b_model

    def __setstate__(self, state):
        self.__dict__.update(a_definition=state[0], b_model=state[1])


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """The two tokenizers in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as a, \
            open(os.path.join(folder, PIECES), "rb") as b:
        return Tokenizers(a.read(), b.read())


class PairEncoder:
    """Ids of both tokenizers for texts with a space before them, or None where the tokens of
    either don't add up to the text.

    Neither tokenizer has tokens with a space after another character, so a word gives the same
    ids wherever it stands. Each worker keeps the words that it has seen, in a table of bounded
    size. Texts with runs of white space are encoded as a whole.
    """

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.sides = tokenizers.a_bytes, tokenizers.b_bytes
        self.kind = id_type(*self.sides)
        self.begins = [np.array([own.startswith(b" ") for own in side]) for side in self.sides]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes] | None]:
        parts = [None if not text or ODD.search(f" {text}") else text.split(" ") for text in texts]
        self._learn(set().union(*filter(None, parts)))
        out = []
        for text, words in zip(texts, parts):
            if words:
                found = list(map(self.known.__getitem__, words))
                out.append(None if None in found else tuple(map(b"".join, zip(*found))))
            else:
                out.append(self._whole(text) if text else None)
        return out

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        if max(text) < STABLE:
            a_ids = self.tokenizers.a_merges.encode_ordinary(f" {text}")
        else:
            a_ids = self.tokenizers.a.encode(f" {text}", add_special_tokens=False).ids
        ids = a_ids, self.tokenizers.b.encode(text, num_threads=1)
        data = f" {text}".encode()
        if any(b"".join(map(side.__getitem__, own)) != data for side, own in zip(self.sides, ids)):
            return None
        return tuple(np.array(own, self.kind) for own in ids)

    def _whole(self, text: str) -> tuple[bytes, bytes] | None:
        found = self._ids(text)
        return found and tuple(own.tobytes() for own in found)

    def _learn(self, words: set[str]) -> None:
        """Add the words that are new; a table that would grow too large is begun anew."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        new = sorted(new, key=max)
        for start in range(0, len(new), WORDS_PER_CALL):
            part = new[start:start + WORDS_PER_CALL]
            found = self._ids(" ".join(part))
            if found is None:
                self.known.update((word, self._whole(word)) for word in part)
                continue
            cut = []
            for own, begins in zip(found, self.begins):
                starts = (np.flatnonzero(begins[own]) * own.itemsize).tolist()
                data = own.tobytes()
                cut.append([data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])])
            self.known.update(zip(part, zip(*cut, strict=True)))


def id_type(*sides: Sized) -> np.dtype:
    """The smallest unsigned integers that hold the ids of all of ``sides``."""
    return np.min_scalar_type(max(map(len, sides))).newbyteorder("<")


_encoders: dict[Tokenizers, PairEncoder] = {}


def _encoder(tokenizers: Tokenizers) -> PairEncoder:
    """The worker's own encoder, which keeps its words from task to task."""
    if tokenizers not in _encoders:
        _encoders[tokenizers] = PairEncoder(tokenizers)
    return _encoders[tokenizers]


def encoded(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(doc_id, a, b) for each row of ``docs`` (doc_id, text): both tokenizers' ids as bytes.

    They are null for a text that is null or empty, or that either tokenizer can't give back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizers)
        for batch in slices(batches, TEXT_AT_ONCE):
            found = encoder.encode(batch["text"].to_pylist())
            yield pa.record_batch([batch["doc_id"], *(
                pa.array([own and own[side] for own in found], pa.binary()) for side in (0, 1))],
                names=["doc_id", "a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, a binary, b binary")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the first index of ``long`` with a value not below it.

    Both ascend, and ``long`` ends with the greatest value of all. Values far apart come first; each
    of the others starts at the place of the nearest one found before it, steps on in doubling
    strides until it is passed, and ends with a binary search between the last two steps.
    """
    n, last = len(short), len(long) - 1
    places = np.zeros(n + 1, np.int64)
    gap = 1 << n.bit_length()
    while gap := gap >> 1:
        at = np.arange(gap, n + 1, 2 * gap)
        wanted, low = short[at - 1], places[at - gap]
        high, stride = low.copy(), 1
        ahead = np.flatnonzero(long[high] < wanted)
        while len(ahead):
            low[ahead] = high[ahead] + 1
            high[ahead] = np.minimum(high[ahead] + stride, last)
            ahead, stride = ahead[long[high[ahead]] < wanted[ahead]], 2 * stride
        between = np.flatnonzero(low < high)
        while len(between):
            middle = (low[between] + high[between]) // 2
            below = long[middle] < wanted[between]
            low[between[below]] = middle[below] + 1
            high[between[~below]] = middle[~below]
            between = between[low[between] < high[between]]
        places[at] = low
    return places[1:]


@dataclass
class Alignment:
    """The tokens of two sides over the same bytes, by their ends.

    ``a_last`` and ``b_last`` are the last tokens of each group; ``a_linked`` and ``b_linked`` hold
    one entry per link, in the order of the text.
    """

    a_last: np.ndarray
    b_last: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray

    @classmethod
    def of(cls, a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
        if len(a_ends) > len(b_ends):
            other = cls.of(b_ends, a_ends)
            return cls(other.b_last, other.a_last, other.b_linked, other.a_linked)
        places = gallop(a_ends, b_ends)
        common = b_ends[places] == a_ends if len(places) else np.zeros(0, bool)
        first = np.concatenate([[0], (places + common)[:-1]])[:len(places)]
        widths = places + 1 - first
        linked = np.repeat(np.arange(len(places)), widths)
        within = np.arange(len(linked)) - np.repeat(np.cumsum(widths) - widths, widths)
        return cls(np.flatnonzero(common), places[common], linked, first[linked] + within)


class _Tokens:
    """The tokens of a batch of rows of :func:`encoded`, aligned."""

    def __init__(self, batch: pa.RecordBatch, lengths: list[np.ndarray]):
        kind = id_type(*lengths)
        data = [[own or b"" for own in batch[side].to_pylist()] for side in ("a", "b")]
        self.a, self.b = (np.frombuffer(b"".join(own), kind).astype(np.int64) for own in data)
        self.a_sizes, self.b_sizes = (
            np.fromiter(map(len, own), np.int64, len(own)) // kind.itemsize for own in data)
        self.aligned = Alignment.of(np.cumsum(lengths[0][self.a]), np.cumsum(lengths[1][self.b]))
        self.keys = (self.a[self.aligned.a_linked] * len(lengths[1])
                     + self.b[self.aligned.b_linked])

    def groups(self, names: list[bytes]) -> list[bytes]:
        """The ids of each document's groups as text: ``a1,a2|b1;a3|b2,b3``.

        ``names`` are the ids with each mark that may follow them: comma and bar for side a, comma
        and semicolon for side b, each for all ids in turn.
        """
        size = len(names) // 4
        out = np.empty(len(self.a) + len(self.b), np.int64)
        a_end, b_end = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_end[self.aligned.a_last] = b_end[self.aligned.b_last] = 1
        a_group, b_group = np.cumsum(a_end) - a_end, np.cumsum(b_end) - b_end
        b_before = np.concatenate([[0], self.aligned.b_last + 1])
        a_until = self.aligned.a_last + 1
        out[np.arange(len(self.a)) + b_before[a_group]] = self.a + size * a_end
        out[np.arange(len(self.b)) + a_until[b_group]] = self.b + size * (2 + b_end)
        found, ends = list(map(names.__getitem__, out.tolist())), np.cumsum(self.a_sizes + self.b_sizes)
        starts = (ends - self.a_sizes - self.b_sizes).tolist()
        return [b"".join(found[a:b])[:-1] for a, b in zip(starts, ends.tolist())]


def _lengths(tokenizers: Tokenizers) -> list[np.ndarray]:
    return [np.array([len(own) for own in side], np.int64)
            for side in (tokenizers.a_bytes, tokenizers.b_bytes)]


def pair_counts(rows: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(pair, n, best) over all rows of :func:`encoded`: how many links join each pair of ids, and
    whether none with the same b id has more. ``pair`` is a id * number of b ids + b id."""
    lengths = _lengths(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, IDS_AT_ONCE, "a"):
            pairs, n = np.unique(_Tokens(batch, lengths).keys, return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    counts = stored(rows.select("a", "b").mapInArrow(run, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")), "alignment/pairs")
    b_id = F.col("pair") % len(lengths[1])
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), b_id == F.col("b_id")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def aligned(docs: DataFrame, tokenizers: Tokenizers, head_pairs: int = HEAD_PAIRS) -> DataFrame:
    """The alignment of each row of ``docs`` (doc_id, text), summed up.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` and ``n_links`` its groups and links,
    ``n_best`` the links whose pair of ids is the most frequent for its b id, and ``count_sum`` adds
    up the counts of all links' pairs. ``groups_sha256`` is the digest of the groups' ids. Texts
    without tokens (null, empty or not given back by a tokenizer) have zeros and an empty digest.
    """
    rows = stored(encoded(docs, tokenizers).withColumn("row", F.monotonically_increasing_id()),
                  "alignment/tokens")
    counts = pair_counts(rows, tokenizers)
    head = most_frequent(counts, head_pairs).toArrow().sort_by("pair")
    sent = docs.sparkSession.sparkContext.broadcast(
        [head[name].to_numpy() for name in ("pair", "n", "best")])
    lengths = _lengths(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = sent.value
        n_ids = max(map(len, lengths))
        names = [b"%d%c" % (i, mark) for mark in b",|,;" for i in range(n_ids)]
        for batch in slices(batches, IDS_AT_ONCE, "a"):
            tokens = _Tokens(batch, lengths)
            a_ends = np.cumsum(tokens.a_sizes)
            links = np.searchsorted(tokens.aligned.a_linked, a_ends)
            place = np.minimum(np.searchsorted(pairs, tokens.keys), max(0, len(pairs) - 1))
            known = pairs[place] == tokens.keys if len(pairs) else np.zeros(len(place), bool)
            rare, place = np.flatnonzero(~known), place[known]
            rare_ends = np.searchsorted(rare, links)
            known_ends = links - rare_ends
            yield pa.record_batch([
                batch["row"], batch["doc_id"], pa.array(tokens.a_sizes), pa.array(tokens.b_sizes),
                pa.array(np.diff(np.searchsorted(tokens.aligned.a_last, a_ends), prepend=0)),
                pa.array(np.diff(links, prepend=0)),
                pa.array(_sums(best[place], known_ends)), pa.array(_sums(n[place], known_ends)),
                pa.array([hashlib.sha256(text).hexdigest() if text else ""
                          for text in tokens.groups(names)]),
                pa.ListArray.from_arrays(pa.array(np.append(0, rare_ends), pa.int32()),
                                         pa.array(tokens.keys[rare]))],
                names=[field.split()[0] for field in fields.split(", ")])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = (f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
              "n_best long, count_sum long, groups_sha256 string, rare array<long>")
    known = stored(rows.mapInArrow(run, fields), "alignment/documents")
    rest = known.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy(
        "row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_count"))
    return known.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values``, which stop before ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers' tokens meet in each document."""
    return aligned(read(spark, data_dir, "documents"), read_tokenizers())
