"""A quality classifier: a generalised additive model with pairwise interactions.

A text's score is the sum of one number per feature and one per chosen pair of features, each
looked up in a table by the feature's bin, put through the logistic function. The tables are
learned by boosting in turns: round after round, each feature in its turn gets a shallow tree
on what the model still gets wrong, and the tree is added to its table. Pairs follow when the
single features are done, starting with those that explain most of the rest.

Features are counts and shares of whole texts: their letters, marks, words and lines. They are
worked out once for all documents and stored. The model is fitted on at most ``max_rows``
labelled rows, the ones with the smallest hashes; it takes a few kilobytes and is sent along with
the scoring tasks, which only look up bins and add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read, stored

MAX_ROWS = 50_000
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5

FEATURES = ("log_bytes", "log_words", "bytes_per_word", "distinct_words", "repeated_next",
            "upper", "digits", "spaces", "marks", "symbols", "bars", "exclamations", "stops",
            "high_bytes", "words_per_line", "distinct_lines")

_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t",
           "marks": b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", "symbols": b"#$%&*@^~<>{}\\=+",
           "bars": b"|", "exclamations": b"!?", "stops": b".,", "high_bytes": bytes(range(128, 256))}
_SHARES = np.array([[byte in group for byte in range(256)] for group in _GROUPS.values()], float)


def features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    n_bytes, n_words = max(1, len(data)), max(1, len(words))
    shares = _SHARES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / n_bytes
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words,
            len(set(words)) / n_words, sum(map(eq, words, words[1:])) / n_words,
            *shares, len(words) / len(lines), len(set(lines)) / len(lines)]


def with_features(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, features)."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))],
                                  names=["doc_id", "features"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, features array<double>")


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, penalty: float) -> np.ndarray:
    """A step for each bin: bins in order are split greedily into at most ``leaves`` runs."""
    sums = np.concatenate([[0.0], np.cumsum(gradient)])
    weights = np.concatenate([[0.0], np.cumsum(weight)])

    def gain(a, b):
        return (sums[b] - sums[a]) ** 2 / (weights[b] - weights[a] + penalty)

    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = 1e-9, None
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (gains.max(), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    steps = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = (sums[b] - sums[a]) / (weights[b] - weights[a] + penalty)
    return steps


@dataclass
class AdditiveModel:
    """Bin edges and a table of summands per feature, and tables for pairs on coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``values``."""
        total = np.full(len(values), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, values[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], values[:, i], side="right"),
                           np.searchsorted(self.coarse[j], values[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
        bins: int = 64, pair_bins: int = 8, n_pairs: int = 6, pair_rounds: int = 40,
        leaves: int = 3, penalty: float = 5.0) -> AdditiveModel:
    """Fit a model to 0/1 labels. Without rows every score is 0.5."""
    n, k = values.shape
    rate_one = (labels.sum() + 1) / (n + 2)
    base = float(np.log(rate_one / (1 - rate_one)))
    if not n:
        return AdditiveModel(base, [np.zeros(0)] * k, [np.zeros(1)] * k, [np.zeros(0)] * k, {})
    edges = [_edges(values[:, i], bins) for i in range(k)]
    coarse = [_edges(values[:, i], pair_bins) for i in range(k)]
    binned = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(edges)]
    rough = [np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(coarse)]
    tables, total = [np.zeros(len(e) + 1) for e in edges], np.full(n, base)

    def rest():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i in range(k):
            gradient, weight = rest()
            size = len(tables[i])
            step = rate * _tree(np.bincount(binned[i], gradient, size),
                                np.bincount(binned[i], weight, size), leaves, penalty)
            tables[i] += step
            total += step[binned[i]]

    def cells(i, j, gradient, weight):
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        cell = rough[i] * shape[1] + rough[j]
        return (cell, np.bincount(cell, gradient, shape[0] * shape[1]).reshape(shape),
                np.bincount(cell, weight, shape[0] * shape[1]).reshape(shape))

    def quadrants(gradient, weight):
        """(gain, steps) of the best tree that cuts both features once."""
        best = 0.0, np.zeros(gradient.shape)
        for a in range(1, gradient.shape[0]):
            for b in range(1, gradient.shape[1]):
                parts = [(rows, columns) for rows in (slice(0, a), slice(a, None))
                         for columns in (slice(0, b), slice(b, None))]
                sums = [(gradient[p].sum(), weight[p].sum() + penalty) for p in parts]
                gain = sum(g * g / w for g, w in sums)
                if gain > best[0]:
                    steps = np.zeros(gradient.shape)
                    for part, (g, w) in zip(parts, sums):
                        steps[part] = g / w
                    best = gain, steps
        return best

    gradient, weight = rest()
    gains = {pair: quadrants(*cells(*pair, gradient, weight)[1:])[0]
             for pair in combinations(range(k), 2)}
    pairs = {pair: np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1))
             for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(pair_rounds):
        for pair, table in pairs.items():
            cell, gradient, weight = cells(*pair, *rest())
            step = rate * quadrants(gradient, weight)[1]
            table += step
            total += step.ravel()[cell]
    return AdditiveModel(base, edges, tables, coarse, pairs)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: its id's checksum is divisible by the folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def train(values: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> AdditiveModel:
    """A model of ``labels`` (doc_id, quality) on the features of documents not held out.

    Rows without a doc_id or a label are left out, and so are documents with both labels.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")
    ).where(F.col("quality") == F.col("most"))
    rows = (values.where(~held_out()).join(known, "doc_id").select("features", "quality")
            .orderBy(F.xxhash64("doc_id"), F.xxhash64("features")).limit(max_rows).toPandas())
    shape = len(rows), len(FEATURES)
    return fit(np.array(rows["features"].tolist(), float).reshape(shape),
               rows["quality"].to_numpy(float))


def scored(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """``rows`` (doc_id, features) as (doc_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy(zero_copy_only=False)
            scores = model.score(values.reshape(len(batch), len(FEATURES)))
            yield pa.record_batch([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "features").mapInArrow(run, f"doc_id {kind}, score double")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, that a model of ``labels`` scores well enough."""
    model = train(with_features(docs), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features(text.as_py()) for text in batch["text"]], float)
            scores = model.score(values.reshape(len(batch), len(FEATURES)))
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, and whether it passes for a good one.

    Every row of the documents returns a row; null and empty texts are scored like any other.
    """
    values = stored(with_features(read(spark, data_dir, "documents")), "quality")
    model = train(values, read(spark, data_dir, "labels"))
    return scored(values, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
