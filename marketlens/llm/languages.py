"""Naming the language of texts: a convolutional network over bytes.

A text's bytes are cut into windows of one length. Filters of several widths slide over a window,
each keeps the highest value that it reaches anywhere, and a softmax layer turns these maxima into
chances of the languages. All windows of a text count, by their letters: its language is the one
with the highest mean chance, which is also the score.

A filter sees bytes by their class: the letters a-z whatever their case, each byte beyond ASCII,
and one class for all the rest. So a filter is a table with a number per place and class, and
sliding it is a lookup and a sum per place.

The network is trained in numpy on about ``per_language`` pieces of text of each language, taken
from documents chosen by a hash of their doc_id. It takes some 100 kB and goes along with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import slices
from marketlens.llm.quality import held_out
from marketlens.llm.tables import read

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
PER_LANGUAGE = 2_000
WINDOWS_AT_ONCE = 64
UNKNOWN = "und"

_CLASSES = np.zeros(256, np.uint8)
_CLASSES[97:123] = _CLASSES[65:91] = np.arange(1, 27)
_CLASSES[128:] = np.arange(27, 155)
N_CLASSES = 155


def windows_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The byte classes of all windows of ``texts``, and how many windows each text has."""
    data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    counts = np.array([max(1, -(-len(own) // WINDOW)) for own in data], np.int64)
    joined = b"".join(own.ljust(n * WINDOW, b"\0") for own, n in zip(data, counts.tolist()))
    return _CLASSES[np.frombuffer(joined, np.uint8)].reshape(-1, WINDOW), counts


def _highest(values: np.ndarray) -> np.ndarray:
    """The maximum along axis 1, by halves: far faster than numpy's own for few columns."""
    while (n := values.shape[1]) > 1:
        half = (n + 1) // 2
        values = np.maximum(values[:, :half], values[:, n - half:])
    return values[:, 0]


@dataclass
class ByteNetwork:
    """``filters[w]`` is a table (place, class, filter) for each width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    base: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the values (window, place, filter) of its filters."""
        for width, table in self.filters.items():
            places = WINDOW - width + 1
            total = np.take(table[0], windows[:, :places], axis=0)
            for i in range(1, width):
                total += np.take(table[i], windows[:, i:places + i], axis=0)
            yield total

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.base
        grown = np.exp(scores - scores.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """The mean chance of each language (column) for each text (row)."""
        windows, counts = windows_of(texts)
        found = np.concatenate([
            self.chances(np.hstack([_highest(own) for own in self.responses(part)]))
            for part in np.array_split(windows, -(-len(windows) // WINDOWS_AT_ONCE))])
        letters = np.count_nonzero(windows, axis=1)[:, None] + 1e-9
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(found * letters, starts) / np.add.reduceat(letters, starts)


class _Adam:
    """Steps for arrays that are changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.n = arrays, rate, 0
        self.first, self.second = ([np.zeros_like(a) for a in arrays] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.n += 1
        for own, gradient, first, second in zip(self.arrays, gradients, self.first, self.second):
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            own -= self.rate * (first / (1 - 0.9**self.n)) / (
                np.sqrt(second / (1 - 0.999**self.n)) + 1e-8)


def fit(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64,
        rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train a network on the first window of each text, cut shorter at random.

    Without texts there are no languages, and nothing can be predicted.
    """
    names = sorted(set(languages))
    pick, shape = np.random.default_rng(seed), len(WIDTHS) * FILTERS
    network = ByteNetwork(
        names, {w: pick.normal(0, 0.3, (w, N_CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS},
        pick.normal(0, 0.1, (shape, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    if not names:
        return network
    windows = windows_of([text.encode("utf-8", "surrogatepass")[:WINDOW].decode("utf-8", "ignore")
                          for text in texts])[0]
    labels = np.searchsorted(names, languages)
    adam = _Adam([*network.filters.values(), network.weights, network.base], rate)
    for _ in range(epochs):
        order = pick.permutation(len(windows))
        for part in np.array_split(order, -(-len(order) // batch)):
            lengths = np.exp(pick.uniform(np.log(12), np.log(WINDOW), len(part)))[:, None]
            seen = np.where(np.arange(WINDOW) < lengths, windows[part], 0)
            adam.step(_gradients(network, seen, labels[part]))
    return network


def _gradients(network: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross entropy, in the order filters, weights, base."""
    values = list(network.responses(windows))
    places = [own.argmax(axis=1) for own in values]
    pooled = np.hstack([_highest(own) for own in values])
    off = network.chances(pooled)
    off[np.arange(len(labels)), labels] -= 1
    off /= len(labels)
    back = off @ network.weights.T
    out, rows, columns = [], np.arange(len(labels))[:, None], np.arange(FILTERS)[None, :]
    for i, (width, table) in enumerate(network.filters.items()):
        gradient, own = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
        for place in range(width):
            np.add.at(gradient[place], (windows[rows, places[i] + place], columns), own)
        out.append(gradient)
    return [*out, pooled.T @ off, off.sum(axis=0)]


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork:
    """A network of the languages (lang) of ``docs`` (doc_id, text, lang) that aren't held out.

    Rows without a doc_id, a language or a text aren't learned from. A document gives one piece
    of text, from a place that a hash decides.
    """
    known = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
                       & (F.length("text") > 0)).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg((per_language / F.count(F.lit(1))).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(
        F.lit(1), F.length("text") - WINDOW)).cast("int") + 1
    rows = (known.join(F.broadcast(shares), "lang").where(chance < F.col("share"))
            .select("doc_id", F.substring("text", start, F.lit(WINDOW)).alias("piece"), "lang")
            .toPandas().sort_values(["doc_id", "piece"]))
    return fit(rows["piece"].tolist(), rows["lang"].tolist())


def with_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets the language ``und`` and the score 0, and so does
    every text if the network knows no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            named = np.array([any(map(str.isalpha, text or "")) for text in texts])
            if not network.languages:
                named[:] = False
            chances = network.predict(texts) if named.any() else np.zeros((len(texts), 1))
            best = np.array([*network.languages, UNKNOWN], object)[
                np.where(named, chances.argmax(axis=1), len(network.languages))]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(best, pa.string()),
                 pa.array(np.where(named, np.clip(chances.max(axis=1), 0, 1), 0.0), pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, and whether it was kept from learning."""
    docs = read(spark, data_dir, "documents")
    return with_languages(docs, train(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
