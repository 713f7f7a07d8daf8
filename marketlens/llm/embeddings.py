"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of length one whose cosine reaches a threshold lie within a distance epsilon of each
other. All such pairs are found in these steps:

1. Equal vectors are reduced to one, which counts for all of them.
2. The vectors are turned onto their principal axes, which keeps distances, and sorted by the
   cells of a grid of width epsilon on the leading axes. Neighbours in this order lie close.
3. The sequence is cut into blocks of bounded size. Blocks meet if their cells on the first axis
   are the same or adjacent and the boxes around them are within epsilon.
4. Each pair of blocks is joined in a task of its own, recursively: two intervals are skipped if
   their boxes lie further apart than epsilon, else halved, and small ones are compared by the
   cosines of all their pairs.

A pair of blocks returns at most one row per vector, with the number of its links and the first
vector that it is connected with, however many pairs there are. Connected components of those
connections give the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.links import merge_linked
from marketlens.llm.tables import read, stored
from marketlens.operators.graph import star_components

COSINE = 0.95
AXES = 8
BLOCK_ROWS = 4096
LEAF_ROWS = 512
#: Added to distances between boxes' sides, so that rounding never skips a pair.
SLACK = 1e-6


def _with_units(rows: DataFrame) -> DataFrame:
    """``rows`` with ``unit``: the embedding in double precision, brought to length one."""
    vectors = rows.withColumn("vector", array_to_vector("embedding"))
    return Normalizer(p=2.0, inputCol="vector", outputCol="normal").transform(vectors).withColumn(
        "unit", vector_to_array("normal")).drop("vector", "normal")


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, and one of them not zero."""
    limit = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _boxes_apart(a: np.ndarray, b: np.ndarray) -> float:
    """The distance between the boxes around two sets of points."""
    gaps = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt((gaps * gaps).sum()))


def join_intervals(units: np.ndarray, places: np.ndarray, copies: np.ndarray, a: slice, b: slice,
                   cosine: float, links: np.ndarray, labels: np.ndarray) -> None:
    """Link the vectors of interval ``a`` with those of ``b``, which is the same or comes later.

    Adds the copies of the linked vectors to ``links`` and merges ``labels``.
    """
    epsilon = np.sqrt(2 - 2 * cosine) + SLACK
    if a.start == a.stop or b.start == b.stop or _boxes_apart(places[a], places[b]) > epsilon:
        return
    if max(a.stop - a.start, b.stop - b.start) > LEAF_ROWS:
        halves = []
        for part in (a, b):
            middle = (part.start + part.stop) // 2
            halves.append([slice(part.start, middle), slice(middle, part.stop)])
        for i, one in enumerate(halves[0]):
            for j, other in enumerate(halves[1]):
                if a != b or i <= j:
                    join_intervals(units, places, copies, one, other, cosine, links, labels)
        return
    near = units[a] @ units[b].T >= cosine
    if a == b:
        np.fill_diagonal(near, False)
    else:
        links[b] += copies[a] @ near
    links[a] += near @ copies[b]
    rows = np.flatnonzero(near.any(axis=1))
    linked = np.zeros((len(rows), len(units)), dtype=bool)
    linked[:, b] = near[rows]
    linked[np.arange(len(rows)), rows + a.start] = True
    merge_linked(labels, linked)


def _ordered_blocks(classes: DataFrame, width: int, cosine: float) -> DataFrame:
    """(class_id, copies, unit, places, cell, block, at): the classes in grid order, in blocks."""
    padded = classes.withColumn("vector", array_to_vector("unit"))
    axes = min(AXES, width)
    turned = PCA(k=axes, inputCol="vector", outputCol="turned").fit(padded).transform(padded)
    epsilon = float(np.sqrt(2 - 2 * cosine)) + SLACK
    placed = turned.select("class_id", "copies", "unit", vector_to_array("turned").alias("places"))
    cells = placed.withColumn("cells", F.transform("places", lambda x: F.floor(x / epsilon)))
    ordered = stored(cells.repartitionByRange("cells", "class_id").sortWithinPartitions(
        "cells", "class_id").withColumn("at", F.monotonically_increasing_id()), "grid_order")
    return ordered.withColumn("cell", F.col("cells")[0]).withColumn(
        "block", F.floor(F.col("at") / BLOCK_ROWS))


def _block_pairs(blocks: DataFrame, cosine: float) -> DataFrame:
    """(a, b), a <= b, of blocks whose boxes lie within epsilon of each other."""
    epsilon = float(np.sqrt(2 - 2 * cosine)) + SLACK
    axes = len(blocks.select("places").first()[0])
    sides = blocks.groupBy("block").agg(
        F.min("cell").alias("first"), F.max("cell").alias("last"),
        F.array(*(F.min(F.col("places")[i]) for i in range(axes))).alias("low"),
        F.array(*(F.max(F.col("places")[i]) for i in range(axes))).alias("high"))
    one = sides.select(F.col("block").alias("a"), F.col("low").alias("low_a"),
                       F.col("high").alias("high_a"),
                       F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    other = sides.select(F.col("block").alias("b"), F.col("low").alias("low_b"),
                         F.col("high").alias("high_b"),
                         F.explode(F.sequence("first", "last")).alias("cell"))
    gaps = [F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i],
                       F.col("low_b")[i] - F.col("high_a")[i]) for i in range(axes)]
    apart = sum((gap * gap for gap in gaps), F.lit(0.0))
    return one.join(other, "cell").where((F.col("a") <= F.col("b")) & (apart <= epsilon ** 2)
                                         ).select("a", "b").distinct()


def similar_classes(classes: DataFrame, width: int, cosine: float = COSINE) -> DataFrame:
    """(class_id, other, links) of ``classes`` (class_id, copies, unit) for each pair of blocks.

    ``links`` counts the copies of the vectors that class_id is linked with in that pair, and
    ``other`` is a vector that it is connected with.
    """
    blocks = _ordered_blocks(classes, width, cosine)
    pairs = _block_pairs(blocks, cosine)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        ids, copies = table["class_id"].to_numpy(), table["copies"].to_numpy().astype(float)
        units, places = (table[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                         for name in ("unit", "places"))
        block = table["block"].to_numpy()
        middle = int(np.searchsorted(block, block[0], side="right"))
        first = slice(0, middle)
        second = first if middle == len(ids) else slice(middle, len(ids))
        links, labels = np.zeros(len(ids)), np.arange(len(ids))
        join_intervals(units, places, copies, first, second, cosine, links, labels)
        linked = links > 0
        return pa.table({"class_id": ids[linked], "other": ids[labels[linked]],
                         "links": links[linked].astype(np.int64)})

    columns = ["class_id", "copies", "unit", "places", "block", "at"]
    return blocks.select(*columns).join(sides, "block").groupBy("a", "b").applyInArrow(
        join, "class_id long, other long, links long")


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Two rows are linked if the cosine of their embeddings is at least ``cosine``. ``n_links``
    counts the other rows linked with a row, ``component_id`` is the smallest vec_id that it
    reaches over links, and the row with that vec_id is kept. Embeddings that are null, empty or
    zero, or hold a null or a number that isn't finite, link with nothing. Short embeddings count
    as filled up with zeros. Repeated rows are vectors of their own, also if they share a vec_id;
    a group of rows without a vec_id has no component_id.
    Components must be within the range of single precision, so that squares don't overflow.
    """
    rows = vectors.select("vec_id", "embedding").withColumn("usable", _usable(F.col("embedding")))
    usable = rows.where("usable")
    width = usable.agg(F.max(F.size("embedding"))).first()[0]
    alone = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if width is None:
        return alone.withColumn("kept", F.col("vec_id").isNotNull())
    full = F.concat("embedding", F.array_repeat(F.lit(0).cast(
        usable.schema["embedding"].dataType.elementType), F.lit(width) - F.size("embedding")))
    full_rows = usable.select("vec_id", full.alias("embedding"))
    classes = stored(_with_units(full_rows.groupBy("embedding").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"))
    ).withColumn("class_id", F.monotonically_increasing_id()), "vector_classes")
    if classes.count() > 1:
        found = stored(similar_classes(classes, width, cosine), "vector_links")
    else:
        found = classes.select("class_id", F.col("class_id").alias("other"),
                               F.lit(0).cast("long").alias("links")).limit(0)
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = star_components(found.select(F.col("class_id").alias("src"), F.col("other").alias("dst")))
    grouped = (classes.select("class_id", "embedding", "copies", "least_id")
               .join(counts, "class_id", "left")
               .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
               .withColumn("component", F.coalesce("component", "class_id")))
    named = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = full_rows.join(grouped.join(named, "component").select(
        "embedding", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "embedding")
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near duplicates, its group, and whether it is kept of the group."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
