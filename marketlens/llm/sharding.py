"""Shards of nearly equal weight, cut as the leaves of a k-d tree over metadata.

The rows are split again and again: each part along the dimension in which it is widest, at the
value that halves its weight, or divides it in the ratio of the shards that each side will get.
So neighbouring rows, such as those of one language and a similar length, share a shard.

Every split is found from sums of weights per bucket, all parts of one level at once. Buckets
that the cut falls into are divided further, by a hash of the content and then by more bits of it,
so that the cut passes between contents. Only a content too heavy for one side is divided by a hash
of the row. The driver sees only these sums, a few thousand for each part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read, stored

BUCKETS = 1024
#: A content is divided only if it holds more than this part of a shard's weight.
HEAVY = 0.01


def _cut(sums: dict[int, float], goal: float) -> tuple[int, float]:
    """The bucket in which the running sum passes ``goal``, and what is missing before it."""
    done = 0.0
    for bucket in sorted(sums):
        if done + sums[bucket] >= goal:
            return bucket, goal - done
        done += sums[bucket]
    return max(sums), sums[max(sums)]


def _last_cut(sums: dict[int, float], goal: float) -> int:
    """The last bucket of the left side, so that its sum comes as near to ``goal`` as it can."""
    bucket, rest = _cut(sums, goal)
    return bucket if 2 * rest >= sums[bucket] else bucket - 1


def _joined(rows: DataFrame, values: dict[str, dict[int, int]]) -> DataFrame:
    """``rows`` of the shards named in ``values``, with their value in a column for each name.

    There is one value for each shard, so the table of values goes to all tasks.
    """
    table = rows.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(shard).alias("shard"), *(F.lit(column[shard]).alias(name)
                                                for name, column in values.items()))
        for shard in next(iter(values.values()))))))
    return rows.join(F.broadcast(table), "shard")


def _sums(rows: DataFrame, *keys: Column) -> dict:
    """Weights as {shard: {bucket: sum}}, or {shard: {axis: {bucket: sum}}} for two keys."""
    names = [f"k{i}" for i in range(len(keys))]
    out: dict = {}
    for row in rows.groupBy("shard", *(k.alias(n) for k, n in zip(keys, names))).agg(
            F.sum("weight")).collect():
        level = out.setdefault(row[0], {})
        for key in row[1:-2]:
            level = level.setdefault(key, {})
        level[row[-2]] = float(row[-1])
    return out


def shard_rows(rows: DataFrame, axes: dict[str, Column], weight: Column, content: Column,
               shards: int | None = None, target: float | None = None) -> DataFrame:
    """``rows`` in a column ``row``, with ``shard`` and ``slot``, their number in it from 0.

    ``axes`` are numeric metadata; where one is null, it counts as its smallest value. There are
    ``shards`` shards, or as many as bring their weight down to ``target``. Repeated rows are
    placed one by one. An empty table returns no rows.
    """
    bounds = rows.agg(*(f(c.cast("double")) for c in axes.values() for f in (F.min, F.max))).first()
    buckets = []
    for i, axis in enumerate(axes.values()):
        low, high = bounds[2 * i] or 0.0, bounds[2 * i + 1] or 0.0
        part = (axis.cast("double") - low) / ((high - low) or 1.0) * (BUCKETS - 1)
        buckets.append(F.coalesce(F.floor(part), F.lit(0)).cast("int"))
    placed = stored(rows.select(
        F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"),
        F.array(*buckets).alias("axes"), weight.cast("double").alias("weight"),
        F.pmod(F.xxhash64(content), F.lit(BUCKETS)).cast("int").alias("content"),
        F.pmod(F.shiftright(F.xxhash64(content), 10), F.lit(4 * BUCKETS)).cast("int").alias("detail"),
        F.monotonically_increasing_id().alias("row_id")), "sharding")
    if shards is None:
        total = placed.agg(F.sum("weight")).first()[0] or 0
        shards = max(1, math.ceil(total / target))
    own = F.pmod(F.xxhash64("row_id"), F.lit(4 * BUCKETS)).cast("int")
    parts, placed = {0: shards}, placed.withColumn("shard", F.lit(0))
    while max(parts.values()) > 1:
        by_axis = _sums(placed.select("shard", "weight", F.posexplode("axes").alias("axis", "bucket")),
                        F.col("axis"), F.col("bucket"))
        if not by_axis:
            break
        axis, first, second, third, fourth, heavy, goals = {}, {}, {}, {}, {}, {}, {}
        for shard, sums in by_axis.items():
            axis[shard] = max(sorted(sums), key=lambda a: max(sums[a]) - min(sums[a]))
            own_sums = sums[axis[shard]]
            first[shard], goals[shard] = _cut(
                own_sums, sum(own_sums.values()) * (parts[shard] // 2) / parts[shard])
        value = F.col("axes")[F.col("axis")]
        inside = _joined(placed, {"axis": axis, "first": first}).where(value == F.col("first"))
        for shard, sums in _sums(inside, F.col("content")).items():
            second[shard], goals[shard] = _cut(sums, goals[shard])
        inside = _joined(placed, {"axis": axis, "first": first, "second": second}).where(
            (value == F.col("first")) & (F.col("content") == F.col("second")))
        for shard, sums in _sums(inside, F.col("detail")).items():
            third[shard], goals[shard] = _cut(sums, goals[shard])
            size = sums[third[shard]]
            fourth[shard] = 4 * BUCKETS if 2 * goals[shard] >= size else -1
            if size > HEAVY * sum(by_axis[shard][axis[shard]].values()) / parts[shard]:
                heavy[shard] = third[shard]
        if heavy:
            inside = _joined(placed, {"third": heavy, "axis": axis, "first": first, "second": second}).where(
                (value == F.col("first")) & (F.col("content") == F.col("second"))
                & (F.col("detail") == F.col("third")))
            for shard, sums in _sums(inside, own).items():
                fourth[shard] = _last_cut(sums, goals[shard])

        step = {shard: parts[shard] // 2 for shard in axis}
        after = (F.struct(value.alias("a"), F.col("content").alias("b"),
                          F.col("detail").alias("c"), own.alias("d"))
                 > F.struct(F.col("first").alias("a"), F.col("second").alias("b"),
                            F.col("third").alias("c"), F.col("fourth").alias("d")))
        placed = _joined(placed, {"axis": axis, "first": first, "second": second, "third": third,
                                  "fourth": fourth, "step": step}).select(
            "row", "axes", "weight", "content", "detail", "row_id",
            (F.col("shard") + F.when(after, F.col("step")).otherwise(0)).alias("shard"))
        parts = {s: n for shard, count in parts.items() for s, n in (
            ((shard, count // 2), (shard + count // 2, count - count // 2)) if count > 1
            else ((shard, 1),))}
    return _numbered(placed).select("row", "shard", "slot")


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, by the partition that they were stored in.

    Rows are numbered within a partition, and partitions by their counts, so no shard is sorted
    as a whole.
    """
    parted = placed.withColumn("part", F.shiftrightunsigned("row_id", 33))
    counts = parted.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("shard", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_id"))
    return parted.withColumn("within", within).join(before, ["shard", "part"]).withColumn(
        "slot", F.col("before") + F.col("within") - 1)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Each document's shard and place in it; shards hold nearly the same number of bytes.

    A document's size is that of its text in UTF-8 and eight bytes more.
    """
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "lang")
    placed = shard_rows(docs, {"lang": F.crc32("lang"), "length": F.log("size")}, F.col("size"),
                        F.col("text_crc32"), shards)
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
