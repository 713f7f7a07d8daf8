"""Row-to-row operations along time without one window over a whole key.

A window partitioned by app puts every row of an app into one task; the marketplace has apps
(a big messaging app, for one) that hold a large share of all rows. ``previous_in_time``
instead splits each key's timeline into UTC-day buckets: within a bucket it uses an ordinary
window, and the first row of a bucket takes its predecessor from a per-bucket summary (the
bucket's last row), shifted by one bucket with a window over the small summary table. The
two parts meet in a join on (key, bucket), which both sides are already partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import utc_day


def previous_in_time(df: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str],
                     prefix: str = "prev_", reverse: bool = False) -> DataFrame:
    """Add ``prefix + v`` for each value column: the value on the same key's nearest earlier
    row by ``ts`` (nearest later row when ``reverse``), null for the first row.

    Rows must be unique in (keys, ts).
    """
    keys = list(keys)
    order_key = -F.unix_micros(F.col(ts)) if reverse else F.unix_micros(F.col(ts))
    bucket = "_bucket"
    staged = df.withColumn(bucket, utc_day(ts)).withColumn("_order", order_key)
    payload = F.struct(*[F.col(v) for v in values])

    in_bucket = Window.partitionBy(*keys, bucket).orderBy("_order")
    staged = (staged.withColumn("_prev_in", F.lag(payload).over(in_bucket))
                    .withColumn("_pos", F.row_number().over(in_bucket)))

    last_of_bucket = staged.groupBy(*keys, bucket).agg(
        F.max(F.struct(F.col("_order"), payload.alias("v"))).alias("_last"))
    bucket_order = F.col(bucket).desc() if reverse else F.col(bucket).asc()
    across = Window.partitionBy(*keys).orderBy(bucket_order)
    carried = last_of_bucket.select(
        *keys, bucket, F.lag(F.col("_last.v")).over(across).alias("_prev_bucket"))

    joined = staged.join(carried, [*keys, bucket], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_in"))
    out = joined.withColumn("_prev", prev)
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_prev.{v}"))
    return out.drop(bucket, "_order", "_prev_in", "_pos", "_prev_bucket", "_prev")


def first_copies(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per review_id: the copy with the smallest received_at.

    The first receipt time of each review comes from a hash aggregate over two narrow
    columns (repeated deliveries collapse map-side); the full rows then meet it in a semi
    join on (review_id, received_at). Review id and receipt time identify a delivered row,
    so exactly one row per review survives, and the wide rows are sorted once, not twice as
    an aggregate over whole rows would need.
    """
    columns = [c for c in (columns or reviews.columns) if c != "review_id"]
    needed = ["review_id", *columns] + ([] if "received_at" in columns else ["received_at"])
    firsts = reviews.groupBy("review_id").agg(F.min("received_at").alias("received_at"))
    kept = reviews.select(*needed).join(firsts, ["review_id", "received_at"], "left_semi")
    return kept.select("review_id", *columns)
