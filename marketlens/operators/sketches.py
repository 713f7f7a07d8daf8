"""Approximate aggregates with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import is_real_number
from marketlens.functions.time import utc_day

#: 2 to this power is a sketch's number of registers: about 12 kB, and errors of under 1 percent.
SKETCH_SIZE = 14


def approx_rating_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of raw rating per raw category from a Greenwald-Khanna summary.

    ``accuracy`` bounds the rank error to ``n / accuracy``; the summary is merged across
    tasks, so no group's values are ever gathered in one place.
    """
    rows = listings.where(is_real_number("rating"))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("category").agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q"))
    return out.select("category", "ratings", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def daily_app_sketches(reviews: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per UTC posting day, a HyperLogLog sketch of the apps reviewed that day.

    Its size doesn't depend on how many apps or reviews a day has.
    """
    rows = reviews.where(F.col("app").isNotNull() & F.col("posted_at").isNotNull())
    return rows.groupBy(utc_day("posted_at").alias("day")).agg(
        F.hll_sketch_agg("app", F.lit(size)).alias("apps"))


def distinct_apps_until(sketches: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For each day of ``sketches``, about how many different apps were reviewed in the ``spans``
    of days that end with it, from the sketches alone.

    Each sketch is sent to the days that count it, and merged there.
    """
    sent = sketches.select(F.col("day").alias("counted"), "apps", F.explode(F.sequence(
        F.col("day"), F.date_add("day", max(spans) - 1))).alias("day"))
    age = F.datediff("day", "counted")
    return sent.groupBy("day").agg(F.min(age).alias("age"), *(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < span, F.col("apps")))).alias(
            f"apps_{span}_days") for span in spans)).where(F.col("age") == 0).drop("age")
