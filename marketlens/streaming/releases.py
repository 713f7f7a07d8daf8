"""Reactions to releases: a stream of listings joined with a stream of reviews.

Either stream may run ahead, and files may arrive in any order. Each keeps its own table: when every
app version was first seen, and the first copy of every review. A run takes in all files that
have landed for both and then publishes the pairs, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.time import seconds_between, utc_day
from marketlens.streaming import epochs
from marketlens.streaming import reviews as review_streams

WITHIN_DAYS = 7
#: The version text of apps that have no single version.
NO_VERSION = "Varies with device"


def release_times(listings: DataFrame) -> DataFrame:
    """(app, current_ver, scraped_at): when each version of an app was first seen."""
    return listings.where(F.col("app").isNotNull() & (F.col("current_ver") != NO_VERSION)).groupBy(
        "app", "current_ver").agg(F.min("scraped_at").alias("scraped_at"))


def reactions(releases: DataFrame, reviews: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Each review with the releases of its app in the ``within_days`` before it was posted.

    Rows meet by app and posting day, so the reviews of a very popular app fill several tasks.
    """
    last_day = F.date_add(utc_day("released_at"), within_days)
    open_on = releases.withColumn("day", F.explode(F.sequence(utc_day("released_at"), last_day)))
    waited = seconds_between("released_at", "posted_at")
    return reviews.withColumn("day", utc_day("posted_at")).join(open_on, ["app", "day"]).where(
        waited.between(0, within_days * 86_400)).select(
        "review_id", "app", "current_ver", "released_at", "posted_at", "sentiment")


def stream_listing_review_join(spark: SparkSession, listing_landing: str, review_landing: str,
                               state_dir: str) -> DataFrame:
    """The ``reactions`` among all listings and reviews that have landed so far.

    Reviews without an app or a posting time, and those first received more than 48 hours after
    it, are left out.
    """
    releases = epochs.collected(epochs.file_stream(spark, listing_landing, schemas.LISTINGS), release_times,
                                f"{state_dir}/listings", "releases").withColumnRenamed("scraped_at", "released_at")
    first = review_streams.first_copies_so_far(spark, review_landing, f"{state_dir}/reviews",
                                               ["app", "sentiment", "posted_at"])
    on_time = first.where(review_streams.on_time(review_streams.LATE_AFTER_SECONDS))
    return review_streams.published(reactions(releases, on_time), state_dir)


# Reference SQL (DuckDB) over ``listings`` and ``user_reviews`` views: the final table of the stream.
STREAM_LISTING_REVIEW_JOIN_SQL = f"""
WITH releases AS (
  SELECT app, current_ver, min(scraped_at) AS released_at FROM listings
  WHERE app IS NOT NULL AND current_ver <> 'Varies with device' GROUP BY ALL)
SELECT review_id, app, current_ver, released_at, posted_at, sentiment
FROM ({review_streams.STREAM_REVIEW_DEDUP_SQL}) JOIN releases USING (app)
WHERE epoch_us(received_at) - epoch_us(posted_at) <= 172800000000
  AND epoch_us(posted_at) - epoch_us(released_at) BETWEEN 0 AND 604800000000
"""
