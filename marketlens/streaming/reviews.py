"""Streaming jobs over review deliveries, read from a landing folder.

Reviews may be delivered more than once, the copies may differ, and files may arrive in any order.
The first received copy of each review counts. Each batch appends the first copies among its own rows,
with the columns that the job needs, to a table; it reads nothing back and keeps no state in memory.
A review that is delivered again in a later batch has several rows there, the first of which counts
when results are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.parsing import is_real_number, parse_numeric
from marketlens.functions.time import seconds_between, utc_day
from marketlens.streaming import epochs

LATE_AFTER_SECONDS = 48 * 3600
BURST_GAP_SECONDS = 3600


def first_copies_so_far(spark: SparkSession, landing: str, state_dir: str,
                        columns: Sequence[str | Column]) -> DataFrame:
    """Run the stream over all files that have landed, and return the first copy of every review,
    with its ``received_at`` and ``columns``, which are worked out once, when a review arrives."""
    arrived = epochs.file_stream(spark, landing, schemas.USER_REVIEWS).select("review_id", "received_at", *columns)
    rest = [name for name in arrived.columns if name != "review_id"]

    def first(reviews: DataFrame) -> DataFrame:
        # Few reviews come twice: reducing them before they meet would sort all rows for little.
        return reviews.repartition("review_id").groupBy("review_id").agg(
            F.min(F.struct(*rest)).alias("first")).select("review_id", "first.*")

    return epochs.collected(arrived, first, state_dir, "reviews")


def published(result: DataFrame, state_dir: str) -> DataFrame:
    """``result`` written as the job's table, in place of that of an earlier run."""
    result.write.mode("overwrite").parquet(f"{state_dir}/result")
    return result.sparkSession.read.schema(result.schema).parquet(f"{state_dir}/result")


def on_time(late_after_seconds: int) -> Column:
    """Whether a review has a posting time and was received soon enough after it."""
    return F.col("posted_at").isNotNull() & (
        seconds_between("posted_at", "received_at") <= late_after_seconds)


def stream_review_dedup(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Keep the first received copy of every review in a clean table keyed by review_id."""
    rest = [name for name in schemas.USER_REVIEWS.names if name not in ("review_id", "received_at")]
    return first_copies_so_far(spark, landing, state_dir, rest).select(*schemas.USER_REVIEWS.names)


def stream_app_sentiment(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Per-app count and mean of valid polarity over all reviews so far, each counted once."""
    first = first_copies_so_far(spark, landing, state_dir,
                                ["app", parse_numeric("sentiment_polarity").alias("p")])
    valid = first.where(F.col("app").isNotNull() & is_real_number("p"))
    return published(valid.groupBy("app").agg(F.count(F.lit(1)).alias("valid_reviews"),
                                              F.avg("p").alias("average_polarity")), state_dir)


def daily_review_windows(spark: SparkSession, landing: str, state_dir: str,
                         late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Counts of reviews per (UTC posting day, sentiment), each review counted once.

    Reviews without a posting time, or first received more than ``late_after_seconds`` after it,
    are left out.
    """
    day = F.when(on_time(late_after_seconds), utc_day("posted_at")).alias("day")
    first = first_copies_so_far(spark, landing, state_dir, [day, "sentiment"])
    days = first.where(F.col("day").isNotNull()).groupBy("day", "sentiment").agg(
        F.count(F.lit(1)).alias("reviews"))
    return published(days, state_dir)


def stream_complaint_bursts(spark: SparkSession, landing: str, state_dir: str,
                            late_after_seconds: int = LATE_AFTER_SECONDS,
                            gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Bursts of negative reviews per app: at least two, none posted more than ``gap_seconds``
    after the one before it.

    Reviews without an app or a posting time, and those first received more than
    ``late_after_seconds`` after it, are left out. Reviews are first joined to bursts within each
    app and day, then those of neighbouring days where they touch, so no task needs all of an app's
    reviews.
    """
    counts = (F.col("sentiment") == "Negative") & F.col("app").isNotNull() & on_time(late_after_seconds)
    complaint = F.when(counts, F.struct("app", "posted_at")).alias("complaint")
    negative = first_copies_so_far(spark, landing, state_dir, [complaint]).where(
        F.col("complaint").isNotNull()).select("complaint.*")
    single = negative.select("app", F.col("posted_at").alias("first_posted"),
                             F.col("posted_at").alias("last_posted"), F.lit(1).alias("reviews"))
    by_day = _joined_bursts(single, gap_seconds, utc_day("first_posted").alias("day"))
    return published(_joined_bursts(by_day, gap_seconds).where(F.col("reviews") >= 2), state_dir)


def _joined_bursts(bursts: DataFrame, gap_seconds: int, *within: Column) -> DataFrame:
    """Bursts (app, first_posted, last_posted, reviews) of an app that lie within the gap, made one.

    Only those that also agree in ``within`` are joined.
    """
    length = F.unix_micros("last_posted") - F.unix_micros("first_posted") + gap_seconds * 1_000_000
    window = F.session_window("first_posted", F.concat(length.cast("string"), F.lit(" microseconds")))
    return bursts.groupBy("app", *within, window).agg(
        F.min("first_posted").alias("first_posted"), F.max("last_posted").alias("last_posted"),
        F.sum("reviews").alias("reviews")).select("app", "first_posted", "last_posted", "reviews")


# Reference SQL (DuckDB) over a ``user_reviews`` view: the final tables of the streams.
def _first_copies_sql() -> str:
    from marketlens.operators.review_reports import FIRST_COPIES_SQL
    return FIRST_COPIES_SQL


def _stream_app_sentiment_sql() -> str:
    from marketlens.functions.parsing import SQL_PARSE_NUMERIC, sql
    return f"""
SELECT app, count(*) AS valid_reviews, avg(p) AS average_polarity FROM (
  SELECT app, {sql(SQL_PARSE_NUMERIC, "sentiment_polarity")} AS p
  FROM ({_first_copies_sql()}) WHERE app IS NOT NULL)
WHERE p IS NOT NULL AND NOT isnan(p) GROUP BY app
"""


STREAM_REVIEW_DEDUP_SQL = _first_copies_sql()
STREAM_APP_SENTIMENT_SQL = _stream_app_sentiment_sql()
DAILY_REVIEW_WINDOWS_SQL = f"""
SELECT CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, sentiment, count(*) AS reviews
FROM ({STREAM_REVIEW_DEDUP_SQL})
WHERE posted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(posted_at) <= 172800000000
GROUP BY 1, 2
"""

STREAM_COMPLAINT_BURSTS_SQL = f"""
WITH negative AS (
  SELECT app, posted_at FROM ({STREAM_REVIEW_DEDUP_SQL})
  WHERE sentiment = 'Negative' AND app IS NOT NULL AND posted_at IS NOT NULL
    AND epoch_us(received_at) - epoch_us(posted_at) <= 172800000000),
marked AS (
  SELECT *, coalesce(epoch_us(posted_at) - epoch_us(lag(posted_at) OVER w) > 3600000000, true) AS opens
  FROM negative WINDOW w AS (PARTITION BY app ORDER BY posted_at)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY app ORDER BY posted_at) AS burst
  FROM marked)
SELECT app, min(posted_at) AS first_posted, max(posted_at) AS last_posted, count(*) AS reviews
FROM numbered GROUP BY app, burst HAVING count(*) >= 2
"""
