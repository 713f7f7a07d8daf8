"""Facts about reviews, each with the store listing that was in force when it was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import SQL_CONVERT_PRICE, SQL_PARSE_NUMERIC, convert_price
from marketlens.functions.parsing import is_real_number, parse_numeric, sql
from marketlens.functions.time import utc_day
from marketlens.operators.listing_history import latest_listing_preference, named
from marketlens.operators.relational import keep_first_by
from marketlens.operators.review_reports import FIRST_COPIES_SQL

LISTING_FACTS = ["listed_at", "category", "rating", "current_ver", "price_eur"]


def review_facts(first: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per review of ``first`` (one copy each), with its app's last listing by then.

    That is the listing with exactly the same app text and the greatest ``scraped_at`` at or before
    ``posted_at``; rows of one scrape are chosen between as for the latest listing of an app. The
    listing's columns are null for a review without an app or a posting time, or posted before the
    first scrape. Later listings never change a review's row.

    Reviews and listings are put in order within each app and day only, however many an app has.
    A day's first reviews take the last listing of an earlier day from a table that has one row per
    app and day.
    """
    reviews = first.select("review_id", "app", "posted_at", F.when(
        is_real_number(parse_numeric("sentiment_polarity")),
        parse_numeric("sentiment_polarity")).alias("polarity"))
    dated = F.col("app").isNotNull() & F.col("posted_at").isNotNull()
    scrapes = keep_first_by(named(listings), ["app", "scraped_at"], latest_listing_preference(),
                            ["category", "rating", "current_ver", "price"])
    listed = scrapes.select("app", F.col("scraped_at").alias("at"), F.struct(
        F.col("scraped_at").alias("listed_at"), "category", "rating", "current_ver",
        convert_price("price").alias("price_eur")).alias("listing"))
    events = reviews.where(dated).withColumn("at", F.col("posted_at")).unionByName(
        listed, allowMissingColumns=True).withColumn("day", utc_day("at"))
    by_day = events.groupBy("app", "day").agg(
        F.max_by("listing", F.when(F.col("listing").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy("app").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select("app", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("app", "day").orderBy("at", F.col("listing").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("own", F.last("listing", ignorenulls=True).over(so_far)).where(
        F.col("listing").isNull())
    found = same_day.join(carried, ["app", "day"]).withColumn("row", F.coalesce("own", "before"))
    rest = reviews.where(~dated)
    return found.select(*reviews.columns, *(F.col(f"row.{name}") for name in LISTING_FACTS)).unionByName(
        rest, allowMissingColumns=True)


# Reference SQL (DuckDB) over ``listings`` and ``user_reviews`` views, used by the tests.
REVIEW_FACTS_SQL = f"""
WITH scrapes AS (
  SELECT * FROM listings WHERE app IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app, scraped_at ORDER BY reviews DESC NULLS LAST,
    category NULLS LAST, rating NULLS LAST, size NULLS LAST, installs NULLS LAST,
    app_type NULLS LAST, price NULLS LAST, content_rating NULLS LAST, genres NULLS LAST,
    last_updated NULLS LAST, current_ver NULLS LAST, android_ver NULLS LAST) = 1),
first AS (
  SELECT *, {sql(SQL_PARSE_NUMERIC, "sentiment_polarity")} AS p FROM ({FIRST_COPIES_SQL}))
SELECT review_id, first.app, posted_at, CASE WHEN NOT isnan(p) THEN p END AS polarity,
       scraped_at AS listed_at, category, rating, current_ver,
       {sql(SQL_CONVERT_PRICE, "price")} AS price_eur
FROM first ASOF LEFT JOIN scrapes ON first.app = scrapes.app AND posted_at >= scraped_at
"""
