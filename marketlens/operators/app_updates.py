"""How apps change over time, and how their reviews relate to their updates.

Reviews are first reduced to one row per app and posting day, and updates to one per app and
date. What is left of an app is bounded by the calendar, however many reviews it gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import (
    SQL_LONG_DATE, SQL_PARSE_NUMERIC, parse_long_date, parse_numeric, sql,
)
from marketlens.functions.time import utc_day
from marketlens.operators.catalog import CLEAN_CATALOG_SQL
from marketlens.operators.ordered import first_copies, previous_in_time
from marketlens.schemas import CATALOG_COLUMNS

IMPACT_DAYS = 30


def update_dates(listings: DataFrame) -> DataFrame:
    """(app, update_date): the distinct dates on which each named app was updated."""
    return listings.select("app", parse_long_date("last_updated").alias("update_date")).dropna(
        ).distinct()


def rating_trend_by_app(listings: DataFrame) -> DataFrame:
    """Each app's rating at each scrape, and its change from the scrape before.

    Ratings outside 1 to 5 count as missing, so that a faulty one doesn't look like a drop.
    """
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    snaps = listings.where(F.col("app").isNotNull()).groupBy("app", "scraped_at").agg(
        F.max(valid).alias("rating"))
    return previous_in_time(snaps, ["app"], "scraped_at", ["rating"], prefix="previous_").select(
        "app", "scraped_at", "rating", "previous_rating",
        (F.col("rating") - F.col("previous_rating")).alias("change"))


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """(app, change, changed_columns) for each app that two releases of the catalog don't share
    unchanged. A null app is one app; null equals null."""
    before, after = (release.select(F.struct(*CATALOG_COLUMNS).alias(name))
                     for release, name in ((old, "old"), (new, "new")))
    joined = before.join(after, F.col("old.app").eqNullSafe(F.col("new.app")), "full_outer")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name))
        for name in sorted(CATALOG_COLUMNS))))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    none = F.array().cast("array<string>")
    return joined.select(
        F.coalesce("new.app", "old.app").alias("app"), change.alias("change"),
        F.when(change == "changed", differing).otherwise(none).alias("changed_columns")
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def review_response_latency(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per app, the days from a review's posting to the app's next update.

    An update on the posting day itself doesn't count. Apps without a review or without an update
    are left out.
    """
    posted = first_copies(reviews, ["app", "posted_at"]).select(
        "app", utc_day("posted_at").alias("day")).dropna()
    daily = posted.groupBy("app", "day").agg(F.count(F.lit(1)).alias("n"))
    updates = update_dates(listings).groupBy("app").agg(F.collect_set("update_date").alias("dates"))
    following = F.array_min(F.filter("dates", lambda date: date > F.col("day")))
    waits = daily.join(updates, "app").withColumn("days", F.date_diff(following, F.col("day")))
    answered = F.sum(F.when(F.col("days").isNotNull(), F.col("n")))
    return waits.groupBy("app").agg(
        F.sum("n").alias("reviews"), F.coalesce(answered, F.lit(0)).alias("answered_reviews"),
        (F.sum(F.col("days") * F.col("n")) / answered).alias("average_days"),
        F.expr("percentile(days, 0.5D, n)").alias("median_days"))


def update_impact(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean review polarity in the ``IMPACT_DAYS`` days before and after each update of an app.

    The day of the update belongs to neither side; updates with an empty side are left out.
    """
    valid = first_copies(reviews, ["app", "posted_at", "sentiment_polarity"]).select(
        "app", utc_day("posted_at").alias("day"), parse_numeric("sentiment_polarity").alias("polarity")
    ).dropna()
    daily = valid.groupBy("app", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("polarity").alias("s"))
    updates = update_dates(listings).select("app", F.col("update_date").alias("day"),
                                            F.lit(True).alias("updated"))
    days = daily.join(updates, ["app", "day"], "full_outer").withColumn("no", F.unix_date("day"))
    window = Window.partitionBy("app").orderBy("no")
    before, after = window.rangeBetween(-IMPACT_DAYS, -1), window.rangeBetween(1, IMPACT_DAYS)
    sides = days.select(
        "app", F.col("day").alias("update_date"), "updated",
        F.sum("n").over(before).alias("reviews_before"),
        (F.sum("s").over(before) / F.sum("n").over(before)).alias("polarity_before"),
        F.sum("n").over(after).alias("reviews_after"),
        (F.sum("s").over(after) / F.sum("n").over(after)).alias("polarity_after"))
    return sides.where(F.col("updated") & (F.col("reviews_before") > 0)
                       & (F.col("reviews_after") > 0)).drop("updated")


# Reference SQL (DuckDB) over ``listings`` and ``user_reviews`` views, used by the tests.
RATING_TREND_BY_APP_SQL = """
SELECT *, rating - previous_rating AS change FROM (
  SELECT app, scraped_at, rating, lag(rating) OVER (PARTITION BY app ORDER BY scraped_at) AS previous_rating
  FROM (SELECT app, scraped_at, max(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS rating
        FROM listings WHERE app IS NOT NULL GROUP BY app, scraped_at))
"""

_OLD_CATALOG_SQL = CLEAN_CATALOG_SQL.replace(
    "FROM listings", "FROM listings WHERE scraped_at < TIMESTAMPTZ '2018-05-01 00:00:00+00'")
_DIFFERING_SQL = ", ".join(f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
                           for name in sorted(CATALOG_COLUMNS))
CATALOG_RELEASE_DIFF_SQL = f"""
WITH o AS (SELECT *, 1 AS present FROM ({_OLD_CATALOG_SQL})),
     n AS (SELECT *, 1 AS present FROM ({CLEAN_CATALOG_SQL}))
SELECT * FROM (
  SELECT coalesce(n.app, o.app) AS app,
         CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed'
              ELSE 'changed' END AS change,
         CASE WHEN o.present IS NULL OR n.present IS NULL THEN []
              ELSE list_filter([{_DIFFERING_SQL}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM o FULL JOIN n ON o.app IS NOT DISTINCT FROM n.app)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""

_UPDATES_SQL = f"""
SELECT DISTINCT app, {sql(SQL_LONG_DATE, "last_updated")} AS update_date FROM listings
WHERE app IS NOT NULL AND {sql(SQL_LONG_DATE, "last_updated")} IS NOT NULL
"""
_FIRST_REVIEWS_SQL = """
SELECT *, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM user_reviews
WHERE true QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at) = 1
"""
REVIEW_RESPONSE_LATENCY_SQL = f"""
WITH updates AS ({_UPDATES_SQL}), first_reviews AS ({_FIRST_REVIEWS_SQL}),
waits AS (
  SELECT r.app, r.review_id, min(u.update_date) FILTER (WHERE u.update_date > r.day) - r.day AS days
  FROM first_reviews r JOIN updates u ON u.app = r.app
  WHERE r.day IS NOT NULL GROUP BY r.app, r.review_id, r.day)
SELECT app, count(*) AS reviews, count(days) AS answered_reviews, avg(days) AS average_days,
       median(days) AS median_days
FROM waits GROUP BY app
"""
UPDATE_IMPACT_SQL = f"""
WITH updates AS ({_UPDATES_SQL}), first_reviews AS ({_FIRST_REVIEWS_SQL}),
valid AS (
  SELECT * FROM (SELECT app, day, {sql(SQL_PARSE_NUMERIC, "sentiment_polarity")} AS polarity
                 FROM first_reviews)
  WHERE polarity IS NOT NULL AND NOT isnan(polarity))
SELECT u.app, u.update_date,
       count(*) FILTER (WHERE day < update_date) AS reviews_before,
       avg(polarity) FILTER (WHERE day < update_date) AS polarity_before,
       count(*) FILTER (WHERE day > update_date) AS reviews_after,
       avg(polarity) FILTER (WHERE day > update_date) AS polarity_after
FROM updates u JOIN valid v ON v.app = u.app AND abs(v.day - u.update_date) BETWEEN 1 AND {IMPACT_DAYS}
GROUP BY u.app, u.update_date HAVING reviews_before > 0 AND reviews_after > 0
"""
