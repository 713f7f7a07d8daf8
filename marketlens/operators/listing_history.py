"""Listings over time: latest rows, growth between scrapes, scrape periods, version history,
and how listing names relate to review names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import convert_price
from marketlens.functions.text import normalize_name
from marketlens.functions.time import utc_day, utc_instant
from marketlens.operators.ordered import previous_in_time
from marketlens.operators.relational import (
    ascending_nulls_last, descending_nulls_last, keep_first_by,
)
from marketlens.schemas import LISTING_COLUMNS

# Tracked attributes of the listing history, in comparison order.
TRACKED_COLUMNS = [
    "category", "app_type", "price", "content_rating", "genres", "current_ver", "android_ver",
]


def named(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("app").isNotNull())


def latest_listing_preference() -> list:
    """Preference fields (smallest wins) of an app's latest listing: latest scrape, then most
    reviews, then the smallest remaining columns in table order; nulls last throughout."""
    rest = [c for c in LISTING_COLUMNS if c not in ("app", "reviews")]
    return (descending_nulls_last("scraped_at", kind="timestamp")
            + descending_nulls_last("reviews")
            + [p for c in rest for p in ascending_nulls_last(c)])


def latest_listing_per_app(listings: DataFrame) -> DataFrame:
    """Each app's most recently scraped row, by ``latest_listing_preference``. An aggregate,
    not a window per app."""
    payload = [c for c in LISTING_COLUMNS if c != "app"] + ["scraped_at"]
    return keep_first_by(named(listings), ["app"], latest_listing_preference(), payload).select(
        *LISTING_COLUMNS, "scraped_at")


def review_count_growth(listings: DataFrame) -> DataFrame:
    """Per (app, scrape time): greatest review count, the previous scrape's count and growth."""
    snaps = named(listings).groupBy("app", "scraped_at").agg(F.max("reviews").alias("reviews"))
    with_prev = previous_in_time(snaps, ["app"], "scraped_at", ["reviews"], prefix="previous_")
    return with_prev.select("app", "scraped_at", "reviews", "previous_reviews",
                            (F.col("reviews") - F.col("previous_reviews")).alias("growth"))


def price_change_history(listings: DataFrame) -> DataFrame:
    """Each change of an app's euro price from one scrape to the next.

    Per (app, scrape time) the price is the highest euro price among that scrape's rows (null
    when none parses); a change is a scrape whose price differs from the previous scrape's,
    nulls compared as values. The first scrape of an app is not a change.
    """
    snaps = named(listings).groupBy("app", "scraped_at").agg(
        F.max(convert_price("price")).alias("new_price"))
    with_prev = previous_in_time(snaps, ["app"], "scraped_at", ["scraped_at", "new_price"],
                                 prefix="_p_")
    changed = F.col("_p_scraped_at").isNotNull() & ~F.col("new_price").eqNullSafe(
        F.col("_p_new_price"))
    return with_prev.where(changed).select(
        "app", "scraped_at", F.col("_p_scraped_at").alias("previous_scraped_at"),
        F.col("_p_new_price").alias("old_price"), "new_price")


def category_share_trend(listings: DataFrame) -> DataFrame:
    """Per UTC scrape month and raw category: distinct apps listed under it that month, all
    distinct apps listed that month, and the share. Apps under several categories count in
    each, so shares of a month can add up to more than 1."""
    month = F.trunc(utc_day("scraped_at"), "month").alias("month")
    rows = named(listings).select(month, "category", "app")
    per_category = (rows.where(F.col("category").isNotNull())
                    .select("month", "category", "app").distinct()
                    .groupBy("month", "category").agg(F.count(F.lit(1)).alias("apps")))
    per_month = (rows.select("month", "app").distinct()
                 .groupBy("month").agg(F.count(F.lit(1)).alias("listed_apps")))
    return per_category.join(per_month, "month").select(
        "month", "category", "apps", "listed_apps",
        (F.col("apps") / F.col("listed_apps")).alias("share"))


def _period_flags(listings: DataFrame, cutoff) -> DataFrame:
    ts = F.col("scraped_at")
    return named(listings).groupBy("app").agg(
        F.max((ts < cutoff).cast("int")).alias("_before"),
        F.max((ts >= cutoff).cast("int")).alias("_after"),
        F.max(ts).alias("last_seen"))


def apps_in_both_halves(listings: DataFrame, cutoff=None) -> DataFrame:
    """Apps scraped both before and at-or-after ``cutoff`` (default 2018-05-01 UTC)."""
    cutoff = utc_instant(2018, 5, 1) if cutoff is None else cutoff
    flags = _period_flags(listings, cutoff)
    return flags.where((F.col("_before") == 1) & (F.col("_after") == 1)).select("app")


def apps_dropped(listings: DataFrame, cutoff=None) -> DataFrame:
    """Apps scraped before ``cutoff`` and never after, with their last scrape time."""
    cutoff = utc_instant(2018, 5, 1) if cutoff is None else cutoff
    flags = _period_flags(listings, cutoff)
    return flags.where((F.col("_before") == 1) & (F.col("_after") == 0)).select(
        "app", "last_seen")


def category_migration(listings: DataFrame) -> DataFrame:
    """Apps listed under at least two categories, with the sorted set and the category of
    the earliest scrape (ties: smallest category)."""
    rows = named(listings).where(F.col("category").isNotNull())
    out = rows.groupBy("app").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min(F.struct("scraped_at", "category")).alias("_first"))
    return out.where(F.size("categories") >= 2).select(
        "app", "categories", F.col("_first.category").alias("first_category"))


def tracked_snapshots(listings: DataFrame) -> DataFrame:
    """Tracked attributes per app and scrape time: of several rows, the smallest values."""
    preference = [p for c in TRACKED_COLUMNS for p in (F.col(c).isNotNull(), F.col(c))]
    return keep_first_by(named(listings), ["app", "scraped_at"], preference, TRACKED_COLUMNS).select(
        "app", "scraped_at", *TRACKED_COLUMNS)


def versions(snapshots: DataFrame) -> DataFrame:
    """Type-2 history of tracked listing attributes: one row per version of an app, with
    ``valid_from``, ``valid_to`` (next version's start, null for the current one) and
    ``is_current``. ``snapshots`` has one row per app and scrape time."""
    with_prev = previous_in_time(snapshots, ["app"], "scraped_at", ["scraped_at", *TRACKED_COLUMNS],
                                 prefix="_p_")
    changed = F.col("_p_scraped_at").isNull()
    for c in TRACKED_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col("_p_" + c))
    starts = with_prev.where(changed).select("app", "scraped_at", *TRACKED_COLUMNS)
    with_next = previous_in_time(starts, ["app"], "scraped_at", ["scraped_at"], prefix="_n_",
                                 reverse=True)
    return with_next.select(
        "app", F.col("scraped_at").alias("valid_from"), F.col("_n_scraped_at").alias("valid_to"),
        F.col("_n_scraped_at").isNull().alias("is_current"), *TRACKED_COLUMNS)


def orphan_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review app names that match no listing app exactly, with row and distinct-id counts.

    Reviews are first reduced to per-(app, review_id) and per-app counts, so the anti join
    only sees one row per app on each side.
    """
    per_id = reviews.where(F.col("app").isNotNull()).groupBy("app", "review_id").agg(
        F.count(F.lit(1)).alias("_n"))
    per_app = per_id.groupBy("app").agg(F.sum("_n").alias("review_rows"),
                                        F.count(F.lit(1)).alias("distinct_reviews"))
    listed = named(listings).select("app").distinct()
    return per_app.join(listed, "app", "left_anti")


def apps_without_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listing app names that no review row names, with their listing row counts."""
    per_app = named(listings).groupBy("app").agg(F.count(F.lit(1)).alias("listing_rows"))
    reviewed = reviews.where(F.col("app").isNotNull()).select("app").distinct()
    return per_app.join(reviewed, "app", "left_anti")


def app_name_collisions(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Groups of distinct raw app names that are equal after ``normalize_name``.

    Spark has no Unicode normalization function, so the normalization runs as an Arrow-batched
    pandas UDF, but only once per distinct name; grouping stays in Spark.
    """
    names = (named(listings).select("app").unionByName(reviews.where(
        F.col("app").isNotNull()).select("app")).distinct())
    groups = names.groupBy(normalize_name("app").alias("normalized")).agg(
        F.sort_array(F.collect_list("app")).alias("names"))
    return groups.where(F.size("names") >= 2).select(
        "normalized", "names", F.size("names").cast("int").alias("name_count"))


def match_review_apps(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each reviewed app name with the listed app that it means, and its number of reviews.

    A name that is listed as it stands matches itself. Another one matches the listed name with
    the same ``normalize_name`` form that has the most rows, ties by name. Only names that aren't
    listed, and one row per listed name, are normalized.
    """
    reviewed = reviews.where(F.col("app").isNotNull()).select("app", "review_id").distinct().groupBy(
        "app").agg(F.count(F.lit(1)).alias("reviews"))
    listed = named(listings).groupBy(F.col("app").alias("listing_app")).agg(
        F.count(F.lit(1)).alias("n"))
    exact = F.col("app") == F.col("listing_app")
    found = reviewed.join(listed, exact, "left_semi").select(
        "app", F.col("app").alias("listing_app"), F.lit("exact").alias("match"), "reviews")
    by_form = listed.groupBy(normalize_name("listing_app").alias("form")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "listing_app")).alias("best"))
    rest = reviewed.join(listed, exact, "left_anti").withColumn("form", normalize_name("app")).join(
        by_form, "form", "left")
    return found.unionByName(rest.select(
        "app", "best.listing_app", F.when(F.col("best").isNull(), "none").otherwise(
            "normalized").alias("match"), "reviews"))


# Reference SQL (DuckDB) over ``listings`` and ``user_reviews`` views, used by the tests.
LATEST_LISTING_PER_APP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY scraped_at DESC, reviews DESC NULLS LAST,
    category NULLS LAST, rating NULLS LAST, size NULLS LAST, installs NULLS LAST,
    app_type NULLS LAST, price NULLS LAST, content_rating NULLS LAST, genres NULLS LAST,
    last_updated NULLS LAST, current_ver NULLS LAST, android_ver NULLS LAST) AS rn
  FROM listings WHERE app IS NOT NULL) WHERE rn = 1
"""

REVIEW_COUNT_GROWTH_SQL = """
SELECT app, scraped_at, reviews, previous_reviews, reviews - previous_reviews AS growth FROM (
  SELECT app, scraped_at, reviews,
         lag(reviews) OVER (PARTITION BY app ORDER BY scraped_at) AS previous_reviews
  FROM (SELECT app, scraped_at, max(reviews) AS reviews FROM listings WHERE app IS NOT NULL
        GROUP BY app, scraped_at))
"""

APPS_IN_BOTH_HALVES_SQL = """
SELECT app FROM listings WHERE app IS NOT NULL GROUP BY app
HAVING bool_or(scraped_at < TIMESTAMPTZ '2018-05-01 00:00:00+00')
   AND bool_or(scraped_at >= TIMESTAMPTZ '2018-05-01 00:00:00+00')
"""

APPS_DROPPED_SQL = """
SELECT app, max(scraped_at) AS last_seen FROM listings WHERE app IS NOT NULL GROUP BY app
HAVING bool_or(scraped_at < TIMESTAMPTZ '2018-05-01 00:00:00+00')
   AND NOT bool_or(scraped_at >= TIMESTAMPTZ '2018-05-01 00:00:00+00')
"""

CATEGORY_MIGRATION_SQL = """
SELECT app, list_sort(list(DISTINCT category)) AS categories,
       first(category ORDER BY scraped_at, category) AS first_category
FROM listings WHERE app IS NOT NULL AND category IS NOT NULL GROUP BY app
HAVING count(DISTINCT category) >= 2
"""

LISTING_HISTORY_SCD2_SQL = """
WITH snaps AS (
  SELECT * FROM listings WHERE app IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app, scraped_at ORDER BY category NULLS FIRST,
    app_type NULLS FIRST, price NULLS FIRST, content_rating NULLS FIRST, genres NULLS FIRST,
    current_ver NULLS FIRST, android_ver NULLS FIRST) = 1),
flagged AS (
  SELECT *, lag(ROW(category, app_type, price, content_rating, genres, current_ver, android_ver))
              OVER (PARTITION BY app ORDER BY scraped_at) AS prev,
            row_number() OVER (PARTITION BY app ORDER BY scraped_at) AS pos
  FROM snaps),
starts AS (
  SELECT * FROM flagged
  WHERE pos = 1 OR prev IS DISTINCT FROM
        ROW(category, app_type, price, content_rating, genres, current_ver, android_ver))
SELECT app, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY app ORDER BY scraped_at) AS valid_to,
       lead(scraped_at) OVER (PARTITION BY app ORDER BY scraped_at) IS NULL AS is_current,
       category, app_type, price, content_rating, genres, current_ver, android_ver
FROM starts
"""

ORPHAN_REVIEWS_SQL = """
SELECT app, count(*) AS review_rows, count(DISTINCT review_id) AS distinct_reviews
FROM user_reviews r WHERE app IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.app = r.app)
GROUP BY app
"""

APPS_WITHOUT_REVIEWS_SQL = """
SELECT app, count(*) AS listing_rows FROM listings l WHERE app IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_reviews r WHERE r.app = l.app)
GROUP BY app
"""


def _price_change_history_sql() -> str:
    from marketlens.functions.parsing import SQL_CONVERT_PRICE, sql
    return f"""
SELECT app, scraped_at, prev_at AS previous_scraped_at, prev_price AS old_price, new_price FROM (
  SELECT app, scraped_at, new_price,
         lag(scraped_at) OVER (PARTITION BY app ORDER BY scraped_at) AS prev_at,
         lag(new_price) OVER (PARTITION BY app ORDER BY scraped_at) AS prev_price
  FROM (SELECT app, scraped_at, max({sql(SQL_CONVERT_PRICE, "price")}) AS new_price
        FROM listings WHERE app IS NOT NULL GROUP BY app, scraped_at))
WHERE prev_at IS NOT NULL AND new_price IS DISTINCT FROM prev_price
"""


PRICE_CHANGE_HISTORY_SQL = _price_change_history_sql()

CATEGORY_SHARE_TREND_SQL = """
WITH rows AS (
  SELECT CAST(date_trunc('month', CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         category, app
  FROM listings WHERE app IS NOT NULL),
per_category AS (
  SELECT month, category, count(DISTINCT app) AS apps FROM rows WHERE category IS NOT NULL
  GROUP BY month, category),
per_month AS (SELECT month, count(DISTINCT app) AS listed_apps FROM rows GROUP BY month)
SELECT c.month, c.category, c.apps, m.listed_apps, c.apps / m.listed_apps AS share
FROM per_category c JOIN per_month m ON c.month = m.month
"""
