"""Building the cleaned catalog: one row per app out of repeated, dirty listing scrapes.

The steps run in a fixed order, because each one changes what the next sees:

1. ``merge_categories_genres`` - rows equal in everything but category and genres merge, the
   two becoming sorted sets.
2. ``fill_missing_counts`` - unrated apps get rating 0, missing review counts 0.
3. ``collapse_snapshots`` - rows equal in everything but review count and update date merge,
   each taking its own maximum.
4. prices become euros.
5. ``dedupe_by_key`` - one row per app by a fixed preference order.
6. ``finalize_sizes`` - rows without a ``k``/``M`` size go, sizes become megabytes.

Every step is a hash aggregation keyed by many columns, planned with a partial (map-side)
aggregate before its shuffle. Exact copies and repeated scrapes therefore collapse before they
cross the network, and an app with a huge number of listing rows is spread over many keys
until the final per-app step, which is itself a partial aggregate rather than a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import (
    SQL_CONVERT_PRICE, SQL_LONG_DATE, SQL_SIZE_MB, convert_price, has_known_size_unit,
    parse_long_date, size_in_mb, sql, zero_if_missing,
)
from marketlens.operators.relational import collect_sets_by_group, keep_first_by
from marketlens.schemas import CATALOG_COLUMNS

MERGE_KEYS = [
    "app", "rating", "reviews", "size", "installs", "app_type", "price", "content_rating",
    "last_updated", "current_ver", "android_ver",
]
COLLAPSE_KEYS = [
    "app", "rating", "categories", "size", "installs", "app_type", "price", "content_rating",
    "genres", "current_ver", "android_ver",
]


def with_parsed_dates(listings: DataFrame) -> DataFrame:
    """Listings with ``last_updated`` parsed from month-name text to a date."""
    return listings.withColumn("last_updated", parse_long_date("last_updated"))


def merge_categories_genres(listings: DataFrame) -> DataFrame:
    """Rows equal in all columns but category and genres merge into one row holding both as
    ascending sets (``categories``, ``genres``). ``last_updated`` must already be a date.

    Null equals null and NaN equals NaN in the grouping. Genres are not split on ';'.
    """
    merged = collect_sets_by_group(listings, MERGE_KEYS, ["category", "genres"])
    return merged.withColumnRenamed("category", "categories")


def fill_missing_counts(df: DataFrame) -> DataFrame:
    """Null or NaN rating and null review count become 0."""
    return (df.withColumn("rating", zero_if_missing("rating").cast("double"))
              .withColumn("reviews", F.coalesce(F.col("reviews"), F.lit(0).cast("bigint"))))


def collapse_snapshots(merged: DataFrame) -> DataFrame:
    """Rows equal in all columns but reviews and last_updated merge; each takes its maximum.

    The two maxima may come from different rows, as in the original job.
    """
    return merged.groupBy(*COLLAPSE_KEYS).agg(
        F.max("reviews").alias("reviews"), F.max("last_updated").alias("last_updated"))


# Preference order that picks an app's catalog row: (column, direction); nulls always last.
DEDUPE_ORDER = [
    ("reviews", "desc"), ("last_updated", "desc"), ("rating", "desc"),
    ("size", "asc"), ("installs", "asc"), ("app_type", "asc"), ("price", "asc"),
    ("content_rating", "asc"), ("current_ver", "asc"), ("android_ver", "asc"),
    ("categories", "asc"), ("genres", "asc"),
]
_DATE_COLUMNS = {"last_updated"}


def dedupe_preference_sql() -> str:
    """``DEDUPE_ORDER`` as Spark SQL fields of a struct whose minimum is the preferred row:
    a null flag before each value, descending values negated."""
    parts = []
    for c, direction in DEDUPE_ORDER:
        if direction == "desc":
            value = f"-unix_date({c})" if c in _DATE_COLUMNS else f"-{c}"
        else:
            value = c
        parts += [f"{c} IS NULL", value]
    return ", ".join(parts)


def dedupe_by_key(collapsed: DataFrame) -> DataFrame:
    """One row per app (null is one app), preferring the most reviews, then the latest update,
    the highest rating, then the smallest size text, installs, type, price, content rating,
    versions, categories and genres; nulls last everywhere. Expects euro prices."""
    payload = [c for c in CATALOG_COLUMNS if c != "app"]
    return keep_first_by(collapsed, ["app"], dedupe_preference_sql(), payload).select(
        *CATALOG_COLUMNS)


def finalize_sizes(deduped: DataFrame) -> DataFrame:
    """Drop apps whose size has no ``k``/``M`` unit and convert the rest to megabytes."""
    return (deduped.where(has_known_size_unit("size"))
                   .withColumn("size", size_in_mb("size")))


def clean_catalog(listings: DataFrame) -> DataFrame:
    """The cleaned catalog: one row per app with merged sets, zero-filled numbers, latest
    values, euro prices and sizes in megabytes. ``scraped_at`` is ignored."""
    return catalog_of_merged(merge_categories_genres(with_parsed_dates(
        listings.drop("scraped_at"))))


def catalog_of_merged(merged: DataFrame) -> DataFrame:
    """The cleaned catalog from the rows that ``merge_categories_genres`` returns."""
    return finalize_sizes(preferred_rows(merged))


def preferred_rows(merged: DataFrame) -> DataFrame:
    """Each app's preferred row, before apps without a known size go and sizes are converted."""
    collapsed = collapse_snapshots(fill_missing_counts(merged))
    return dedupe_by_key(collapsed.withColumn("price", convert_price("price")))


# Reference SQL (DuckDB) of the cleaned catalog over a ``listings`` view, used by the tests.
CLEAN_CATALOG_SQL = """
WITH parsed AS (
  SELECT app, category, rating, reviews, size, installs, app_type, price, content_rating, genres,
         {date} AS last_updated, current_ver, android_ver
  FROM listings),
merged AS (
  SELECT app, rating, reviews, size, installs, app_type, price, content_rating, last_updated,
         current_ver, android_ver,
         coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
         coalesce(list_sort(list(DISTINCT genres) FILTER (WHERE genres IS NOT NULL)), []) AS genres
  FROM parsed
  GROUP BY app, rating, reviews, size, installs, app_type, price, content_rating, last_updated,
           current_ver, android_ver),
filled AS (
  SELECT * REPLACE (CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,
                    coalesce(reviews, 0) AS reviews)
  FROM merged),
collapsed AS (
  SELECT app, rating, categories, size, installs, app_type, price, content_rating, genres,
         current_ver, android_ver, max(reviews) AS reviews, max(last_updated) AS last_updated
  FROM filled
  GROUP BY app, rating, categories, size, installs, app_type, price, content_rating, genres,
           current_ver, android_ver),
priced AS (SELECT * REPLACE ({price} AS price) FROM collapsed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY reviews DESC NULLS LAST,
      last_updated DESC NULLS LAST, rating DESC NULLS LAST, size ASC NULLS LAST,
      installs ASC NULLS LAST, app_type ASC NULLS LAST, price ASC NULLS LAST,
      content_rating ASC NULLS LAST, current_ver ASC NULLS LAST, android_ver ASC NULLS LAST,
      categories ASC NULLS LAST, genres ASC NULLS LAST) AS rn
  FROM priced)
SELECT app, categories, rating, reviews, {size} AS size, installs, app_type, price,
       content_rating, genres, last_updated, current_ver, android_ver
FROM ranked
WHERE rn = 1 AND (suffix(size, 'M') OR suffix(size, 'k'))
""".replace("{date}", sql(SQL_LONG_DATE, "last_updated")).replace(
    "{price}", sql(SQL_CONVERT_PRICE, "price")).replace("{size}", sql(SQL_SIZE_MB, "size"))
