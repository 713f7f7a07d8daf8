"""Review sentiment: valid polarity, per-app means, and their joins to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import SQL_PARSE_NUMERIC, is_real_number, parse_numeric, sql
from marketlens.operators.catalog import CLEAN_CATALOG_SQL
from marketlens.schemas import CATALOG_COLUMNS


def valid_review_polarity(reviews: DataFrame) -> DataFrame:
    """(app, sentiment_polarity as double) for reviews whose polarity is a real number.

    ``nan``, junk and null polarities are dropped; repeated rows are kept.
    """
    parsed = reviews.select("app", parse_numeric("sentiment_polarity")
                            .alias("sentiment_polarity"))
    return parsed.where(is_real_number("sentiment_polarity"))


def polarity_totals_by_app(valid: DataFrame) -> DataFrame:
    """Per app: number ``n`` and sum ``s`` of valid polarities (a partial aggregate)."""
    return valid.groupBy("app").agg(F.count(F.lit(1)).alias("n"),
                                    F.sum("sentiment_polarity").alias("s"))


def avg_polarity_by_app(valid: DataFrame) -> DataFrame:
    """Mean valid polarity per app (null app is one group)."""
    return valid.groupBy("app").agg(
        F.avg("sentiment_polarity").alias("average_sentiment_polarity"))


def catalog_with_sentiment(catalog: DataFrame, app_means: DataFrame) -> DataFrame:
    """Catalog left-joined to per-app mean polarity on the exact app name; null and NaN in
    rating, reviews, size, price and the mean become 0.

    Both sides have one row per app, so this is a one-to-one join; the planner broadcasts
    the means when their size allows and otherwise sort-merges on ``app``.
    """
    joined = catalog.join(app_means.where(F.col("app").isNotNull()), "app", "left")
    zero = {"rating": 0.0, "reviews": 0, "size": 0.0, "price": 0.0,
            "average_sentiment_polarity": 0.0}
    return joined.fillna(zero).select(*CATALOG_COLUMNS, "average_sentiment_polarity")


def catalog_with_reviews(catalog: DataFrame, valid: DataFrame) -> DataFrame:
    """Every catalog row paired with each of its valid reviews; apps without any stay once
    with a null polarity. One-to-many on ``app``; reviews of unknown apps are lost.

    Apps without reviews are added apart, so that both joins can split an app with very many
    reviews; an outer join with the reviews on its right side could not.
    """
    known = valid.where(F.col("app").isNotNull())
    paired = catalog.join(known, "app").select(*CATALOG_COLUMNS, "sentiment_polarity")
    silent = catalog.join(known.select("app").distinct(), "app", "left_anti")
    return paired.unionByName(silent.select(*CATALOG_COLUMNS, F.lit(None).cast(
        valid.schema["sentiment_polarity"].dataType).alias("sentiment_polarity")))


def genre_metrics(catalog: DataFrame, valid: DataFrame) -> DataFrame:
    """Per genres array of the catalog: paired row count, mean rating, mean polarity.

    Pairing is the one-to-many join of ``catalog_with_reviews``. Instead of materializing the
    pairs (one per review row, which multiplies the largest table), reviews are first reduced
    to a count ``n`` and polarity sum ``s`` per app, and each catalog row enters the genre
    aggregate with weight ``w = n`` (or 1 when it has no valid review):

    * count = sum of w over rows with a non-null app
    * average_rating = sum(rating * w) / sum(w) over rows with a rating
    * average_sentiment_polarity = sum(s) / sum(n), null when no review
    """
    totals = polarity_totals_by_app(valid)
    paired = catalog.join(totals.where(F.col("app").isNotNull()), "app", "left")
    w = F.coalesce(F.col("n"), F.lit(1)).cast("bigint")
    rated_w = F.when(F.col("rating").isNotNull(), w)
    return paired.groupBy(F.col("genres").alias("genre")).agg(
        F.sum(F.when(F.col("app").isNotNull(), w).otherwise(F.lit(0))).cast("bigint")
        .alias("count"),
        (F.sum(F.col("rating") * rated_w) / F.sum(rated_w)).alias("average_rating"),
        (F.sum("s") / F.sum("n")).alias("average_sentiment_polarity"),
    )


# Reference SQL (DuckDB) over ``listings`` and ``user_reviews`` views, used by the tests.
VALID_REVIEW_POLARITY_SQL = (
    "SELECT app, sentiment_polarity FROM (SELECT app, "
    + sql(SQL_PARSE_NUMERIC, "sentiment_polarity")
    + " AS sentiment_polarity FROM user_reviews) WHERE sentiment_polarity IS NOT NULL"
    " AND NOT isnan(sentiment_polarity)"
)

AVG_POLARITY_BY_APP_SQL = (
    f"SELECT app, avg(sentiment_polarity) AS average_sentiment_polarity "
    f"FROM ({VALID_REVIEW_POLARITY_SQL}) GROUP BY app"
)

CATALOG_WITH_SENTIMENT_SQL = f"""
SELECT c.app, c.categories, coalesce(c.rating, 0) AS rating, coalesce(c.reviews, 0) AS reviews,
       CASE WHEN c.size IS NULL OR isnan(c.size) THEN 0 ELSE c.size END AS size,
       c.installs, c.app_type,
       CASE WHEN c.price IS NULL OR isnan(c.price) THEN 0 ELSE c.price END AS price,
       c.content_rating, c.genres, c.last_updated, c.current_ver, c.android_ver,
       coalesce(m.average_sentiment_polarity, 0) AS average_sentiment_polarity
FROM ({CLEAN_CATALOG_SQL}) c LEFT JOIN ({AVG_POLARITY_BY_APP_SQL}) m ON c.app = m.app
"""

CATALOG_WITH_REVIEWS_SQL = f"""
SELECT c.*, v.sentiment_polarity
FROM ({CLEAN_CATALOG_SQL}) c LEFT JOIN ({VALID_REVIEW_POLARITY_SQL}) v ON c.app = v.app
"""

GENRE_METRICS_SQL = f"""
SELECT genres AS genre, count(app) AS count, avg(rating) AS average_rating,
       avg(sentiment_polarity) AS average_sentiment_polarity
FROM ({CATALOG_WITH_REVIEWS_SQL}) GROUP BY genres
"""
