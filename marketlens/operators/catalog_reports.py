"""Reports over the cleaned catalog (one row per app).

Apps belong to every category in their ``categories`` set, so most reports start from
``by_category``, which explodes the set. The catalog is one row per app, so these reports
are aggregations over a table far smaller than the raw listings; where review data is needed
it is first reduced to one row per app and then joined one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import leading_version
from marketlens.operators.review_reports import FIRST_COPIES_SQL, has_text
from marketlens.operators.review_search import words_of

# Content ratings that get their own column in the pivot, with the column names.
CONTENT_RATING_COLUMNS = [
    ("Everyone", "everyone"),
    ("Teen", "teen"),
    ("Mature 17+", "mature_17"),
    ("Everyone 10+", "everyone_10"),
    ("Adults only 18+", "adults_only_18"),
    ("Unrated", "unrated"),
]


def by_category(catalog: DataFrame) -> DataFrame:
    """One row per (category, app) pair; apps with no category drop out."""
    return catalog.withColumn("category", F.explode("categories"))


def top_apps_by_category(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most reviewed apps of each category, ties broken by app name.

    ``row_number() <= n`` lets the planner insert a per-task group limit before the shuffle,
    so at most ``n`` rows per category and task are exchanged.
    """
    rows = by_category(catalog.where(F.col("app").isNotNull()))
    w = Window.partitionBy("category").orderBy(F.col("reviews").desc(), F.col("app").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int"), "app", "reviews", "rating")


def category_rating_rollup(catalog: DataFrame) -> DataFrame:
    """App counts and mean positive rating per (category, content rating), per category and
    overall; ``level`` is 0, 1 and 2 respectively."""
    rated = F.when(F.col("rating") > 0, F.col("rating"))
    out = by_category(catalog).rollup("category", "content_rating").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("apps"),
        F.avg(rated).alias("average_rating"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return out.select("category", "content_rating", level.cast("int").alias("level"),
                      "apps", "average_rating")


def content_type_cube(catalog: DataFrame) -> DataFrame:
    """App counts and mean euro price over every combination of type and content rating."""
    out = catalog.cube("app_type", "content_rating").agg(
        F.grouping("app_type").alias("_t"), F.grouping("content_rating").alias("_r"),
        F.count(F.lit(1)).alias("apps"), F.avg("price").alias("average_price"))
    return out.select("app_type", "content_rating", (F.col("_t") == 1).alias("all_types"),
                      (F.col("_r") == 1).alias("all_ratings"), "apps", "average_price")


def single_genres(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``genre_set``: distinct trimmed non-empty parts of the genre texts."""
    parts = F.flatten(F.transform("genres", lambda g: F.split(g, ";")))
    trimmed = F.transform(parts, lambda p: F.trim(p))
    return catalog.withColumn(
        "genre_set", F.array_sort(F.array_distinct(F.filter(trimmed, lambda p: p != ""))))


def genre_explode_metrics(catalog: DataFrame, app_totals: DataFrame) -> DataFrame:
    """Per single genre: apps, mean positive rating, valid review count and mean polarity.

    ``app_totals`` holds (app, n, s): the count and polarity sum of each app's valid reviews.
    """
    apps = single_genres(catalog).select("app", "rating", F.explode("genre_set").alias("genre"))
    joined = apps.join(app_totals.where(F.col("app").isNotNull()), "app", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("average_rating"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("valid_reviews"),
        (F.sum("s") / F.sum("n")).alias("average_polarity"))


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Per unordered pair of single genres held by one app, the number of such apps.

    Pairs are formed inside each app's own small genre set, never across apps.
    """
    sets = single_genres(catalog).select("genre_set")
    pairs = sets.select(F.explode(F.filter(
        F.flatten(F.transform("genre_set", lambda a: F.transform(
            "genre_set", lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))),
        lambda p: p["genre_a"] < p["genre_b"])).alias("p"))
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"),
                         F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("apps"))


def rating_quartiles_by_category(catalog: DataFrame) -> DataFrame:
    """Exact median and quartiles of positive ratings per category (linear interpolation).

    The exact percentile keeps a value-to-count map per group, so memory follows the number
    of distinct ratings, not the number of apps.
    """
    rated = by_category(catalog).where(F.col("rating") != 0)
    q = F.percentile(F.col("rating"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = rated.groupBy("category").agg(F.count(F.lit(1)).alias("apps"), q.alias("_q"))
    return out.select("category", "apps", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def content_rating_pivot(catalog: DataFrame) -> DataFrame:
    """Per category, one app count per listed content rating plus ``other_rating``."""
    cr = F.col("content_rating")
    known = [value for value, _ in CONTENT_RATING_COLUMNS]
    counts = [F.count(F.when(cr == value, 1)).alias(name) for value, name in CONTENT_RATING_COLUMNS]
    other = F.count(F.when(cr.isNull() | ~cr.isin(*known), 1)).alias("other_rating")
    return by_category(catalog).groupBy("category").agg(*counts, other)


def rank_apps_in_category(catalog: DataFrame) -> DataFrame:
    """Dense rank and percent rank of each rated app's rating within each of its categories.

    Ranks depend only on how many apps (and distinct ratings) lie above a rating, so they are
    computed on the small table of (category, rating) counts and joined back, instead of
    sorting every app of a large category in one task.
    """
    rows = by_category(catalog.where(F.col("app").isNotNull() & (F.col("rating") != 0)))
    levels = rows.groupBy("category", "rating").agg(F.count(F.lit(1)).alias("_c"))
    desc = Window.partitionBy("category").orderBy(F.col("rating").desc())
    whole = Window.partitionBy("category")
    levels = levels.select(
        "category", "rating",
        F.dense_rank().over(desc).alias("dense_rank"),
        (F.sum("_c").over(desc) - F.col("_c") + 1).alias("_rank"),
        F.sum("_c").over(whole).alias("_n"))
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_n") - 1))
    ranked = levels.select("category", "rating", F.col("dense_rank").cast("int"),
                           pct.alias("percent_rank"))
    return rows.select("category", "app", "rating").join(ranked, ["category", "rating"]).select(
        "category", "app", "rating", "dense_rank", "percent_rank")


def monthly_update_activity(catalog: DataFrame) -> DataFrame:
    """Apps last updated per calendar month, with a running total over months."""
    monthly = (catalog.where(F.col("last_updated").isNotNull())
               .groupBy(F.trunc("last_updated", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("apps")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_apps", F.sum("apps").over(running))


def weighted_rating_by_category(catalog: DataFrame) -> DataFrame:
    """Per category, the store-review-weighted mean rating of rated, reviewed apps."""
    rows = by_category(catalog.where((F.col("rating") > 0) & (F.col("reviews") > 0)))
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("reviews").alias("total_reviews"),
        F.sum(F.col("rating") * F.col("reviews")).alias("_wr"))
    return out.select("category", "apps", "total_reviews",
                      (F.col("_wr") / F.col("total_reviews")).alias("weighted_rating"))


def price_stats_by_category(catalog: DataFrame) -> DataFrame:
    """Euro price statistics of paid apps per category."""
    rows = by_category(catalog.where(F.col("price") > 0))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("paid_apps"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.avg("price").alias("average_price"))


def min_android_version(catalog: DataFrame) -> DataFrame:
    """Catalog apps per minimum OS version parsed from ``android_ver``."""
    return catalog.groupBy(leading_version("android_ver").alias("min_version")).agg(
        F.count(F.lit(1)).alias("apps"))


def category_sentiment_share(catalog: DataFrame, labeled: DataFrame) -> DataFrame:
    """Share of positive, negative and neutral reviews per category.

    ``labeled`` holds one row per review with app and sentiment; it is reduced to per-app
    label counts before meeting the catalog.
    """
    s = F.col("sentiment")
    per_app = (labeled.where(F.col("app").isNotNull() & s.isin("Positive", "Negative", "Neutral"))
               .groupBy("app").agg(F.count(F.when(s == "Positive", 1)).alias("p"),
                                   F.count(F.when(s == "Negative", 1)).alias("m"),
                                   F.count(F.when(s == "Neutral", 1)).alias("z")))
    rows = by_category(catalog.select("app", "categories")).join(per_app, "app")
    out = rows.groupBy("category").agg(F.sum("p").alias("p"), F.sum("m").alias("m"),
                                       F.sum("z").alias("z"))
    total = F.col("p") + F.col("m") + F.col("z")
    return out.where(total > 0).select(
        "category", total.cast("bigint").alias("labeled_reviews"),
        (F.col("p") / total).alias("positive_share"),
        (F.col("m") / total).alias("negative_share"),
        (F.col("z") / total).alias("neutral_share"))


def polarity_outlier_apps(catalog: DataFrame, app_totals: DataFrame,
                          min_reviews: int = 20, z_limit: float = 2.0) -> DataFrame:
    """Apps whose mean polarity is more than ``z_limit`` population standard deviations from
    their category's mean of app means, among apps with at least ``min_reviews`` reviews."""
    qualifying = (app_totals.where(F.col("app").isNotNull() & (F.col("n") >= min_reviews))
                  .select("app", (F.col("s") / F.col("n")).alias("avg_polarity")))
    rows = by_category(catalog.select("app", "categories")).join(qualifying, "app")
    stats = rows.groupBy("category").agg(F.avg("avg_polarity").alias("_mu"),
                                         F.stddev_pop("avg_polarity").alias("_sd"))
    z = (F.col("avg_polarity") - F.col("_mu")) / F.col("_sd")
    return (rows.join(stats, "category").where(F.col("_sd") > 0)
            .select("category", "app", "avg_polarity", z.alias("z"))
            .where(F.abs(F.col("z")) > z_limit))


def complaint_words(catalog: DataFrame, first: DataFrame, n: int = 10) -> DataFrame:
    """Per category, the ``n`` words that most set negative reviews apart from positive ones.

    A word's score is (negative reviews with it + 1) / (positive reviews with it + 1), ties by word.
    Reviews meet their app's categories while their texts are whole. Their words are then counted by
    category in each task, so that no rows per app and word are moved.
    """
    labelled = first.where(has_text() & F.col("sentiment").isin("Positive", "Negative")).select(
        "app", "sentiment", "translated_review")
    words = labelled.join(catalog.select("app", "categories"), "app").select(
        "categories", "sentiment", F.explode(F.array_distinct(words_of("translated_review"))).alias("word"))
    counts = by_category(words).groupBy("category", "word").agg(
        F.count_if(F.col("sentiment") == "Negative").alias("negative_reviews"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive_reviews"))
    scored = counts.where(F.col("negative_reviews") > 0).withColumn(
        "score", (F.col("negative_reviews") + 1) / (F.col("positive_reviews") + 1))
    best = Window.partitionBy("category").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "category", "rank", "word", "negative_reviews", "positive_reviews", "score")


# Reference SQL (DuckDB) over ``listings`` and ``user_reviews`` views, used by the tests.
def _with_catalog(body: str) -> str:
    from marketlens.operators.catalog import CLEAN_CATALOG_SQL
    from marketlens.operators.sentiment import VALID_REVIEW_POLARITY_SQL
    return (f"WITH catalog AS ({CLEAN_CATALOG_SQL}), valid AS ({VALID_REVIEW_POLARITY_SQL}), "
            "totals AS (SELECT app, count(*) AS n, sum(sentiment_polarity) AS s FROM valid "
            "GROUP BY app), "
            "by_cat AS (SELECT unnest(categories) AS category, * FROM catalog), "
            "gsets AS (SELECT *, list_sort(list_distinct(list_filter(list_transform(flatten("
            "list_transform(genres, lambda x: string_split(x, ';'))), lambda p: trim(p)), "
            "lambda p: p <> '')))"
            " AS gs FROM catalog) " + body)


TOP_APPS_BY_CATEGORY_SQL = _with_catalog("""
SELECT category, CAST(rk AS INT) AS rank, app, reviews, rating FROM (
  SELECT category, app, reviews, rating,
         row_number() OVER (PARTITION BY category ORDER BY reviews DESC, app ASC) AS rk
  FROM by_cat WHERE app IS NOT NULL) WHERE rk <= 10""")

CATEGORY_RATING_ROLLUP_SQL = _with_catalog("""
SELECT category, content_rating,
       CAST(CASE grouping(category, content_rating) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT)
         AS level,
       count(*) AS apps, avg(CASE WHEN rating > 0 THEN rating END) AS average_rating
FROM by_cat GROUP BY ROLLUP (category, content_rating)""")

CONTENT_TYPE_CUBE_SQL = _with_catalog("""
SELECT app_type, content_rating, grouping(app_type) = 1 AS all_types,
       grouping(content_rating) = 1 AS all_ratings, count(*) AS apps, avg(price) AS average_price
FROM catalog GROUP BY CUBE (app_type, content_rating)""")

GENRE_EXPLODE_METRICS_SQL = _with_catalog("""
SELECT genre, count(*) AS apps, avg(CASE WHEN rating > 0 THEN rating END) AS average_rating,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS valid_reviews, sum(t.s) / sum(t.n) AS average_polarity
FROM (SELECT app, rating, unnest(gs) AS genre FROM gsets) g LEFT JOIN totals t ON g.app = t.app
GROUP BY genre""")

GENRE_COOCCURRENCE_SQL = _with_catalog("""
, e AS (SELECT rid, unnest(gs) AS g FROM (SELECT row_number() OVER () AS rid, gs FROM gsets))
SELECT x.g AS genre_a, y.g AS genre_b, count(*) AS apps
FROM e x JOIN e y ON x.rid = y.rid AND x.g < y.g GROUP BY x.g, y.g""")

RATING_MEDIAN_BY_CATEGORY_SQL = _with_catalog("""
SELECT category, count(*) AS apps, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
FROM by_cat WHERE rating <> 0 GROUP BY category""")

CONTENT_RATING_PIVOT_SQL = _with_catalog("""
SELECT category,
  count(*) FILTER (WHERE content_rating = 'Everyone') AS everyone,
  count(*) FILTER (WHERE content_rating = 'Teen') AS teen,
  count(*) FILTER (WHERE content_rating = 'Mature 17+') AS mature_17,
  count(*) FILTER (WHERE content_rating = 'Everyone 10+') AS everyone_10,
  count(*) FILTER (WHERE content_rating = 'Adults only 18+') AS adults_only_18,
  count(*) FILTER (WHERE content_rating = 'Unrated') AS unrated,
  count(*) FILTER (WHERE content_rating IS NULL OR content_rating NOT IN
    ('Everyone', 'Teen', 'Mature 17+', 'Everyone 10+', 'Adults only 18+', 'Unrated')) AS other_rating
FROM by_cat GROUP BY category""")

RANK_APPS_IN_CATEGORY_SQL = _with_catalog("""
SELECT category, app, rating,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY rating DESC) AS INT) AS dense_rank,
  percent_rank() OVER (PARTITION BY category ORDER BY rating DESC) AS percent_rank
FROM by_cat WHERE app IS NOT NULL AND rating <> 0""")

MONTHLY_UPDATE_ACTIVITY_SQL = _with_catalog("""
SELECT month, apps, sum(apps) OVER (ORDER BY month) AS cumulative_apps FROM (
  SELECT CAST(date_trunc('month', last_updated) AS DATE) AS month, count(*) AS apps
  FROM catalog WHERE last_updated IS NOT NULL GROUP BY 1)""")

WEIGHTED_RATING_BY_CATEGORY_SQL = _with_catalog("""
SELECT category, count(*) AS apps, CAST(sum(reviews) AS BIGINT) AS total_reviews,
       sum(rating * reviews) / sum(reviews) AS weighted_rating
FROM by_cat WHERE rating > 0 AND reviews > 0 GROUP BY category""")

PRICE_STATS_BY_CATEGORY_SQL = _with_catalog("""
SELECT category, count(*) AS paid_apps, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS average_price
FROM by_cat WHERE price > 0 GROUP BY category""")

MIN_ANDROID_VERSION_SQL = _with_catalog("""
SELECT NULLIF(regexp_extract(android_ver, '^([0-9]+(\\.[0-9]+)*)', 1), '') AS min_version,
       count(*) AS apps
FROM catalog GROUP BY 1""")

CATEGORY_SENTIMENT_SHARE_SQL = _with_catalog("""
, firsts AS (SELECT * FROM user_reviews
             QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at) = 1),
lab AS (SELECT c.category, f.sentiment FROM firsts f JOIN by_cat c ON f.app = c.app
        WHERE f.sentiment IN ('Positive', 'Negative', 'Neutral'))
SELECT category, count(*) AS labeled_reviews,
       count(*) FILTER (WHERE sentiment = 'Positive') / count(*) AS positive_share,
       count(*) FILTER (WHERE sentiment = 'Negative') / count(*) AS negative_share,
       count(*) FILTER (WHERE sentiment = 'Neutral') / count(*) AS neutral_share
FROM lab GROUP BY category""")

POLARITY_OUTLIER_APPS_SQL = _with_catalog("""
, q AS (SELECT app, s / n AS avg_polarity FROM totals WHERE n >= 20 AND app IS NOT NULL),
r AS (SELECT c.category, c.app, q.avg_polarity FROM by_cat c JOIN q ON c.app = q.app),
st AS (SELECT category, avg(avg_polarity) AS mu, stddev_pop(avg_polarity) AS sd FROM r
       GROUP BY category)
SELECT r.category, r.app, r.avg_polarity, (r.avg_polarity - st.mu) / st.sd AS z
FROM r JOIN st ON r.category = st.category
WHERE st.sd > 0 AND abs((r.avg_polarity - st.mu) / st.sd) > 2""")

COMPLAINT_WORDS_SQL = _with_catalog(f"""
, words AS (
  SELECT app, sentiment, unnest(list_distinct(list_transform(
           regexp_extract_all(translated_review, '\\p{{L}}+'), lambda w: lower(w)))) AS word
  FROM ({FIRST_COPIES_SQL})
  WHERE sentiment IN ('Positive', 'Negative') AND translated_review IS NOT NULL
    AND translated_review <> 'nan'),
counts AS (
  SELECT category, word, count(*) FILTER (WHERE sentiment = 'Negative') AS negative_reviews,
         count(*) FILTER (WHERE sentiment = 'Positive') AS positive_reviews
  FROM words JOIN by_cat USING (app) GROUP BY ALL),
ranked AS (
  SELECT *, (negative_reviews + 1) / (positive_reviews + 1) AS score,
         row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS rank
  FROM counts WHERE negative_reviews > 0)
SELECT category, rank, word, negative_reviews, positive_reviews, score FROM ranked WHERE rank <= 10
""")
