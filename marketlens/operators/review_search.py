"""Ranked word search over reviews, from a stored index.

The index folder holds ``postings`` (a row for each word of each review, sorted by word) and
``reviews`` (a row per review with its text and its number of words). A search reads the postings
of its own words alone: as files are sorted, Spark skips all others by their stored ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.review_reports import FIRST_COPIES_SQL, has_text

#: How fast repeats of a word stop counting, and how much long reviews are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SEARCHES = ("crash after update", "refund", "annoying ads", "login broken", "slow sync")


def words_of(text: str) -> Column:
    """The words of a text: runs of letters, in lower case, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), F.lower)


def write_index(first: DataFrame, path: str) -> None:
    """Write the index of the reviews of ``first`` (one copy each) that hold a word."""
    rows = first.where(has_text()).select(
        "review_id", "app", "translated_review", words_of("translated_review").alias("words")).where(
        F.size("words") > 0).withColumn("length", F.size("words"))
    rows.drop("words").write.mode("overwrite").parquet(f"{path}/reviews")
    repeats = F.transform(F.array_distinct("words"), lambda word: F.struct(
        word.alias("word"), (F.size("words") - F.size(F.array_remove("words", word))).alias("times")))
    rows.select("review_id", "length", F.inline(repeats)).orderBy("word", "review_id").write.mode(
        "overwrite").parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, searches: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` best reviews for each of ``searches`` by BM25, ties by review_id."""
    wanted = spark.createDataFrame([(own,) for own in searches], "search string").select(
        "search", F.explode(F.array_distinct(words_of("search"))).alias("word"))
    words = [row.word for row in wanted.select("word").distinct().collect()]
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(words))
    reviews = spark.read.parquet(f"{path}/reviews")
    total, mean_length = (reviews.select(own).scalar() for own in (F.count(F.lit(1)), F.avg("length")))
    found_in = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rare = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = found_in.select("word", rare.alias("rare"))
    damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    part = F.col("rare") * (1 + SATURATION) * F.col("times") / (F.col("times") + damped)
    scores = postings.join(weights, "word").join(wanted, "word").groupBy("search", "review_id").agg(
        F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "review_id")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return top.join(reviews, "review_id").select(
        "search", "rank", "review_id", "app", "translated_review", "score")


# Reference SQL (DuckDB) over a ``user_reviews`` view, used by the tests.
REVIEW_SEARCH_SQL = f"""
WITH texts AS (
  SELECT review_id, app, translated_review,
         list_transform(regexp_extract_all(translated_review, '\\p{{L}}+'), lambda w: lower(w)) AS words
  FROM ({FIRST_COPIES_SQL}) WHERE translated_review IS NOT NULL AND translated_review <> 'nan'),
reviews AS (SELECT *, len(words) AS length FROM texts WHERE len(words) > 0),
totals AS (SELECT count(*) AS reviews, avg(length) AS mean_length FROM reviews),
wanted AS (
  SELECT search, unnest(string_split(search, ' ')) AS word
  FROM (SELECT unnest([{", ".join(f"'{own}'" for own in SEARCHES)}]) AS search)),
postings AS (
  SELECT word, review_id, length, count(*) AS times
  FROM (SELECT review_id, length, unnest(words) AS word FROM reviews)
  WHERE word IN (SELECT word FROM wanted) GROUP BY ALL),
found_in AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
scores AS (
  SELECT search, review_id, round(sum(
    ln(1 + (reviews - n + 0.5) / (n + 0.5)) * 2.2 * times
    / (times + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM postings JOIN wanted USING (word) JOIN found_in USING (word), totals GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, review_id) AS rank FROM scores)
SELECT search, rank, review_id, app, translated_review, score
FROM ranked JOIN reviews USING (review_id) WHERE rank <= 10
"""
