"""Reports over user reviews.

Reviews are the largest table and one app receives a large share of them, so every report
here is built from aggregations with map-side partial aggregation (and joins against tables
that are already one row per key); no report sorts an app's reviews in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import SQL_PARSE_NUMERIC, is_real_number, parse_numeric, sql
from marketlens.functions.time import seconds_between, utc_day
from marketlens.operators.sentiment import VALID_REVIEW_POLARITY_SQL

LABELS = ("Positive", "Negative", "Neutral")
# Sampling fractions per sentiment label for the stratified review sample.
SAMPLE_FRACTIONS = {"Positive": 0.01, "Negative": 0.05, "Neutral": 0.10}
LATE_AFTER_SECONDS = 48 * 3600


def has_text(text: str = "translated_review") -> Column:
    c = F.col(text)
    return c.isNotNull() & (c != "nan")


def app_sentiment_summary(first: DataFrame) -> DataFrame:
    """Per app: review counts by label and mean parsed subjectivity (one copy per review)."""
    s = F.col("sentiment")
    subj = parse_numeric("sentiment_subjectivity")
    return first.where(F.col("app").isNotNull()).groupBy("app").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(s == "Positive", 1)).alias("positive"),
        F.count(F.when(s == "Negative", 1)).alias("negative"),
        F.count(F.when(s == "Neutral", 1)).alias("neutral"),
        F.count(F.when(s.isNull() | ~s.isin(*LABELS), 1)).alias("unlabeled"),
        F.avg(F.when(is_real_number(subj), subj)).alias("average_subjectivity"))


def polarity_histogram(valid: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of valid polarities in ``bins`` equal bins over [-1, 1]; 1 falls in the last.

    Bin edges are the doubles nearest to the exact edges. A value's bin is first estimated
    arithmetically and then corrected against those edges, so no value lands next to its bin.
    """
    half = bins // 2
    p = F.col("sentiment_polarity")

    def low(k):
        return (k - F.lit(half)).cast("double") / F.lit(float(half))

    guess = (F.floor(p * half) + half).cast("int")
    k = (F.when(p < low(guess), guess - 1)
         .when(p >= low(guess + 1), guess + 1).otherwise(guess))
    k = F.when(p == 1.0, F.lit(bins - 1)).otherwise(k)
    counts = (valid.where((p >= -1.0) & (p <= 1.0)).select(k.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("reviews")))
    spark = valid.sparkSession
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", low(F.col("bin")).alias("bin_low"),
                         low(F.col("bin") + 1).alias("bin_high"))
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce("reviews", F.lit(0)).cast("bigint")
        .alias("reviews"))


def review_length_by_sentiment(first: DataFrame) -> DataFrame:
    """Per label: text count, mean and max length in code points, mean word count."""
    rows = first.where(F.col("sentiment").isin(*LABELS) & has_text())
    text = F.col("translated_review")
    words = F.size(F.regexp_extract_all(text, F.lit(r"(?U)(\S+)"), 1))
    return rows.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.length(text)).alias("average_chars"),
        F.max(F.length(text)).cast("int").alias("max_chars"),
        F.avg(words).alias("average_words"))


def late_review_report(reviews: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, late rows (> 48 h after posting), undated rows and
    redelivered rows (an earlier copy of the same review_id exists).

    A review's copies never share a receipt time, so the redelivered rows of a day are its
    rows minus the first copies that arrived that day. Both are per-day counts from partial
    aggregates, so no row is joined back to its review's first receipt.
    """
    late = seconds_between("posted_at", "received_at") > LATE_AFTER_SECONDS
    per_day = reviews.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("posted_at").isNull(), 1)).alias("undated_rows"))
    firsts = (reviews.groupBy("review_id").agg(F.min("received_at").alias("_first"))
              .groupBy(utc_day("_first").alias("day")).agg(F.count(F.lit(1)).alias("_firsts")))
    return per_day.join(firsts, "day", "left").select(
        "day", "rows", "late_rows", "undated_rows",
        (F.col("rows") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("redelivered_rows"))


def rolling_7day_reviews(first: DataFrame, days: int = 7) -> DataFrame:
    """Per app and posting day: that day's reviews and the reviews of the ``days`` days
    ending that day. The window runs over per-day counts, at most one row per app and day."""
    daily = (first.where(F.col("app").isNotNull() & F.col("posted_at").isNotNull())
             .groupBy("app", utc_day("posted_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("day_reviews")))
    w = (Window.partitionBy("app").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("reviews_7d", F.sum("day_reviews").over(w))


def review_word_counts(first: DataFrame) -> DataFrame:
    """Per lower-cased word (maximal run of letters): occurrences and reviews containing it.

    In a review's sorted words, each word counts for the review where it comes first, so one
    grouping by word gives both numbers.
    """
    words = first.where(has_text()).select(F.array_sort(F.transform(F.regexp_extract_all(
        "translated_review", F.lit(r"(\p{L}+)"), 1), F.lower)).alias("words"))
    marked = words.select(F.posexplode("words").alias("at", "word"), "words").select(
        "word", ((F.col("at") == 0) | (F.get("words", F.col("at") - 1) != F.col("word"))).alias("opens"))
    return marked.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.count_if("opens").alias("reviews"))


def approx_distinct_apps_per_day(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC posting day: HyperLogLog++ estimate of distinct apps, exact row count."""
    rows = reviews.where(F.col("app").isNotNull() & F.col("posted_at").isNotNull())
    return rows.groupBy(utc_day("posted_at").alias("day")).agg(
        F.approx_count_distinct("app", rsd).alias("distinct_apps"),
        F.count(F.lit(1)).alias("reviews"))


def heavy_hitter_apps(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Apps with at least ``share`` of all review rows (null app excluded).

    Counts per app are an ordinary partial aggregate, so they are exact; the total row count
    is a scalar subquery, computed once and compared against each app's count.
    """
    named = reviews.where(F.col("app").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("app").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= total * F.lit(share))


def review_sample_by_sentiment(first: DataFrame, seed: int = 17) -> DataFrame:
    """Stratified Bernoulli sample: each review kept with its label's fraction."""
    return first.sampleBy("sentiment", fractions=SAMPLE_FRACTIONS, seed=seed)


def delay_percentiles(first: DataFrame, fractions=(0.5, 0.9, 0.99),
                      bucket_seconds: float = 1.0) -> DataFrame:
    """Exact nearest-rank percentiles of posting-to-receipt delay per sentiment and overall.

    Exact percentiles usually need every value of a group in one place. Here they take two
    passes instead: (1) count delays per (group, bucket of ``bucket_seconds``) and find, from
    running counts over the small bucket table, the bucket holding each target rank; (2)
    count the delays inside those buckets by value, at most one row per microsecond. The
    counts of the overall group ``ALL`` are sums of the labels' counts.
    """
    # A non-null group key: "V" + label, "N" for a null label, "A" for the overall group.
    label_key = F.when(F.col("sentiment").isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.col("sentiment")))
    delay = seconds_between("posted_at", "received_at")
    dated = first.where(F.col("posted_at").isNotNull()).select(
        label_key.alias("_g"), F.floor(delay / F.lit(bucket_seconds)).alias("bucket"),
        delay.alias("delay"))
    own_and_all = F.explode(F.array("_g", F.lit("A"))).alias("_g")
    counts = (dated.groupBy("_g", "bucket").agg(F.count(F.lit(1)).alias("_c"))
              .select(own_and_all, "bucket", "_c")
              .groupBy("_g", "bucket").agg(F.sum("_c").alias("_c")))
    group = Window.partitionBy("_g")
    counts = counts.select(
        "_g", "bucket", "_c", F.sum("_c").over(group).alias("_n"),
        (F.sum("_c").over(group.orderBy("bucket")) - F.col("_c")).alias("_before"))
    # The target ranks, counted from the start of the bucket.
    ranks = F.array(*(F.ceil(F.lit(f) * F.col("_n")).cast("bigint") - F.col("_before")
                      for f in fractions))
    targets = counts.withColumn("_ranks", ranks).where(
        F.exists("_ranks", lambda r: (r > 0) & (r <= F.col("_c")))
    ).select("_g", "bucket", "_n", "_ranks")
    values = dated.select(own_and_all, "bucket", "delay").join(targets, ["_g", "bucket"]).groupBy(
        "_g", "bucket", "delay").agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"),
                                     F.first("_ranks").alias("_ranks"))
    placed = values.withColumn("_upto", F.sum("_c").over(
        Window.partitionBy("_g", "bucket").orderBy("delay")))
    names = ["p50", "p90", "p99"][:len(fractions)]

    def value_at(i: int) -> Column:
        rank = F.col("_ranks")[i]
        here = (rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_c"))
        return F.max(F.when(here, F.col("delay"))).alias(names[i])

    out = placed.groupBy("_g").agg(F.first("_n").alias("reviews"), *map(value_at, range(len(names))))
    sentiment = (F.when(F.col("_g") == "A", F.lit("ALL"))
                 .when(F.col("_g") == "N", F.lit(None).cast("string"))
                 .otherwise(F.expr("substring(_g, 2)")))
    return out.select(sentiment.alias("sentiment"), "reviews", *names)


# Reference SQL (DuckDB) over a ``user_reviews`` view, used by the tests.
FIRST_COPIES_SQL = (
    "SELECT * FROM user_reviews "
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at) = 1"
)

APP_SENTIMENT_SUMMARY_SQL = f"""
SELECT app, count(*) AS reviews,
  count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
  count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral,
  count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('Positive', 'Negative', 'Neutral'))
    AS unlabeled,
  avg(subj) FILTER (WHERE subj IS NOT NULL AND NOT isnan(subj)) AS average_subjectivity
FROM (SELECT *, {{subj}} AS subj FROM ({FIRST_COPIES_SQL})) WHERE app IS NOT NULL GROUP BY app
""".replace("{subj}", sql(SQL_PARSE_NUMERIC, "sentiment_subjectivity"))

POLARITY_HISTOGRAM_SQL = """
WITH valid AS ({valid}),
bins AS (SELECT CAST(k AS INT) AS bin, (k - 10) / 10.0 AS bin_low, (k - 9) / 10.0 AS bin_high
         FROM range(20) t(k))
SELECT b.bin, b.bin_low, b.bin_high, count(v.sentiment_polarity) AS reviews
FROM bins b LEFT JOIN valid v
  ON (v.sentiment_polarity >= b.bin_low AND v.sentiment_polarity < b.bin_high)
  OR (v.sentiment_polarity = 1.0 AND b.bin = 19)
GROUP BY b.bin, b.bin_low, b.bin_high
""".replace("{valid}", VALID_REVIEW_POLARITY_SQL)

REVIEW_LENGTH_BY_SENTIMENT_SQL = f"""
SELECT sentiment, count(*) AS reviews, avg(length(translated_review)) AS average_chars,
       CAST(max(length(translated_review)) AS INT) AS max_chars,
       avg(len(regexp_extract_all(translated_review, '[^\\s\\x0b]+'))) AS average_words
FROM ({FIRST_COPIES_SQL})
WHERE sentiment IN ('Positive', 'Negative', 'Neutral') AND translated_review IS NOT NULL
  AND translated_review <> 'nan'
GROUP BY sentiment
"""

LATE_REVIEW_REPORT_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(posted_at) > 172800000000) AS late_rows,
  count(*) FILTER (WHERE posted_at IS NULL) AS undated_rows,
  count(*) FILTER (WHERE received_at > first_at) AS redelivered_rows
FROM (SELECT *, min(received_at) OVER (PARTITION BY review_id) AS first_at FROM user_reviews)
GROUP BY 1
"""

ROLLING_7DAY_REVIEWS_SQL = f"""
SELECT app, day, day_reviews,
  sum(day_reviews) OVER (PARTITION BY app ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS reviews_7d
FROM (SELECT app, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day,
             date_diff('day', DATE '1970-01-01', CAST(posted_at AT TIME ZONE 'UTC' AS DATE)) AS dn,
             count(*) AS day_reviews
      FROM ({FIRST_COPIES_SQL}) WHERE app IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2, 3)
"""

REVIEW_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM (
  SELECT review_id, lower(unnest(regexp_extract_all(translated_review, '\\p{{L}}+'))) AS word
  FROM ({FIRST_COPIES_SQL}) WHERE translated_review IS NOT NULL AND translated_review <> 'nan')
GROUP BY word
"""

ARRIVAL_DELAY_PERCENTILES_SQL = f"""
WITH d AS (SELECT sentiment, (epoch_us(received_at) - epoch_us(posted_at)) / 1000000.0 AS delay
           FROM ({FIRST_COPIES_SQL}) WHERE posted_at IS NOT NULL),
g AS (SELECT sentiment AS grp, delay FROM d UNION ALL SELECT 'ALL', delay FROM d),
r AS (SELECT grp, delay, row_number() OVER (PARTITION BY grp ORDER BY delay) AS pos,
             count(*) OVER (PARTITION BY grp) AS n FROM g)
SELECT grp AS sentiment, max(n) AS reviews,
  max(delay) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
  max(delay) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
  max(delay) FILTER (WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) AS p99
FROM r GROUP BY grp
"""

HEAVY_HITTER_APPS_SQL = """
SELECT app, count(*) AS approx_rows FROM user_reviews WHERE app IS NOT NULL GROUP BY app
HAVING count(*) >= 0.01 * (SELECT count(*) FROM user_reviews WHERE app IS NOT NULL)
"""
