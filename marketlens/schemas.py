"""Declared schemas of the input tables and of the published outputs.

Inputs are never read with schema inference: every reader binds columns to these types.
"""

from pyspark.sql import types as T

LISTING_COLUMNS = [
    "app", "category", "rating", "reviews", "size", "installs", "app_type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]

LISTINGS = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("size", T.StringType()),
    T.StructField("installs", T.StringType()),
    T.StructField("app_type", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("content_rating", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("current_ver", T.StringType()),
    T.StructField("android_ver", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

USER_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("app", T.StringType()),
    T.StructField("translated_review", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_polarity", T.StringType()),
    T.StructField("sentiment_subjectivity", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Listing export files: the 13 columns in file order, as typed by the CSV reader.
LISTING_CSV = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("size", T.StringType()),
    T.StructField("installs", T.StringType()),
    T.StructField("app_type", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("content_rating", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("last_updated", T.DateType()),
    T.StructField("current_ver", T.StringType()),
    T.StructField("android_ver", T.StringType()),
])

REVIEW_CSV_COLUMNS = [
    "app", "translated_review", "sentiment", "sentiment_polarity", "sentiment_subjectivity",
]

REVIEW_CSV = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_CSV_COLUMNS])

# Header lines of the two kinds of export file, exactly as the exporter writes them.
LISTING_HEADER = (
    "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,"
    "Last Updated,Current Ver,Android Ver"
)
REVIEW_HEADER = "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity"

# Output column order of the cleaned catalog.
CATALOG_COLUMNS = [
    "app", "categories", "rating", "reviews", "size", "installs", "app_type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]
