"""Readers for listing and review CSV files, as delivered by the store export.

Files have a header line; columns bind by position to the fixed schemas (never inferred).
Every field is read as text and typed with the library's own parsers, so a bad value becomes
null without dropping its row, missing trailing fields are null and extra fields are ignored.
The result has the columns of the ``listings`` / ``user_reviews`` tables that the batch job
uses, so the same pipeline runs on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas

_DECIMAL_OR_NAN = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _read_text_csv(spark: SparkSession, path: str, names: list[str], **options) -> DataFrame:
    opts = {"header": "true", "mode": "PERMISSIVE", "encoding": "UTF-8"}
    opts.update({k: str(v) for k, v in options.items()})
    df = spark.read.schema(_text_schema(names)).options(**opts).csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in names])


def read_listings_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Listing CSV files as rows with the ``listings`` columns (without ``scraped_at``):
    rating as double (``NaN`` kept), reviews as bigint, everything else as written."""
    raw = _read_text_csv(spark, path, schemas.LISTING_COLUMNS, **options)
    rating = F.col("rating")
    reviews = F.col("reviews")
    return raw.select(*[
        F.when(rating.rlike(_DECIMAL_OR_NAN), rating.try_cast("double")).alias(c) if c == "rating"
        else F.when(reviews.rlike(_INTEGER), reviews.try_cast("bigint")).alias(c)
        if c == "reviews" else F.col(c)
        for c in schemas.LISTING_COLUMNS])


def read_reviews_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Review CSV files as five text columns."""
    return _read_text_csv(spark, path, schemas.REVIEW_CSV_COLUMNS, **options)
