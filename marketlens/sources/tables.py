"""Readers for the input tables, each bound to its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas

_SCHEMAS = {
    "listings": schemas.LISTINGS,
    "user_reviews": schemas.USER_REVIEWS,
    "export_lines": schemas.EXPORT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema (never inferred)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_reviews")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")
