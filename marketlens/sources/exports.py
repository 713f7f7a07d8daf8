"""Reading CSV export files delivered as lines (file name, line number, text).

Each file's first line is its header; blank lines are skipped. Listing files bind fields by
position to the 13 listing columns, review files to the 5 review columns. Parsing is
permissive: missing fields are null, extra fields are dropped and a bad value becomes null
without dropping its row. ``quarantine_reasons`` names what is wrong with a malformed line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.csv_text import has_unclosed_quote, split_fields, strip_carriage_return
from marketlens.functions.parsing import LONG_DATE_SQL

LISTINGS_PREFIX = "exports/listings/"
REVIEWS_PREFIX = "exports/reviews/"

_DECIMAL_OR_NAN = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def data_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Lines after each file's header that are not empty once one trailing CR is removed,
    with ``text`` holding that stripped line."""
    rows = lines if prefix is None else lines.where(F.col("file_name").startswith(prefix))
    rows = rows.withColumn("text", strip_carriage_return("line"))
    return rows.where((F.col("line_no") != 1) & (F.col("text") != ""))


def _typed_listing_fields(fields: str) -> list[Column]:
    """Typed listing columns from the array column named ``fields`` (missing entries null)."""
    out = []
    for i, name in enumerate(schemas.LISTING_COLUMNS):
        v = f"get({fields}, {i})"
        if name == "rating":
            sql = f"CASE WHEN {v} rlike r'{_DECIMAL_OR_NAN}' THEN try_cast({v} AS DOUBLE) END"
        elif name == "reviews":
            sql = f"CASE WHEN {v} rlike r'{_INTEGER}' THEN try_cast({v} AS BIGINT) END"
        elif name == "last_updated":
            sql = LONG_DATE_SQL.replace("{x}", v)
        else:
            sql = v
        out.append(F.expr(sql).alias(name))
    return out


def parse_listing_lines(rows: DataFrame) -> DataFrame:
    """Typed listing rows from data lines (see ``data_lines``)."""
    fields = rows.select("file_name", "line_no", split_fields("text").alias("_fields"))
    return fields.select("file_name", "line_no", *_typed_listing_fields("_fields"))


def parse_review_lines(rows: DataFrame) -> DataFrame:
    """Review rows (five text columns) from data lines."""
    fields = split_fields("text")
    return rows.select("file_name", "line_no", *[
        F.get(fields, i).alias(name) for i, name in enumerate(schemas.REVIEW_CSV_COLUMNS)])


def scan_listing_exports(lines: DataFrame) -> DataFrame:
    """Every data line of the listing export files as a typed listing row."""
    return parse_listing_lines(data_lines(lines, LISTINGS_PREFIX))


def scan_review_exports(lines: DataFrame) -> DataFrame:
    """Every data line of the review export files as a review row."""
    return parse_review_lines(data_lines(lines, REVIEWS_PREFIX))


def file_kind(file_name="file_name") -> Column:
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(name.startswith(LISTINGS_PREFIX), F.lit("listings"))
            .when(name.startswith(REVIEWS_PREFIX), F.lit("reviews")))


def quarantine_reason(text="text", file_name="file_name") -> Column:
    """Why a data line is malformed, or null when it is a well-formed record."""
    text = F.col(text) if isinstance(text, str) else text
    kind = file_kind(file_name)
    header = F.when(kind == "listings", F.lit(schemas.LISTING_HEADER)).when(
        kind == "reviews", F.lit(schemas.REVIEW_HEADER))
    expected = F.when(kind == "listings", F.lit(len(schemas.LISTING_COLUMNS))).when(
        kind == "reviews", F.lit(len(schemas.REVIEW_CSV_COLUMNS)))
    return (F.when(text == header, F.lit("repeated_header"))
            .when(has_unclosed_quote(text), F.lit("unclosed_quote"))
            .when(F.size(split_fields(text)) != expected, F.lit("field_count")))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines of known export kinds with their reason."""
    rows = data_lines(lines).where(file_kind().isNotNull())
    flagged = rows.withColumn("reason", quarantine_reason())
    return flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
