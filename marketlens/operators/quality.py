"""Row-level validation of raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.parsing import convert_price, parse_long_date, size_in_mb
from marketlens.functions.time import utc_day

FAULTS = ("null_app", "bad_rating", "null_reviews", "bad_size", "bad_price", "bad_date", "bad_type")


def listing_faults(listings: DataFrame) -> DataFrame:
    """Each listing row with ``reasons`` (sorted array of fault names) and ``is_valid``.

    Faults: null_app; bad_rating (outside 1-5; null and NaN mean unrated and pass);
    null_reviews; bad_size (not 'Varies with device' and not a k/M size); bad_price (not a
    dollar amount); bad_date (not a long-form date); bad_type (not Free/Paid, Free with a
    non-zero price, or Paid with a price of 0 or less).
    """
    rating = F.col("rating")
    price = convert_price("price")
    app_type = F.col("app_type")
    checks = [
        ("null_app", F.col("app").isNull()),
        ("bad_rating", rating.isNotNull() & ~F.isnan(rating) & ((rating < 1) | (rating > 5))),
        ("null_reviews", F.col("reviews").isNull()),
        ("bad_size", ~F.col("size").eqNullSafe("Varies with device") & size_in_mb("size").isNull()),
        ("bad_price", price.isNull()),
        ("bad_date", parse_long_date("last_updated").isNull()),
        ("bad_type", ~F.coalesce(app_type.isin("Free", "Paid"), F.lit(False))
         | ((app_type == "Free") & (price != 0)).eqNullSafe(True)
         | ((app_type == "Paid") & (price <= 0)).eqNullSafe(True)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    reasons = F.array_sort(F.filter(flags, lambda r: r.isNotNull()))
    return (listings.withColumn("reasons", reasons)
            .withColumn("is_valid", F.size("reasons") == 0))


def fault_alerts(listings: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Per scrape day and fault, its share of the rows and whether that is unusually high.

    The usual share is that of the ``days`` nearest earlier days with rows. An alert needs a share
    more than ``deviations`` standard deviations above it, for a day with as many rows. So a broken
    scrape shows before its rows are published. Only one row per day and fault is put in order.
    """
    by_day = listing_faults(listings).groupBy(utc_day("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count_if(F.array_contains("reasons", fault)).alias(fault) for fault in FAULTS))
    rows = by_day.unpivot(["day", "rows"], list(FAULTS), "fault", "faulty_rows")
    earlier = Window.partitionBy("fault").orderBy("day").rowsBetween(-days, -1)
    usual = F.sum("faulty_rows").over(earlier) / F.sum("rows").over(earlier)
    known = rows.withColumn("share", F.col("faulty_rows") / F.col("rows")).withColumn(
        "usual_share", usual)
    spread = F.sqrt(F.col("usual_share") * (1 - F.col("usual_share")) / F.col("rows"))
    above = F.col("share") - F.col("usual_share") - deviations * spread
    return known.select("day", "fault", "rows", "faulty_rows", "share", "usual_share",
                        F.coalesce(above > 1e-9, F.lit(False)).alias("alert"))


# Reference SQL (DuckDB) over a ``listings`` view, used by the tests.
def _validate_listings_sql() -> str:
    from marketlens.functions.parsing import (
        SQL_CONVERT_PRICE, SQL_LONG_DATE, SQL_SIZE_MB, sql)
    price = sql(SQL_CONVERT_PRICE, "price")
    return f"""
SELECT *, len(reasons) = 0 AS is_valid FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN app IS NULL THEN 'null_app' END,
    CASE WHEN rating IS NOT NULL AND NOT isnan(rating) AND (rating < 1 OR rating > 5)
         THEN 'bad_rating' END,
    CASE WHEN reviews IS NULL THEN 'null_reviews' END,
    CASE WHEN size IS DISTINCT FROM 'Varies with device' AND ({sql(SQL_SIZE_MB, "size")}) IS NULL
         THEN 'bad_size' END,
    CASE WHEN ({price}) IS NULL THEN 'bad_price' END,
    CASE WHEN ({sql(SQL_LONG_DATE, "last_updated")}) IS NULL THEN 'bad_date' END,
    CASE WHEN app_type IS NULL OR app_type NOT IN ('Free', 'Paid')
           OR (app_type = 'Free' AND ({price}) <> 0) IS TRUE
           OR (app_type = 'Paid' AND ({price}) <= 0) IS TRUE THEN 'bad_type' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM listings)
"""


VALIDATE_LISTINGS_SQL = _validate_listings_sql()

FAULT_ALERTS_SQL = f"""
WITH checked AS (
  SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, reasons FROM ({VALIDATE_LISTINGS_SQL})),
days AS (
  SELECT day, fault, count(*) AS rows, count(*) FILTER (WHERE list_contains(reasons, fault)) AS faulty_rows
  FROM checked, (SELECT unnest([{", ".join(f"'{fault}'" for fault in FAULTS)}]) AS fault) GROUP BY ALL),
known AS (
  SELECT *, faulty_rows / rows AS share, sum(faulty_rows) OVER w / sum(rows) OVER w AS usual_share
  FROM days WINDOW w AS (PARTITION BY fault ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(share - usual_share - 3 * sqrt(usual_share * (1 - usual_share) / rows) > 1e-9, false)
       AS alert
FROM known
"""
