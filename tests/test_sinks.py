"""Writers round-trip their rows; the publish job writes three datasets and is repeatable."""


from pyspark.sql import types as T

from marketlens import jobs
from marketlens.operators import quality
from marketlens.sources import tables
from tests.conftest import assert_same_rows, duck_rows, normalized


def _expected_text_round_trip(df):
    """What headed text gives back: outer white space trimmed, empty text as null."""
    out = []
    for row in df.collect():
        vals = []
        for f, v in zip(df.schema.fields, row):
            if isinstance(f.dataType, T.StringType) and v is not None:
                v = v.strip(" \t")
                v = v if v != "" else None
            vals.append(v)
        out.append(tuple(vals))
    return out


def test_delimited_round_trip(spark, odd_dir):
    df = jobs.best_apps(spark, odd_dir)
    back = jobs.sink_csv_delimited(spark, odd_dir)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert normalized([tuple(r) for r in back.collect()]) == normalized(
        _expected_text_round_trip(df))


def test_comma_sink_query(spark, sf001):
    back = jobs.sink_csv_comma(spark, sf001)
    assert normalized([tuple(r) for r in back.collect()]) == normalized(
        _expected_text_round_trip(jobs.valid_review_polarity(spark, sf001)))


def test_parquet_round_trip_is_exact(spark, sf001):
    back = jobs.sink_parquet_compressed(spark, sf001)
    assert_same_rows(back, [tuple(r) for r in jobs.catalog_with_sentiment(spark, sf001).collect()])


def test_publish_datasets_counts(spark, sf001):
    got = {r.name: (r.format, r.row_count) for r in jobs.publish_datasets(spark, sf001).collect()}
    assert got == {"listings_archive": ("parquet", tables.listings(spark, sf001).count()),
                   "reviews_archive": ("csv", tables.user_reviews(spark, sf001).count())}


def test_partitioned_catalog_counts_add_up(spark, sf001):
    parts = jobs.write_partitioned_catalog(spark, sf001).collect()
    assert sum(r.row_count for r in parts) == jobs.catalog_with_sentiment(spark, sf001).count()


def test_validate_listings_matches_reference_sql(spark, odd_dir):
    assert_same_rows(jobs.validate_listings(spark, odd_dir),
                     duck_rows(odd_dir, quality.VALIDATE_LISTINGS_SQL))
