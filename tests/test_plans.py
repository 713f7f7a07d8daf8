"""Physical-plan properties of the core job, and invariance to input order and partitioning."""

import re

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import catalog, sentiment
from marketlens.sources import tables
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_has_no_python_and_one_scan(spark, sf001):
    plan = _plan(jobs.clean_catalog(spark, sf001))
    assert "Python" not in plan
    assert plan.count("FileScan parquet") == 1
    # scraped_at is never read.
    assert "scraped_at" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1][:400]


def test_best_apps_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.best_apps(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,4.0)]" in plan


def test_review_side_reads_two_columns(spark, sf001):
    plan = _plan(jobs.avg_polarity_by_app(spark, sf001))
    assert "ReadSchema: struct<app:string,sentiment_polarity:string>" in plan


def test_genre_metrics_never_joins_review_rows(spark, sf001):
    plan = _plan(jobs.genre_metrics(spark, sf001))
    # Reviews are aggregated per app before the join: the join's review side is an aggregate.
    assert "partial_count(1)" in plan and "Python" not in plan


def test_delay_percentiles_read_reviews_in_two_passes(spark, sf001):
    # Each pass picks first copies, which reads the table twice.
    assert _plan(jobs.arrival_delay_percentiles(spark, sf001)).count("FileScan parquet") <= 4


def test_complaint_words_move_no_rows_per_app_and_word(spark, sf001):
    plan = _plan(jobs.complaint_words(spark, sf001))
    assert re.search(r"hashpartitioning\(category#\d+, word#", plan)
    assert not re.search(r"hashpartitioning\(app#\d+, word#", plan)


def test_copycats_send_no_table_of_names_to_every_task(spark, sf001):
    plan = _plan(jobs.copycat_apps(spark, sf001))
    assert plan.count("SortMergeJoin") >= 3 and "Broadcast" not in plan


def test_results_do_not_depend_on_order_or_partitions(spark, sf001):
    listings = tables.listings(spark, sf001)
    reviews = tables.user_reviews(spark, sf001)
    shuffled_l = listings.orderBy(F.rand(3)).repartition(13)
    shuffled_r = reviews.orderBy(F.rand(5)).repartition(7)
    base = sentiment.genre_metrics(catalog.clean_catalog(listings),
                                   sentiment.valid_review_polarity(reviews))
    other = sentiment.genre_metrics(catalog.clean_catalog(shuffled_l),
                                    sentiment.valid_review_polarity(shuffled_r))
    assert_same_rows(other, [tuple(r) for r in base.collect()])
    assert_same_rows(catalog.clean_catalog(shuffled_l),
                     [tuple(r) for r in catalog.clean_catalog(listings).collect()])
