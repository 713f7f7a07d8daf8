"""The batch job's queries against their reference SQL, on generated tables and on the
odd-rows tables (nulls, repeated rows, repeated keys)."""

import pytest

from marketlens import jobs
from marketlens.operators import catalog, sentiment
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "best_apps": jobs.BEST_APPS_SQL,
    "filter_at_least": jobs.FILTER_AT_LEAST_SQL,
    "fill_numeric_zero": jobs.FILL_NUMERIC_ZERO_SQL,
    "filter_known_size": jobs.FILTER_KNOWN_SIZE_SQL,
    "union_all": jobs.UNION_ALL_SQL,
    "convert_price": jobs.CONVERT_PRICE_SQL,
    "normalize_size_mb": jobs.NORMALIZE_SIZE_MB_SQL,
    "parse_long_date": jobs.PARSE_LONG_DATE_SQL,
    "parse_numeric": jobs.PARSE_NUMERIC_SQL,
    "parse_installs": jobs.PARSE_INSTALLS_SQL,
    "avg_by_group": jobs.AVG_BY_GROUP_SQL,
    "collect_sets_by_group": jobs.COLLECT_SETS_BY_GROUP_SQL,
    "valid_review_polarity": sentiment.VALID_REVIEW_POLARITY_SQL,
    "avg_polarity_by_app": sentiment.AVG_POLARITY_BY_APP_SQL,
    "clean_catalog": catalog.CLEAN_CATALOG_SQL,
    "catalog_with_sentiment": sentiment.CATALOG_WITH_SENTIMENT_SQL,
    "catalog_with_reviews": sentiment.CATALOG_WITH_REVIEWS_SQL,
    "genre_metrics": sentiment.GENRE_METRICS_SQL,
    "preview_rows": jobs.PREVIEW_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_rows(sf001, CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_rows(odd_dir, CASES[name]))
