"""Catalog, review and listing-history reports against their reference SQL."""

import pytest

from marketlens import jobs
from marketlens.operators import app_updates as au
from marketlens.operators import catalog_reports as cr
from marketlens.operators import listing_history as lh
from marketlens.operators import review_facts as rf
from marketlens.operators import review_reports as rr
from marketlens.operators import quality, review_search
from tests.conftest import assert_same_rows, duck_rows

CASES = {
    "top_apps_by_category": cr.TOP_APPS_BY_CATEGORY_SQL,
    "category_rating_rollup": cr.CATEGORY_RATING_ROLLUP_SQL,
    "content_type_cube": cr.CONTENT_TYPE_CUBE_SQL,
    "genre_explode_metrics": cr.GENRE_EXPLODE_METRICS_SQL,
    "genre_cooccurrence": cr.GENRE_COOCCURRENCE_SQL,
    "rating_median_by_category": cr.RATING_MEDIAN_BY_CATEGORY_SQL,
    "content_rating_pivot": cr.CONTENT_RATING_PIVOT_SQL,
    "rank_apps_in_category": cr.RANK_APPS_IN_CATEGORY_SQL,
    "monthly_update_activity": cr.MONTHLY_UPDATE_ACTIVITY_SQL,
    "weighted_rating_by_category": cr.WEIGHTED_RATING_BY_CATEGORY_SQL,
    "price_stats_by_category": cr.PRICE_STATS_BY_CATEGORY_SQL,
    "min_android_version": cr.MIN_ANDROID_VERSION_SQL,
    "category_sentiment_share": cr.CATEGORY_SENTIMENT_SHARE_SQL,
    "polarity_outlier_apps": cr.POLARITY_OUTLIER_APPS_SQL,
    "dedupe_reviews": rr.FIRST_COPIES_SQL,
    "app_sentiment_summary": rr.APP_SENTIMENT_SUMMARY_SQL,
    "polarity_histogram": rr.POLARITY_HISTOGRAM_SQL,
    "review_length_by_sentiment": rr.REVIEW_LENGTH_BY_SENTIMENT_SQL,
    "late_review_report": rr.LATE_REVIEW_REPORT_SQL,
    "rolling_7day_reviews": rr.ROLLING_7DAY_REVIEWS_SQL,
    "review_word_counts": rr.REVIEW_WORD_COUNTS_SQL,
    "arrival_delay_percentiles": rr.ARRIVAL_DELAY_PERCENTILES_SQL,
    "heavy_hitter_apps": rr.HEAVY_HITTER_APPS_SQL,
    "latest_listing_per_app": lh.LATEST_LISTING_PER_APP_SQL,
    "review_count_growth": lh.REVIEW_COUNT_GROWTH_SQL,
    "apps_in_both_halves": lh.APPS_IN_BOTH_HALVES_SQL,
    "apps_dropped": lh.APPS_DROPPED_SQL,
    "category_migration": lh.CATEGORY_MIGRATION_SQL,
    "listing_history_scd2": lh.LISTING_HISTORY_SCD2_SQL,
    "price_change_history": lh.PRICE_CHANGE_HISTORY_SQL,
    "category_share_trend": lh.CATEGORY_SHARE_TREND_SQL,
    "rating_trend_by_app": au.RATING_TREND_BY_APP_SQL,
    "catalog_release_diff": au.CATALOG_RELEASE_DIFF_SQL,
    "review_response_latency": au.REVIEW_RESPONSE_LATENCY_SQL,
    "update_impact": au.UPDATE_IMPACT_SQL,
    "complaint_words": cr.COMPLAINT_WORDS_SQL,
    "review_search_report": review_search.REVIEW_SEARCH_SQL,
    "scrape_quality_alerts": quality.FAULT_ALERTS_SQL,
    "review_fact_table": rf.REVIEW_FACTS_SQL,
    "orphan_reviews": lh.ORPHAN_REVIEWS_SQL,
    "apps_without_reviews": lh.APPS_WITHOUT_REVIEWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_rows(sf001, CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_rows(odd_dir, CASES[name]))
