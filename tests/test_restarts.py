"""Restartable jobs: stopping and resuming gives the same result as one uninterrupted run.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import catalog, listing_history, ordered
from marketlens.plans import incremental
from marketlens.streaming import listings as stream_listings
from marketlens.streaming import reviews as stream_reviews
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc


def _ts(day, hour=12):
    return dt.datetime(2018, 3, day, hour, tzinfo=UTC)


LISTING_ROWS = [
    # app, category, rating, reviews, size, installs, type, price, content, genres, updated, cur, android, scraped
    ("Alpha", "ART", 4.5, 100, "19M", "10+", "Free", "0", "Everyone", "Art", "January 7, 2018", "1.0", "4.0 and up", _ts(1)),
    ("Alpha", "FAMILY", 4.5, 100, "19M", "10+", "Free", "0", "Everyone", "Art;Play", "January 7, 2018", "1.0", "4.0 and up", _ts(2)),
    ("Bravo", "TOOLS", 4.0, 50, "500k", "1+", "Paid", "$4.99", "Everyone", "Tools", "March 1, 2018", "2.0", "4.1 and up", _ts(1)),
    ("Bravo", "TOOLS", 4.0, 70, "500k", "1+", "Paid", "$4.99", "Everyone", "Tools", "February 1, 2018", "2.0", "4.1 and up", _ts(3)),
    ("Charlie", "GAME", None, None, "8.7M", "5+", "Free", "0", "Teen", "Arcade", "May 12, 2017", "1.1", "5.0 and up", _ts(2)),
    ("Charlie", "GAME", 3.0, 900, "Varies with device", "5+", "Free", "0", "Teen", "Arcade", "May 12, 2017", "1.1", "5.0 and up", _ts(4)),
    (None, "GAME", 3.0, 9, "1M", "5+", "Free", "0", "Teen", "Arcade", "June 1, 2018", "1.1", "5.0 and up", _ts(3)),
    ("Delta", "GAME", float("nan"), 5, "2M", "5+", "Free", "n/a", "Teen", "Arcade", "bad date", "1.1", "5.0 and up", _ts(4)),
]


def test_incremental_catalog_resumes_and_equals_full_rebuild(spark, tmp_folder):
    listings = spark.createDataFrame(LISTING_ROWS, schemas.LISTINGS)
    early = incremental.incremental_catalog_merge(spark, listings, tmp_folder, stop_after=2)
    upto_day2 = listings.where(F.col("scraped_at") < F.lit(_ts(3, 0)))
    assert_same_rows(early, [tuple(r) for r in catalog.clean_catalog(upto_day2).collect()])
    final = incremental.incremental_catalog_merge(spark, listings, tmp_folder)
    assert_same_rows(final, [tuple(r) for r in catalog.clean_catalog(listings).collect()])
    again = incremental.incremental_catalog_merge(spark, listings, tmp_folder)
    assert_same_rows(again, [tuple(r) for r in catalog.clean_catalog(listings).collect()])


def test_incremental_catalog_takes_new_days_and_late_rows(spark, tmp_folder):
    listings = spark.createDataFrame(LISTING_ROWS, schemas.LISTINGS)
    stored = listings.where(F.col("scraped_at") < F.lit(_ts(4, 0)))
    incremental.incremental_catalog_merge(spark, stored, tmp_folder)
    late = [("Alpha", "GAME", 4.5, 100, "19M", "10+", "Free", "0", "Everyone", "New", "January 7, 2018",
             "1.0", "4.0 and up", _ts(1)),
            ("Echo", "GAME", 4.5, 1, "1M", "10+", "Free", "0", "Everyone", "New", "January 7, 2018",
             "1.0", "4.0 and up", _ts(2))]
    grown = listings.unionByName(spark.createDataFrame(late, schemas.LISTINGS))
    final = incremental.incremental_catalog_merge(spark, grown, tmp_folder)
    assert_same_rows(final, [tuple(r) for r in catalog.clean_catalog(grown).collect()])


@pytest.mark.parametrize("step", ["preferred_rows", "dedupe_by_key"])
def test_stored_catalog_shows_all_days_before_a_failure(spark, tmp_folder, monkeypatch, step):
    # On day 3 Bravo leaves the catalog, because its preferred listing has no known size.
    gone = ("Bravo", "TOOLS", 4.0, 90, "Varies with device", "1+", "Paid", "$4.99", "Everyone", "Tools",
            "March 1, 2018", "2.0", "4.1 and up", _ts(3))
    listings = spark.createDataFrame([*LISTING_ROWS, gone], schemas.LISTINGS)
    done, original = [], getattr(catalog, step)

    def failing(rows):
        if len(done) == 3:
            raise RuntimeError("lost")
        done.append(rows)
        return original(rows)

    with monkeypatch.context() as patch:
        patch.setattr(catalog, step, failing)
        with pytest.raises(RuntimeError, match="lost"):
            incremental.incremental_catalog_merge(spark, listings, tmp_folder, at_once=1)
    stored = incremental.stored_catalog(spark, tmp_folder)
    upto_day3 = listings.where(F.col("scraped_at") < F.lit(_ts(4, 0)))
    assert "Bravo" not in {r.app for r in stored.collect()}
    assert_same_rows(stored, [tuple(r) for r in catalog.clean_catalog(upto_day3).collect()])
    final = incremental.incremental_catalog_merge(spark, listings, tmp_folder)
    assert_same_rows(final, [tuple(r) for r in catalog.clean_catalog(listings).collect()])


def test_batches_after_a_gap_do_not_count(spark, tmp_folder, monkeypatch):
    original = incremental._apps_of_day

    def failing(groups, day):
        if day == "2018-03-02":
            raise RuntimeError("lost")
        return original(groups, day)

    listings = spark.createDataFrame(LISTING_ROWS, schemas.LISTINGS)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_apps_of_day", failing)
        with pytest.raises(RuntimeError, match="lost"):
            incremental.incremental_catalog_merge(spark, listings, tmp_folder, at_once=4)
    first_day = listings.where(F.col("scraped_at") < F.lit(_ts(2, 0)))
    batches = incremental._applied(spark, tmp_folder)
    assert [batch["day"] for batch in batches] in ([], ["2018-03-01"])
    if batches:
        assert_same_rows(incremental.stored_catalog(spark, tmp_folder),
                         [tuple(r) for r in catalog.clean_catalog(first_day).collect()])
    final = incremental.incremental_catalog_merge(spark, listings, tmp_folder)
    assert_same_rows(final, [tuple(r) for r in catalog.clean_catalog(listings).collect()])


def test_a_day_reads_only_the_buckets_of_its_apps(spark, tmp_folder, monkeypatch):
    read, original = [], incremental._apps_of_day

    def watched(groups, day):
        read.append({incremental._values(file)["bucket"] for file in groups.inputFiles()})
        return original(groups, day)

    monkeypatch.setattr(incremental, "_apps_of_day", watched)
    listings = spark.createDataFrame(LISTING_ROWS, schemas.LISTINGS)
    incremental.incremental_catalog_merge(spark, listings, tmp_folder, buckets=1000, at_once=1)
    assert [len(buckets) for buckets in read] == [2, 2, 2, 2]


def test_a_day_moves_only_the_groups_of_its_apps(spark, tmp_folder, monkeypatch):
    plans, original, threshold = [], incremental._apps_of_day, "spark.sql.autoBroadcastJoinThreshold"

    def watched(groups, day):
        rows = original(groups, day)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(incremental, "_apps_of_day", watched)
    before = spark.conf.get(threshold)
    # Groups of a large catalog are above any threshold.
    spark.conf.set(threshold, "-1")
    try:
        incremental.incremental_catalog_merge(spark, spark.createDataFrame(LISTING_ROWS, schemas.LISTINGS),
                                              tmp_folder, stop_after=1)
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def _reviews(rows):
    return [(rid, app, text, "Positive", pol, "0.5", _ts(d, 1), _ts(d, h))
            for rid, app, text, pol, d, h in rows]


REVIEW_BATCHES = [
    _reviews([(1, "Alpha", "good", "0.5", 1, 2), (2, "Alpha", "bad", "-0.5", 1, 3),
              (3, "Bravo", "ok", "junk", 1, 4)]),
    _reviews([(1, "Alpha", "good", "0.5", 1, 20), (4, "Bravo", "fine", "0.25", 2, 2)]),
    _reviews([(2, "Alpha", "bad", "-0.5", 1, 23), (5, None, "meh", "0.0", 3, 2),
              (6, "Bravo", "nice", "nan", 3, 4)]),
]


def _land(spark, landing, batch_no, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}-parts/{batch_no}")
    import glob
    import os
    for path in glob.glob(f"{landing}-parts/{batch_no}/*.parquet"):
        os.makedirs(landing, exist_ok=True)
        os.replace(path, f"{landing}/{batch_no:03d}.parquet")


def test_review_dedup_stream_restarts_without_loss_or_repeats(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    everything = []
    for i, rows in enumerate(REVIEW_BATCHES):
        _land(spark, landing, i, rows, schemas.USER_REVIEWS)
        everything += rows
        out = stream_reviews.stream_review_dedup(spark, landing, state)
    expected = ordered.first_copies(spark.createDataFrame(everything, schemas.USER_REVIEWS))
    assert_same_rows(out, [tuple(r) for r in expected.select(*schemas.USER_REVIEWS.names)
                           .collect()])


def test_app_sentiment_stream_counts_each_review_once(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    for i, rows in enumerate(REVIEW_BATCHES):
        _land(spark, landing, i, rows, schemas.USER_REVIEWS)
        out = stream_reviews.stream_app_sentiment(spark, landing, state)
    got = {r.app: (r.valid_reviews, r.average_polarity) for r in out.collect()}
    assert got == {"Alpha": (2, 0.0), "Bravo": (1, 0.25)}


def test_daily_windows_drop_late_first_copies(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    late = _reviews([(7, "Alpha", "late", "0.1", 1, 1)])
    late = [(r[0], r[1], r[2], r[3], r[4], r[5], _ts(1, 1), _ts(5, 1)) for r in late]
    for i, rows in enumerate(REVIEW_BATCHES + [late]):
        _land(spark, landing, i, rows, schemas.USER_REVIEWS)
        out = stream_reviews.daily_review_windows(spark, landing, state)
    got = {(str(r.day), r.sentiment): r.reviews for r in out.collect()}
    assert got == {("2018-03-01", "Positive"): 3, ("2018-03-02", "Positive"): 1,
                   ("2018-03-03", "Positive"): 2}


def test_listing_upserts_ignore_late_older_rows(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    ordered_rows = sorted(LISTING_ROWS, key=lambda r: r[-1])
    # The day-1 Bravo row arrives last, after a newer Bravo row.
    arrival = [r for r in ordered_rows if not (r[0] == "Bravo" and r[-1] == _ts(1))]
    arrival.append([r for r in ordered_rows if r[0] == "Bravo" and r[-1] == _ts(1)][0])
    for i, start in enumerate(range(0, len(arrival), 3)):
        _land(spark, landing, i, arrival[start:start + 3], schemas.LISTINGS)
        out = stream_listings.stream_listing_upserts(spark, landing, state)
    expected = listing_history.latest_listing_per_app(
        spark.createDataFrame(LISTING_ROWS, schemas.LISTINGS))
    assert_same_rows(out, [tuple(r) for r in expected.collect()])
