"""Review streams over files that arrive in any order, with restarts in between.

All rows here are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.ordered import first_copies
from marketlens.streaming import releases
from marketlens.streaming import reviews as streams
from tests.conftest import assert_same_rows
from tests.test_restarts import _land

START = dt.datetime(2018, 3, 1, 22, tzinfo=dt.timezone.utc)
LABELS = ("Negative", "Negative", "Positive", None)


def _made_up(n=400):
    """Reviews of three apps, a third of them delivered twice with some changes."""
    pick, rows = random.Random(3), []
    for i in range(n):
        posted = None if i % 40 == 7 else START + dt.timedelta(minutes=pick.randrange(12_000))
        sent = (posted or START) + dt.timedelta(hours=pick.choice((0, 1, 47, 49, 90)), seconds=i)
        row = (i, pick.choice(("Alpha", "Bravo", "alpha", None)), f"text {i}", pick.choice(LABELS),
               pick.choice(("0.5", "-0.25", "nan", None)), "0.5", posted)
        rows.append((*row, sent))
        if i % 3 == 0:
            later = (*row[:3], pick.choice(LABELS), *row[4:6], posted if i % 2 else None)
            rows.append((*later, sent + dt.timedelta(hours=pick.randrange(1, 200))))
    pick.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The rows, and a function that runs a stream after the third and after the last file."""
    rows, root = _made_up(), str(tmp_path_factory.mktemp("streams"))

    def run(job):
        landing = f"{root}/{job.__name__}"
        for i in range(8):
            _land(spark, landing, i, rows[i::8], schemas.USER_REVIEWS)
            if i in (2, 7):
                out = job(spark, landing, f"{landing}-state")
        return out

    return spark.createDataFrame(rows, schemas.USER_REVIEWS), run


def test_the_first_received_copy_stays(landed):
    reviews, run = landed
    expected = first_copies(reviews).select(*schemas.USER_REVIEWS.names)
    assert_same_rows(run(streams.stream_review_dedup), [tuple(r) for r in expected.collect()])


def test_daily_windows_count_each_review_once(landed):
    reviews, run = landed
    kept = [r for r in first_copies(reviews).collect()
            if r.posted_at and r.received_at - r.posted_at <= dt.timedelta(hours=48)]
    counts = {}
    for row in kept:
        day = row.posted_at.astimezone(dt.timezone.utc).date()
        counts[day, row.sentiment] = counts.get((day, row.sentiment), 0) + 1
    assert_same_rows(run(streams.daily_review_windows), [(*key, n) for key, n in counts.items()])


def test_app_sentiment_counts_each_review_once(landed):
    reviews, run = landed
    values = {}
    for row in first_copies(reviews).collect():
        if row.app and row.sentiment_polarity in ("0.5", "-0.25"):
            values.setdefault(row.app, []).append(float(row.sentiment_polarity))
    assert_same_rows(run(streams.stream_app_sentiment),
                     [(app, len(own), sum(own) / len(own)) for app, own in values.items()])


def test_bursts_join_across_batches(landed):
    reviews, run = landed
    times, bursts = {}, []
    for row in first_copies(reviews).collect():
        if (row.app and row.sentiment == "Negative" and row.posted_at
                and row.received_at - row.posted_at <= dt.timedelta(hours=48)):
            times.setdefault(row.app, []).append(row.posted_at)
    for app, own in times.items():
        own.sort()
        runs = [[own[0]]]
        for before, at in zip(own, own[1:]):
            if at - before > dt.timedelta(hours=1):
                runs.append([])
            runs[-1].append(at)
        bursts += [(app, burst[0], burst[-1], len(burst)) for burst in runs if len(burst) > 1]
    assert len(bursts) > 5
    assert_same_rows(run(streams.stream_complaint_bursts),
                     [(app, a.astimezone(dt.timezone.utc), b.astimezone(dt.timezone.utc), n)
                      for app, a, b, n in bursts])


@pytest.mark.parametrize("job", [
    releases.stream_listing_review_join,
    streams.stream_app_sentiment,
    streams.daily_review_windows,
    streams.stream_complaint_bursts,
    streams.stream_review_dedup,
])
def test_many_small_files_are_taken_in_at_once(spark, tmp_path, job):
    folders = [str(tmp_path / "reviews")]
    if job is releases.stream_listing_review_join:
        folders.insert(0, str(tmp_path / "listings"))
        listing = ("Alpha", *[None] * 10, "1.0", None, START)
        for i in range(3):
            _land(spark, folders[0], i, [listing], schemas.LISTINGS)
    for i in range(3):
        _land(spark, folders[-1], i, _made_up()[i::3], schemas.USER_REVIEWS)
    assert job(spark, *folders, str(tmp_path / "state")).count() > 0
    assert len(list((tmp_path / "state").rglob("epoch=*"))) == len(folders)


def test_rows_of_a_single_batch_are_not_reduced_again(spark, tmp_path, capsys):
    plans = []
    for i in range(2):
        _land(spark, str(tmp_path / "reviews"), i, _made_up()[i::2], schemas.USER_REVIEWS)
        streams.stream_review_dedup(spark, str(tmp_path / "reviews"), str(tmp_path / "state")).explain()
        plans.append(capsys.readouterr().out)
    assert "Exchange" not in plans[0] and "Exchange" in plans[1]


def test_only_complaints_carry_their_app_and_time(spark, tmp_path):
    _land(spark, str(tmp_path / "reviews"), 0, _made_up(), schemas.USER_REVIEWS)
    streams.stream_complaint_bursts(spark, str(tmp_path / "reviews"), str(tmp_path / "state"))
    stored = spark.read.parquet(str(tmp_path / "state" / "reviews"))
    assert stored.columns == ["review_id", "received_at", "complaint", "epoch"]
    assert 0 < stored.where("complaint IS NOT NULL").count() < stored.count() == 400


def test_daily_windows_store_days_and_no_times(spark, tmp_path):
    _land(spark, str(tmp_path / "reviews"), 0, _made_up(), schemas.USER_REVIEWS)
    streams.daily_review_windows(spark, str(tmp_path / "reviews"), str(tmp_path / "state"))
    stored = spark.read.parquet(str(tmp_path / "state" / "reviews"))
    assert dict(stored.dtypes)["day"] == "date" and "posted_at" not in stored.columns


def test_polarity_is_parsed_when_a_review_arrives(spark, tmp_path):
    _land(spark, str(tmp_path / "reviews"), 0, _made_up(), schemas.USER_REVIEWS)
    streams.stream_app_sentiment(spark, str(tmp_path / "reviews"), str(tmp_path / "state"))
    assert dict(spark.read.parquet(str(tmp_path / "state" / "reviews")).dtypes)["p"] == "double"


@pytest.mark.parametrize(("after", "n_bursts"), [(3_600_000_000, 1), (3_600_000_001, 2)])
def test_a_burst_goes_on_for_exactly_an_hour(spark, after, n_bursts):
    rows = spark.createDataFrame([("Alpha", 0), ("Alpha", after)], "app string, at long").select(
        "app", F.timestamp_micros("at").alias("first_posted"),
        F.timestamp_micros("at").alias("last_posted"), F.lit(1).alias("reviews"))
    assert streams._joined_bursts(rows, 3600).count() == n_bursts


@pytest.mark.parametrize("ahead", ["listings", "reviews"])
def test_reviews_meet_the_releases_of_the_week_before(spark, tmp_path, ahead):
    rows, pick = _made_up(), random.Random(4)
    listings = [(pick.choice(("Alpha", "Bravo", None)), *[None] * 10,
                 pick.choice((f"1.{pick.randrange(20)}", "Varies with device", None)), None,
                 START + dt.timedelta(minutes=pick.randrange(-20_000, 12_000))) for _ in range(60)]
    listings.append(("Alpha", *[None] * 10, "9.0", None, rows[0][6] or START))
    folders = {name: f"{tmp_path}/{name}" for name in ("listings", "reviews")}
    behind = next(name for name in folders if name != ahead)
    for step in range(4):
        for name, own, schema in (("listings", listings, schemas.LISTINGS),
                                  ("reviews", rows, schemas.USER_REVIEWS)):
            parts = {ahead: [own[0::2], own[1::2], [], []], behind: [own[0::4], own[1::4], own[2::4], own[3::4]]}
            if parts[name][step]:
                _land(spark, folders[name], step, parts[name][step], schema)
        if step != 1:
            out = releases.stream_listing_review_join(spark, *folders.values(), f"{tmp_path}/state")
    released = {}
    for row in listings:
        if row[0] and row[11] not in (None, "Varies with device"):
            released[row[0], row[11]] = min(row[13], released.get((row[0], row[11]), row[13]))
    expected = [(r.review_id, app, version, at, r.posted_at, r.sentiment)
                for r in first_copies(spark.createDataFrame(rows, schemas.USER_REVIEWS)).collect()
                for (app, version), at in released.items()
                if r.app == app and r.posted_at and r.received_at - r.posted_at <= dt.timedelta(hours=48)
                and dt.timedelta(0) <= r.posted_at.astimezone(dt.timezone.utc) - at <= dt.timedelta(days=7)]
    assert len(expected) > 50
    assert_same_rows(out, [(*r[:4], r[4].astimezone(dt.timezone.utc), r[5]) for r in expected])


@pytest.mark.parametrize(("micros", "n_pairs"), [(-1, 0), (0, 1), (604_800_000_000, 1), (604_800_000_001, 0)])
def test_a_release_counts_for_exactly_a_week(spark, micros, n_pairs):
    at = 1_520_000_000_000_000
    release = spark.range(1).select(F.lit("Alpha").alias("app"), F.lit("1.0").alias("current_ver"),
                                    F.timestamp_micros(F.lit(at)).alias("released_at"))
    review = spark.range(1).select(F.lit(1).alias("review_id"), F.lit("Alpha").alias("app"),
                                   F.lit(None).cast("string").alias("sentiment"),
                                   F.timestamp_micros(F.lit(at + micros)).alias("posted_at"))
    assert releases.reactions(release, review).count() == n_pairs
