"""Approximate and sampled queries against exact answers, within their stated tolerances."""

import math

import pytest

from marketlens import jobs
from tests.conftest import duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_apps_per_day_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {str(d): (n, r) for d, n, r in duck_rows(data_dir, """
        SELECT CAST(posted_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT app), count(*)
        FROM user_reviews WHERE app IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1""")}
    got = {str(r.day): (r.distinct_apps, r.reviews)
           for r in jobs.approx_distinct_apps_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, (n, rows) in exact.items():
        assert got[day][1] == rows
        assert abs(got[day][0] - n) <= 0.05 * n


def test_rating_quantiles_rank_error(spark, odd_dir):
    ratings = {}
    for cat, rating in duck_rows(odd_dir, """
            SELECT category, rating FROM listings
            WHERE rating IS NOT NULL AND NOT isnan(rating)"""):
        ratings.setdefault(cat, []).append(rating)
    got = jobs.approx_rating_quantiles(spark, odd_dir).collect()
    assert {r.category for r in got} == set(ratings)
    for r in got:
        values = sorted(ratings[r.category])
        n = len(values)
        assert r.ratings == n
        for f, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below = sum(v < q for v in values)
            at_most = sum(v <= q for v in values)
            target = f * n
            # Some rank of q (ties span [below, at_most]) lies within 0.01 n of f n.
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_heavy_hitters_are_exact(spark, sf001):
    n = duck_rows(sf001, "SELECT count(*) FROM user_reviews WHERE app IS NOT NULL")[0][0]
    counts = dict(duck_rows(sf001, """
        SELECT app, count(*) FROM user_reviews WHERE app IS NOT NULL GROUP BY app"""))
    got = {r.app: r.approx_rows for r in jobs.heavy_hitter_apps(spark, sf001).collect()}
    assert set(got) == {a for a, c in counts.items() if c >= 0.01 * n}
    assert all(got[a] == counts[a] for a in got)


def test_stratified_sample_sizes(spark, sf001):
    sample = jobs.review_sample_by_sentiment(spark, sf001)
    rows = sample.collect()
    assert len({r.review_id for r in rows}) == len(rows)
    population = dict(duck_rows(sf001, """
        SELECT sentiment, count(*) FROM (SELECT * FROM user_reviews QUALIFY row_number()
          OVER (PARTITION BY review_id ORDER BY received_at) = 1) GROUP BY sentiment"""))
    fractions = {"Positive": 0.01, "Negative": 0.05, "Neutral": 0.10}
    kept = {}
    for r in rows:
        kept[r.sentiment] = kept.get(r.sentiment, 0) + 1
    for label, n in population.items():
        f = fractions.get(label, 0.0)
        expected = f * n
        assert abs(kept.get(label, 0) - expected) <= 4 * math.sqrt(expected) + 1


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stored_sketches_count_the_apps_of_a_week_and_a_month(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = duck_rows(data_dir, """
        WITH r AS (SELECT DISTINCT app, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day
                   FROM user_reviews WHERE app IS NOT NULL AND posted_at IS NOT NULL)
        SELECT d.day, count(DISTINCT app) FILTER (WHERE r.day > d.day - 7), count(DISTINCT app)
        FROM (SELECT DISTINCT day FROM r) d JOIN r ON r.day BETWEEN d.day - 29 AND d.day GROUP BY 1""")
    got = {r.day: r[1:] for r in jobs.stored_daily_sketches(spark, data_dir).collect()}
    assert set(got) == {day for day, *_ in exact}
    for day, *counts in exact:
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(got[day], counts))
