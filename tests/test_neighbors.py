"""The search for similar apps against a comparison of all pairs. All rows are made up for the tests."""

import math
import random
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from marketlens.operators import neighbors

GENRES = ("Art", "Puzzle", "Tools", "Music;Art", "Puzzle;Brain", "Sports")


def _catalog(n):
    pick = random.Random(n)
    return [(f"app {i}", [pick.choice(GENRES)] if i % 50 else [], pick.choice((0.0, 3.5, 4.0, 4.4)),
             pick.randrange(10 ** pick.randint(1, 6)), pick.uniform(1, 90), pick.choice((0.0, 0.0, 0.9)),
             pick.uniform(-1, 1)) for i in range(n)]


def _all_distances(rows):
    columns = [sorted(round(row[k], 6) for row in rows) for k in range(2, 7)]
    apps = [(row[0], {g for own in row[1] for g in own.split(";")},
             [bisect_left(column, round(row[k], 6)) / len(rows) for k, column in enumerate(columns, 2)])
            for row in rows]

    def distance(one, two):
        gap = 1 - len(one[1] & two[1]) / len(one[1] | two[1]) if one[1] | two[1] else 0
        return math.sqrt(gap ** 2 + sum((a - b) ** 2 for a, b in zip(one[2], two[2])))

    return {one[0]: {two[0]: distance(one, two) for two in apps if two is not one} for one in apps}


@pytest.mark.parametrize(("n", "stretch", "least"), [(0, 50, 1), (1, 50, 1), (4, 50, 1), (150, 500, 1), (900, 150, 0.9)])
def test_nearest_apps_are_found(spark, n, stretch, least):
    rows = [(row[0], row[1], row[2], row[3], round(row[4], 6), row[5], row[6]) for row in _catalog(n)]
    catalog = spark.createDataFrame([*rows, (None, ["Art"], 1.0, 1, 1.0, 0.0, 0.0)],
                                    "app string, genres array<string>, rating double, reviews long, size double, "
                                    "price double, average_sentiment_polarity double")
    found, truth, near = neighbors.similar_apps(catalog, stretch=stretch).collect(), _all_distances(rows), 0
    assert len(found) == n * min(10, max(n - 1, 0))
    by_app = {}
    for row in found:
        assert row.distance == pytest.approx(truth[row.app][row.neighbor], abs=1e-9)
        near += row.distance <= sorted(truth[row.app].values())[:10][-1] + 1e-9
        by_app.setdefault(row.app, []).append((row.rank, row.distance, row.neighbor))
    assert near >= least * len(found)
    for own in by_app.values():
        own.sort()
        assert [rank for rank, *_ in own] == list(range(1, len(own) + 1))
        assert [item[1:] for item in own] == sorted({item[1:] for item in own})


def test_values_that_change_when_computed_again_lose_no_app(spark):
    """A mean may differ in its last digits each time; here half of the made-up polarities differ wholly."""
    changing = F.udf(lambda: random.SystemRandom().random(), "double").asNondeterministic()
    catalog = spark.createDataFrame([row[:6] for row in _catalog(40)], "app string, genres array<string>, "
                                    "rating double, reviews long, size double, price double").withColumn(
        "average_sentiment_polarity", F.when(F.col("reviews") % 2 == 0, changing()).otherwise(0.5))
    found = neighbors.similar_apps(catalog).collect()
    assert len(found) == 400 and len({row.app for row in found}) == 40
