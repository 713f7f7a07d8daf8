"""Change points and similar names against plain versions. All rows are made up for the tests."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from marketlens import schemas
from marketlens.operators import change_points


def _cost(values, cuts, penalty):
    return penalty * len(cuts) + sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts))


@pytest.mark.parametrize("seed", range(30))
def test_cuts_cost_least(seed):
    pick = random.Random(seed)
    values = np.array([pick.choice((-1, -0.5, 0.5, 1)) for _ in range(pick.randint(1, 9))])
    penalty = pick.choice((0.5, 1.0, 2.0))
    every = [list(cuts) for n in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), n)]
    least = min(_cost(values, cuts, penalty) for cuts in every)
    equal = [cuts for cuts in every if _cost(values, cuts, penalty) <= least + 1e-9]
    assert change_points.best_cuts(values, penalty) == min(equal, key=lambda cuts: (len(cuts), cuts))


def test_lasting_shifts_are_found_and_steady_series_are_not(spark):
    start = dt.datetime(2018, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows, polarity = [], {"Shifted": lambda day: 0.8 if day < 20 else -0.4, "Steady": lambda day: 0.3,
                          "Noisy": lambda day: 0.2 if day % 2 else -0.2, None: lambda day: day % 2}
    for app, value in polarity.items():
        for day in range(0, 40, 2 if app == "Steady" else 1):
            at = start + dt.timedelta(days=day)
            for text in (str(value(day) - 0.1), str(value(day) + 0.1), "nan", "7", None):
                rows.append((len(rows), app, "text", "Neutral", text, "0.5", at, at))
    rows.append((0, "Shifted", "text", "Neutral", "-1.0", "0.5", start, start + dt.timedelta(days=1)))
    reviews = spark.createDataFrame(rows, schemas.USER_REVIEWS)
    (row,) = change_points.sentiment_change_points(reviews).collect()
    assert (row.app, row.day) == ("Shifted", dt.date(2018, 3, 21))
    assert (row.polarity_before, row.polarity_after) == pytest.approx((0.8, -0.4))
    assert change_points.sentiment_change_points(reviews.limit(0)).count() == 0


def _edits(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]
