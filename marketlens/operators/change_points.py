"""Days on which the sentiment of an app's reviews shifted for good.

An app's daily mean polarities are cut into segments so that the squared distances from the
segments' means, plus a penalty for each cut, are least. The best cuts are found exactly. Spark
reduces the reviews to one value per app and day first, and drops the apps that vary too little
for any cut to pay; so a task holds no more than one value per calendar day of an app.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_numeric
from marketlens.functions.time import utc_day
from marketlens.operators.ordered import first_copies

PENALTY = 2.0
#: Costs that differ by no more than this are equal.
TOLERANCE = 1e-9


def best_cuts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """The places before which to cut ``values``, so that the total cost is least.

    Among equal costs the fewest cuts win, then the earliest.
    """
    n = len(values)
    sums, squares = (np.r_[0.0, np.cumsum(part)] for part in (values, values * values))
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    further = np.r_[np.ones(n, int), 0]
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + cost[ends] + penalty * further[ends]
        number = cuts[ends] + further[ends]
        number[total > total.min() + TOLERANCE] = n
        pick = number.argmin()
        cost[start], cuts[start], following[start] = total[pick], number[pick], ends[pick]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def daily_polarity(reviews: DataFrame) -> DataFrame:
    """(app, day, polarity): the mean of an app's valid polarities by UTC posting day, each review
    counted once."""
    first = first_copies(reviews, ["app", "posted_at", "sentiment_polarity"])
    valid = first.select("app", utc_day("posted_at").alias("day"),
                         parse_numeric("sentiment_polarity").alias("polarity"))
    return valid.where("app is not null and day is not null and polarity between -1 and 1").groupBy(
        "app", "day").agg(F.avg("polarity").alias("polarity"))


def sentiment_change_points(reviews: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(app, day, polarity_before, polarity_after) for each lasting shift; ``day`` is its first day."""
    series = daily_polarity(reviews).groupBy("app").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "polarity"))).alias("days"),
        (F.var_pop("polarity") * F.count("polarity")).alias("spread"))
    uneven = series.where(F.col("spread") > penalty).select(
        "app", F.col("days.day").alias("days"), F.col("days.polarity").alias("values"))

    def shifts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for app, days, values in frame.itertuples(index=False):
                cuts = best_cuts(np.asarray(values), penalty)
                means = [part.mean() for part in np.split(np.asarray(values), cuts)]
                rows += [(app, days[cut], *means[i:i + 2]) for i, cut in enumerate(cuts)]
            yield pd.DataFrame(rows, columns=["app", "day", "polarity_before", "polarity_after"])

    found = uneven.mapInPandas(shifts, "app string, day int, polarity_before double, polarity_after double")
    return found.withColumn("day", F.date_from_unix_date("day"))
