"""For each catalog app, the apps most like it.

Apps differ by their standing in five numbers and by their genres. Comparing all pairs would take
time with the square of the catalog. Instead the apps are laid out in several orders, in each of
which apps that are alike tend to stand together: a curve through a few random projections of their
standings and genres. Spark sorts the apps by each order, and tasks compare those that stand
within the same stretch of it. The nearest of all stretches count. A catalog that fits one stretch is
searched exactly; for larger ones some neighbors may be missed, but distances are always exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.catalog_reports import single_genres
from marketlens.session import ensure_checkpoint_dir

FEATURES = ("rating", "reviews", "size", "price", "average_sentiment_polarity")
ORDERS = 16
STRETCH = 2000
PROJECTIONS = 4
BITS = 8
TASK_ROWS = 40_000


def standings(apps: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(app, smaller): for each feature, how many apps have a smaller value.

    Distinct values are counted in ranges, so no task sorts all values of a feature.
    """
    values = apps.select("app", F.inline(F.array(*(
        F.struct(F.lit(i).alias("feature"), F.col(name).cast("double").alias("value"))
        for i, name in enumerate(features)))))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / 256 for i in range(1, 256)]).alias("cuts"))
    ranged = counts.join(cuts, "feature").select(
        "feature", "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range"))

    def before(*keys: str, order: str):
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    earlier = ranged.groupBy("feature", "range").agg(F.sum("n").alias("n")).select(
        "feature", "range", before("feature", order="range").alias("earlier"))
    smaller = ranged.withColumn("own", before("feature", "range", order="value")).join(
        earlier, ["feature", "range"]).select("feature", "value", (F.col("own") + F.col("earlier")).alias("smaller"))
    own = F.array_sort(F.collect_list(F.struct("feature", "smaller")))
    return values.join(smaller, ["feature", "value"]).groupBy("app").agg(own["smaller"].alias("smaller"))


def _places(standing: np.ndarray, genres: Sequence[Sequence[str]], order: int) -> np.ndarray:
    """Where apps stand in one of the orders: a curve through the cells of random projections."""
    random = np.random.default_rng(order)
    spread = standing @ random.normal(size=(standing.shape[1], PROJECTIONS)) - random.normal(size=PROJECTIONS)
    known = {genre: np.random.default_rng(xxhash.xxh64_intdigest(genre, order)).normal(size=PROJECTIONS)
             for genre in {genre for own in genres for genre in own}}
    weight = (0.3, 1.0, 3.0)[order % 3]
    spread += weight * np.array([np.mean([known[g] for g in own], axis=0) if len(own) else np.zeros(PROJECTIONS)
                                 for own in genres])
    cells = (np.clip((np.tanh(spread / (1 + weight)) + 1) / 2, 0, 1 - 1e-9) * 2 ** BITS).astype(np.int64)
    place = np.zeros(len(cells), np.int64)
    for bit in range(BITS - 1, -1, -1):
        for column in cells.T:
            place = place * 2 + (column >> bit & 1)
    return place


def _nearest(apps: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` nearest neighbors of each app among ``apps``."""
    standing = np.stack(apps["standing"])
    numbers = {genre: i for i, genre in enumerate({genre for own in apps["genre_set"] for genre in own})}
    held = np.zeros((len(apps), len(numbers)), np.float32)
    for i, own in enumerate(apps["genre_set"]):
        held[i, [numbers[genre] for genre in own]] = 1
    both, sizes = (held @ held.T).astype(float), held.sum(axis=1, dtype=float)
    either = sizes[:, None] + sizes - both
    squares = (1 - np.divide(both, either, out=np.ones_like(both), where=either > 0)) ** 2
    for column in standing.T:
        squares += (column[:, None] - column) ** 2
    np.fill_diagonal(squares, np.inf)
    most = min(most, len(apps) - 1)
    near = np.argpartition(squares, most - 1, axis=1)[:, :most] if most else np.zeros((len(apps), 0), int)
    names = apps["app"].to_numpy()
    return pd.DataFrame({"app": np.repeat(names, most), "neighbor": names[near.ravel()],
                         "distance": np.sqrt(np.take_along_axis(squares, near, axis=1)).ravel()})


def similar_apps(catalog: DataFrame, most: int = 10, orders: int = ORDERS, stretch: int = STRETCH) -> DataFrame:
    """(app, rank, neighbor, distance): the ``most`` apps nearest to each app of ``catalog``.

    ``catalog`` has one row per app, with its mean review polarity. The distance is the root of the
    summed squares of the differences in standing (the share of apps with a smaller value) and of
    the genre gap (1 less the share of genres that both have). ``stretch`` apps are compared at a time.
    """
    # Stored once: a mean computed again may round otherwise, and its app would lose that standing.
    ensure_checkpoint_dir(catalog.sparkSession)
    apps = single_genres(catalog.where(F.col("app").isNotNull())).withColumn(
        "average_sentiment_polarity", F.round("average_sentiment_polarity", 6)).select(
        "app", "genre_set", *FEATURES).checkpoint()
    total = apps.count()
    placed = apps.select("app", F.coalesce("genre_set", F.array().cast("array<string>")).alias("genre_set")).join(
        standings(apps), "app").select(
        "app", "genre_set", F.transform("smaller", lambda n: n / F.lit(total)).alias("standing"))

    def lay_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                standing = np.stack(frame["standing"])
                for order in range(orders):
                    yield frame.assign(order=order, place=_places(standing, frame["genre_set"], order))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            for _, part in frame.groupby("order", sort=False):
                if waiting and waiting[0]["order"].iat[0] != part["order"].iat[0]:
                    yield from compared(pd.concat(waiting))
                    waiting = []
                waiting.append(part)
        if waiting:
            yield from compared(pd.concat(waiting))

    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for own in np.array_split(np.arange(len(rows)), -(-len(rows) // stretch)):
            yield _nearest(rows.iloc[own], most)

    laid = placed.mapInPandas(lay_out, "app string, genre_set array<string>, standing array<double>, "
                                       "order int, place long")
    found = laid.repartitionByRange(-(-max(total, 1) * orders // TASK_ROWS), "order", "place", "app").sortWithinPartitions(
        "order", "place", "app").mapInPandas(search, "app string, neighbor string, distance double")
    nearest = F.slice(F.array_sort(F.collect_set(F.struct("distance", "neighbor"))), 1, most)
    return found.groupBy("app").agg(nearest.alias("nearest")).select(
        "app", F.posexplode("nearest").alias("at", "near")).select(
        "app", (F.col("at") + 1).alias("rank"), "near.neighbor", "near.distance")
