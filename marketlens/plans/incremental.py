"""Incremental maintenance of the cleaned catalog, one scrape day per batch.

Listing rows enter the catalog only through the rows of ``merge_categories_genres``, whose sets
can be merged again in any order. So a run first reduces the days that are new to it to such rows,
in one job, and stores them by a hash of the app. Then it applies one day after the other: it
reads the buckets that hold the day's apps, works these apps out anew from all of their rows so
far, and upserts them into the stored catalog:

    groups/run=<n>/bucket=<b>                      one row per app, scrape day and group
    upserts/run=<n>/batch=<m>/day=<d>/state=<s>    one row per app of that day; ``listed`` is false
                                                   for apps that don't qualify for the catalog

The stored catalog is the newest row of each app, where that is listed. So a batch writes only the
apps that it touches, and ``stored_catalog`` shows every day that was applied, even after a run
that was lost midway.

``state`` is the day's row count and checksum. Each run compares them with the listings and
applies the days that are new or have changed. A batch needs the stored groups alone, so some are
worked out at once; but it counts only when Spark has committed it and all batches of its run
before it. So the stored catalog is always that of some day, and a stopped run resumes after the
last batch that counts. Neither late rows nor a day that comes twice change the
result; when an old day gets new rows, its batch takes the apps' later days into account too.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.parsing import has_known_size_unit, size_in_mb
from marketlens.functions.time import utc_day
from marketlens.operators import catalog as cat
from marketlens.operators.relational import collect_sets_by_group
from marketlens.schemas import CATALOG_COLUMNS

BUCKETS = 32
#: Keys of both groupings before an app's row is chosen: dealt by them once, rows needn't move for
#: either, and an app with very many listings still fills several tasks.
SPREAD = ["app", "size", "current_ver", "android_ver"]


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _values(path: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in path.split("/") if "=" in part)


def committed(spark: SparkSession, pattern: str) -> list[dict[str, str]]:
    """The folders that match ``pattern`` and that Spark committed, as their name=value parts."""
    return [_values(path) for path in _folders(spark, f"{pattern}/_SUCCESS")]


def day_states(rows: DataFrame) -> dict[str, str]:
    """Each day's row count and checksum."""
    columns = [F.col(name) for name in rows.columns if name != "day"]
    states = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64(*columns).cast("decimal(38,0)")).alias("sum")).collect()
    return {str(row.day): f"{row.n}_{row.sum}" for row in states}


def _merged_again(groups: DataFrame) -> DataFrame:
    """Groups of several batches merged, so that each is there once."""
    def union(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)

    return groups.groupBy(*cat.MERGE_KEYS).agg(union("categories"), union("genres"))


def _stage(dated: DataFrame, days: list[str], path: str, buckets: int) -> None:
    """Write the groups of ``days`` by bucket, each group once per day."""
    rows = collect_sets_by_group(dated.where(F.col("day").isin(days)), ["day", *cat.MERGE_KEYS],
                                 ["category", "genres"])
    rows.withColumnRenamed("category", "categories").withColumn(
        "bucket", F.pmod(F.xxhash64("app"), F.lit(buckets))).write.partitionBy("bucket").parquet(path)


def incremental_catalog_merge(spark: SparkSession, listings: DataFrame, state_dir: str,
                              stop_after: int | None = None, buckets: int = BUCKETS,
                              at_once: int = 4) -> DataFrame:
    """Bring the stored catalog up to date one scrape day at a time and return it.

    ``stop_after`` ends the run after that many batches. ``buckets`` is the number of folders that
    apps are dealt into; it must stay the same for one ``state_dir``. ``at_once`` batches are worked
    out at a time.
    """
    state_dir = state_dir.rstrip("/")
    dated = cat.with_parsed_dates(listings).withColumn(
        "day", utc_day("scraped_at").cast("string")).drop("scraped_at")
    states, done = day_states(dated), _applied(spark, state_dir)
    known = {(batch["day"], batch["state"]) for batch in done}
    todo = sorted(item for item in states.items() if item not in known)[:stop_after]
    if not todo:
        return stored_catalog(spark, state_dir) if done else cat.clean_catalog(listings)
    run = f"run={len(_folders(spark, f'{state_dir}/groups/*')) + 1:08d}"
    _stage(dated, [day for day, _ in todo], f"{state_dir}/groups/{run}", buckets)
    staged = spark.read.parquet(f"{state_dir}/groups/{run}")
    touched = {row.day: row.buckets for row in staged.groupBy("day").agg(
        F.collect_set("bucket").alias("buckets")).collect()}
    folders = defaultdict(list)
    for own in committed(spark, f"{state_dir}/groups/*"):
        for path in _folders(spark, f"{state_dir}/groups/run={own['run']}/bucket=*"):
            folders[int(_values(path)["bucket"])].append(path)
    schema, before = staged.drop("bucket").schema, max((batch["day"] for batch in done), default="")

    def apply(number: int, day: str, state: str) -> None:
        groups = spark.read.schema(schema).parquet(
            *(path for bucket in touched[day] for path in folders[bucket]))
        _apps_of_day(groups.where(F.col("day") <= max(before, day)), day).write.parquet(
            f"{state_dir}/upserts/{run}/batch={number:08d}/day={day}/state={state}")

    pool = ThreadPoolExecutor(at_once)
    try:
        for batch in [pool.submit(apply, n, *item) for n, item in enumerate(todo, 1)]:
            batch.result()
    finally:
        pool.shutdown(cancel_futures=True)
    return stored_catalog(spark, state_dir)


def _applied(spark: SparkSession, state_dir: str) -> list[dict[str, str]]:
    """The batches that count, oldest first: those before the first gap of their run."""
    found = sorted(committed(spark, f"{state_dir}/upserts/*/*/*/*"),
                   key=lambda batch: (batch["run"], batch["batch"]))
    return [batch for _, run in groupby(found, key=lambda batch: batch["run"])
            for n, batch in enumerate(run, 1) if int(batch["batch"]) == n]


def _apps_of_day(groups: DataFrame, day: str) -> DataFrame:
    """The catalog rows of the apps that ``day`` lists, from all of their ``groups``.

    Every task gets the hashes of the day's apps, so that only these apps' groups are moved. An app that
    shares a hash with one of them comes along and gets the row that it has already.
    """
    app = F.xxhash64("app")
    listed = groups.where(F.col("day") == day).select(app.alias("own")).distinct()
    rows = groups.join(F.broadcast(listed), app == F.col("own"), "left_semi").repartition(*SPREAD)
    return cat.preferred_rows(_merged_again(rows)).withColumn(
        "listed", F.coalesce(has_known_size_unit("size"), F.lit(False))).withColumn(
        "size", size_in_mb("size"))


def stored_catalog(spark: SparkSession, state_dir: str) -> DataFrame:
    """The catalog after the last batch that was applied; there must be one."""
    state_dir = state_dir.rstrip("/")
    paths = [f"{state_dir}/upserts/run={batch['run']}/batch={batch['batch']}"
             for batch in _applied(spark, state_dir)]
    rows = spark.read.option("basePath", f"{state_dir}/upserts").parquet(*paths)
    row = F.struct("listed", *(name for name in CATALOG_COLUMNS if name != "app"))
    newest = rows.groupBy("app").agg(F.max_by(row, F.struct("run", "batch")).alias("row"))
    return newest.where("row.listed").select("app", "row.*").select(*CATALOG_COLUMNS)
