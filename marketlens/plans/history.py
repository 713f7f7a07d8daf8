"""A stored version history of listings, into which later scrapes are merged.

    versions/run=<id>    the history after a run
    days/run=<id>        the scrape days that it covers, with their row counts and checksums

A run compares the days with the listings. Versions that began before the first day that is new
or has changed stay as they are; only listings from that day on are read for new versions. So a
usual run reads the newest scrapes, and one with late rows goes back as far as these do. A run
counts once its ``days`` are committed; what a stopped run left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import utc_day
from marketlens.operators import listing_history as hist
from marketlens.plans.incremental import committed, day_states


def maintain_listing_history(spark: SparkSession, listings: DataFrame, state_dir: str) -> DataFrame:
    """Bring the history stored under ``state_dir`` up to date with ``listings`` and return it."""
    rows = hist.named(listings).select("app", "scraped_at", *hist.TRACKED_COLUMNS).withColumn(
        "day", utc_day("scraped_at"))
    states = set(day_states(rows).items())
    runs = sorted(run["run"] for run in committed(spark, f"{state_dir}/days/*"))
    known, snapshots = set(), hist.tracked_snapshots(rows)
    if runs:
        known = {tuple(row) for row in
                 spark.read.parquet(f"{state_dir}/days/run={runs[-1]}").select("day", "state").collect()}
        stored = spark.read.parquet(f"{state_dir}/versions/run={runs[-1]}")
        if known == states:
            return stored
        since = F.lit(min(day for day, _ in known ^ states)).cast("date")
        kept = stored.withColumnRenamed("valid_from", "scraped_at").where(utc_day("scraped_at") < since)
        snapshots = hist.tracked_snapshots(rows.where(F.col("day") >= since)).unionByName(
            kept.select("app", "scraped_at", *hist.TRACKED_COLUMNS))
    run = f"{len(runs) + 1:08d}-{uuid.uuid4().hex[:8]}"
    history = hist.versions(snapshots)
    history.write.parquet(f"{state_dir}/versions/run={run}")
    spark.createDataFrame(sorted(states), "day string, state string").write.parquet(
        f"{state_dir}/days/run={run}")
    return spark.read.schema(history.schema).parquet(f"{state_dir}/versions/run={run}")
