"""Streaming upsert of scraped listings into a table of the latest listing per app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.operators.listing_history import LATEST_LISTING_PER_APP_SQL, latest_listing_per_app
from marketlens.streaming import epochs


def stream_listing_upserts(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Keep, per app, the listing with the latest scrape (ties as in the batch query).

    Each batch upserts the latest listing of the apps among its rows. The table is read as the latest
    of an app's upserts, so a row arriving late with an older scrape time changes nothing.
    """
    listings = epochs.file_stream(spark, landing, schemas.LISTINGS)
    return epochs.collected(listings, latest_listing_per_app, state_dir, "latest").select(
        *schemas.LISTINGS.names)


# Reference SQL (DuckDB) over a ``listings`` view: the final table of the upsert stream.
STREAM_LISTING_UPSERTS_SQL = LATEST_LISTING_PER_APP_SQL
