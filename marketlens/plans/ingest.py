"""Restartable ingestion of CSV export files.

State lives under one folder:

* ``staged/batch=<id>``     every data line of the batch's files, classified once
* ``listings/batch=<id>``   typed listing rows of well-formed lines
* ``reviews/batch=<id>``    review rows of well-formed lines
* ``quarantine/batch=<id>`` malformed lines with their reason
* ``files/batch=<id>``      one row per ingested file; written last, it commits the batch

A run ingests only files that no committed batch holds. If a run stops before writing its
``files`` rows, its other folders belong to no committed batch, are ignored by readers, and
the files are ingested again by the next run, so no row is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.csv_text import strip_carriage_return
from marketlens.sources import exports, sinks

TABLES = ("listings", "reviews", "quarantine")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingested_files(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/files"
    return spark.read.parquet(path) if _exists(spark, path) else None


def committed(spark: SparkSession, state_dir: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from committed batches only."""
    files = ingested_files(spark, state_dir)
    path = f"{state_dir}/{table}"
    if files is None or not _exists(spark, path):
        return None
    batches = files.select("batch").distinct()
    return spark.read.parquet(path).join(batches, "batch", "left_semi")


def ingest_export_files(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Ingest export files not yet ingested and return one summary row per ingested file:
    file_name, kind, data_lines, parsed_rows, quarantined."""
    state_dir = state_dir.rstrip("/")
    done = ingested_files(spark, state_dir)
    todo = lines.where(exports.file_kind().isNotNull())
    if done is not None:
        todo = todo.join(done.select("file_name"), "file_name", "left_anti")
    if done is not None and todo.select("file_name").limit(1).count() == 0:
        return done.select("file_name", "kind", "data_lines", "parsed_rows", "quarantined")
    batch = uuid.uuid4().hex

    classified = exports.data_lines(todo).withColumn("kind", exports.file_kind()).withColumn(
        "reason", exports.quarantine_reason())
    staged_path = f"{state_dir}/staged/batch={batch}"
    sinks.write_parquet(classified, staged_path, codec="snappy")
    staged = spark.read.parquet(staged_path)
    good = staged.where(F.col("reason").isNull())

    outputs = {
        "listings": exports.parse_listing_lines(good.where(F.col("kind") == "listings")),
        "reviews": exports.parse_review_lines(good.where(F.col("kind") == "reviews")),
        "quarantine": staged.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason"),
    }
    for table, df in outputs.items():
        sinks.write_parquet(df, f"{state_dir}/{table}/batch={batch}", codec="snappy")

    header = strip_carriage_return(F.regexp_replace("line", "^\ufeff", ""))
    expected = F.when(exports.file_kind() == "listings", F.lit(schemas.LISTING_HEADER)).otherwise(
        F.lit(schemas.REVIEW_HEADER))
    heads = todo.where(F.col("line_no") == 1).groupBy("file_name").agg(
        F.max(header == expected).alias("header_ok"))
    per_file = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"))
    names = todo.select("file_name").distinct()
    summary = (names.join(per_file, "file_name", "left").join(heads, "file_name", "left")
               .select("file_name", exports.file_kind().alias("kind"),
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("data_lines", "parsed_rows", "quarantined")],
                       F.coalesce("header_ok", F.lit(False)).alias("header_ok")))
    sinks.write_parquet(summary, f"{state_dir}/files/batch={batch}", codec="snappy")

    return ingested_files(spark, state_dir).select(
        "file_name", "kind", "data_lines", "parsed_rows", "quarantined")
