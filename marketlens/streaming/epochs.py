"""Tables written one micro-batch at a time, one folder per batch id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parquet that a batch takes in. Its cost is mostly its own rows' then, however many files hold them.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, landing: str, schema: StructType,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files dropped into ``landing`` as a stream, oldest file first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    """Write one batch's rows to ``table/epoch=<epoch>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/epoch={epoch}")


def read_epochs(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All rows of the table (with their ``epoch``), optionally only from earlier batches."""
    if not _exists(spark, table):
        return None
    df = spark.read.parquet(table)
    return df if before is None else df.where(F.col("epoch") < before)


def collected(rows: DataFrame, reduced: Callable[[DataFrame], DataFrame], state_dir: str,
              name: str) -> DataFrame:
    """Take in all files that have landed for the stream ``rows``, and return what ``reduced`` makes
    of everything so far.

    ``reduced`` keeps some rows per key. Applied to its own results of several parts, it must
    return what it would for all their rows at once. Each batch appends its reduced rows to the table
    ``name`` of ``state_dir`` and reads nothing back, so it costs what its own rows cost. The rows
    of a single batch are reduced already and are returned as stored.
    """
    table = f"{state_dir}/{name}"
    query = (rows.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(lambda batch, epoch: write_epoch(reduced(batch), table, epoch))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    stored = read_epochs(rows.sparkSession, table)
    batches = {path.rsplit("/", 2)[-2] for path in stored.inputFiles()}
    return stored.drop("epoch") if len(batches) == 1 else reduced(stored.drop("epoch"))
