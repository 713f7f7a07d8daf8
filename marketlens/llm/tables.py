"""Input tables of the corpus jobs, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_folder
from marketlens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to a new folder of the shared storage, and read from there.

    Costly results that several steps read are stored this way: a lost executor then costs no
    second computation, and the rows stay the same however often they are read.
    """
    path = f"{run_folder(frame.sparkSession, job)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
