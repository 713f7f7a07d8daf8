"""Where jobs put the folders they write.

Jobs that write tables (sinks, quarantine tables, stream checkpoints) place them under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. Each run takes a fresh,
uniquely named sub-folder so concurrent or repeated runs never share state by accident.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` under the shared root (not yet created)."""
    return f"{shared_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder path for ``job`` under the shared root, for restartable jobs."""
    return f"{shared_root(spark)}/marketlens/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder named by the session."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for ``job`` over the tables of ``data_dir``.

    A path with a scheme names the same tables from anywhere; others are made absolute.
    """
    where = data_dir.rstrip("/") if re.match(r"\w+:", data_dir) else os.path.abspath(data_dir)
    return f"{job_folder(spark, job)}/{hashlib.sha1(where.encode()).hexdigest()[:16]}"
