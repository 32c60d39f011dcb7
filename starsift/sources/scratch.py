"""Scratch space on shared storage, so intermediate results survive executor loss.

This module never deletes files. Set a retention policy on the ``spark.checkpoint.dir`` directory.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.tables import write_table

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the configured scratch directory, falling back to a temp directory in local mode."""
    path = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SCRATCH_DIR_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/starsift/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so it is computed only once.

    Downstream steps benefit from column pruning, and Spark has an accurate size when deciding
    whether to broadcast the result in a join.
    """
    return write_table(df, scratch_path(df.sparkSession, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly create a reliable checkpoint of ``df``, preserving partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()
