"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewatch.session import checkpoint_dir

#: What Spark hands to a Python worker at a time, in bytes.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder, or under the
    warehouse folder where the session has none."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(root, f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Cuts the lineage at a table that outlives lost executors, and gives later
    steps column pruning and size statistics.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """``df`` unchanged, in a session that hands at most a few MB at once to Python.

    Spark's own limit is 64 MB. Every running task holds that in its executor, twice
    while the buffer grows, and once more in its Python worker. A limit that the user
    has set stays.
    """
    conf = df.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df
