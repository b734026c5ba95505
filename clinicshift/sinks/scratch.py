"""Shared working folders.

Jobs that need a folder of their own (fresh publish roots, audit snapshots,
stream checkpoints, intermediate tables) create it under the folder named in
``spark.checkpoint.dir``.  That folder must be shared by the driver and all
executors, so it is never guessed: a session without the setting gets an
error that says what to set.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        raise RuntimeError(f"build the Spark session with {CHECKPOINT_DIR_KEY} set to a folder shared by all executors")
    return configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex}")


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written as Parquet under the shared root and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
