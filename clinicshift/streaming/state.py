"""What a streaming job has to remember, kept as tables.

A job that handles each micro-batch with ordinary joins and aggregates reads the
table of the batch before and writes its own beside it, to one of two folders in
turn.  A batch that was cut short is repeated from the same table, so nothing
counts twice.  The folders belong to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def remembered(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The table as it stood before the batch; empty before the first one."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/slot={(batch_id - 1) % 2}")


def remember(frame: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write the table as it stands after the batch, and read it back."""
    path = f"{folder}/slot={batch_id % 2}"
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
