"""Watching arriving invoice exports for invoices that were exported before.

Each micro-batch adds its arrivals to a table of counts, one for each invoice
ever seen, with one aggregate for all of them.  Each arrival after the first is
written to the log in a folder of the micro-batch, which a repeated batch
replaces: a stopped or failed job logs nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicshift.streaming.invoices import invoice_stream
from clinicshift.streaming.state import remember, remembered

KEY = ["clinic_id", "invoice_id"]
LOG = "clinic_id string, invoice_id string, export_no bigint"
COUNTS = "clinic_id string, invoice_id string, before bigint, new bigint"


def _log_writer(log: str, counts: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        known = remembered(batch.sparkSession, counts, batch_id, COUNTS).select(*KEY, (F.col("before") + F.col("new")).alias("before"), F.lit(0).alias("new"))
        arrived = batch.select(*KEY, F.lit(0).alias("before"), F.lit(1).alias("new"))
        both = known.unionByName(arrived).groupBy(*KEY).agg(F.sum("before").alias("before"), F.sum("new").alias("new"))
        repeated = remember(both, counts, batch_id).where("new > 0 AND before + new > 1")
        numbers = F.sequence(F.greatest(F.col("before") + 1, F.lit(2)), F.col("before") + F.col("new"))
        repeated.select(*KEY, F.explode(numbers).alias("export_no")).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    return write


def start_repeat_log(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the job that logs repeated invoices."""
    arrivals = invoice_stream(spark, landing, max_files_per_trigger).select(*KEY)
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_log_writer(log, f"{checkpoint}/arrivals"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def repeated_invoices(spark: SparkSession, log: str) -> DataFrame:
    """The log: ``export_no`` tells how many times the invoice had arrived."""
    return spark.read.schema(LOG).parquet(log).select(*KEY, "export_no")
