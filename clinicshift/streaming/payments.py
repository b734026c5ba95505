"""Publishing arriving payments, each once its invoice has arrived.

Payments and invoices are two streams of export files that come in any order.
Each micro-batch joins the payments that are new or still waiting with the keys
of all invoices that have arrived.  Payments that find their invoice are written
to the clinic-partitioned target table, in a folder of the micro-batch, which a
repeated batch replaces; the others wait on, however long that takes.  Every
invoice key is kept once, so a repeated export publishes no payment twice;
payments that repeat are each published.  A published payment is forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicshift.operators.entities import map_payments
from clinicshift.sinks.publish import PARTITION_COLUMN
from clinicshift.sources.schemas import EXPORT_SCHEMAS, TARGET_SCHEMAS
from clinicshift.streaming.invoices import invoice_stream
from clinicshift.streaming.state import remember, remembered

KEY = ["clinic_id", "invoice_id"]
BATCH = "batch"
PAYMENTS = "clinic_id string, payment_id string, invoice_id string, amount_cents bigint, arrived boolean"


def _table_writer(table: str, state: str, source: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        invoices = remembered(spark, f"{state}/invoices", batch_id, "clinic_id string, invoice_id string")
        invoices = remember(invoices.unionByName(batch.where("NOT paid").select(*KEY)).distinct(), f"{state}/invoices", batch_id)
        waiting = remembered(spark, f"{state}/payments", batch_id, PAYMENTS).where("NOT arrived").drop("arrived")
        due = waiting.unionByName(batch.where("paid").select(*waiting.columns))
        judged = due.join(invoices.withColumn("found", F.lit(True)), KEY, "left").select(*due.columns, F.col("found").isNotNull().alias("arrived"))
        resolved = map_payments(remember(judged, f"{state}/payments", batch_id).where("arrived"), source).withColumn(BATCH, F.lit(batch_id))
        writer = resolved.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PARTITION_COLUMN, BATCH).parquet(table)

    return write


def start_payment_publisher(
    spark: SparkSession,
    payments: str,
    invoices: str,
    table: str,
    checkpoint: str,
    source: str = "vet_system_one",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the job that publishes the payments
    landing in one folder as their invoices land in the other."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS["payments"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    invoices = invoice_stream(spark, invoices, max_files_per_trigger).select(*KEY)
    both = reader.parquet(payments).withColumn("paid", F.lit(True)).unionByName(invoices.withColumn("paid", F.lit(False)), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_table_writer(table, f"{checkpoint}/waiting", source))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def published_payments(spark: SparkSession, table: str) -> DataFrame:
    """The streamed target table read back with the declared schema."""
    schema = TARGET_SCHEMAS["payments"]
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
