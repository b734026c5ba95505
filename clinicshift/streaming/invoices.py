"""Structured Streaming over arriving invoice export files.

Export files land in a folder in any order; the stream reads them with the
declared export schema (never inferred) and a checkpoint records which files
and state have been processed, so a job can be stopped and restarted any
number of times and every row counts exactly once.

Aggregating jobs keep their state per clinic (bounded by the clinic
reference) and write the complete result of every micro-batch as a snapshot
to one of two folders in turn, ``<sink>/slot=0`` and ``<sink>/slot=1``.  A
snapshot gets a marker with its batch number once all its files are in place.
Readers open only the newest marked folder, which stays as it is until the batch
after next, and a replayed batch leaves a marked snapshot alone.  A sink belongs
to one checkpoint.  The migrating job appends target invoices to a
clinic-partitioned Parquet table through Spark's file sink, whose commit log
makes the append exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicshift.operators.entities import map_invoices
from clinicshift.sinks.publish import PARTITION_COLUMN
from clinicshift.sources.schemas import EXPORT_SCHEMAS, TARGET_SCHEMAS

SLOT = "slot"
FINISHED = "_finished-"


def invoice_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving source-one invoice files as a stream with the declared schema."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS["invoices"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def clinic_totals(invoices: DataFrame) -> DataFrame:
    """Running invoice count and signed total per clinic."""
    return invoices.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount_cents").alias("amount_cents")
    )


def clinic_profiles(invoices: DataFrame) -> DataFrame:
    """Running feed profile per clinic; the feed-wide profile is a cheap
    roll-up of these rows (distinct clinics are the non-null keys)."""
    return invoices.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount_cents").alias("amount_cents"),
        F.count_if(F.col("vet_id").isNull()).alias("missing_vet"),
        F.count_if(F.col("amount_cents") < 0).alias("credit_notes"),
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
    )


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as the executors see them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_snapshots(spark: SparkSession, sink: str) -> dict[int, str]:
    """The folder of each complete snapshot by its batch number."""
    pattern, files = _hadoop_path(spark, f"{sink}/{SLOT}=*/{FINISHED}*")
    markers = [status.getPath() for status in files.globStatus(pattern) or []]
    return {int(m.getName().removeprefix(FINISHED)): m.getParent().toString() for m in markers}


def _snapshot_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in finished_snapshots(spark, sink):
            return
        folder = f"{sink}/{SLOT}={batch_id % 2}"
        batch.write.mode("overwrite").parquet(folder)
        marker, files = _hadoop_path(spark, f"{folder}/{FINISHED}{batch_id}")
        files.create(marker).close()

    return write


def _start(aggregate: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_clinic_totals(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the per-clinic totals job."""
    return _start(clinic_totals(invoice_stream(spark, landing, max_files_per_trigger)), sink, checkpoint, available_now)


def start_clinic_profiles(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the feed profile job."""
    return _start(clinic_profiles(invoice_stream(spark, landing, max_files_per_trigger)), sink, checkpoint, available_now)


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete snapshot written by an aggregating job."""
    finished = finished_snapshots(spark, sink)
    if not finished:
        raise FileNotFoundError(f"no finished snapshot under {sink}")
    return spark.read.parquet(finished[max(finished)])


def clinic_totals_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_snapshot(spark, sink).select("clinic_id", "invoice_count", "amount_cents")


def feed_profile_result(spark: SparkSession, sink: str, label: str = "vet_system_one") -> DataFrame:
    """One feed profile row rolled up from the per-clinic snapshot."""
    per_clinic = latest_snapshot(spark, sink)
    zero = F.lit(0).cast("bigint")
    return per_clinic.agg(
        F.coalesce(F.sum("row_count"), zero).alias("row_count"),
        F.count("clinic_id").alias("clinic_count"),
        F.coalesce(F.sum("amount_cents"), zero).alias("amount_cents"),
        F.coalesce(F.sum("missing_vet"), zero).alias("missing_vet"),
        F.coalesce(F.sum("credit_notes"), zero).alias("credit_notes"),
        F.min("earliest_date").alias("earliest_date"),
        F.max("latest_date").alias("latest_date"),
    ).select(
        F.lit(label).alias("feed"),
        "row_count",
        "clinic_count",
        "amount_cents",
        "missing_vet",
        "credit_notes",
        "earliest_date",
        "latest_date",
    )


def start_invoice_publisher(
    spark: SparkSession,
    landing: str,
    vets: DataFrame,
    table: str,
    checkpoint: str,
    source: str = "vet_system_one",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Migrate arriving invoices with the vet directory as it stands and
    append them to the clinic-partitioned target table at ``table``."""
    migrated = map_invoices(invoice_stream(spark, landing, max_files_per_trigger), vets, source)
    writer = (
        migrated.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(PARTITION_COLUMN)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(table)


def published_invoices(spark: SparkSession, table: str) -> DataFrame:
    """The streamed target table read back through the sink's commit log,
    with the declared schema."""
    schema = TARGET_SCHEMAS["invoices"]
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
