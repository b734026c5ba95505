"""Erasing the names of clients who have not been seen for long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicshift.functions.identity import stable_id
from clinicshift.operators.sizing import broadcast_if_small
from clinicshift.sinks.publish import PARTITION_COLUMN, read_published, replace_partitions
from clinicshift.sinks.scratch import written
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed_with_archive


def expired_clients(owners: DataFrame, invoices: DataFrame, keep_from: str) -> DataFrame:
    """``clinic_id, client_id, last_invoice_date`` and ``client_rows`` of clients
    whose invoices are all dated before ``keep_from``.  Clients with an undated
    invoice, or with none, have not expired."""
    seen = invoices.groupBy("clinic_id", "client_id").agg(
        F.max("invoice_date").alias("last_invoice_date"), F.bool_or(F.col("invoice_date").isNull()).alias("undated")
    )
    old = seen.where(~F.col("undated") & (F.col("last_invoice_date") < keep_from)).drop("undated")
    return owners.groupBy("clinic_id", "client_id").agg(F.count(F.lit(1)).alias("client_rows")).join(old, ["clinic_id", "client_id"])


def without_names(table: DataFrame, key: str, expired: DataFrame) -> DataFrame:
    """``table`` with a null ``name`` where ``key`` is the ID of an expired client."""
    gone = expired.select(F.col(PARTITION_COLUMN).alias("_clinic"), F.col("id").alias("_gone"))
    same = (F.col(PARTITION_COLUMN) == F.col("_clinic")) & (F.col(key) == F.col("_gone"))
    joined = table.join(broadcast_if_small(gone) or gone, same, "left")
    return joined.withColumn("name", F.when(F.col("_gone").isNull(), F.col("name"))).select(table.columns)


def erase_expired_clients(
    spark: SparkSession, root: str, published: str, keep_from: str, source: str = "vet_system_one"
) -> DataFrame:
    """Erase the names of expired clients and of their pets from the tables
    ``clients`` and ``pets`` under ``published``.

    Only partitions that still hold such a name are rewritten, and their old
    files are deleted with the commit, so no file under the tables keeps an erased
    name.  What is written on the way are rows whose names are already gone.
    Returns a log with one row per expired client: its ``id``, the date of its
    last invoice, and its rows in both exports."""
    owners, pets = load_export(spark, root, "owners"), load_export(spark, root, "pets")
    animals = pets.groupBy("clinic_id", "client_id").agg(F.count(F.lit(1)).alias("pet_rows"))
    expired = expired_clients(owners, load_feed_with_archive(spark, root), keep_from).join(animals, ["clinic_id", "client_id"], "left")
    log = written(
        expired.select(
            "clinic_id",
            stable_id(source, F.col("clinic_id"), "client", F.col("client_id")).alias("id"),
            "last_invoice_date",
            "client_rows",
            F.coalesce("pet_rows", F.lit(0).cast("long")).alias("pet_rows"),
        ),
        "expired-clients",
    )
    for entity, key in (("clients", "id"), ("pets", "client_id")):
        table = read_published(spark, f"{published}/{entity}", entity)
        gone = log.select(PARTITION_COLUMN, F.col("id").alias(key))
        named = table.where(F.col("name").isNotNull()).join(broadcast_if_small(gone) or gone, [PARTITION_COLUMN, key], "left_semi")
        clinics = [row[0] for row in named.select(PARTITION_COLUMN).distinct().collect()]
        if clinics:
            affected = table.where(F.col(PARTITION_COLUMN).isin(clinics))
            replace_partitions(written(without_names(affected, key, log), f"{entity}-without-names"), f"{published}/{entity}")
    return log
