"""Jobs that build target tables and identifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicshift import SOURCES
from clinicshift.functions.identity import stable_id
from clinicshift.operators.enrich import enrich_clinic, enrich_vet
from clinicshift.operators.entities import map_clients, map_invoices, map_payments, map_pets, to_target_invoices
from clinicshift.operators.vets import latest_active
from clinicshift.plans.batch import migrate
from clinicshift.plans.sql_text import (
    ARCHIVE_SELECT,
    BATCH_CTES,
    FEED_SELECT,
    VET_TOP_CTE,
    stable_id_dynamic_kind,
    target_invoices,
)
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed


def migrate_invoices(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Target invoices of one source, all clinics, one row per input row."""
    return map_invoices(load_feed(spark, root, source), load_export(spark, root, "vets"), source)


def migrate_invoices_with_archive(spark: SparkSession, root: str) -> DataFrame:
    """Source one's current and archived invoices mapped together, so that
    payments of archived invoices resolve."""
    return migrate(spark, root, "vet_system_one", include_archive=True).invoices


def migrate_clients(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Owners export to target clients."""
    return map_clients(load_export(spark, root, "owners"), source)


def migrate_pets(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Pets export to target pets with computed client keys."""
    return map_pets(load_export(spark, root, "pets"), source)


def migrate_payments(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Payments export to target payments with computed invoice keys."""
    return map_payments(load_export(spark, root, "payments"), source)


def migrate_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Target invoices of all five source systems in one table.  The source
    name is part of every ID, so one invoice number gives five IDs.  The
    five feeds are tagged and unioned first, so the vet directory is
    measured and joined once."""
    feeds = reduce(
        DataFrame.unionByName,
        [load_feed(spark, root, source).withColumn("source", F.lit(source)) for source in SOURCES],
    )
    return to_target_invoices(enrich_vet(feeds, load_export(spark, root, "vets")))


# Source key columns per entity kind: (export, kind, key column).
_SOURCE_KEYS = (
    ("owners", "client", "client_id"),
    ("pets", "pet", "pet_id"),
    ("invoices", "invoice", "invoice_id"),
    ("payments", "payment", "payment_id"),
)


def stable_ids(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Every distinct ``(kind, clinic_id, source_id)`` of the four entities
    with its target ID.  Keys are deduplicated before hashing, so each ID is
    computed once however often its key repeats."""
    keys = reduce(
        DataFrame.unionByName,
        [
            load_export(spark, root, table).select(
                F.lit(kind).alias("kind"), "clinic_id", F.col(column).alias("source_id")
            )
            for table, kind, column in _SOURCE_KEYS
        ],
    ).distinct()
    return keys.select(
        "kind", "clinic_id", "source_id", stable_id(source, F.col("clinic_id"), F.col("kind"), F.col("source_id")).alias("id")
    )


def latest_active_vets(spark: SparkSession, root: str) -> DataFrame:
    """Each vet's latest version, kept only when it is active."""
    return latest_active(load_export(spark, root, "vets"))


def invoices_with_vet_names(spark: SparkSession, root: str) -> DataFrame:
    """Source one's invoices with the latest active vet's name attached."""
    return enrich_vet(load_export(spark, root, "invoices"), load_export(spark, root, "vets"))


def invoices_with_clinic_names(spark: SparkSession, root: str) -> DataFrame:
    """Source one's invoices with the clinic reference's name attached."""
    return enrich_clinic(load_export(spark, root, "invoices"), load_export(spark, root, "clinics"))


# DuckDB statements of what the jobs above return.
MIGRATED_INVOICES_SQL = f"WITH {BATCH_CTES} SELECT * FROM t_invoices"
MIGRATED_CLIENTS_SQL = f"WITH {BATCH_CTES} SELECT * FROM t_clients"
MIGRATED_PETS_SQL = f"WITH {BATCH_CTES} SELECT * FROM t_pets"
MIGRATED_PAYMENTS_SQL = f"WITH {BATCH_CTES} SELECT * FROM t_payments"
MIGRATED_INVOICES_WITH_ARCHIVE_SQL = (
    f"WITH {VET_TOP_CTE} {target_invoices('vet_system_one', FEED_SELECT['vet_system_one'] + ' UNION ALL ' + ARCHIVE_SELECT)}"
)
ALL_SOURCES_INVOICES_SQL = f"WITH {VET_TOP_CTE} " + " UNION ALL ".join(
    f"({target_invoices(source, FEED_SELECT[source])})" for source in SOURCES
)
STABLE_IDS_SQL = f"""WITH keys AS (
  SELECT DISTINCT * FROM (
    SELECT 'client' AS kind, clinic_id, client_id AS source_id FROM owners
    UNION ALL SELECT 'pet', clinic_id, pet_id FROM pets
    UNION ALL SELECT 'invoice', clinic_id, invoice_id FROM invoices
    UNION ALL SELECT 'payment', clinic_id, payment_id FROM payments))
SELECT kind, clinic_id, source_id, {stable_id_dynamic_kind('vet_system_one', 'clinic_id', 'kind', 'source_id')} AS id
FROM keys"""
LATEST_ACTIVE_VETS_SQL = f"WITH {VET_TOP_CTE} SELECT vet_id, vet_name FROM vet_active"
INVOICES_WITH_VET_NAMES_SQL = f"""WITH {VET_TOP_CTE}
SELECT i.clinic_id, i.invoice_id, i.client_id, i.vet_id, i.amount_cents, i.invoice_date, va.vet_name
FROM invoices i LEFT JOIN vet_active va ON i.vet_id = va.vet_id"""
INVOICES_WITH_CLINIC_NAMES_SQL = """SELECT i.clinic_id, i.invoice_id, i.client_id, i.vet_id, i.amount_cents,
       i.invoice_date, c.clinic_name
FROM invoices i LEFT JOIN (SELECT clinic_id, max(clinic_name) AS clinic_name FROM clinics GROUP BY clinic_id) c
  ON i.clinic_id = c.clinic_id"""
