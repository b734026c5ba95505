"""Jobs that publish migrated tables.

Each job writes under a folder passed by the caller or, by default, a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicshift.operators.findings import bad_keys
from clinicshift.plans.batch import migrate
from clinicshift.plans.migration import migrate_invoices
from clinicshift.plans.sql_text import ALL_FINDINGS, BATCH_CTES
from clinicshift.sinks import publish as pub
from clinicshift.sinks.quarantine import publish_consistent
from clinicshift.sinks.scratch import fresh_folder


def publish_clinic_table(
    spark: SparkSession,
    root: str,
    clinics: tuple[str, ...] = ("007", "CLN-0001"),
    out: str | None = None,
    source: str = "vet_system_one",
) -> DataFrame:
    """Publish the migrated invoices of each clinic in turn into one
    clinic-partitioned folder and return the folder's contents."""
    out = out or fresh_folder(spark, "invoices")
    invoices = migrate_invoices(spark, root, source)
    for clinic in clinics:
        pub.publish_clinic_table(invoices, clinic, out)
    return pub.read_published(spark, out, "invoices")


def publish_clinic_batch(
    spark: SparkSession,
    root: str,
    clinic: str = "CLN-0001",
    out_root: str | None = None,
    source: str = "vet_system_one",
) -> DataFrame:
    """Replace one clinic's partition in each of the four target tables;
    returns the rows written per entity."""
    if not clinic:
        raise ValueError("clinic ID must not be empty")
    out_root = out_root or fresh_folder(spark, "batch")
    written = pub.publish_batch(migrate(spark, root, source).tables(), clinic, out_root)
    return pub.publish_result(spark, written)


def publish_all_clinics(
    spark: SparkSession, root: str, out_root: str | None = None, source: str = "vet_system_one"
) -> DataFrame:
    """Publish every clinic of the four target tables in one run; returns
    the rows written per entity and clinic."""
    out_root = out_root or fresh_folder(spark, "batch")
    return pub.publish_all_clinics(migrate(spark, root, source).tables(), out_root)


def published_readback_check(
    spark: SparkSession, root: str, out_root: str | None = None, source: str = "vet_system_one"
) -> DataFrame:
    """Publish all clinics into a fresh root, read every table back with its
    declared schema and reconcile rows and cents per entity and clinic."""
    out_root = out_root or fresh_folder(spark, "batch")
    tables = migrate(spark, root, source).tables()
    pub.publish_all_clinics(tables, out_root)
    zero = F.lit(0).cast("bigint")
    parts = []
    for entity, frame in tables.items():
        cents = "amount_cents" in frame.columns

        def totals(df: DataFrame, rows: str, money: str) -> DataFrame:
            amount = F.sum("amount_cents") if cents else F.lit(None).cast("bigint")
            return df.groupBy("clinic_id").agg(F.count(F.lit(1)).alias(rows), amount.alias(money))

        expected = totals(frame, "expected_rows", "expected_cents")
        published = totals(pub.read_published(spark, f"{out_root}/{entity}", entity), "published_rows", "published_cents")
        parts.append(
            expected.join(published, "clinic_id", "full_outer").select(
                F.lit(entity).alias("entity"),
                "clinic_id",
                F.coalesce("expected_rows", zero).alias("expected_rows"),
                F.coalesce("published_rows", zero).alias("published_rows"),
                (F.coalesce("expected_cents", zero) if cents else F.col("expected_cents")).alias("expected_cents"),
                (F.coalesce("published_cents", zero) if cents else F.col("published_cents")).alias("published_cents"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def publish_with_quarantine(
    spark: SparkSession, root: str, out_root: str | None = None, quarantine: str | None = None, source: str = "vet_system_one"
) -> DataFrame:
    """Publish the migrated rows that pass every check and whose references are
    published too, and set the others aside with their reasons; returns the rows
    published and held back per entity and clinic."""
    batch = migrate(spark, root, source)
    out_root = out_root or fresh_folder(spark, "consistent")
    quarantine = quarantine or fresh_folder(spark, "quarantine")
    return publish_consistent(batch.tables(), bad_keys(batch.key_tables()), out_root, quarantine)


def audit_export(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    files: int = pub.DEFAULT_AUDIT_FILES,
    source: str = "vet_system_one",
) -> DataFrame:
    """Write a one-time snapshot of all migrated invoices and return it as
    read back; writing to an existing path fails."""
    path = path or fresh_folder(spark, "audit")
    pub.audit_export(migrate_invoices(spark, root, source), path, files)
    return spark.read.schema(pub.TARGET_SCHEMAS["invoices"]).parquet(path)


# DuckDB statements of what the jobs above return.
PUBLISHED_TWO_CLINICS_SQL = f"WITH {BATCH_CTES} SELECT * FROM t_invoices WHERE clinic_id IN ('007', 'CLN-0001')"
_ROWS_PER_ENTITY = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, clinic_id, count(*) AS rows_written FROM t_{e} GROUP BY clinic_id"
    for e in ("clients", "pets", "invoices", "payments")
)
CLINIC_BATCH_ROWS_SQL = f"""WITH {BATCH_CTES}, r AS ({_ROWS_PER_ENTITY}),
e AS (SELECT * FROM (VALUES ('clients'), ('pets'), ('invoices'), ('payments')) v(entity))
SELECT e.entity, 'CLN-0001' AS clinic_id, coalesce(r.rows_written, 0) AS rows_written
FROM e LEFT JOIN r ON r.entity = e.entity AND r.clinic_id = 'CLN-0001'"""
ALL_CLINICS_ROWS_SQL = f"WITH {BATCH_CTES} {_ROWS_PER_ENTITY}"
_READBACK = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, clinic_id, count(*) AS expected_rows, count(*) AS published_rows, "
    f"{'CAST(sum(amount_cents) AS BIGINT)' if e in ('invoices', 'payments') else 'CAST(NULL AS BIGINT)'} AS expected_cents, "
    f"{'CAST(sum(amount_cents) AS BIGINT)' if e in ('invoices', 'payments') else 'CAST(NULL AS BIGINT)'} AS published_cents "
    f"FROM t_{e} GROUP BY clinic_id"
    for e in ("clients", "pets", "invoices", "payments")
)
PUBLISHED_READBACK_SQL = f"WITH {BATCH_CTES} {_READBACK}"
AUDIT_SNAPSHOT_SQL = f"WITH {BATCH_CTES} SELECT * FROM t_invoices"

# A row is known by its entity, clinic and ID: rows that share an ID are all invalid.
CONSISTENT_ROWS_SQL = f"""WITH {BATCH_CTES}, bad AS (SELECT DISTINCT entity, clinic_id, record_id AS id FROM ({ALL_FINDINGS})),
rows_of AS (
  SELECT 'clients' AS entity, clinic_id, id, NULL AS parent, NULL AS parent_id FROM t_clients
  UNION ALL SELECT 'pets', clinic_id, id, 'clients', client_id FROM t_pets
  UNION ALL SELECT 'invoices', clinic_id, id, 'clients', client_id FROM t_invoices
  UNION ALL SELECT 'payments', clinic_id, id, 'invoices', invoice_id FROM t_payments),
judged AS (SELECT r.*, b.id IS NOT NULL AS invalid FROM rows_of r LEFT JOIN bad b USING (entity, clinic_id, id)),
held_clients AS (SELECT DISTINCT clinic_id, id FROM judged WHERE entity = 'clients' AND invalid),
held_invoices AS (
  SELECT DISTINCT clinic_id, id FROM judged WHERE entity = 'invoices'
    AND (invalid OR (clinic_id, parent_id) IN (SELECT (clinic_id, id) FROM held_clients))),
states AS (
  SELECT entity, clinic_id, invalid, NOT invalid AND (
      (parent = 'clients' AND EXISTS (SELECT 1 FROM held_clients h WHERE h.clinic_id = j.clinic_id AND h.id = j.parent_id))
   OR (parent = 'invoices' AND EXISTS (SELECT 1 FROM held_invoices h WHERE h.clinic_id = j.clinic_id AND h.id = j.parent_id))) IS TRUE AS waits
  FROM judged j)
SELECT entity, clinic_id, count(*) AS migrated_rows, count(*) FILTER (NOT invalid AND NOT waits) AS published_rows,
       count(*) FILTER (invalid) AS invalid_rows, count(*) FILTER (waits) AS dependent_rows
FROM states GROUP BY entity, clinic_id"""
