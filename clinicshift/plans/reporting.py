"""Jobs that profile, report on and reconcile a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicshift.operators import reports as rep
from clinicshift.plans.batch import migrate
from clinicshift.plans.migration import migrate_invoices
from clinicshift.plans.sql_text import BATCH_CTES
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed


def source_profile(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """One profile row of a source's raw invoice feed before migration."""
    return rep.source_profile(load_feed(spark, root, source), source)


def source_profile_by_clinic(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """The raw feed profile per clinic."""
    return rep.source_profile_by_clinic(load_feed(spark, root, source))


def entity_inventory(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Rows and distinct IDs per entity and clinic of a migrated batch."""
    return rep.entity_inventory(migrate(spark, root, source).key_tables())


def invoice_coverage(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Vet-name coverage and date range per source and clinic."""
    return rep.invoice_coverage(migrate_invoices(spark, root, source))


def reconcile_total(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Signed grand total of migrated invoices."""
    return rep.reconcile_total(migrate_invoices(spark, root, source))


def reconcile_by_clinic(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Signed migrated invoice total per clinic."""
    return rep.reconcile_by_clinic(migrate_invoices(spark, root, source))


def reconcile_counts(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Migrated invoice count per clinic."""
    return rep.reconcile_counts(migrate_invoices(spark, root, source))


def invoice_preview(spark: SparkSession, root: str, rows: int = 10, source: str = "vet_system_one") -> DataFrame:
    """The first migrated invoices by clinic and source ID."""
    rep.check_preview_rows(rows)
    return rep.invoice_preview(migrate_invoices(spark, root, source), rows)


def inventory_head(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """The first twenty inventory rows by entity and clinic."""
    return rep.inventory_head(entity_inventory(spark, root, source))


def coverage_head(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """The first twenty coverage rows by source and clinic."""
    return rep.coverage_head(invoice_coverage(spark, root, source))


def feed_vs_target_reconciliation(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Per clinic, proof that migration kept every invoice and cent."""
    return rep.feed_vs_target(load_feed(spark, root, source), migrate_invoices(spark, root, source))


def reconcile_payments_by_clinic(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and signed total per clinic.  Mapping payments never
    changes clinic or amount, so the export is aggregated directly and the
    identifiers are never computed."""
    return rep.reconcile_payments_by_clinic(load_export(spark, root, "payments"))


# DuckDB statements of what the jobs above return.
_PROFILE = """count(*) AS row_count, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents,
       count(*) FILTER (WHERE vet_id IS NULL) AS missing_vet"""
SOURCE_PROFILE_SQL = f"""SELECT 'vet_system_one' AS feed, count(*) AS row_count, count(DISTINCT clinic_id) AS clinic_count,
       CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents,
       count(*) FILTER (WHERE vet_id IS NULL) AS missing_vet, count(*) FILTER (WHERE amount_cents < 0) AS credit_notes,
       min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date
FROM invoices"""
SOURCE_PROFILE_BY_CLINIC_SQL = f"""SELECT clinic_id, {_PROFILE},
       count(*) FILTER (WHERE vet_id = 'UNKNOWN') AS unknown_vet, count(*) FILTER (WHERE amount_cents < 0) AS credit_notes,
       min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date
FROM invoices GROUP BY clinic_id"""
_INVENTORY = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, clinic_id, count(*) AS row_count, count(DISTINCT id) AS unique_ids FROM t_{e} GROUP BY clinic_id"
    for e in ("clients", "pets", "invoices", "payments")
)
ENTITY_INVENTORY_SQL = f"WITH {BATCH_CTES} {_INVENTORY}"
_COVERAGE = """SELECT source, clinic_id, count(*) AS invoice_count, count(vet_name) AS with_vet,
       count(*) FILTER (WHERE vet_name IS NULL) AS without_vet, min(invoice_date) AS earliest_date,
       max(invoice_date) AS latest_date
FROM t_invoices GROUP BY source, clinic_id"""
INVOICE_COVERAGE_SQL = f"WITH {BATCH_CTES} {_COVERAGE}"
GRAND_TOTAL_SQL = f"WITH {BATCH_CTES} SELECT CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents FROM t_invoices"
TOTAL_BY_CLINIC_SQL = (
    f"WITH {BATCH_CTES} SELECT clinic_id, CAST(sum(amount_cents) AS BIGINT) AS amount_cents FROM t_invoices GROUP BY clinic_id"
)
COUNT_BY_CLINIC_SQL = f"WITH {BATCH_CTES} SELECT clinic_id, count(*) AS invoice_count FROM t_invoices GROUP BY clinic_id"
INVENTORY_HEAD_SQL = f"WITH {BATCH_CTES}, inv AS ({_INVENTORY}) SELECT * FROM inv ORDER BY entity, clinic_id LIMIT 20"
COVERAGE_HEAD_SQL = f"WITH {BATCH_CTES}, cov AS ({_COVERAGE}) SELECT * FROM cov ORDER BY source, clinic_id LIMIT 20"
FEED_VS_TARGET_SQL = f"""WITH {BATCH_CTES},
fed AS (SELECT clinic_id, count(*) AS n, CAST(sum(amount_cents) AS BIGINT) AS c FROM invoices GROUP BY clinic_id),
got AS (SELECT clinic_id, count(*) AS n, CAST(sum(amount_cents) AS BIGINT) AS c FROM t_invoices GROUP BY clinic_id)
SELECT coalesce(fed.clinic_id, got.clinic_id) AS clinic_id, coalesce(fed.n, 0) AS feed_rows,
       coalesce(got.n, 0) AS target_rows, coalesce(fed.c, 0) AS feed_cents, coalesce(got.c, 0) AS target_cents,
       coalesce(fed.n, 0) = coalesce(got.n, 0) AND coalesce(fed.c, 0) = coalesce(got.c, 0) AS matches
FROM fed FULL OUTER JOIN got ON fed.clinic_id IS NOT DISTINCT FROM got.clinic_id"""
PAYMENTS_BY_CLINIC_SQL = """SELECT clinic_id, count(*) AS payment_count, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM payments GROUP BY clinic_id"""
