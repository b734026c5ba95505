"""Business reports over a migrated batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicshift.operators import accounts as acc
from clinicshift.operators import analytics as an
from clinicshift.operators.enrich import enrich_vet_as_of
from clinicshift.operators.findings import findings_per_clinic
from clinicshift.plans.batch import migrate
from clinicshift.plans.migration import migrate_invoices, migrate_payments
from clinicshift.plans.sql_text import ALL_FINDINGS, ARCHIVE_SELECT, BATCH_CTES, FEED_SELECT, target_invoices
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_archive, load_feed


def invoice_settlement(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Invoiced against paid cents per migrated invoice ID."""
    return an.invoice_settlement(migrate_invoices(spark, root, source), migrate_payments(spark, root, source))


def clinic_month_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced against paid cents per clinic and month of source one."""
    return acc.month_settlement(load_feed(spark, root, "vet_system_one"), load_export(spark, root, "payments"))


def client_open_items(spark: SparkSession, root: str) -> DataFrame:
    """What each client still owes once payments and credit notes have paid
    the oldest invoices first."""
    return acc.open_items(load_feed(spark, root, "vet_system_one"), load_export(spark, root, "payments"))


def invoice_totals_cube(spark: SparkSession, root: str) -> DataFrame:
    """Invoice counts and totals by clinic, month and vet with all subtotals."""
    return acc.totals_cube(load_feed(spark, root, "vet_system_one"))


def vet_at_invoice_date(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with the vet's name as the directory stood on their date."""
    return enrich_vet_as_of(load_feed(spark, root, "vet_system_one"), load_export(spark, root, "vets"))


def clinic_scorecard(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """One migration status line per listed clinic."""
    batch = migrate(spark, root, source)
    return an.clinic_scorecard(
        load_export(spark, root, "clinics"), batch.invoices, batch.payments, findings_per_clinic(batch.key_tables())
    )


def monthly_totals_by_clinic(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Migrated invoice count and signed total per clinic and month."""
    return an.monthly_totals(migrate_invoices(spark, root, source))


def vet_workload(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Migrated invoice volume per clinic and vet name."""
    return an.vet_workload(migrate_invoices(spark, root, source))


def top_clients_by_spend(spark: SparkSession, root: str, k: int = 5, source: str = "vet_system_one") -> DataFrame:
    """The highest-spending clients of every clinic."""
    return an.top_clients(migrate_invoices(spark, root, source), k)


def approx_clients_per_clinic(spark: SparkSession, root: str) -> DataFrame:
    """Cheap estimate of distinct clients per clinic."""
    return an.approx_distinct_clients(load_export(spark, root, "owners"))


def approx_amount_quantiles(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Approximate median, p90 and p99 of migrated amounts per clinic."""
    return an.approx_amount_quantiles(migrate_invoices(spark, root, source))


def payment_orphans_by_archive(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved payments split into archive-resolvable and true orphans."""
    return an.payment_orphans_by_archive(
        migrate_payments(spark, root),
        migrate(spark, root).invoice_keys,
        migrate(spark, root, transform_invoices=lambda _: load_archive(spark, root)).invoice_keys,
    )


# DuckDB statements of what the jobs above return.
INVOICE_SETTLEMENT_SQL = f"""WITH {BATCH_CTES},
billed AS (SELECT clinic_id, id, count(*) AS invoice_rows, CAST(sum(amount_cents) AS BIGINT) AS invoiced_cents
           FROM t_invoices GROUP BY clinic_id, id),
paid AS (SELECT clinic_id, invoice_id AS id, count(*) AS payment_count, CAST(sum(amount_cents) AS BIGINT) AS paid_cents
         FROM t_payments GROUP BY clinic_id, invoice_id)
SELECT b.clinic_id, b.id, b.invoice_rows, b.invoiced_cents, coalesce(p.payment_count, 0) AS payment_count,
       coalesce(p.paid_cents, 0) AS paid_cents, b.invoiced_cents - coalesce(p.paid_cents, 0) AS outstanding_cents
FROM billed b LEFT JOIN paid p ON b.clinic_id = p.clinic_id AND b.id = p.id"""
CLINIC_SCORECARD_SQL = f"""WITH {BATCH_CTES}, f AS ({ALL_FINDINGS}),
inv AS (SELECT clinic_id, count(*) AS n, CAST(sum(amount_cents) AS BIGINT) AS c, count(vet_name) AS v
        FROM t_invoices GROUP BY clinic_id),
pay AS (SELECT clinic_id, count(*) AS n FROM t_payments GROUP BY clinic_id),
fnd AS (SELECT clinic_id, count(*) AS n FROM f GROUP BY clinic_id)
SELECT k.clinic_id, k.clinic_name, coalesce(inv.n, 0) AS invoice_count, coalesce(inv.c, 0) AS amount_cents,
       coalesce(inv.v, 0) AS with_vet, coalesce(pay.n, 0) AS payment_count, coalesce(fnd.n, 0) AS finding_count
FROM clinics k LEFT JOIN inv ON k.clinic_id = inv.clinic_id LEFT JOIN pay ON k.clinic_id = pay.clinic_id
LEFT JOIN fnd ON k.clinic_id = fnd.clinic_id"""
MONTHLY_TOTALS_SQL = f"""WITH {BATCH_CTES}
SELECT clinic_id, substr(invoice_date, 1, 7) AS month, count(*) AS invoice_count,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM t_invoices GROUP BY clinic_id, substr(invoice_date, 1, 7)"""
VET_WORKLOAD_SQL = f"""WITH {BATCH_CTES}
SELECT clinic_id, vet_name, count(*) AS invoice_count, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM t_invoices GROUP BY clinic_id, vet_name"""
TOP_CLIENTS_SQL = f"""WITH {BATCH_CTES},
spend AS (SELECT clinic_id, client_id, CAST(sum(amount_cents) AS BIGINT) AS amount_cents, count(*) AS invoice_count
          FROM t_invoices GROUP BY clinic_id, client_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY clinic_id ORDER BY amount_cents DESC, client_id) AS INTEGER) AS rank
           FROM spend)
SELECT clinic_id, rank, client_id, amount_cents, invoice_count FROM ranked WHERE rank <= 5"""
PAYMENT_ORPHANS_BY_ARCHIVE_SQL = f"""WITH {BATCH_CTES},
t_all AS ({target_invoices('vet_system_one', FEED_SELECT['vet_system_one'] + ' UNION ALL ' + ARCHIVE_SELECT)}),
unresolved AS (SELECT p.* FROM t_payments p
               WHERE NOT EXISTS (SELECT 1 FROM t_invoices i WHERE i.id = p.invoice_id AND i.clinic_id = p.clinic_id))
SELECT clinic_id, count(*) AS unresolved,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t_all a WHERE a.id = u.invoice_id AND a.clinic_id = u.clinic_id)) AS archived,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t_all a WHERE a.id = u.invoice_id AND a.clinic_id = u.clinic_id)) AS orphaned
FROM unresolved u GROUP BY clinic_id"""

MONTH_SETTLEMENT_SQL = """WITH totals AS (
  SELECT clinic_id, substr(invoice_date, 1, 7) AS month, count(*) AS invoice_count, CAST(sum(amount_cents) AS BIGINT) AS invoiced_cents
  FROM invoices GROUP BY ALL),
months AS (SELECT clinic_id, invoice_id, min(substr(invoice_date, 1, 7)) AS month FROM invoices GROUP BY ALL),
paid AS (
  SELECT p.clinic_id, m.month, count(*) AS payment_count, CAST(sum(p.amount_cents) AS BIGINT) AS paid_cents
  FROM payments p JOIN months m ON m.clinic_id = p.clinic_id AND m.invoice_id = p.invoice_id GROUP BY ALL)
SELECT t.clinic_id, t.month, invoice_count, invoiced_cents, coalesce(payment_count, 0) AS payment_count, coalesce(paid_cents, 0) AS paid_cents,
       invoiced_cents - coalesce(paid_cents, 0) AS outstanding_cents,
       CAST(coalesce(paid_cents, 0) AS DOUBLE) / nullif(invoiced_cents, 0) AS settled_share
FROM totals t LEFT JOIN paid p ON p.clinic_id = t.clinic_id AND p.month IS NOT DISTINCT FROM t.month"""

OPEN_ITEMS_SQL = """WITH items AS (
  SELECT clinic_id, client_id, invoice_id, CAST(sum(amount_cents) AS BIGINT) AS cents, min(invoice_date) AS day FROM invoices GROUP BY ALL),
payers AS (SELECT clinic_id, invoice_id, min(client_id) AS client_id FROM items GROUP BY ALL),
credits AS (
  SELECT clinic_id, client_id, CAST(sum(cents) AS BIGINT) AS credit FROM (
    SELECT p.clinic_id, o.client_id, p.amount_cents AS cents FROM payments p JOIN payers o USING (clinic_id, invoice_id)
    UNION ALL SELECT clinic_id, client_id, -cents FROM items WHERE cents < 0) GROUP BY ALL),
clients AS (
  SELECT i.clinic_id, i.client_id, coalesce(any_value(c.credit), 0) AS credit, CAST(coalesce(sum(i.cents) FILTER (i.cents > 0), 0) AS BIGINT) AS due
  FROM items i LEFT JOIN credits c USING (clinic_id, client_id) GROUP BY ALL),
running AS (
  SELECT i.*, greatest(c.credit, 0) AS credit, CAST(sum(i.cents) OVER (PARTITION BY i.clinic_id, i.client_id ORDER BY i.day NULLS LAST, i.invoice_id) AS BIGINT) AS upto
  FROM items i JOIN clients c USING (clinic_id, client_id) WHERE i.cents > 0)
SELECT clinic_id, client_id, invoice_id, day AS invoice_date, cents AS item_cents, least(cents, upto - credit) AS open_cents
FROM running WHERE upto > credit
UNION ALL SELECT clinic_id, client_id, NULL, NULL, NULL, CASE WHEN credit < 0 THEN -credit ELSE due - credit END
FROM clients WHERE credit < 0 OR credit > due"""

TOTALS_CUBE_SQL = """SELECT grouping(clinic_id) = 0 AS by_clinic, grouping(month) = 0 AS by_month, grouping(vet_id) = 0 AS by_vet,
       clinic_id, month, vet_id, count(*) AS invoice_count, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS amount_cents
FROM (SELECT clinic_id, substr(invoice_date, 1, 7) AS month, vet_id, amount_cents FROM invoices) GROUP BY CUBE (clinic_id, month, vet_id)"""

VET_AT_INVOICE_DATE_SQL = """WITH numbered AS (SELECT *, row_number() OVER () AS n FROM invoices),
versions AS (
  SELECT i.n, v.name, v.active, v.revision, row_number() OVER (
    PARTITION BY i.n ORDER BY v.updated_at DESC NULLS LAST, v.revision DESC, v.active DESC NULLS LAST, v.name DESC NULLS LAST) AS place
  FROM numbered i JOIN vets v ON v.vet_id = i.vet_id AND i.invoice_date IS NOT NULL AND (v.updated_at IS NULL OR v.updated_at <= i.invoice_date))
SELECT i.clinic_id, i.invoice_id, i.client_id, i.vet_id, i.amount_cents, i.invoice_date, CASE WHEN v.active THEN v.name END AS vet_name, v.revision
FROM numbered i LEFT JOIN versions v ON v.n = i.n AND v.place = 1"""
