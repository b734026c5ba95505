"""Jobs that check the raw exports before migration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from clinicshift import SOURCES
from clinicshift.operators import quality as q
from clinicshift.operators import vets as v
from clinicshift.operators.similar_names import similar_clients
from clinicshift.plans.sql_text import FEED_SELECT, VET_TOP_CTE, folded_key
from clinicshift.sources.contract import schema_problems
from clinicshift.sources.exports import exact_names, export_path, file_schema, load_export, staged_scan
from clinicshift.sources.feeds import load_archive, load_feed
from clinicshift.sources.schemas import EXPORT_SCHEMAS

SCHEMA_CHECK = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("ok", BooleanType(), True),
        StructField("problems", StringType(), True),
    ]
)


def export_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged export: whether its schema meets the contract and,
    if not, every problem.  Only Parquet footers are read."""
    rows, exact = [], exact_names(spark)
    for name, expected in EXPORT_SCHEMAS.items():
        problem = schema_problems(file_schema(exact, export_path(root, name)), expected, name)
        rows.append((name, problem is None, problem))
    return spark.createDataFrame(rows, SCHEMA_CHECK)


def feed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Normalised invoice rows whose counts differ between the five layouts."""
    return q.feed_agreement([load_feed(spark, root, source) for source in SOURCES])


def archive_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Invoice keys present in both the current and the archived export."""
    return q.archive_overlap(load_export(spark, root, "invoices"), load_archive(spark, root))


_CLINIC_USERS = ("owners", "pets", "invoices", "archived_invoices", "payments")


def clinic_dimension_check(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate, unlisted and excess rows of the clinic reference."""
    exports = [load_export(spark, root, name).select("clinic_id") for name in _CLINIC_USERS]
    return q.clinic_dimension_check(load_export(spark, root, "clinics"), exports)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per export."""
    return q.exact_duplicate_rows({name: staged_scan(spark, root, name) for name in EXPORT_SCHEMAS})


# Source key columns that feed identifiers: (export, column).
_KEY_COLUMNS = (
    ("owners", "client_id"),
    ("pets", "pet_id"),
    ("pets", "client_id"),
    ("invoices", "invoice_id"),
    ("invoices", "client_id"),
    ("payments", "payment_id"),
    ("payments", "invoice_id"),
)


def suspicious_source_keys(spark: SparkSession, root: str) -> DataFrame:
    """Empty key values and key values with leading or trailing white space."""
    frames = {name: load_export(spark, root, name) for name, _ in _KEY_COLUMNS}
    return q.suspicious_source_keys([(name, column, frames[name]) for name, column in _KEY_COLUMNS])


def vet_history_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per vet: history length, ties at the top, retirements and revisions
    that disagree with dates."""
    return v.history_anomalies(load_export(spark, root, "vets"))


def possible_duplicate_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients that a clinic probably registered twice under similar names."""
    return similar_clients(load_export(spark, root, "owners"), load_export(spark, root, "pets"))


def vet_directory_current(spark: SparkSession, root: str) -> DataFrame:
    """Every vet's current version, active or not, with its history length."""
    return v.latest_versions(load_export(spark, root, "vets"))


# DuckDB statements of what the jobs above return.
_FEEDS = " UNION ALL ".join(f"SELECT *, {i} AS feed FROM ({FEED_SELECT[s]})" for i, s in enumerate(SOURCES))
FEED_DISAGREEMENTS_SQL = f"""WITH tagged AS ({_FEEDS}),
counts AS (
  SELECT clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date,
         count(*) FILTER (WHERE feed = 0) AS n_one, count(*) FILTER (WHERE feed = 1) AS n_two,
         count(*) FILTER (WHERE feed = 2) AS n_three, count(*) FILTER (WHERE feed = 3) AS n_four,
         count(*) FILTER (WHERE feed = 4) AS n_five
  FROM tagged GROUP BY ALL)
SELECT * FROM counts WHERE NOT (n_one = n_two AND n_one = n_three AND n_one = n_four AND n_one = n_five)"""
ARCHIVE_OVERLAP_SQL = """WITH cur AS (SELECT clinic_id, invoice_id, count(*) AS current_rows FROM invoices GROUP BY ALL),
arc AS (SELECT clinic_id, invoice_id, count(*) AS archived_rows FROM archived_invoices GROUP BY ALL)
SELECT cur.clinic_id, cur.invoice_id, current_rows, archived_rows
FROM cur JOIN arc ON cur.clinic_id = arc.clinic_id AND cur.invoice_id = arc.invoice_id"""
CLINIC_DIMENSION_PROBLEMS_SQL = """WITH used AS (
  SELECT clinic_id, count(*) AS rows FROM (
    SELECT clinic_id FROM owners UNION ALL SELECT clinic_id FROM pets UNION ALL SELECT clinic_id FROM invoices
    UNION ALL SELECT clinic_id FROM archived_invoices UNION ALL SELECT clinic_id FROM payments) GROUP BY clinic_id)
SELECT 'duplicate' AS problem, clinic_id, count(*) AS rows FROM clinics GROUP BY clinic_id HAVING count(*) > 1
UNION ALL
SELECT 'unlisted', clinic_id, rows FROM used
WHERE NOT EXISTS (SELECT 1 FROM clinics c WHERE c.clinic_id IS NOT DISTINCT FROM used.clinic_id)
UNION ALL
SELECT 'too_many', NULL, count(*) FROM clinics HAVING count(*) > 200"""
EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in EXPORT_SCHEMAS
)
# Leading or trailing character with the Unicode White_Space property.
_EDGE = "'^[\\x{9}-\\x{D}\\x{85}\\p{Z}]|[\\x{9}-\\x{D}\\x{85}\\p{Z}]$'"
SUSPICIOUS_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, clinic_id, {c} AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} = '' OR regexp_matches({c}, {_EDGE}) GROUP BY clinic_id, {c}"
    for t, c in _KEY_COLUMNS
)
VET_HISTORY_ANOMALIES_SQL = f"""WITH {VET_TOP_CTE},
flags AS (
  SELECT v.vet_id,
         count(*) AS versions,
         count(*) FILTER (WHERE v.updated_at IS NOT DISTINCT FROM t.updated_at AND v.revision IS NOT DISTINCT FROM t.revision) > 1 AS top_tie,
         coalesce(bool_or(v.active), false)
           AND NOT coalesce(bool_or(v.active) FILTER (WHERE v.updated_at IS NOT DISTINCT FROM t.updated_at
                                                       AND v.revision IS NOT DISTINCT FROM t.revision), false) AS retired
  FROM vets v JOIN vet_top t ON v.vet_id = t.vet_id GROUP BY v.vet_id),
conflicts AS (
  SELECT DISTINCT a.vet_id FROM vets a JOIN vets b ON a.vet_id = b.vet_id
  WHERE a.updated_at IS NOT NULL AND b.updated_at IS NOT NULL AND a.updated_at > b.updated_at AND a.revision < b.revision)
SELECT f.vet_id, f.versions, f.top_tie, f.retired, c.vet_id IS NOT NULL AS revision_conflict
FROM flags f LEFT JOIN conflicts c ON f.vet_id = c.vet_id"""
VET_DIRECTORY_CURRENT_SQL = f"WITH {VET_TOP_CTE} SELECT vet_id, name, active, updated_at, revision, versions FROM vet_top"


def invoice_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Current invoice keys re-exported with a different client, vet,
    amount or date."""
    compared = ["client_id", "vet_id", "amount_cents", "invoice_date"]
    return q.conflicting_keys(load_export(spark, root, "invoices"), ["clinic_id", "invoice_id"], compared)


def pet_orphan_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why pets fail to resolve their owner: near-miss keys, owners only in
    another clinic, or no such owner at all."""
    return q.orphan_causes(load_export(spark, root, "pets"), load_export(spark, root, "owners"), "client_id", "client_id")


INVOICE_KEY_CONFLICTS_SQL = """WITH v AS (
  SELECT clinic_id, invoice_id, client_id, vet_id, amount_cents, invoice_date, count(*) AS n
  FROM invoices GROUP BY ALL)
SELECT clinic_id, invoice_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       count(DISTINCT coalesce(client_id, chr(0) || 'null')) AS client_id_values,
       count(DISTINCT coalesce(vet_id, chr(0) || 'null')) AS vet_id_values,
       count(DISTINCT coalesce(CAST(amount_cents AS VARCHAR), chr(0) || 'null')) AS amount_cents_values,
       count(DISTINCT coalesce(invoice_date, chr(0) || 'null')) AS invoice_date_values
FROM v GROUP BY clinic_id, invoice_id HAVING count(*) > 1"""


def _orphan_causes_sql(child: str) -> str:
    return f"""WITH orphans AS (
  SELECT c.clinic_id, c.client_id FROM {child} c
  WHERE NOT EXISTS (SELECT 1 FROM owners o WHERE o.clinic_id = c.clinic_id AND o.client_id = c.client_id))
SELECT clinic_id,
       CASE WHEN EXISTS (SELECT 1 FROM owners o WHERE o.clinic_id = orphans.clinic_id
                           AND {folded_key('o.client_id')} = {folded_key('orphans.client_id')}) THEN 'near_miss'
            WHEN EXISTS (SELECT 1 FROM owners o WHERE o.client_id = orphans.client_id) THEN 'other_clinic'
            ELSE 'absent' END AS cause,
       count(*) AS rows
FROM orphans GROUP BY ALL"""


PET_ORPHAN_CAUSES_SQL = _orphan_causes_sql("pets")


def invoice_orphan_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why current invoices fail to resolve their client: near-miss keys,
    clients only in another clinic, or no such client at all."""
    return q.orphan_causes(
        load_export(spark, root, "invoices"), load_export(spark, root, "owners"), "client_id", "client_id"
    )


INVOICE_ORPHAN_CAUSES_SQL = _orphan_causes_sql("invoices")


def payment_orphan_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why payments fail to resolve their invoice among current invoices:
    the invoice is archived, the key is a near miss, the invoice exists only
    in another clinic, or it is absent."""
    return q.orphan_causes(
        load_export(spark, root, "payments"),
        load_export(spark, root, "invoices"),
        "invoice_id",
        "invoice_id",
        archived=load_export(spark, root, "archived_invoices"),
    )


PAYMENT_ORPHAN_CAUSES_SQL = f"""WITH orphans AS (
  SELECT p.clinic_id, p.invoice_id FROM payments p
  WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.clinic_id = p.clinic_id AND i.invoice_id = p.invoice_id))
SELECT clinic_id,
       CASE WHEN EXISTS (SELECT 1 FROM archived_invoices a WHERE a.clinic_id = orphans.clinic_id
                           AND a.invoice_id = orphans.invoice_id) THEN 'archived'
            WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.clinic_id = orphans.clinic_id
                           AND {folded_key('i.invoice_id')} = {folded_key('orphans.invoice_id')}) THEN 'near_miss'
            WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = orphans.invoice_id) THEN 'other_clinic'
            ELSE 'absent' END AS cause,
       count(*) AS rows
FROM orphans GROUP BY ALL"""


# Columns a migration cannot do without, per export: clinic, own ID and
# referenced IDs, struct values and their fields, amounts, and the vet
# directory's key and revision.
REQUIRED_VALUES = {
    "invoices": ["clinic_id", "invoice_id", "client_id", "amount_cents"],
    "archived_invoices": ["clinic_id", "invoice_id", "client_id", "amount_cents"],
    "gross_sales": ["clinic", "document", "owner", "gross"],
    "ledger": ["site", "reference", "account", "minor_units"],
    "nested_invoices": ["location", "location.id", "id", "customer", "customer.id", "total", "total.cents"],
    "charges": ["branch", "number", "customer", "cents"],
    "owners": ["clinic_id", "client_id"],
    "pets": ["clinic_id", "pet_id", "client_id"],
    "payments": ["clinic_id", "payment_id", "invoice_id", "amount_cents"],
    "vets": ["vet_id", "revision"],
    "clinics": ["clinic_id"],
}


def required_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and null rows of every column the migration requires, per
    export: a null there makes identifier hashing or money mapping fail, so
    this is checked before a run."""
    parts = [
        q.null_counts(load_export(spark, root, table), table, columns) for table, columns in REQUIRED_VALUES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


REQUIRED_VALUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows FROM {table}"
    for table, columns in REQUIRED_VALUES.items()
    for column in columns
)
