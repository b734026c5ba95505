"""Jobs that validate a migrated batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clinicshift import SOURCES
from clinicshift.operators import findings as fnd
from clinicshift.operators.quality import id_collisions
from clinicshift.plans.batch import migrate
from clinicshift.plans.sql_text import ALL_FINDINGS, BATCH_CTES, DUPLICATE_FINDINGS, MISSING_FINDINGS, ORPHAN_FINDINGS, batch_ctes
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed


def missing_ids(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Rows of the four target tables whose ID is null or blank."""
    tables = migrate(spark, root, source).key_tables()
    return reduce(DataFrame.unionByName, [fnd.missing_ids(frame, entity) for entity, frame in tables.items()])


def duplicate_ids(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Rows of the four target tables whose ID repeats within the entity."""
    tables = migrate(spark, root, source).key_tables()
    bad = fnd.BadKeys.write([fnd.repeated_ids(frame, entity) for entity, frame in tables.items()])
    return reduce(DataFrame.unionByName, [fnd.duplicate_ids(frame, entity, bad) for entity, frame in tables.items()])


def orphan_references(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Pets and invoices without their client, payments without their
    invoice, in the same clinic."""
    tables = migrate(spark, root, source).key_tables()
    checks = [(tables[child], tables[parent], key, child) for child, key, parent in fnd.FOREIGN_KEYS]
    bad = fnd.BadKeys.write([fnd.unresolved_references(*check) for check in checks])
    return reduce(DataFrame.unionByName, [fnd.orphan_references(*check, bad) for check in checks])


def batch_findings(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """All eleven checks of a migrated batch."""
    return fnd.batch_findings(migrate(spark, root, source).key_tables())


def findings_summary(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Finding counts per entity and rule."""
    return fnd.findings_summary(migrate(spark, root, source).key_tables())


def findings_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Finding counts of the five source systems side by side."""
    feeds = {source: load_feed(spark, root, source) for source in SOURCES}
    return fnd.counts_by_source(feeds, *[load_export(spark, root, name) for name in ("owners", "pets", "payments")])


def id_isolation_check(spark: SparkSession, root: str, source: str = "vet_system_one") -> DataFrame:
    """Target IDs shared by more than one (entity, clinic) pair."""
    return id_collisions(migrate(spark, root, source).key_tables())


# DuckDB statements of what the jobs above return.
MISSING_ID_FINDINGS_SQL = f"WITH {BATCH_CTES} {MISSING_FINDINGS}"
DUPLICATE_ID_FINDINGS_SQL = f"WITH {BATCH_CTES} {DUPLICATE_FINDINGS}"
ORPHAN_FINDINGS_SQL = f"WITH {BATCH_CTES} {ORPHAN_FINDINGS}"
BATCH_FINDINGS_SQL = f"WITH {BATCH_CTES} {ALL_FINDINGS}"
FINDINGS_SUMMARY_SQL = f"""WITH {BATCH_CTES}, f AS ({ALL_FINDINGS})
SELECT entity, code, count(*) AS affected_rows FROM f GROUP BY entity, code"""
_EACH_SOURCE = " UNION ALL ".join(f"SELECT * FROM (WITH {batch_ctes(s)} SELECT '{s}' AS source, entity, code FROM ({ALL_FINDINGS}))" for s in SOURCES)
FINDINGS_BY_SOURCE_SQL = f"""SELECT entity, code, {', '.join(f"count(*) FILTER (source = '{s}') AS {s}" for s in SOURCES)}
FROM ({_EACH_SOURCE}) GROUP BY entity, code"""
ID_COLLISIONS_SQL = f"""WITH {BATCH_CTES}, pairs AS (
  SELECT DISTINCT id, clinic_id, entity FROM (
    SELECT id, clinic_id, 'clients' AS entity FROM t_clients UNION ALL SELECT id, clinic_id, 'pets' FROM t_pets
    UNION ALL SELECT id, clinic_id, 'invoices' FROM t_invoices UNION ALL SELECT id, clinic_id, 'payments' FROM t_payments))
SELECT id, count(*) AS pairs FROM pairs GROUP BY id HAVING count(*) > 1"""
