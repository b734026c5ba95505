"""Jobs that read and normalise staged exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicshift.operators.entities import clinic_scope
from clinicshift.plans.sql_text import ARCHIVE_SELECT, FEED_SELECT
from clinicshift.sources.exports import load_export
from clinicshift.sources.exports import staged_scan as _staged_scan
from clinicshift.sources.feeds import load_feed, load_feed_with_archive


def read_staged_export(spark: SparkSession, root: str, name: str = "invoices") -> DataFrame:
    """A named staged export, unchanged; an unknown name is an error."""
    return _staged_scan(spark, root, name)


def feed_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Source one's current invoices, already in canonical layout."""
    return load_feed(spark, root, "vet_system_one")


def feed_major_units(spark: SparkSession, root: str) -> DataFrame:
    """Source two's gross amounts in major units, as signed cents."""
    return load_feed(spark, root, "vet_system_two")


def feed_renamed(spark: SparkSession, root: str) -> DataFrame:
    """Source three's ledger with its columns renamed."""
    return load_feed(spark, root, "vet_system_three")


def feed_nested(spark: SparkSession, root: str) -> DataFrame:
    """Source four's nested export, flattened."""
    return load_feed(spark, root, "vet_system_four")


def feed_credit_flag(spark: SparkSession, root: str) -> DataFrame:
    """Source five's absolute cents and credit flag, as signed cents."""
    return load_feed(spark, root, "vet_system_five")


def feed_with_archive(spark: SparkSession, root: str) -> DataFrame:
    """Source one's current invoices followed by its archived ones."""
    return load_feed_with_archive(spark, root)


def payments_of_clinic(spark: SparkSession, root: str, clinic: str = "CLN-0001") -> DataFrame:
    """One tenant's payment rows; the clinic filter reaches the Parquet scan."""
    return clinic_scope(load_export(spark, root, "payments"), clinic)


# DuckDB statements of what the jobs above return.

STAGED_INVOICES_SQL = "SELECT * FROM invoices"
CANONICAL_FEED_SQL = FEED_SELECT["vet_system_one"]
MAJOR_UNITS_FEED_SQL = FEED_SELECT["vet_system_two"]
RENAMED_FEED_SQL = FEED_SELECT["vet_system_three"]
NESTED_FEED_SQL = FEED_SELECT["vet_system_four"]
CREDIT_FLAG_FEED_SQL = FEED_SELECT["vet_system_five"]
FEED_WITH_ARCHIVE_SQL = f"{FEED_SELECT['vet_system_one']} UNION ALL {ARCHIVE_SELECT}"
CLINIC_PAYMENTS_SQL = "SELECT clinic_id, payment_id, invoice_id, amount_cents FROM payments WHERE clinic_id = 'CLN-0001'"
