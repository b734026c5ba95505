"""The five invoice layouts and their normalisation to invoice input.

Each source system is a declaration: the export table it reads and one
expression per canonical column.  Normalising is a single projection, so
Spark prunes unused source columns and pushes filters on ``clinic_id``
through to the scan.  Rows are never trimmed, deduplicated or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicshift.functions.money import credit_flag_to_cents, major_to_cents
from clinicshift.sources.exports import load_export
from clinicshift.sources.schemas import INVOICE_COLUMNS


@dataclass(frozen=True)
class Feed:
    """An invoice export layout: its table and canonical column expressions."""

    table: str
    columns: Callable[[], dict[str, Column]]

    def normalise(self, frame: DataFrame) -> DataFrame:
        exprs = self.columns()
        return frame.select(*[exprs[name].alias(name) for name in INVOICE_COLUMNS])


def _canonical() -> dict[str, Column]:
    return {name: F.col(name) for name in INVOICE_COLUMNS}


FEEDS: dict[str, Feed] = {
    # Source one: already canonical.
    "vet_system_one": Feed("invoices", _canonical),
    # Source two: gross amounts in major units.
    "vet_system_two": Feed(
        "gross_sales",
        lambda: {
            "clinic_id": F.col("clinic"),
            "invoice_id": F.col("document"),
            "client_id": F.col("owner"),
            "vet_id": F.col("clinician"),
            "amount_cents": major_to_cents(F.col("gross")),
            "invoice_date": F.col("issued"),
        },
    ),
    # Source three: renamed columns, already signed cents.
    "vet_system_three": Feed(
        "ledger",
        lambda: {
            "clinic_id": F.col("site"),
            "invoice_id": F.col("reference"),
            "client_id": F.col("account"),
            "vet_id": F.col("staff"),
            "amount_cents": F.col("minor_units"),
            "invoice_date": F.col("date"),
        },
    ),
    # Source four: nested structs.
    "vet_system_four": Feed(
        "nested_invoices",
        lambda: {
            "clinic_id": F.col("location.id"),
            "invoice_id": F.col("id"),
            "client_id": F.col("customer.id"),
            "vet_id": F.col("vet_id"),
            "amount_cents": F.col("total.cents"),
            "invoice_date": F.col("date"),
        },
    ),
    # Source five: absolute cents plus a credit flag.
    "vet_system_five": Feed(
        "charges",
        lambda: {
            "clinic_id": F.col("branch"),
            "invoice_id": F.col("number"),
            "client_id": F.col("customer"),
            "vet_id": F.col("vet_id"),
            "amount_cents": credit_flag_to_cents(F.col("cents"), F.col("is_credit")),
            "invoice_date": F.col("date"),
        },
    ),
}

ARCHIVE_TABLE = "archived_invoices"


def feed_for(source: str) -> Feed:
    try:
        return FEEDS[source]
    except KeyError:
        raise ValueError(f"unknown source {source!r}; expected one of {', '.join(FEEDS)}") from None


def load_feed(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Normalised invoice input of one source system."""
    feed = feed_for(source)
    return feed.normalise(load_export(spark, root, feed.table))


def load_archive(spark: SparkSession, root: str) -> DataFrame:
    """Source one's historical invoices in canonical column order.  The
    archive lists invoice_id before clinic_id, so columns go by name."""
    return load_export(spark, root, ARCHIVE_TABLE).select(*INVOICE_COLUMNS)


def with_archive(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Current invoices followed by archived ones, matched by column name;
    both kept in full even where an ID occurs in both."""
    return current.unionByName(archive)


def load_feed_with_archive(spark: SparkSession, root: str) -> DataFrame:
    return with_archive(
        load_feed(spark, root, "vet_system_one"), load_archive(spark, root)
    )
