"""Profiles, inventories, coverage and reconciliation of a migration.

All reports are aggregates: Spark combines them partially on each map task,
so the largest clinic never has to fit in one task.  Dates are ISO text and
are compared as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.functions.identity import packed

MAX_PREVIEW_ROWS = 100
SUMMARY_ROWS = 20


def _count() -> Column:
    return F.count(F.lit(1))


def _signed_sum(column: str = "amount_cents") -> Column:
    return F.coalesce(F.sum(column), F.lit(0).cast("bigint"))


def _daily(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Feed rows summarised per ``keys`` and invoice date.

    Minimum and maximum of text cannot be hash-aggregated, so taking the
    date range over raw rows would sort every row; summarising per day first
    is a hash aggregate, and the range is then taken over at most one row
    per key and day."""
    return feed.groupBy(*keys, "invoice_date").agg(
        _count().alias("row_count"),
        F.sum("amount_cents").alias("amount_cents"),
        F.count_if(F.col("vet_id").isNull()).alias("missing_vet"),
        F.count_if(F.col("vet_id") == F.lit("UNKNOWN")).alias("unknown_vet"),
        F.count_if(F.col("amount_cents") < 0).alias("credit_notes"),
    )


def _rollup(daily: DataFrame) -> list[Column]:
    zero = F.lit(0).cast("bigint")
    return [
        F.coalesce(F.sum("row_count"), zero).alias("row_count"),
        F.coalesce(F.sum("amount_cents"), zero).alias("amount_cents"),
        F.coalesce(F.sum("missing_vet"), zero).alias("missing_vet"),
        F.coalesce(F.sum("unknown_vet"), zero).alias("unknown_vet"),
        F.coalesce(F.sum("credit_notes"), zero).alias("credit_notes"),
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
    ]


def source_profile(feed: DataFrame, label: str) -> DataFrame:
    """Exactly one row for a normalised invoice feed, also when it is empty:
    ``feed, row_count, clinic_count, amount_cents, missing_vet,
    credit_notes, earliest_date, latest_date``.  A missing vet is a null
    ``vet_id``; a credit note has a negative amount."""
    daily = _daily(feed, ["clinic_id"])
    return daily.agg(*_rollup(daily), F.count_distinct("clinic_id").alias("clinic_count")).select(
        F.lit(label).alias("feed"),
        "row_count",
        "clinic_count",
        "amount_cents",
        "missing_vet",
        "credit_notes",
        "earliest_date",
        "latest_date",
    )


def source_profile_by_clinic(feed: DataFrame) -> DataFrame:
    """The feed profile per clinic, plus ``unknown_vet`` (vet ``UNKNOWN``)."""
    daily = _daily(feed, ["clinic_id"])
    return daily.groupBy("clinic_id").agg(*_rollup(daily)).select(
        "clinic_id",
        "row_count",
        "amount_cents",
        "missing_vet",
        "unknown_vet",
        "credit_notes",
        "earliest_date",
        "latest_date",
    )


def entity_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """``entity, clinic_id, row_count, unique_ids`` for every entity and
    clinic with rows; ``unique_ids`` counts distinct non-null IDs."""
    parts = [
        frame.groupBy("clinic_id")
        .agg(_count().alias("row_count"), F.count_distinct(packed(F.col("id"))).alias("unique_ids"))
        .select(F.lit(entity).alias("entity"), "clinic_id", "row_count", "unique_ids")
        for entity, frame in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def invoice_coverage(invoices: DataFrame) -> DataFrame:
    """Per source and clinic: invoices with and without a vet name and
    their date range (taken over per-day summaries, see :func:`_daily`)."""
    daily = invoices.groupBy("source", "clinic_id", "invoice_date").agg(
        _count().alias("n"), F.count_if(F.col("vet_name").isNotNull()).alias("v")
    )
    return daily.groupBy("source", "clinic_id").agg(
        F.sum("n").alias("invoice_count"),
        F.sum("v").alias("with_vet"),
        (F.sum("n") - F.sum("v")).alias("without_vet"),
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
    )


def reconcile_total(invoices: DataFrame) -> DataFrame:
    """One row: the signed grand total, 0 when there are no invoices."""
    return invoices.agg(_signed_sum().alias("amount_cents"))


def reconcile_by_clinic(invoices: DataFrame) -> DataFrame:
    """Signed invoice total per clinic."""
    return invoices.groupBy("clinic_id").agg(F.sum("amount_cents").alias("amount_cents"))


def clinic_totals(invoices: DataFrame) -> DataFrame:
    """Invoice count and signed total per clinic in one aggregate; the
    grand total is their sum."""
    return invoices.groupBy("clinic_id").agg(
        _count().alias("invoice_count"), F.sum("amount_cents").alias("amount_cents")
    )


def reconcile_counts(invoices: DataFrame) -> DataFrame:
    """Invoice count per clinic, vet-less invoices included."""
    return invoices.groupBy("clinic_id").agg(_count().alias("invoice_count"))


def check_preview_rows(rows: int) -> int:
    if not isinstance(rows, int) or isinstance(rows, bool) or rows < 0 or rows > MAX_PREVIEW_ROWS:
        raise ValueError(f"preview rows must be an integer from 0 to {MAX_PREVIEW_ROWS}, got {rows!r}")
    return rows


def invoice_preview(invoices: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` invoices by clinic and source ID (0 to 100).

    Spark plans this as a per-partition top-k followed by one small merge,
    never a global sort of all invoices."""
    check_preview_rows(rows)
    return invoices.orderBy("clinic_id", "source_id").limit(rows)


def inventory_head(inventory: DataFrame, rows: int = SUMMARY_ROWS) -> DataFrame:
    """The first rows of the inventory by entity and clinic."""
    return inventory.orderBy("entity", "clinic_id").limit(rows)


def coverage_head(coverage: DataFrame, rows: int = SUMMARY_ROWS) -> DataFrame:
    """The first rows of invoice coverage by source and clinic."""
    return coverage.orderBy("source", "clinic_id").limit(rows)


def reconcile_payments_by_clinic(payments: DataFrame) -> DataFrame:
    """Payment count and signed payment total per clinic."""
    return payments.groupBy("clinic_id").agg(
        _count().alias("payment_count"), F.sum("amount_cents").alias("amount_cents")
    )


def feed_vs_target(feed: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per clinic, feed rows and cents against migrated rows and cents."""
    fed = feed.groupBy("clinic_id").agg(_count().alias("feed_rows"), F.sum("amount_cents").alias("feed_cents"))
    got = invoices.groupBy("clinic_id").agg(
        _count().alias("target_rows"), F.sum("amount_cents").alias("target_cents")
    )
    zero = F.lit(0).cast("bigint")
    joined = fed.join(got, fed["clinic_id"].eqNullSafe(got["clinic_id"]), "full_outer")
    return joined.select(
        F.coalesce(fed["clinic_id"], got["clinic_id"]).alias("clinic_id"),
        F.coalesce("feed_rows", zero).alias("feed_rows"),
        F.coalesce("target_rows", zero).alias("target_rows"),
        F.coalesce("feed_cents", zero).alias("feed_cents"),
        F.coalesce("target_cents", zero).alias("target_cents"),
    ).withColumn(
        "matches",
        (F.col("feed_rows") == F.col("target_rows")) & (F.col("feed_cents") == F.col("target_cents")),
    )
