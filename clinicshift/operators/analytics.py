"""Business reports over migrated invoices and payments.

Raw rows are aggregated to their report keys before any join, so joins only
ever see one row per key and a hot clinic, client or invoice cannot skew
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _zero():
    return F.lit(0).cast("bigint")


def invoice_settlement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per migrated invoice ID and clinic: invoiced rows and cents against
    the payments that reference it in the same clinic."""
    billed = invoices.groupBy("clinic_id", "id").agg(
        F.count(F.lit(1)).alias("invoice_rows"), F.sum("amount_cents").alias("invoiced_cents")
    )
    paid = payments.groupBy("clinic_id", F.col("invoice_id").alias("id")).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount_cents").alias("paid_cents")
    )
    return (
        billed.join(paid, ["clinic_id", "id"], "left")
        .select(
            "clinic_id",
            "id",
            "invoice_rows",
            "invoiced_cents",
            F.coalesce("payment_count", _zero()).alias("payment_count"),
            F.coalesce("paid_cents", _zero()).alias("paid_cents"),
        )
        .withColumn("outstanding_cents", F.col("invoiced_cents") - F.col("paid_cents"))
    )


def clinic_scorecard(
    clinics: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    findings_per_clinic: DataFrame,
) -> DataFrame:
    """One status line per listed clinic: invoice volume and total, invoices
    with a vet name, payments and findings; zeros for clinics without data."""
    inv = invoices.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount_cents").alias("amount_cents"),
        F.count_if(F.col("vet_name").isNotNull()).alias("with_vet"),
    )
    pay = payments.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("payment_count"))
    fnd = findings_per_clinic
    return (
        clinics.join(inv, "clinic_id", "left")
        .join(pay, "clinic_id", "left")
        .join(fnd, "clinic_id", "left")
        .select(
            "clinic_id",
            "clinic_name",
            F.coalesce("invoice_count", _zero()).alias("invoice_count"),
            F.coalesce("amount_cents", _zero()).alias("amount_cents"),
            F.coalesce("with_vet", _zero()).alias("with_vet"),
            F.coalesce("payment_count", _zero()).alias("payment_count"),
            F.coalesce("finding_count", _zero()).alias("finding_count"),
        )
    )


def monthly_totals(invoices: DataFrame) -> DataFrame:
    """Invoice count and signed total per clinic and ``YYYY-MM`` month taken
    from the date text (null for a null date)."""
    return invoices.groupBy("clinic_id", F.substring("invoice_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount_cents").alias("amount_cents")
    )


def vet_workload(invoices: DataFrame) -> DataFrame:
    """Invoice count and signed total per clinic and attached vet name."""
    return invoices.groupBy("clinic_id", "vet_name").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount_cents").alias("amount_cents")
    )


def top_clients(invoices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` clients with the highest signed total per clinic, ties by
    client ID.  Spark keeps only the top ``k`` per clinic on each map task
    before the shuffle, so a clinic with many clients stays cheap."""
    spend = invoices.groupBy("clinic_id", "client_id").agg(
        F.sum("amount_cents").alias("amount_cents"), F.count(F.lit(1)).alias("invoice_count")
    )
    order = Window.partitionBy("clinic_id").orderBy(F.col("amount_cents").desc(), F.col("client_id").asc())
    return (
        spend.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("clinic_id", "rank", "client_id", "amount_cents", "invoice_count")
    )


def approx_distinct_clients(owners: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct client IDs per clinic (HyperLogLog++ sketches,
    merged across tasks) with the exact row count."""
    return owners.groupBy("clinic_id").agg(
        F.approx_count_distinct("client_id", relative_error).cast("double").alias("approx_clients"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_amount_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of invoice amounts per
    clinic from mergeable quantile sketches; rank error is at most
    ``n / accuracy``."""
    q = F.percentile_approx("amount_cents", [0.5, 0.9, 0.99], accuracy)
    return (
        invoices.groupBy("clinic_id")
        .agg(F.count(F.lit(1)).alias("invoice_count"), q.alias("_q"))
        .select(
            "clinic_id",
            "invoice_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def payment_orphans_by_archive(payments: DataFrame, current: DataFrame, archived: DataFrame) -> DataFrame:
    """Per clinic: payments whose invoice is not among current invoices,
    how many of them an archived invoice would resolve, and the rest.

    Payments are first counted per ``(clinic_id, invoice_id)`` and invoice
    sides reduced to distinct keys, so both joins run on unique keys."""
    refs = payments.groupBy("clinic_id", "invoice_id").agg(F.count(F.lit(1)).alias("_n"))
    cur = current.select("clinic_id", F.col("id").alias("invoice_id")).distinct().withColumn("_cur", F.lit(True))
    arc = archived.select("clinic_id", F.col("id").alias("invoice_id")).distinct().withColumn("_arc", F.lit(True))
    unresolved = refs.join(cur, ["clinic_id", "invoice_id"], "left").where(F.col("_cur").isNull())
    return (
        unresolved.join(arc, ["clinic_id", "invoice_id"], "left")
        .groupBy("clinic_id")
        .agg(
            F.sum("_n").alias("unresolved"),
            F.coalesce(F.sum(F.when(F.col("_arc"), F.col("_n"))), _zero()).alias("archived"),
        )
        .withColumn("orphaned", F.col("unresolved") - F.col("archived"))
    )
