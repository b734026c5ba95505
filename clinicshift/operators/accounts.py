"""Payments set against invoices, by month and by client.

Invoices and payments are first summed per invoice, so joins see one row per
invoice on either side and neither a busy clinic nor a much-paid invoice can
skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _zero():
    return F.lit(0).cast("bigint")


def month_settlement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per clinic and month, invoiced cents against the payments that name one
    of its invoices.

    A payment counts once, in the month of its invoice; if rows of that invoice
    lie in several months, in the earliest.  Payments without an invoice in
    their clinic are left out.  ``invoices`` and ``payments`` are normalised
    exports."""
    month = F.substring("invoice_date", 1, 7)
    billed = invoices.groupBy("clinic_id", "invoice_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_cents").alias("cents")
    )
    totals = billed.groupBy("clinic_id", "month").agg(F.sum("rows").alias("invoice_count"), F.sum("cents").alias("invoiced_cents"))
    settled_in = billed.groupBy("clinic_id", "invoice_id").agg(F.min("month").alias("month"))
    received = payments.groupBy("clinic_id", "invoice_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents"))
    paid = received.join(settled_in, ["clinic_id", "invoice_id"]).groupBy(F.col("clinic_id").alias("_clinic"), F.col("month").alias("_month"))
    paid = paid.agg(F.sum("n").alias("payment_count"), F.sum("cents").alias("paid_cents"))

    same = (F.col("clinic_id") == F.col("_clinic")) & F.col("month").eqNullSafe(F.col("_month"))
    joined = totals.join(paid, same, "left").withColumns(
        {name: F.coalesce(name, _zero()) for name in ("payment_count", "paid_cents")}
    )
    share = F.when(F.col("invoiced_cents") != 0, F.col("paid_cents").cast("double") / F.col("invoiced_cents").cast("double"))
    return joined.select(
        "clinic_id",
        "month",
        "invoice_count",
        "invoiced_cents",
        "payment_count",
        "paid_cents",
        (F.col("invoiced_cents") - F.col("paid_cents")).alias("outstanding_cents"),
        share.alias("settled_share"),
    )


def open_items(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """What every client still owes, invoice by invoice.

    A client's credit is the sum of its payments and credit notes.  It pays the
    invoices by date (undated last) and ID, each in full before the next.  Rows
    are invoices with an unpaid rest, ``open_cents``, and one row without an
    invoice for credit that is left over (negative) or that was overdrawn by
    refunds (positive).  A payment of an invoice that several clients share
    belongs to the first of them by ID.

    Running sums are taken over the days of a client and then within a day, so
    a client with very many invoices is not sorted in one task."""
    items = invoices.groupBy("clinic_id", "client_id", "invoice_id").agg(
        F.sum("amount_cents").alias("item_cents"), F.min("invoice_date").alias("invoice_date")
    )
    payers = items.groupBy("clinic_id", "invoice_id").agg(F.min("client_id").alias("client_id"))
    received = payments.groupBy("clinic_id", "invoice_id").agg(F.sum("amount_cents").alias("cents"))
    credits = received.join(payers, ["clinic_id", "invoice_id"]).select("clinic_id", "client_id", "cents")
    credits = credits.unionByName(items.where("item_cents < 0").select("clinic_id", "client_id", (-F.col("item_cents")).alias("cents")))
    credits = credits.groupBy("clinic_id", "client_id").agg(F.sum("cents").alias("credit"))

    due = items.where("item_cents > 0")
    client, day = ["clinic_id", "client_id"], ["clinic_id", "client_id", "invoice_date"]
    earlier = Window.partitionBy(*client).orderBy(F.col("invoice_date").asc_nulls_last())
    days = due.groupBy(*day).agg(F.sum("item_cents").alias("day_cents")).withColumn(
        "before_day", F.sum("day_cents").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    )
    # Every client with credit or invoices, with what its invoices add up to.
    balances = days.groupBy(*client).agg(F.sum("day_cents").alias("due")).join(credits, client, "full_outer")
    balances = balances.select(*client, F.coalesce("due", _zero()).alias("due"), F.coalesce("credit", _zero()).alias("credit"))
    days = days.join(credits, client, "left").select(
        *[F.col(c).alias(f"_{c}") for c in day], F.coalesce("before_day", _zero()).alias("before_day"), F.greatest(F.coalesce("credit", _zero()), _zero()).alias("credit")
    )
    same = (F.col("clinic_id") == F.col("_clinic_id")) & (F.col("client_id") == F.col("_client_id")) & F.col("invoice_date").eqNullSafe(F.col("_invoice_date"))
    within = Window.partitionBy(*day).orderBy("invoice_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("before_day") + F.col("within_day") - F.col("credit")
    rest = due.withColumn("within_day", F.sum("item_cents").over(within)).join(days, same)
    unpaid = rest.withColumn("open_cents", F.least(F.col("item_cents"), reached)).where("open_cents > 0")
    columns = ["clinic_id", "client_id", "invoice_id", "invoice_date", "item_cents", "open_cents"]

    over = F.when(F.col("credit") < 0, F.col("credit")).otherwise(F.col("credit") - F.col("due"))
    left = balances.withColumn("over", over).where((F.col("credit") < 0) | (F.col("over") > 0))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("invoice_id", "string"), ("invoice_date", "string"), ("item_cents", "bigint"))]
    return unpaid.select(columns).unionByName(left.select(*client, *nothing, (-F.col("over")).alias("open_cents")))


def totals_cube(invoices: DataFrame) -> DataFrame:
    """Invoice counts and signed totals for every subset of clinic, month and
    vet, from all three down to the grand total.

    ``by_clinic``, ``by_month`` and ``by_vet`` tell the subsets apart, as a null
    may also stand for an undated invoice or one without a vet.  The invoices
    are read and summed once; all subtotals come from that summary."""
    names = {"clinic_id": "by_clinic", "month": "by_month", "vet_id": "by_vet"}
    month = F.substring("invoice_date", 1, 7).alias("month")
    summary = invoices.groupBy("clinic_id", month, "vet_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents"))
    totals = [F.sum("n").alias("invoice_count"), F.sum("cents").alias("amount_cents")]
    included = [(F.grouping(column) == 0).alias(flag) for column, flag in names.items()]
    columns = [*names.values(), *names, "invoice_count", "amount_cents"]
    subtotals = summary.cube(*names).agg(*totals, *included).where("by_clinic OR by_month OR by_vet")
    # Grouping an empty table gives no rows, but the grand total is always there.
    whole = summary.agg(*[F.coalesce(total, _zero()).alias(name) for total, name in zip(totals, columns[-2:], strict=True)])
    whole = whole.withColumns({flag: F.lit(False) for flag in names.values()} | {column: F.lit(None).cast("string") for column in names})
    return subtotals.select(columns).unionByName(whole.select(columns))
