"""Invoice enrichment from the vet directory and the clinic reference.

Enrichment never drops or multiplies an invoice: both joins are left joins
against sides that are unique on the join key.

The vet join has a hot key by design (about a third of invoices carry the
placeholder ``UNKNOWN``), so hash-partitioning invoices by ``vet_id`` would
put that third into one task.  The reduced directory is therefore
broadcast after its size has been measured, which also avoids shuffling the
invoices at all.  A directory too large to broadcast is joined with salted
keys: invoices pick one of ``salts`` buckets from a hash of the row, and the
directory is replicated once per bucket, so a hot vet spreads over
``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift.operators.sizing import DEFAULT_BROADCAST_LIMIT, broadcast_if_small, estimated_bytes
from clinicshift.operators.vets import latest_active, versions_by_date

DEFAULT_SALTS = 32


def salted_left_join(left: DataFrame, right: DataFrame, key: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``left`` left-joined to ``right`` (unique on ``key``) with the key
    salted so that a hot key is spread over ``salts`` partitions."""
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(salts))
    salted_left = left.withColumn("_salt", salt)
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")


def attach_vet_names(
    invoices: DataFrame,
    active_vets: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Invoices plus ``vet_name`` from ``active_vets`` (unique ``vet_id``)."""
    small = broadcast_if_small(active_vets, broadcast_limit)
    if small is not None:
        return invoices.join(small, "vet_id", "left")
    return salted_left_join(invoices, active_vets, "vet_id", salts)


def enrich_vet(
    invoices: DataFrame,
    vets: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Every invoice with its six columns plus the latest active vet's name
    (null for a null, unlisted, retired or inactive vet)."""
    columns = invoices.columns
    enriched = attach_vet_names(invoices, latest_active(vets), broadcast_limit, salts)
    return enriched.select(*columns, "vet_name")


def enrich_vet_as_of(
    invoices: DataFrame,
    vets: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Every invoice plus ``vet_name`` and ``revision`` of the version of its
    vet that was in force on the invoice's date; the name is null unless that
    version is active.

    A vet's versions travel as one sorted list, so an invoice meets one row of
    the directory, and a vet with very many invoices is handled as in
    :func:`enrich_vet`."""
    versions = versions_by_date(vets)
    small = estimated_bytes(versions) <= broadcast_limit
    history = versions.groupBy("vet_id").agg(F.array_sort(F.collect_list(F.struct("updated_at", "version"))).alias("history"))
    joined = invoices.join(F.broadcast(history), "vet_id", "left") if small else salted_left_join(invoices, history, "vet_id", salts)
    known = F.filter("history", lambda v: v["updated_at"].isNull() | (v["updated_at"] <= F.col("invoice_date")))
    chosen = F.when(F.col("invoice_date").isNotNull(), F.try_element_at(known, F.lit(-1))["version"])
    named = joined.withColumn("_chosen", chosen)
    name = F.when(F.col("_chosen.active"), F.col("_chosen.name"))
    return named.select(*invoices.columns, name.alias("vet_name"), F.col("_chosen.revision").alias("revision"))


def enrich_clinic(invoices: DataFrame, clinics: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every invoice plus ``clinic_name``; invoices of unlisted clinics are
    kept with a null name.  Clinics are deduplicated on ``clinic_id`` so a
    repeated reference row can never multiply invoices."""
    reference = clinics.groupBy("clinic_id").agg(F.max("clinic_name").alias("clinic_name"))
    small = broadcast_if_small(reference, broadcast_limit)
    side = small if small is not None else reference
    return invoices.join(side, "clinic_id", "left").select(*invoices.columns, "clinic_name")
