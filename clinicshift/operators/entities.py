"""Mapping normalised exports to target entities with stable IDs.

Foreign keys are computed from the source text, never looked up, so orphans
and duplicates pass through unchanged and surface only in the findings.
Every mapping is a single projection: no UDF, no object decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift import SOURCES
from clinicshift.functions.identity import stable_id
from clinicshift.operators.enrich import DEFAULT_BROADCAST_LIMIT, DEFAULT_SALTS, enrich_vet


def _check_source(source: str) -> str:
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {', '.join(SOURCES)}")
    return source


def _id(source: str, kind: str, column: str):
    return stable_id(source, F.col("clinic_id"), kind, F.col(column))


def _amount(column: str = "amount_cents"):
    value = F.col(column)
    return F.when(value.isNull(), F.raise_error(F.lit(f"null {column}"))).otherwise(value).alias(column)


def map_clients(owners: DataFrame, source: str) -> DataFrame:
    """Owners to target clients: ``id = ID('client', client_id)``."""
    _check_source(source)
    return owners.select(_id(source, "client", "client_id").alias("id"), "clinic_id", "name")


def map_pets(pets: DataFrame, source: str) -> DataFrame:
    """Pets to target pets with a computed client foreign key."""
    _check_source(source)
    return pets.select(
        _id(source, "pet", "pet_id").alias("id"),
        "clinic_id",
        _id(source, "client", "client_id").alias("client_id"),
        "name",
    )


def map_payments(payments: DataFrame, source: str) -> DataFrame:
    """Payments to target payments with a computed invoice foreign key."""
    _check_source(source)
    return payments.select(
        _id(source, "payment", "payment_id").alias("id"),
        "clinic_id",
        _id(source, "invoice", "invoice_id").alias("invoice_id"),
        _amount(),
    )


def to_target_invoices(enriched: DataFrame, source: str | None = None, *extra: str) -> DataFrame:
    """Enriched invoice input (with ``vet_name``) to target invoices.  With
    ``source`` None the source name is taken from each row's ``source``
    column, so feeds of several systems can be mapped in one pass.  Columns
    named in ``extra`` are kept behind the target's own."""
    if source is None:
        source_value = F.col("source")
    else:
        source_value = _check_source(source)
    return enriched.select(
        stable_id(source_value, F.col("clinic_id"), "invoice", F.col("invoice_id")).alias("id"),
        (F.col("source") if source is None else F.lit(source)).alias("source"),
        "clinic_id",
        F.col("invoice_id").alias("source_id"),
        stable_id(source_value, F.col("clinic_id"), "client", F.col("client_id")).alias("client_id"),
        "vet_name",
        _amount(),
        "invoice_date",
        *extra,
    )


def map_invoices(
    feed: DataFrame,
    vets: DataFrame,
    source: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Normalised invoice input to target invoices: stable invoice ID, the
    source name and ID, a computed client key and the latest active vet's
    name.  One output row per input row."""
    _check_source(source)
    return to_target_invoices(enrich_vet(feed, vets, broadcast_limit, salts), source)


def clinic_scope(frame: DataFrame, clinic_id: str) -> DataFrame:
    """Rows of one tenant, compared exactly; an empty clinic ID is rejected."""
    if clinic_id is None or clinic_id == "":
        raise ValueError("clinic ID must not be empty")
    return frame.where(F.col("clinic_id") == F.lit(clinic_id))
