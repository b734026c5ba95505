"""Building a migrated batch: the four target tables of one source."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicshift import ENTITIES
from clinicshift.operators.enrich import DEFAULT_BROADCAST_LIMIT, DEFAULT_SALTS
from clinicshift.operators.entities import _check_source, map_clients, map_invoices, map_payments, map_pets, to_target_invoices
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed, load_feed_with_archive


@dataclass
class MigrationBatch:
    """The four target tables of one migration.

    Invoices are built on first use: attaching vet names measures the vet
    directory, which is the only Spark job that building a batch can start.
    """

    clients: DataFrame
    pets: DataFrame
    payments: DataFrame
    invoice_keys: DataFrame
    build_invoices: Callable[[], DataFrame]

    @cached_property
    def invoices(self) -> DataFrame:
        return self.build_invoices()

    def tables(self) -> dict[str, DataFrame]:
        """Entity name to table, in publishing order."""
        return {name: getattr(self, name) for name in ENTITIES}

    def key_tables(self) -> dict[str, DataFrame]:
        """The tables with invoices left without vet names, for checks that
        only need identifiers."""
        return {name: self.invoice_keys if name == "invoices" else getattr(self, name) for name in ENTITIES}

    def with_invoices(self, invoices: DataFrame) -> MigrationBatch:
        """The batch with ``invoices`` in place of its own."""
        return replace(self, invoice_keys=invoices, build_invoices=lambda: invoices)


def migrate(
    spark: SparkSession,
    root: str,
    source: str = "vet_system_one",
    *,
    include_archive: bool = False,
    transform_invoices: Callable[[DataFrame], DataFrame] | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> MigrationBatch:
    """Build clients, pets, invoices and payments for all clinics.

    ``source`` picks the invoice layout; the other exports are shared by all
    sources.  ``include_archive`` adds source one's historical invoices.
    ``transform_invoices`` may reshape the normalised invoice input before
    mapping.  Only the exports' schemas are read here; see
    :class:`MigrationBatch` for the invoices.
    """
    _check_source(source)
    if include_archive:
        if source != "vet_system_one":
            raise ValueError("only vet_system_one has an archive")
        feed = load_feed_with_archive(spark, root)
    else:
        feed = load_feed(spark, root, source)
    if transform_invoices is not None:
        feed = transform_invoices(feed)
    exports = {name: load_export(spark, root, name) for name in ("owners", "pets", "payments", "vets")}
    return map_batch(exports, feed, source, broadcast_limit, salts)


def map_batch(
    exports: dict[str, DataFrame],
    feed: DataFrame,
    source: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> MigrationBatch:
    """The batch of one source from the exports ``owners``, ``pets``,
    ``payments`` and ``vets`` and its normalised invoice input."""
    vets = exports["vets"]
    return MigrationBatch(
        clients=map_clients(exports["owners"], source),
        pets=map_pets(exports["pets"], source),
        payments=map_payments(exports["payments"], source),
        invoice_keys=to_target_invoices(feed.withColumn("vet_name", F.lit(None).cast("string")), source),
        build_invoices=lambda: map_invoices(feed, vets, source, broadcast_limit, salts),
    )
