"""The whole migration run for one source.

Profile the raw feed, migrate all clinics, report, reconcile and optionally
validate, then publish one clinic's partition of the four target tables.
Arguments are checked before any data is read.  Migrated invoices feed
every consumer, so they are persisted for the run and released afterwards,
also when a consumer fails; with ``reliable`` they are checkpointed to the
shared checkpoint folder instead, so losing an executor never sends the run
back to the vet join.  Reports and findings cover all clinics and
never block the write; only bounded summaries reach the Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from clinicshift import SOURCES
from clinicshift.operators import findings as fnd
from clinicshift.operators import reports as rep
from clinicshift.plans.batch import MigrationBatch, migrate
from clinicshift.plans.publishing import CLINIC_BATCH_ROWS_SQL
from clinicshift.sinks import publish as pub
from clinicshift.sinks.scratch import fresh_folder, shared_root
from clinicshift.sources.feeds import load_feed


@dataclass(frozen=True)
class RunOptions:
    """Arguments of a run; invalid values fail on construction."""

    source: str = "vet_system_one"
    clinic: str = "CLN-0001"
    preview_rows: int = 10
    validate: bool = True
    reliable: bool = False

    def __post_init__(self) -> None:
        if self.source not in SOURCES:
            raise ValueError(f"unknown source {self.source!r}; expected one of {', '.join(SOURCES)}")
        if not self.clinic:
            raise ValueError("clinic ID must not be empty")
        rep.check_preview_rows(self.preview_rows)


@dataclass
class RunSummary:
    """What a run reported and wrote.  Report rows are bounded by the
    preview size, the clinic count or the number of rules."""

    profile: list[Row] = field(default_factory=list)
    preview: list[Row] = field(default_factory=list)
    inventory_head: list[Row] = field(default_factory=list)
    coverage_head: list[Row] = field(default_factory=list)
    totals_by_clinic: list[Row] = field(default_factory=list)
    counts_by_clinic: list[Row] = field(default_factory=list)
    grand_total: int = 0
    findings_summary: list[Row] | None = None
    written: list[tuple[str, str, int]] = field(default_factory=list)


@contextmanager
def persisted(frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """``frame`` persisted for the block and unpersisted on exit, whether
    the block succeeds or fails."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpointed_batch(batch: MigrationBatch) -> MigrationBatch:
    """The batch with its invoices written once to the session's shared
    checkpoint folder and read back from there, cutting their lineage: a
    lost executor then never sends the run back to the vet join."""
    spark = batch.invoices.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return batch.with_invoices(batch.invoices.checkpoint(eager=True))


@contextmanager
def persisted_batch(batch: MigrationBatch) -> Iterator[MigrationBatch]:
    """The batch with its invoices persisted for the block and released on
    exit.  Invoices carry the vet join and feed every report; clients, pets
    and payments are single projections of the exports, which each consumer
    re-reads with only the columns (or the one clinic) it needs, so caching
    them would cost executor memory without saving work."""
    with persisted(batch.invoices) as invoices:
        yield batch.with_invoices(invoices)


def run_migration(spark: SparkSession, root: str, out_root: str, options: RunOptions) -> RunSummary:
    """Execute a full run and publish ``options.clinic`` under ``out_root``.

    The reports only read the migrated tables, so once the invoices are
    cached they are submitted as concurrent Spark jobs (the scheduler is
    thread-safe) and the cluster works on their small stages side by side;
    the publish starts after all reports are in."""
    summary = RunSummary()
    summary.profile = rep.source_profile(load_feed(spark, root, options.source), options.source).collect()
    migrated = migrate(spark, root, options.source)
    with (nullcontext(checkpointed_batch(migrated)) if options.reliable else persisted_batch(migrated)) as batch:
        tables = batch.tables()
        invoices = batch.invoices
        summary.preview = rep.invoice_preview(invoices, options.preview_rows).collect()
        reports = {
            "inventory_head": lambda: rep.inventory_head(rep.entity_inventory(tables)).collect(),
            "coverage_head": lambda: rep.coverage_head(rep.invoice_coverage(invoices)).collect(),
            "grand_total": lambda: rep.reconcile_total(invoices).first()["amount_cents"],
            "per_clinic": lambda: rep.clinic_totals(invoices).collect(),
        }
        if options.validate:
            reports["findings_summary"] = lambda: fnd.findings_summary(tables).collect()
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            futures = {name: pool.submit(job) for name, job in reports.items()}
            results = {name: future.result() for name, future in futures.items()}
        summary.inventory_head = results["inventory_head"]
        summary.coverage_head = results["coverage_head"]
        per_clinic = results["per_clinic"]
        summary.totals_by_clinic = [Row(clinic_id=r.clinic_id, amount_cents=r.amount_cents) for r in per_clinic]
        summary.counts_by_clinic = [Row(clinic_id=r.clinic_id, invoice_count=r.invoice_count) for r in per_clinic]
        summary.grand_total = results["grand_total"]
        summary.findings_summary = results.get("findings_summary")
        summary.written = pub.publish_batch(tables, options.clinic, out_root)
    return summary


def migration_run(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    source: str = "vet_system_one",
    clinic: str = "CLN-0001",
    preview_rows: int = 10,
    validate: bool = True,
    reliable: bool = False,
) -> DataFrame:
    """Run the migration and return the rows written per entity for the
    published clinic."""
    options = RunOptions(source, clinic, preview_rows, validate, reliable)
    out_root = out_root or fresh_folder(spark, "run")
    summary = run_migration(spark, root, out_root, options)
    return pub.publish_result(spark, summary.written)


# DuckDB statement of what the run returns: the chosen clinic's migrated
# rows per entity.
RUN_ROWS_WRITTEN_SQL = CLINIC_BATCH_ROWS_SQL
