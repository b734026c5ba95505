"""Jobs that keep a published invoice table up to date.

The table is partitioned by clinic.  Every job first finds out what has changed
and then touches only the partitions of the clinics concerned.  All of them can
be repeated: a second run finds nothing left to do, so a run that was cut short
is repaired by running it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicshift.operators.enrich import attach_vet_names
from clinicshift.operators.entities import map_invoices, to_target_invoices
from clinicshift.operators.sieve import sifted
from clinicshift.operators.sizing import broadcast_if_small
from clinicshift.operators.vets import name_changes
from clinicshift.sinks.publish import PARTITION_COLUMN, append_rows, empty_partitions, read_published, replace_partitions
from clinicshift.sinks.scratch import written
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_archive, load_feed
from clinicshift.sources.schemas import INVOICE_COLUMNS, INVOICE_INPUT, TARGET_SCHEMAS

COLUMNS = TARGET_SCHEMAS["invoices"].fieldNames()


def numbered_repeats(frame: DataFrame, columns: list[str], order: str | None = None) -> DataFrame:
    """``frame`` plus ``repeat``, which counts rows that agree in ``columns``
    from 1.  It tells rows apart that are equal, so that each is matched once."""
    same = Window.partitionBy(*columns).orderBy(F.col(order) if order else F.lit(0))
    return frame.withColumn("repeat", F.row_number().over(same))


def matched(left: DataFrame, right: DataFrame, columns: list[str], broadcast: bool = True) -> DataFrame:
    """``left`` with the other columns of ``right`` where ``columns`` agree, nulls included."""
    renamed = right.withColumnsRenamed({c: f"__{c}" for c in columns})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns])
    side = broadcast_if_small(renamed) if broadcast else None
    return left.join(renamed if side is None else side, same, "left").drop(*[f"__{c}" for c in columns])


def with_new_names(published: DataFrame, changes: DataFrame, current: DataFrame) -> DataFrame:
    """``published`` with the vet names of ``changes``: rows as they were
    published, and ``new_name``.

    A change applies to one row.  Rows that ``current`` still has under the old
    name keep it; they look the same as changed ones if two vets shared a name.
    Rows whose identifier is in no change are left out of the comparison."""
    ids = changes.select("id")
    current = sifted(current, "near", (["id"], ids)).where("near").drop("near")
    published = sifted(published, "near", (["id"], ids))
    due = changes.select(COLUMNS).distinct().withColumn("due", F.lit(True))
    staying = matched(current, due, COLUMNS).where("due").groupBy(COLUMNS).agg(F.count(F.lit(1)).alias("staying"))
    new = matched(numbered_repeats(changes, COLUMNS, "new_name"), staying, COLUMNS, broadcast=False)
    new = new.withColumn("repeat", F.col("repeat") + F.coalesce("staying", F.lit(0))).withColumn("changed", F.lit(True))
    name = F.when(F.col("changed"), F.col("new_name")).otherwise(F.col("vet_name"))
    near = numbered_repeats(published.where("near").select(COLUMNS), COLUMNS)
    renamed = matched(near, new, [*COLUMNS, "repeat"]).withColumn("vet_name", name).select(COLUMNS)
    return published.where("NOT near").select(COLUMNS).unionByName(renamed)


def refresh_vet_names(spark: SparkSession, root: str, table: str, published_on: str, source: str = "vet_system_one") -> DataFrame:
    """Bring the vet names in the invoice table at ``table`` up to date.

    ``published_on`` is the date up to which the directory was known when the
    names were attached.  Vets whose name has changed since are few; their
    invoices are found in the export, and only clinics with such an invoice are
    rewritten.  Returns per clinic ``invoice_count`` and how many invoices
    ``gained``, ``lost`` or changed (``renamed``) their vet's name."""
    vets = load_export(spark, root, "vets")
    earlier = vets.where(F.col("updated_at").isNull() | (F.col("updated_at") <= published_on))
    named = attach_vet_names(load_feed(spark, root, source), written(name_changes(earlier, vets), "renamed-vets"))
    named = named.where(~F.col("old_name").eqNullSafe(F.col("new_name"))).withColumnRenamed("old_name", "vet_name")
    changes = written(to_target_invoices(named, source, "new_name"), "renamed-invoices")

    clinics = [row[0] for row in changes.select(PARTITION_COLUMN).distinct().collect()]
    if clinics:
        concerned = F.col(PARTITION_COLUMN).isin(clinics)
        affected = read_published(spark, table, "invoices").where(concerned)
        current = map_invoices(load_feed(spark, root, source).where(concerned), vets, source)
        replace_partitions(written(with_new_names(affected, changes, current), "refreshed-invoices"), table)

    old, new = F.col("vet_name"), F.col("new_name")
    kinds = {"gained": old.isNull(), "lost": new.isNull(), "renamed": old.isNotNull() & new.isNotNull()}
    counts = changes.groupBy(PARTITION_COLUMN).agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])
    invoices = read_published(spark, table, "invoices").groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("invoice_count"))
    zeros = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in kinds]
    return invoices.join(counts, PARTITION_COLUMN, "left").select(PARTITION_COLUMN, "invoice_count", *zeros)


def missing_rows(wanted: DataFrame, present: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``wanted`` that ``present`` lacks, compared in ``columns`` and
    with repeats counted.  Rows of ``present`` that belong to ``others`` don't count."""
    ids = wanted.select("id")
    entry = lambda frame, n: sifted(frame, "near", (["id"], ids)).where("near").select(*columns, F.lit(n).alias("n"))
    known = entry(present, 1).unionByName(entry(others, -1)).groupBy(columns).agg(F.sum("n").alias("known")).where("known > 0")
    rows = matched(numbered_repeats(wanted, columns, "vet_name"), known, columns, broadcast=False)
    return rows.where(F.col("repeat") > F.coalesce("known", F.lit(0))).select(wanted.columns)


def backfill_archive(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Add source one's archived invoices to the invoice table at ``table``.

    Only archived rows that the table lacks are appended, as new files: current
    rows stay, even where an ID occurs in both exports, and clinics without
    archived invoices are left alone.  Vet names don't count in the comparison,
    so a later change of the directory adds nothing twice.  Returns per clinic
    the rows of both exports (``current_rows, archived_rows``) and the table's
    ``published_rows`` and ``amount_cents``."""
    source = "vet_system_one"
    feed, archive = load_feed(spark, root, source), load_archive(spark, root)
    archived = written(map_invoices(archive, load_export(spark, root, "vets"), source), "archived-invoices")
    current = to_target_invoices(feed.withColumn("vet_name", F.lit(None).cast("string")), source)
    lacking = missing_rows(archived, read_published(spark, table, "invoices"), current, [c for c in COLUMNS if c != "vet_name"])
    append_rows(written(lacking, "invoices-to-add"), table)

    rows = lambda frame, name: frame.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias(name))
    published = read_published(spark, table, "invoices").groupBy(PARTITION_COLUMN)
    counts = published.agg(F.count(F.lit(1)).alias("published_rows"), F.sum("amount_cents").alias("amount_cents"))
    counts = counts.join(rows(feed, "current_rows"), PARTITION_COLUMN, "left").join(rows(archive, "archived_rows"), PARTITION_COLUMN, "left")
    zeros = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("current_rows", "archived_rows")]
    return counts.select(PARTITION_COLUMN, *zeros, "published_rows", "amount_cents")


def publish_export(invoices: DataFrame, vets: DataFrame, table: str, synced: str, source: str = "vet_system_one") -> None:
    """Publish ``invoices`` to ``table``, and keep them as exported at
    ``synced``, for :func:`sync_published_invoices` to compare with."""
    replace_partitions(map_invoices(invoices, vets, source), table)
    replace_partitions(invoices, synced)


def changed_invoices(earlier: DataFrame, newer: DataFrame) -> DataFrame:
    """Invoices whose rows differ between two exports, repeats counted, with
    the rows and cents of both.

    Equal rows are added up before the rows of an invoice meet, so one that
    was exported very often is no burden."""
    entry = lambda frame, old, new: frame.select(*INVOICE_COLUMNS, F.lit(old).alias("old"), F.lit(new).alias("new"))
    rows = entry(earlier, 1, 0).unionByName(entry(newer, 0, 1)).groupBy(*INVOICE_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    found = rows.groupBy("clinic_id", F.col("invoice_id").alias("source_id")).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(F.col("old") * F.col("amount_cents")).alias("old_cents"),
        F.sum(F.col("new") * F.col("amount_cents")).alias("new_cents"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return found.where("differs").select("clinic_id", "source_id", change.alias("change"), "old_rows", "new_rows", "old_cents", "new_cents")


def sync_published_invoices(spark: SparkSession, root: str, table: str, synced: str, source: str = "vet_system_one") -> DataFrame:
    """Bring the invoice table at ``table`` in line with the export under
    ``root``, removals included, and return the invoices that changed.

    ``synced`` holds the export that the table was made from.  Only clinics with
    a change are rewritten, first in the table and then in ``synced``: a run that
    was cut short finds the same changes again, and a repeated one finds none."""
    feed = load_feed(spark, root, source)
    earlier = spark.read.schema(INVOICE_INPUT).parquet(synced)
    changes = written(changed_invoices(earlier, feed), "changed-invoices")
    clinics = [row[0] for row in changes.select(PARTITION_COLUMN).distinct().collect()]
    if clinics:
        current = feed.where(F.col(PARTITION_COLUMN).isin(clinics))
        left = {row[0] for row in current.select(PARTITION_COLUMN).distinct().collect()}
        gone = [clinic for clinic in clinics if clinic not in left]
        replace_partitions(map_invoices(current, load_export(spark, root, "vets"), source), table)
        empty_partitions(read_published(spark, table, "invoices"), gone)
        replace_partitions(current, synced)
        empty_partitions(earlier, gone)
    return changes
