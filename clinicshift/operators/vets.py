"""The versioned vet directory.

A vet has several versions ordered by ``(updated_at, revision)``; the
greatest wins, with a null ``updated_at`` lowest.  The top version is picked
with a single ``max`` over a struct, which Spark aggregates partially on
each map task before the shuffle, so no vet's history is ever sorted in one
place.  Exact ties are broken by ``active`` and then ``name`` (both
descending) so that reruns always pick the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(vets: DataFrame) -> DataFrame:
    """One row per vet: its top version's ``name, active, updated_at,
    revision`` plus ``versions``, the number of rows in its history."""
    top = F.max(F.struct("updated_at", "revision", "active", "name")).alias("top")
    return (
        vets.groupBy("vet_id")
        .agg(top, F.count(F.lit(1)).alias("versions"))
        .select(
            "vet_id",
            F.col("top.name").alias("name"),
            F.col("top.active").alias("active"),
            F.col("top.updated_at").alias("updated_at"),
            F.col("top.revision").alias("revision"),
            "versions",
        )
    )


def latest_active(vets: DataFrame) -> DataFrame:
    """``vet_id, vet_name`` of vets whose latest version is active.

    The latest version is chosen first and filtered second, so a retired
    vet's older active rows never revive it; a null ``active`` drops it.
    """
    return latest_versions(vets).where(F.col("active")).select("vet_id", F.col("name").alias("vet_name"))


def versions_by_date(vets: DataFrame) -> DataFrame:
    """``vet_id, updated_at`` and the ``version`` (``revision, active, name``)
    that counts from that date on."""
    return vets.groupBy("vet_id", "updated_at").agg(F.max(F.struct("revision", "active", "name")).alias("version"))


def name_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """``vet_id, old_name, new_name`` of vets whose attached name differs
    between two states of the directory; null where no name is attached."""
    old = latest_active(earlier).withColumnRenamed("vet_name", "old_name")
    new = latest_active(current).withColumnRenamed("vet_name", "new_name")
    return old.join(new, "vet_id", "full_outer").where(~F.col("old_name").eqNullSafe(F.col("new_name")))


def history_anomalies(vets: DataFrame) -> DataFrame:
    """Per vet: ``versions``; ``top_tie`` when several versions share the
    greatest ``(updated_at, revision)``; ``retired`` when some version is
    active but no top version is; ``revision_conflict`` when a later
    non-null date carries a smaller revision than an earlier one.

    Work is done on per-(vet, date) summaries, so a vet's history is never
    paired with itself row by row.
    """
    by_date = vets.groupBy("vet_id", "updated_at").agg(
        F.min("revision").alias("min_rev"),
        F.max("revision").alias("max_rev"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("active") == F.lit(True)).alias("any_active"),
    )
    history = Window.partitionBy("vet_id").orderBy(F.col("updated_at").asc_nulls_first())
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    dated = by_date.where(F.col("updated_at").isNotNull()).withColumn(
        "earlier_max", F.max("max_rev").over(earlier)
    )
    conflicts = dated.groupBy("vet_id").agg(
        F.max(F.coalesce(F.col("earlier_max") > F.col("min_rev"), F.lit(False))).alias("revision_conflict")
    )

    top_key = vets.groupBy("vet_id").agg(
        F.max(F.struct("updated_at", "revision")).alias("top"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.col("active") == F.lit(True)).alias("ever_active"),
    )
    top_rows = (
        vets.alias("v")
        .join(top_key.alias("t"), "vet_id")
        .where(
            F.col("v.updated_at").eqNullSafe(F.col("t.top.updated_at"))
            & F.col("v.revision").eqNullSafe(F.col("t.top.revision"))
        )
        .groupBy("vet_id")
        .agg(
            F.count(F.lit(1)).alias("top_versions"),
            F.max(F.col("v.active") == F.lit(True)).alias("top_active"),
        )
    )
    return (
        top_key.join(top_rows, "vet_id", "left")
        .join(conflicts, "vet_id", "left")
        .select(
            "vet_id",
            "versions",
            (F.col("top_versions") > 1).alias("top_tie"),
            (F.coalesce(F.col("ever_active"), F.lit(False)) & ~F.coalesce(F.col("top_active"), F.lit(False))).alias(
                "retired"
            ),
            F.coalesce(F.col("revision_conflict"), F.lit(False)).alias("revision_conflict"),
        )
    )
