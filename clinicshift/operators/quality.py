"""Data-quality checks on the raw exports and the migrated IDs.

Each check is an aggregation over the exports; groups are counted with
partial aggregation, so hot keys and heavily repeated rows collapse on the
map side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift.functions.keys import folded_key, has_edge_whitespace
from clinicshift.sources.schemas import INVOICE_COLUMNS

MAX_CLINICS = 200
FEED_COUNT_COLUMNS = ("n_one", "n_two", "n_three", "n_four", "n_five")


def feed_agreement(feeds: list[DataFrame]) -> DataFrame:
    """Distinct normalised invoice rows whose number of occurrences differs
    between the feeds, with their count in each feed (nulls equal nulls)."""
    tagged = reduce(
        DataFrame.unionByName,
        [feed.select(*INVOICE_COLUMNS, F.lit(i).alias("_feed")) for i, feed in enumerate(feeds)],
    )
    names = FEED_COUNT_COLUMNS[: len(feeds)] if len(feeds) <= len(FEED_COUNT_COLUMNS) else [
        f"n_{i}" for i in range(len(feeds))
    ]
    counts = tagged.groupBy(*INVOICE_COLUMNS).agg(
        *[F.count_if(F.col("_feed") == F.lit(i)).alias(name) for i, name in enumerate(names)]
    )
    agree = reduce(lambda a, b: a & b, [F.col(n) == F.col(names[0]) for n in names[1:]], F.lit(True))
    return counts.where(~agree)


def archive_overlap(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Invoice keys present in both the current and the archived export,
    with their row counts in each."""
    cur = current.groupBy("clinic_id", "invoice_id").agg(F.count(F.lit(1)).alias("current_rows"))
    arc = archive.groupBy("clinic_id", "invoice_id").agg(F.count(F.lit(1)).alias("archived_rows"))
    return cur.join(arc, ["clinic_id", "invoice_id"], "inner")


def clinic_dimension_check(clinics: DataFrame, exports: list[DataFrame], max_rows: int = MAX_CLINICS) -> DataFrame:
    """Problems with the clinic reference: ``duplicate`` clinic IDs (rows =
    occurrences), ``unlisted`` clinic IDs used by an export (rows = their
    rows across exports) and ``too_many`` rows in the reference."""
    per_clinic = clinics.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("rows"))
    duplicate = per_clinic.where(F.col("rows") > 1).select(F.lit("duplicate").alias("problem"), "clinic_id", "rows")
    used = (
        reduce(
            DataFrame.unionByName,
            [e.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("rows")) for e in exports],
        )
        .groupBy("clinic_id")
        .agg(F.sum("rows").alias("rows"))
    )
    listed = clinics.select("clinic_id").distinct()
    unlisted = used.join(listed, used["clinic_id"].eqNullSafe(listed["clinic_id"]), "left_anti").select(
        F.lit("unlisted").alias("problem"), used["clinic_id"], "rows"
    )
    too_many = (
        clinics.agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > max_rows)
        .select(F.lit("too_many").alias("problem"), F.lit(None).cast("string").alias("clinic_id"), "rows")
    )
    return duplicate.unionByName(unlisted).unionByName(too_many)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, nulls equal) and the
    difference."""
    parts = []
    for name, frame in tables.items():
        groups = frame.groupBy(*[F.col(f"`{c}`") for c in frame.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0).cast("bigint")).alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def suspicious_source_keys(key_columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Key values that are empty or begin or end with Unicode white space,
    per table, column, clinic and value, with their occurrences.

    ``key_columns`` lists ``(table_name, column_name, frame)``."""
    parts = [
        frame.where(has_edge_whitespace(F.col(column)))
        .groupBy("clinic_id", F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "clinic_id", "value", "rows")
        for table, column, frame in key_columns
    ]
    return reduce(DataFrame.unionByName, parts)


def id_collisions(tables: dict[str, DataFrame]) -> DataFrame:
    """IDs that occur under more than one ``(entity, clinic_id)`` pair."""
    pairs = reduce(
        DataFrame.unionByName,
        [frame.select("id", "clinic_id", F.lit(entity).alias("entity")) for entity, frame in tables.items()],
    ).distinct()
    return pairs.groupBy("id").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") > 1)


def conflicting_keys(frame: DataFrame, key: list[str], compared: list[str]) -> DataFrame:
    """Keys whose rows disagree on ``compared`` columns (a key re-exported
    with other values): per key, the rows, the number of distinct versions
    and, for each compared column, the number of distinct values (nulls
    count as a value).  Keys whose versions agree are left out before anything is
    counted."""
    values = F.struct(*compared)
    differing = frame.groupBy(*key).agg(F.min(values).alias("_least"), F.max(values).alias("_most"))
    differing = differing.where(~F.col("_least").eqNullSafe(F.col("_most"))).select(*key)
    versions = frame.join(differing, key, "left_semi").groupBy(*key, *compared).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = versions.groupBy(*key).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        *[F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))).alias(f"{c}_values") for c in compared],
    )
    return per_key.where(F.col("versions") > 1)


def orphan_causes(
    children: DataFrame,
    parents: DataFrame,
    child_key: str,
    parent_key: str,
    archived: DataFrame | None = None,
) -> DataFrame:
    """Classify child rows whose parent key has no exact match in the same
    clinic.  In order of precedence: ``archived`` when ``archived`` (parent
    rows kept elsewhere, keyed by ``parent_key``) has the key in the same
    clinic, ``near_miss`` when a parent in the same clinic matches after
    trimming white space and ignoring case, ``other_clinic`` when the exact
    key exists only in another clinic, otherwise ``absent``.  One row per
    clinic and cause with the number of child rows.

    Children are first counted per ``(clinic_id, key)``, and parents reduced
    to distinct keys, so every join runs on unique keys."""
    refs = children.groupBy("clinic_id", F.col(child_key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    exact = parents.select("clinic_id", F.col(parent_key).alias("_key")).distinct()
    orphans = refs.join(exact, ["clinic_id", "_key"], "left_anti")
    folded = folded_key(F.col("_key"))
    near = (
        parents.select("clinic_id", folded_key(F.col(parent_key)).alias("_folded"))
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    elsewhere = parents.select(F.col(parent_key).alias("_key")).distinct().withColumn("_elsewhere", F.lit(True))
    classified = (
        orphans.withColumn("_folded", folded)
        .join(near, ["clinic_id", "_folded"], "left")
        .join(elsewhere, ["_key"], "left")
    )
    cause = F.when(F.col("_near"), F.lit("near_miss"))
    if archived is not None:
        kept = archived.select("clinic_id", F.col(parent_key).alias("_key")).distinct().withColumn("_archived", F.lit(True))
        classified = classified.join(kept, ["clinic_id", "_key"], "left")
        cause = F.when(F.col("_archived"), F.lit("archived")).when(F.col("_near"), F.lit("near_miss"))
    cause = cause.when(F.col("_elsewhere"), F.lit("other_clinic")).otherwise(F.lit("absent"))
    return classified.withColumn("cause", cause).groupBy("clinic_id", "cause").agg(F.sum("_rows").alias("rows"))


def null_counts(frame: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``table_name, column_name, rows, null_rows`` for each of ``columns``
    (nested fields as ``a.b``), from one aggregate over the table."""
    counts = frame.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.lit(table).alias("table_name"), "_rows", F.explode(cells).alias("_c")).select(
        "table_name", "_c.column_name", F.col("_rows").alias("rows"), "_c.null_rows"
    )
