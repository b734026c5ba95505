"""Publishing only rows that leave the target consistent.

A row is *invalid* if it fails a check of its identifier or of a reference.  A
row is *dependent* if it passes, but the row it refers to is held back: payments
wait for their invoice, invoices and pets for their client.  Both kinds go to a
quarantine with their reasons; everything else is published.  So every published
identifier is unique, every published reference resolves in its clinic, and no
row is lost or in both places.

Tables are handled parents first.  What a table's children have to know about it
is the identifiers in its quarantine, which are few and already written.  Rows
that certainly pass are told apart while the table is scanned; only the others are
compared with the bad keys and with what is held back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from clinicshift.operators.findings import FOREIGN_KEYS, REASONS, SUSPECT, BadKeys, mark, with_reasons, with_suspicion
from clinicshift.operators.sizing import DEFAULT_BROADCAST_LIMIT, estimated_bytes
from clinicshift.sinks.publish import COMPRESSION, PARTITION_COLUMN, by_clinic, read_published
from clinicshift.sinks.scratch import written
from clinicshift.sources.schemas import TARGET_SCHEMAS

HELD = "held_"


def quarantine_schema(entity: str) -> StructType:
    return StructType([*TARGET_SCHEMAS[entity].fields]).add(REASONS, ArrayType(StringType()))


def read_quarantine(spark, root: str, entity: str) -> DataFrame:
    """The rows of a table that were held back, with their ``reasons``."""
    schema = quarantine_schema(entity)
    return spark.read.schema(schema).parquet(f"{root}/{entity}").select(*schema.fieldNames())


def with_dependents(frame: DataFrame, foreign_key: str, held: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Add the reason ``held_<foreign_key>`` to rows that pass every check but
    refer to a row of ``held`` in the same clinic."""
    keys = held.where(F.col("id").isNotNull()).select(F.col("clinic_id").alias("_clinic"), F.col("id").alias("_key")).distinct()
    same = (F.col(foreign_key) == F.col("_key")) & (F.col("clinic_id") == F.col("_clinic"))
    marked = mark(frame, keys, same, "_held", estimated_bytes(keys) <= broadcast_limit)
    waits = F.col("_held") & (F.size(REASONS) == 0)
    return marked.select(
        *[c for c in frame.columns if c != REASONS],
        F.when(waits, F.array(F.lit(HELD + foreign_key))).otherwise(F.col(REASONS)).alias(REASONS),
    )


def publish_consistent(tables: dict[str, DataFrame], bad: BadKeys, root: str, quarantine: str) -> DataFrame:
    """Publish the valid rows of every table to ``<root>/<entity>`` and write the
    others to ``<quarantine>/<entity>``; neither folder may hold the table yet.

    Returns ``entity, clinic_id, migrated_rows, published_rows, invalid_rows,
    dependent_rows``, counted in what was written."""
    counts = []
    for entity, frame in tables.items():
        spark = frame.sparkSession
        held = {key: read_quarantine(spark, quarantine, parent) for child, key, parent in FOREIGN_KEYS if child == entity}
        others = [([PARTITION_COLUMN, key], rows.select(PARTITION_COLUMN, "id")) for key, rows in held.items()]
        sifted = with_suspicion(frame, entity, bad, others=others)
        judged = with_reasons(sifted.where(SUSPECT).drop(SUSPECT), entity, bad)
        for key, rows in held.items():
            judged = with_dependents(judged, key, rows)
        judged = written(judged, "suspects")
        passed = F.size(REASONS) == 0
        judged.where(~passed).hint("rebalance").write.parquet(f"{quarantine}/{entity}", compression=COMPRESSION)
        published = sifted.where(~F.col(SUSPECT)).drop(SUSPECT).unionByName(judged.where(passed).drop(REASONS))
        by_clinic(published).write.partitionBy(PARTITION_COLUMN).parquet(f"{root}/{entity}", compression=COMPRESSION)

        waits = F.array_join(REASONS, ",").startswith(HELD)
        held = read_quarantine(spark, quarantine, entity).select(PARTITION_COLUMN, F.when(waits, "dependent").otherwise("invalid").alias("state"))
        published = read_published(spark, f"{root}/{entity}", entity).select(PARTITION_COLUMN, F.lit("published").alias("state"))
        counts.append(held.unionByName(published).groupBy(PARTITION_COLUMN).agg(
            F.count(F.lit(1)).alias("migrated_rows"),
            *[F.count_if(F.col("state") == state).alias(f"{state}_rows") for state in ("published", "invalid", "dependent")],
        ).select(F.lit(entity).alias("entity"), "*"))
    return reduce(DataFrame.unionByName, counts)
