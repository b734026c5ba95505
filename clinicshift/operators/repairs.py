"""References that fail only by case or white space.

A reference is broken if no parent of its clinic has exactly that key.  If one
parent's key is the same once case and surrounding white space are ignored, the
reference is taken to mean that parent.  With several such parents it stays
broken, as nothing tells which is meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift.functions.keys import folded_key
from clinicshift.operators.sizing import broadcast_if_small


def reference_repairs(children: DataFrame, parents: DataFrame, key: str, entity: str) -> DataFrame:
    """Broken references with a candidate: ``entity, clinic_id, given_key,
    candidates, repaired_key`` (null if there are several), ``child_rows``.

    Children are counted per reference first, and parents are folded only
    where a broken reference needs them."""
    given = children.groupBy("clinic_id", F.col(key).alias("given_key")).agg(F.count(F.lit(1)).alias("child_rows"))
    known = parents.select("clinic_id", F.col(key).alias("given_key")).distinct()
    broken = given.join(known, ["clinic_id", "given_key"], "left_anti").withColumn("folded", folded_key(F.col("given_key")))
    broken = broken.where(F.col("folded") != "")
    alike = known.withColumn("folded", folded_key(F.col("given_key"))).join(broken.select("clinic_id", "folded"), ["clinic_id", "folded"], "left_semi")
    found = alike.groupBy("clinic_id", "folded").agg(F.count(F.lit(1)).alias("candidates"), F.min("given_key").alias("only"))
    return broken.join(found, ["clinic_id", "folded"]).select(
        F.lit(entity).alias("entity"), "clinic_id", "given_key", "candidates", F.when(F.col("candidates") == 1, F.col("only")).alias("repaired_key"), "child_rows"
    )


def relinked(children: DataFrame, repairs: DataFrame, key: str) -> DataFrame:
    """``children`` with repaired references; all else stays as exported."""
    known = repairs.where(F.col("repaired_key").isNotNull()).select(F.col("clinic_id").alias("_clinic"), "given_key", "repaired_key")
    same = (F.col("clinic_id") == F.col("_clinic")) & (F.col(key) == F.col("given_key"))
    joined = children.join(broadcast_if_small(known) or known, same, "left")
    return joined.withColumn(key, F.coalesce("repaired_key", key)).select(children.columns)
