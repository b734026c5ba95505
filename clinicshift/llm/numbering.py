"""Consecutive numbers for the rows of a distributed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicshift.operators.sizing import broadcast_if_small
from clinicshift.sinks.scratch import written

PLACE = "__place"
#: monotonically_increasing_id() holds the partition above this bit and the row within it below.
PARTITION_BIT = 33


def numbered(frame: DataFrame, groups: list[str], order: list[str], label: str = "numbered") -> DataFrame:
    """``frame`` plus ``number``, from 0 without gaps within each group in
    ascending order (nulls first), and ``total``, the rows of the group.

    Rows are dealt by ranges of group and order, so a group of any size is
    spread over many tasks; only the row counts of the ranges are added up.
    Rows that tie in ``order`` are numbered in any order.  The table is written
    once, which fixes the numbers for everything that reads it.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*groups, *order)]
    dealt = frame.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(PLACE, F.monotonically_increasing_id())
    placed = written(dealt, label).withColumn("__part", F.shiftright(PLACE, PARTITION_BIT))

    ranges = placed.groupBy(*groups, "__part").agg(F.min(PLACE).alias("__first"), F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(
        *[F.col(c).alias(f"__g{i}") for i, c in enumerate(groups)],
        F.col("__part").alias("__p"),
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(whole).alias("total"),
    )
    shifts = written(shifts, f"{label}-ranges")
    same = [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(groups)]
    joined = placed.join(broadcast_if_small(shifts, 16 << 20) or shifts, reduce(lambda a, b: a & b, same, F.col("__part") == F.col("__p")))
    return joined.select(*frame.columns, (F.col(PLACE) + F.col("__shift")).alias("number"), "total")
