"""Mixing sources to target weights by Poisson replication.

Every source has a mean repetition rate, its target share of the result over
its own rows.  A document appears as often as a Poisson variable of that mean
says, found by inverting the distribution at a uniform number that is hashed
from the whole row and a seed: reruns, retries and other cluster sizes give the
same mixture, and rows without an id or with a repeated one are drawn apart.
The copies are then shuffled globally.

A null source is a source of its own.  Rows that repeat exactly, in all columns,
get the same count each.  An empty table gives an empty table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift.operators.sizing import broadcast_if_small

RATE = "__repetition_rate"
STEPS = "__poisson_steps"
ORDER = "__shuffle_order"
COPY = "copy_no"


def poisson_steps(mean):
    """Cumulative probabilities of 0, 1, 2, ... as an array, up to the point
    where the rest is below double precision.  Terms are kept as logarithms,
    so large means do not underflow."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    first = F.exp(-mean)
    start = F.struct(F.array(first).alias("steps"), (-mean).alias("log_term"), first.alias("total"))

    def add(so_far, k):
        log_term = so_far["log_term"] + F.log(mean) - F.log(k.cast("double"))
        total = so_far["total"] + F.exp(log_term)
        return F.struct(
            F.concat(so_far["steps"], F.array(total)).alias("steps"), log_term.alias("log_term"), total.alias("total")
        )

    counted = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda end: end["steps"])
    return F.when(mean > 0, counted).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None, rows: int | None, power: float) -> DataFrame:
    """Mean repetitions per source: one row for each source of ``docs``."""
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "named string, weight double")
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    totals = weighted.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not totals["n"] or not totals["weight"]:
        scale = 0.0
    else:
        scale = (totals["n"] if rows is None else rows) / totals["weight"]
    if not math.isfinite(scale):
        raise ValueError("the weights must sum to a finite positive number")
    return weighted.select("source", (F.col("weight") * F.lit(scale) / F.col("n")).alias(RATE))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, rows: int | None = None, power: float = 0.5, seed: int = 17
) -> DataFrame:
    """Documents repeated to target weights and shuffled: the columns of
    ``docs`` and ``copy_no``, from 1 (a column of that name is replaced).

    ``weights`` gives each source's share; sources that it leaves out are not
    wanted.  Without it, shares follow the row counts to the given power, which
    lifts small sources.  ``rows`` is the expected size of the result, by
    default that of the input.
    """
    rates = repetition_rates(docs, weights, rows, power).withColumn(STEPS, poisson_steps(F.col(RATE)))
    rates = rates.select(F.col("source").alias("__source"), STEPS)
    rates = broadcast_if_small(rates, 16 << 20) or rates
    kept = [c for c in docs.columns if c != COPY]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *kept), 11) * F.lit(2.0**-53)
    times = F.size(F.filter(STEPS, lambda step: step <= uniform))
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn(COPY, times)
        .where(F.col(COPY) > 0)
        .withColumn(COPY, F.explode(F.sequence(F.lit(1), COPY)))
        .withColumn(ORDER, F.xxhash64(F.lit(seed + 1), *kept, COPY))
        .repartition(ORDER)
        .sortWithinPartitions(ORDER)
        .select(*kept, COPY)
    )
