"""Rows of a large table that may match one of many keys.

Looking up millions of keys by a shuffle join moves every row of the table,
although few of them match.  A sieve tells most of the others apart while they are
scanned: every key sets one bit, chosen by its hash, in a table of bits that is
small enough to be broadcast however many keys there are.  A row whose bit is not
set matches no key.  A row whose bit is set may match, and is then looked up
exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^27 bits, 16 MB: with four million keys, 3% of the other rows pass.
SIEVE_ROWS = 1 << 17
WORDS = 16
WORD_BITS = 64


def _place(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SIEVE_ROWS * WORDS * WORD_BITS))


def sieve(keys: DataFrame) -> DataFrame:
    """``row, words``: the bits set by ``keys``, for rows that have any."""
    bits = keys.select(_place(keys.columns).alias("place")).select(
        F.expr(f"place div {WORDS * WORD_BITS}").alias("row"),
        F.expr(f"place div {WORD_BITS} % {WORDS}").alias("word"),
        F.expr(f"shiftleft(1L, CAST(place % {WORD_BITS} AS INT))").alias("bit"),
    )
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == word, F.col("bit"))), F.lit(0).cast("long")) for word in range(WORDS)]
    return bits.groupBy("row").agg(F.array(*words).alias("words"))


def sifted(frame: DataFrame, flag: str, *wanted: tuple[list[str], DataFrame]) -> DataFrame:
    """``frame`` plus ``flag``, false for rows that match no key.

    ``wanted`` pairs columns of ``frame`` with a table of keys, whose columns have
    the same types in the same order.  Nulls match nulls."""
    names, passed = frame.columns, []
    for n, (columns, keys) in enumerate(wanted):
        place, row, words = f"_place{n}", f"_row{n}", f"_words{n}"
        bits = F.broadcast(sieve(keys).withColumnsRenamed({"row": row, "words": words}))
        frame = frame.withColumn(place, _place(columns)).join(bits, F.expr(f"{place} div {WORDS * WORD_BITS}") == F.col(row), "left")
        bit = F.expr(f"getbit({words}[CAST({place} div {WORD_BITS} % {WORDS} AS INT)], CAST({place} % {WORD_BITS} AS INT))")
        passed.append(F.coalesce(bit == 1, F.lit(False)))
    return frame.select(*names, reduce(lambda a, b: a | b, passed, F.lit(False)).alias(flag))
