"""Signed minor-unit (cent) conversions.

All money is carried as signed 64-bit cents.  Conversions rely on ANSI
arithmetic: an overflow or malformed value raises instead of wrapping or
turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def major_to_cents(amount: Column) -> Column:
    """Major currency units to cents: round half away from zero to two
    decimals first, then scale by 100, as a bigint (1.005 -> 101,
    -1.005 -> -101, 19.99 -> 1999)."""
    return (amount.cast("decimal(18,2)") * F.lit(100)).cast("bigint")


def credit_flag_to_cents(cents: Column, is_credit: Column) -> Column:
    """Absolute cents plus a credit flag to signed cents; a null flag is not
    a credit and no absolute value is taken."""
    return F.when(is_credit, -cents).otherwise(cents)
