"""Compare a Spark DataFrame with a DuckDB query over the same exports."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(frame, folder: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when
    equal as multisets of rows with the same columns)."""
    columns, expected = duckdb_rows(folder, sql)
    problems = []
    if list(frame.columns) != columns:
        problems.append(f"columns {frame.columns} != {columns}")
    got = multiset(frame.collect())
    want = multiset(expected)
    if got != want:
        missing = list((want - got).elements())[:3]
        extra = list((got - want).elements())[:3]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}")
    return problems
