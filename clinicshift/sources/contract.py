"""Schema contracts for staged exports.

A table is admitted only when every required column exists with exactly the
required type (names case-sensitive, no widening, nested fields compared
with their nullability, top-level nullability ignored) and no column name
repeats.  All problems are reported together.  Extra columns and column
order are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType


class SchemaContractError(ValueError):
    """Raised when a table does not satisfy its declared schema."""


def schema_problems(actual: StructType, expected: StructType, label: str) -> str | None:
    """The contract message for ``actual`` against ``expected``, or None when
    the schema is acceptable."""
    names = [f.name for f in actual.fields]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        return f"{label} has duplicate column names: {', '.join(repeated)}"
    present: dict[str, DataType] = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        got = present.get(field.name)
        if got is None:
            problems.append(f"missing {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, got {got.simpleString()}")
    if problems:
        return f"{label} schema mismatch: {'; '.join(problems)}"
    return None


def require_schema(frame: DataFrame, expected: StructType, label: str) -> DataFrame:
    """``frame`` unchanged when it satisfies ``expected``; otherwise raise
    :class:`SchemaContractError` listing every problem."""
    problem = schema_problems(frame.schema, expected, label)
    if problem is not None:
        raise SchemaContractError(problem)
    return frame
