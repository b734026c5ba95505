"""Size-checked broadcasts.

A side of a join is broadcast only after its serialised size has been
measured with one small aggregate and found below a limit; beyond the limit
the caller takes a shuffle-based plan instead.  The measurement counts the
bytes of the columns that will be shipped, so long text values (vet names
can run to thousands of characters) are accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD = 32


def estimated_bytes(frame: DataFrame) -> int:
    """Approximate in-memory size of ``frame``: UTF-8 bytes of every string
    column or struct field, 8 bytes per other one and a fixed overhead per row."""
    parts = [F.lit(_ROW_OVERHEAD)]
    fields = [(F.col(f"`{field.name}`"), field.dataType) for field in frame.schema.fields]
    while fields:
        value, kind = fields.pop()
        if kind.typeName() == "struct":
            fields += [(value[field.name], field.dataType) for field in kind.fields]
        elif kind.typeName() == "string":
            parts.append(F.coalesce(F.octet_length(value), F.lit(0)))
        else:
            parts.append(F.lit(8))
    row_bytes = parts[0]
    for part in parts[1:]:
        row_bytes = row_bytes + part
    total = frame.agg(F.coalesce(F.sum(row_bytes.cast("bigint")), F.lit(0)).alias("b")).first()
    return int(total["b"])


def broadcast_if_small(frame: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame | None:
    """``broadcast(frame)`` when its measured size is within ``limit``,
    otherwise None so the caller can fall back to a shuffle."""
    if estimated_bytes(frame) <= limit:
        return F.broadcast(frame)
    return None
