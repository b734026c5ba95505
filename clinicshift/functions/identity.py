"""Deterministic clinic-scoped identifiers as native Spark expressions.

An identifier is a name-based (version 3) UUID of a length-prefixed key::

    L(source) L(clinic_id) L(kind) L(source_id)      with L(v) = "<len>:<v>"

where ``len`` counts UTF-16 code units (an emoji counts 2).  The UUID is the
MD5 digest of the key's UTF-8 bytes with no namespace, with the version
nibble set to 3 and the variant nibble forced to the RFC 4122 range.  Length
prefixes keep ``("ab", "c")`` and ``("a", "bc")`` apart.

The expression is pure Catalyst (``md5``, ``concat``, ``substring``,
``translate``), so it runs inside whole-stage codegen on the executors and
the same key always yields the same ID in every run, cluster and engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digit -> RFC 4122 variant digit (high two bits forced to 10).
_HEX_DIGITS = "0123456789abcdef"
_VARIANT_DIGITS = "89ab89ab89ab89ab"

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# Longer than a packed UUID, so that no other text looks like one.
_TEXT_MARK = " " * (_UUID_BYTES + 1)


def utf16_length(value: Column) -> Column:
    """Length of a string in UTF-16 code units.

    Pure ASCII strings (byte length equals character length) skip the
    re-encoding, which is the common case for source keys.
    """
    encoded = F.octet_length(F.encode(value, "UTF-16BE")).cast("bigint")
    return F.when(F.octet_length(value) == F.length(value), F.length(value).cast("bigint")).otherwise(
        F.shiftright(encoded, 1)
    )


def _literal_part(text: str) -> str:
    return f"{len(text.encode('utf-16-be')) // 2}:{text}"


def _part(value: Column | str) -> Column:
    if isinstance(value, str):
        return F.lit(_literal_part(value))
    return F.concat(utf16_length(value).cast("string"), F.lit(":"), value)


def stable_id(source: Column | str, clinic_id: Column | str, kind: Column | str, source_id: Column | str) -> Column:
    """Version-3 UUID text for ``(source, clinic_id, kind, source_id)``.

    Plain ``str`` arguments are literals and are folded at plan time; columns
    are evaluated per row.  A null key part raises an error when the
    identifier is computed, instead of silently producing a null ID.
    """
    key = F.concat(_part(source), _part(clinic_id), _part(kind), _part(source_id))
    digest = F.coalesce(F.md5(key), F.raise_error(F.lit("null part in identifier key")))
    formatted = F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-3"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        F.translate(F.substring(digest, 17, 1), _HEX_DIGITS, _VARIANT_DIGITS),
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )
    # The error above fires before a null could appear; the empty fallback
    # only tells the optimizer that IDs are never null, so null checks on
    # them fold away instead of recomputing the digest.
    return F.coalesce(formatted, F.lit(""))


def packed(identifier: Column) -> Column:
    """The identifier as bytes, for shuffles: 16 instead of 36 for a UUID in lower
    case.  Any other text is kept behind a mark; different identifiers stay
    different, and :func:`unpacked` gives them back."""
    digits = F.coalesce(F.unhex(F.replace(identifier, F.lit("-"), F.lit(""))), F.lit("").cast("binary"))
    return F.when(identifier.rlike(_UUID), digits).otherwise(F.concat(F.lit(_TEXT_MARK), identifier).cast("binary"))


def unpacked(value: Column) -> Column:
    """The text of an identifier from :func:`packed`."""
    parts = [F.hex(F.substring(value, start, size)) for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    uuid = F.lower(F.concat_ws("-", *parts))
    text = F.substring(value, len(_TEXT_MARK) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(value) == _UUID_BYTES, uuid).otherwise(text)
