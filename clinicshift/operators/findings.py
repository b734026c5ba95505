"""Diagnostics of a migrated batch, one row per offending record.

Every check returns ``entity, clinic_id, record_id, code`` where ``record_id``
is the offending row's own ``id``.  Findings only report; they never change or
remove data, and a row may be reported by several checks.

Checks run in two steps.  First the bad keys of all checks are found with
partial aggregates, in which repeated rows and hot keys collapse, and written:
identifiers that repeat, and references without a parent.  They are usually few.
All identifiers are compared for that, so they cross the network packed.
Their size is then measured, and up to a limit they are broadcast, so that rows
are marked while they are scanned and only marked rows leave their task.  Beyond
the limit rows that match no bad key are sifted out during the scan, and only the
others are joined to their keys by a shuffle.

Reports that only count findings skip the second step: the rows of a bad key are
counted while it is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicshift.functions.identity import packed, unpacked
from clinicshift.functions.keys import is_blank
from clinicshift.operators.sieve import sifted
from clinicshift.operators.sizing import DEFAULT_BROADCAST_LIMIT, estimated_bytes
from clinicshift.sinks.scratch import written

MISSING_ID = "missing_id"
DUPLICATE_ID = "duplicate_id"
REASONS = "reasons"
SUSPECT = "suspect"

# Foreign keys checked for orphans: (child entity, key column, parent entity).
# Parents come before their children in the order in which tables are published.
FOREIGN_KEYS = (
    ("pets", "client_id", "clients"),
    ("invoices", "client_id", "clients"),
    ("payments", "invoice_id", "invoices"),
)


def unresolved(foreign_key: str) -> str:
    """The code of rows whose ``foreign_key`` has no parent."""
    return f"unresolved_{foreign_key}"


def _text(key: str) -> Column:
    return unpacked(F.col(key)).alias(key)


def repeated_ids(frame: DataFrame, entity: str) -> DataFrame:
    """Identifiers of two or more rows, across all clinics."""
    counts = frame.where(F.col("id").isNotNull()).groupBy(packed(F.col("id")).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where("n > 1").select(
        F.lit(entity).alias("entity"), F.lit(DUPLICATE_ID).alias("code"), F.lit(None).cast("string").alias("clinic"), _text("key"), "n"
    )


def repeated_ids_by_clinic(frame: DataFrame, entity: str) -> DataFrame:
    """Like :func:`repeated_ids`, with the rows of each clinic.  All rows of an
    identifier go to one task, which adds them up by clinic and then over all."""
    rows = frame.where(F.col("id").isNotNull()).select(F.col("clinic_id").alias("clinic"), packed(F.col("id")).alias("key")).repartition("key")
    counts = rows.groupBy("clinic", "key").agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.withColumn("everywhere", F.sum("n").over(Window.partitionBy("key"))).where("everywhere > 1")
    return repeated.select(F.lit(entity).alias("entity"), F.lit(DUPLICATE_ID).alias("code"), "clinic", _text("key"), "n")


def unresolved_references(children: DataFrame, parents: DataFrame, foreign_key: str, entity: str) -> DataFrame:
    """References that match no parent ``id`` in the same clinic."""
    keys = children.where(F.col("clinic_id").isNotNull() & F.col(foreign_key).isNotNull())
    keys = keys.select(F.col("clinic_id").alias("clinic"), packed(F.col(foreign_key)).alias("key"))
    known = parents.select(F.col("clinic_id").alias("clinic"), packed(F.col("id")).alias("key"))
    orphans = keys.groupBy("clinic", "key").agg(F.count(F.lit(1)).alias("n")).join(known, ["clinic", "key"], "left_anti")
    return orphans.select(F.lit(entity).alias("entity"), F.lit(unresolved(foreign_key)).alias("code"), "clinic", _text("key"), "n")


def mark(frame: DataFrame, keys: DataFrame, on: Column, flag: str, small: bool) -> DataFrame:
    """``frame`` plus ``flag``, true for rows that match one of the distinct
    ``keys`` (null for others).  ``small`` keys are broadcast."""
    keys = keys.withColumn(flag, F.lit(True))
    return frame.join(F.broadcast(keys) if small else keys, on, "left")


@dataclass(frozen=True)
class BadKeys:
    """Keys whose rows fail a check (``entity, code, clinic, key`` and ``n``, the
    number of these rows), and whether they are few enough to be sent to every task."""

    keys: DataFrame
    small: bool

    @classmethod
    def write(cls, found: Iterable[DataFrame], broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> BadKeys:
        keys = written(reduce(DataFrame.unionByName, found), "bad-keys")
        return cls(keys, estimated_bytes(keys) <= broadcast_limit)

    def of(self, entity: str, code: str) -> DataFrame:
        return self.keys.where((F.col("entity") == entity) & (F.col("code") == code)).select(
            F.col("clinic").alias("_clinic"), F.col("key").alias("_key")
        )


def bad_keys(tables: dict[str, DataFrame], broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> BadKeys:
    """The bad keys of a whole batch, found and written in one job."""
    found = [repeated_ids(frame, entity) for entity, frame in tables.items()]
    found += [unresolved_references(tables[child], tables[parent], key, child) for child, key, parent in FOREIGN_KEYS]
    return BadKeys.write(found, broadcast_limit)


def _foreign_keys(entity: str) -> list[str]:
    return [key for child, key, _ in FOREIGN_KEYS if child == entity]


def with_suspicion(
    frame: DataFrame,
    entity: str,
    bad: BadKeys,
    ids: bool = True,
    foreign_keys: Iterable[str] | None = None,
    others: Iterable[tuple[list[str], DataFrame]] = (),
) -> DataFrame:
    """``frame`` plus ``suspect``, false for rows that pass the checks of
    :func:`with_reasons` and match none of the ``others`` (see :func:`sifted`).
    Some rows that pass are suspects too."""
    foreign_keys = _foreign_keys(entity) if foreign_keys is None else list(foreign_keys)
    wanted = [(["clinic_id", key], bad.of(entity, unresolved(key))) for key in foreign_keys]
    missing = [F.col(key).isNull() for key in foreign_keys] + [F.col("clinic_id").isNull()] * bool(foreign_keys)
    if ids:
        wanted.append((["id"], bad.of(entity, DUPLICATE_ID).select("_key")))
        missing.append(is_blank(F.col("id")))
    marked = sifted(frame, SUSPECT, *wanted, *others)
    # Not joined by "or": a filter would be split up, and identifiers computed once more to check them.
    return marked.withColumn(SUSPECT, F.greatest(SUSPECT, *missing))


def with_reasons(
    frame: DataFrame, entity: str, bad: BadKeys, ids: bool = True, foreign_keys: Iterable[str] | None = None
) -> DataFrame:
    """``frame`` plus ``reasons``, the codes of all checks that the row fails:
    of its own identifier if ``ids``, and of the entity's foreign keys."""
    columns = frame.columns
    if foreign_keys is None:
        foreign_keys = _foreign_keys(entity)
    reasons = []
    if ids:
        frame = mark(frame, bad.of(entity, DUPLICATE_ID).drop("_clinic"), F.col("id") == F.col("_key"), "_repeated", bad.small).drop("_key")
        reasons += [F.when(is_blank(F.col("id")), MISSING_ID), F.when(F.col("_repeated"), DUPLICATE_ID)]
    for key in foreign_keys:
        flag, code = f"_without_{key}", unresolved(key)
        same = (F.col(key) == F.col("_key")) & (F.col("clinic_id") == F.col("_clinic"))
        frame = mark(frame, bad.of(entity, code), same, flag, bad.small).drop("_key", "_clinic")
        reasons.append(F.when(F.col(flag) | F.col(key).isNull() | F.col("clinic_id").isNull(), code))
    return frame.select(*columns, F.array_compact(F.array(*reasons)).alias(REASONS))


def _reported(
    frame: DataFrame, entity: str, bad: BadKeys, ids: bool = True, foreign_keys: Iterable[str] | None = None
) -> DataFrame:
    """The findings of the checks of :func:`with_reasons`."""
    if not bad.small:
        frame = with_suspicion(frame, entity, bad, ids, foreign_keys).where(SUSPECT).drop(SUSPECT)
    failing = with_reasons(frame, entity, bad, ids, foreign_keys).where(F.size(REASONS) > 0)
    return failing.select(F.lit(entity).alias("entity"), "clinic_id", F.col("id").alias("record_id"), F.explode(REASONS).alias("code"))


def missing_ids(frame: DataFrame, entity: str) -> DataFrame:
    """Rows whose ``id`` is null or blank (spaces trimmed, tabs kept)."""
    rows = frame.where(is_blank(F.col("id")))
    return rows.select(F.lit(entity).alias("entity"), "clinic_id", F.col("id").alias("record_id"), F.lit(MISSING_ID).alias("code"))


def duplicate_ids(frame: DataFrame, entity: str, bad: BadKeys | None = None) -> DataFrame:
    """One finding for every row whose ``id`` occurs in two or more rows of
    the entity, across all clinics; null IDs are never duplicates."""
    bad = bad or BadKeys.write([repeated_ids(frame, entity)])
    return _reported(frame, entity, bad, foreign_keys=()).where(F.col("code") == DUPLICATE_ID)


def orphan_references(
    children: DataFrame, parents: DataFrame, foreign_key: str, entity: str, bad: BadKeys | None = None
) -> DataFrame:
    """Children whose ``foreign_key`` matches no parent ``id`` in the same
    clinic; a null key is an orphan."""
    bad = bad or BadKeys.write([unresolved_references(children, parents, foreign_key, entity)])
    return _reported(children, entity, bad, ids=False, foreign_keys=(foreign_key,))


def batch_findings(tables: dict[str, DataFrame], broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Union of the eleven checks: duplicate and missing IDs of the four
    entities plus the three foreign-key checks, one row per finding."""
    bad = bad_keys(tables, broadcast_limit)
    return reduce(DataFrame.unionByName, [_reported(frame, entity, bad) for entity, frame in tables.items()])


def _without_key(frame: DataFrame, entity: str) -> DataFrame:
    """Findings that a row shows by itself: a missing identifier or reference."""
    codes = [F.when(is_blank(F.col("id")), MISSING_ID)]
    codes += [F.when(F.col(key).isNull() | F.col("clinic_id").isNull(), unresolved(key)) for child, key, _ in FOREIGN_KEYS if child == entity]
    code = F.explode(F.array_compact(F.array(*codes))).alias("code")
    return frame.select(F.lit(entity).alias("entity"), code, F.col("clinic_id").alias("clinic"), F.lit(1).cast("long").alias("n"))


def _counted(tables: dict[str, DataFrame], repeated: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The findings of all checks, counted (``n``) by key: ``entity, code, clinic, n``."""
    found = [repeated(frame, entity) for entity, frame in tables.items()]
    found += [unresolved_references(tables[child], tables[parent], key, child) for child, key, parent in FOREIGN_KEYS]
    found = [keys.drop("key") for keys in found] + [_without_key(frame, entity) for entity, frame in tables.items()]
    return reduce(DataFrame.unionByName, found)


def findings_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``entity, code, affected_rows`` for every rule with findings."""
    return _counted(tables, repeated_ids).groupBy("entity", "code").agg(F.sum("n").alias("affected_rows"))


def counts_by_source(feeds: dict[str, DataFrame], owners: DataFrame, pets: DataFrame, payments: DataFrame) -> DataFrame:
    """``entity, code`` and one column per source with the findings of that
    source's batch, for rules with a finding in any of them.

    ``feeds`` holds each source's normalised invoices; the other exports are
    shared.  Identifiers are one-to-one images of source, clinic and key, so the
    keys are compared instead and no row is hashed once per source.  For the
    same reason an identifier is never missing.  All feeds are counted together,
    and every export is read once per check."""
    sources = list(feeds)
    invoices = reduce(DataFrame.unionByName, [
        feed.select(F.lit(source).alias("source"), "clinic_id", "invoice_id", "client_id") for source, feed in feeds.items()
    ])
    rows = F.count(F.lit(1)).alias("n")
    any_source = [F.sum("n").alias(source) for source in sources]
    by_source = [F.sum(F.when(F.col("source") == source, F.col("n"))).alias(source) for source in sources]

    def repeated(frame: DataFrame, *key: str) -> DataFrame:
        return frame.groupBy(*key).agg(rows).where("n > 1")

    def orphaned(children: DataFrame, *key: str) -> DataFrame:
        return children.groupBy(*key).agg(rows).join(owners, ["clinic_id", "client_id"], "left_anti")

    known = invoices.groupBy("clinic_id", "invoice_id").agg(*[F.bool_or(F.col("source") == s).alias(s) for s in sources])
    paid = payments.groupBy("clinic_id", "invoice_id").agg(rows).join(known, ["clinic_id", "invoice_id"], "left")
    unpaid = [F.sum(F.when(~F.coalesce(source, F.lit(False)), F.col("n"))).alias(source) for source in sources]
    counts = {
        ("clients", DUPLICATE_ID): repeated(owners, "clinic_id", "client_id").agg(*any_source),
        ("pets", DUPLICATE_ID): repeated(pets, "clinic_id", "pet_id").agg(*any_source),
        ("invoices", DUPLICATE_ID): repeated(invoices, "source", "clinic_id", "invoice_id").agg(*by_source),
        ("payments", DUPLICATE_ID): repeated(payments, "clinic_id", "payment_id").agg(*any_source),
        ("pets", unresolved("client_id")): orphaned(pets, "clinic_id", "client_id").agg(*any_source),
        ("invoices", unresolved("client_id")): orphaned(invoices, "source", "clinic_id", "client_id").agg(*by_source),
        ("payments", unresolved("invoice_id")): paid.agg(*unpaid),
    }
    zeros = [F.coalesce(source, F.lit(0).cast("long")).alias(source) for source in sources]
    found = [total.select(F.lit(entity).alias("entity"), F.lit(code).alias("code"), *zeros) for (entity, code), total in counts.items()]
    return reduce(DataFrame.unionByName, found).where(F.greatest(*sources) > 0)


def findings_per_clinic(tables: dict[str, DataFrame]) -> DataFrame:
    """``clinic_id, finding_count`` over all checks."""
    return _counted(tables, repeated_ids_by_clinic).groupBy(F.col("clinic").alias("clinic_id")).agg(F.sum("n").alias("finding_count"))
