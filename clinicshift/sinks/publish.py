"""Publishing migrated tables as clinic-partitioned Parquet.

A publish replaces only the partitions of the clinics present in the data
(dynamic partition overwrite, set on each write so the session default never
matters); partitions of other clinics are left as they were.  Writing no
rows touches nothing, so an empty republish keeps the old partition.  The
four tables of a batch are written one after another with no transaction
across them; rerunning a publish is the recovery from a failure midway.

Spark's commit protocol stages files outside the partition folders and
moves them in only when the job commits, so an interrupted publish leaves no
partial partition and a rerun leaves each clinic's rows exactly once.

Identifiers are long hexadecimal text without repeats.  They cross the network
packed, and files are compressed with Zstandard, which halves such text; Snappy
leaves it as it is.

Read published tables back with an explicit schema: inferring partition
values would turn clinic ``007`` into the integer 7.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinicshift.functions.identity import packed, unpacked
from clinicshift.operators.entities import clinic_scope
from clinicshift.sources.schemas import PUBLISH_RESULT, TARGET_SCHEMAS

PARTITION_COLUMN = "clinic_id"
DEFAULT_AUDIT_FILES = 240
COMPRESSION = "zstd"
IDENTIFIERS = {"id", "client_id", "invoice_id"}


def by_clinic(frame: DataFrame) -> DataFrame:
    """``frame`` rebalanced by clinic, with the identifiers of a target table
    packed on the way."""
    ids = [c for c in frame.columns if c in IDENTIFIERS] if "id" in frame.columns else []
    moved = frame.withColumns({c: packed(F.col(c)) for c in ids}).hint("rebalance", PARTITION_COLUMN)
    return moved.withColumns({c: unpacked(F.col(c)) for c in ids})


def _writer(frame: DataFrame):
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(PARTITION_COLUMN)
        .format("parquet")
    )


def publish_clinic_table(frame: DataFrame, clinic_id: str, path: str) -> int:
    """Replace ``clinic_id``'s partition of the table at ``path`` with the
    clinic's rows of ``frame``; returns the number of rows written.

    The clinic filter is pushed to the scan.  The clinic's rows are then
    rebalanced without a key: adaptive execution packs a small clinic into
    a few files instead of one per input task and splits a large clinic
    over many writers (without adaptive execution the rows are dealt
    evenly).  The row count is observed during the write itself."""
    scoped = clinic_scope(frame, clinic_id)
    observed = Observation()
    counted = scoped.hint("rebalance").observe(observed, F.count(F.lit(1)).alias("rows"))
    _writer(counted).save(path)
    return int(observed.get["rows"])


def publish_batch(tables: dict[str, DataFrame], clinic_id: str, root: str) -> list[tuple[str, str, int]]:
    """Publish one clinic's slice of every table to ``<root>/<entity>``, in
    the tables' order; returns ``(entity, clinic_id, rows_written)``."""
    if not clinic_id:
        raise ValueError("clinic ID must not be empty")
    return [
        (entity, clinic_id, publish_clinic_table(frame, clinic_id, f"{root}/{entity}"))
        for entity, frame in tables.items()
    ]


def publish_all_clinics(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish every clinic present in each table to ``<root>/<entity>``.

    Rows are rebalanced by clinic before writing: adaptive execution splits
    large clinics over many writers and packs small ones into few files.
    Without adaptive execution every task writes the clinics it holds.
    Returns the rows per entity and clinic, counted in the files written."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for entity, frame in tables.items():
        replace_partitions(frame, f"{root}/{entity}")
        replaced = frame.select(PARTITION_COLUMN).distinct()
        counts.append(
            read_published(spark, f"{root}/{entity}", entity)
            .groupBy(PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .join(replaced, PARTITION_COLUMN, "left_semi")
            .select(F.lit(entity).alias("entity"), PARTITION_COLUMN, "rows_written")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def replace_partitions(frame: DataFrame, path: str) -> None:
    """Replace the partitions of exactly the clinics that ``frame`` holds.
    ``frame`` must not read the table at ``path`` itself."""
    _writer(by_clinic(frame)).save(path)


def empty_partitions(table: DataFrame, clinics: list[str]) -> None:
    """Replace the partitions of ``clinics`` with empty ones, in the published
    ``table``.  Writing no rows to the table itself would leave them as they are."""
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder")
    nothing = table.drop(PARTITION_COLUMN).limit(0)
    for row in table.where(F.col(PARTITION_COLUMN).isin(clinics)).select(folder).distinct().collect():
        nothing.write.mode("overwrite").parquet(unquote(row.folder))


def append_rows(frame: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``; files that are there stay."""
    by_clinic(frame).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path, compression=COMPRESSION)


def read_published(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """A published table read back with its declared schema; clinic IDs
    stay text exactly as written."""
    schema = TARGET_SCHEMAS[entity]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_result(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, PUBLISH_RESULT)


def audit_export(frame: DataFrame, path: str, files: int = DEFAULT_AUDIT_FILES) -> None:
    """Write a one-time, unpartitioned snapshot of ``frame`` to ``path`` in
    ``files`` evenly filled files (rows are dealt round-robin; a file stays
    empty and is not written only when some input task holds fewer rows
    than ``files``).  Fails, leaving the existing snapshot unchanged, when
    ``path`` already exists."""
    if files < 1:
        raise ValueError("files must be at least 1")
    frame.repartition(files).write.mode("errorifexists").parquet(path)
