"""Reading staged exports.

Exports are Parquet datasets named after the table (``<root>/<name>.parquet``).
Only Parquet footers are touched when a scan is built; rows are read lazily
by the query that uses them, with column pruning and filter push-down.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from clinicshift.sources.contract import SchemaContractError, require_schema, schema_problems
from clinicshift.sources.schemas import EXPORT_SCHEMAS


def export_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def staged_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of the named staged export, with its own columns and types.

    An unknown export name is an error that names it.
    """
    if name not in EXPORT_SCHEMAS:
        known = ", ".join(sorted(EXPORT_SCHEMAS))
        raise ValueError(f"unknown staged export {name!r}; known exports: {known}")
    return spark.read.parquet(export_path(root, name))


def exact_names(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` in which ``name`` and ``NAME`` are different columns."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def file_schema(exact: SparkSession, path: str) -> StructType:
    """The schema of a Parquet dataset with its column names as they are;
    ``exact`` comes from :func:`exact_names`.

    Spark refuses a dataset in which a name repeats.  Its names then come from a
    file's footer, and the types, which nobody can use, are void."""
    try:
        return exact.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return StructType([StructField(name, NullType()) for name in _footer_names(exact, path)])


def _footer_names(spark: SparkSession, path: str) -> list[str]:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(conf).listStatus(folder)
    first = next(f.getPath() for f in files if not f.getPath().getName().startswith(("_", ".")))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(first, conf))
    try:
        return [field.getName() for field in reader.getFileMetaData().getSchema().getFields()]
    finally:
        reader.close()


def _with_exact_names(spark: SparkSession, path: str, expected: StructType, label: str) -> DataFrame:
    """The declared columns of a dataset that has others which differ from them
    only in case.  A scan keeps the settings of the session that made it, so it
    is made beside ``spark`` and handed over as a view."""
    view, exact = f"export_{uuid.uuid4().hex}", exact_names(spark)
    problem = schema_problems(file_schema(exact, path), expected, label)
    if problem is not None:
        raise SchemaContractError(problem)
    exact.read.schema(expected).parquet(path).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def load_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named export restricted to its declared columns, after checking
    the contract (exact types, no repeated names).  A failing table is
    refused before any row is read."""
    try:
        frame = staged_scan(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return _with_exact_names(spark, export_path(root, name), EXPORT_SCHEMAS[name], name)
    expected = EXPORT_SCHEMAS[name]
    require_schema(frame, expected, name)
    return frame.select(*[F.col(f"`{c}`") for c in expected.fieldNames()])
