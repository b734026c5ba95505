"""Shared Spark session and small hand-built exports."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from clinicshift.sources.schemas import EXPORT_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clinicshift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clinicshift-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


# Exports invented for the tests, one case per rule: a re-exported invoice and
# owner, a credit note, placeholder, retired and tied vets, references that are
# absent, differ in case, lie in another clinic or in the archive.
CURRENT = [
    ("007", "R-1", "K1", "UNKNOWN", 12050, "2019-03-02"),
    ("007", "R-2", "K1", "V1", 4999, "2019-03-02"),
    ("007", "R-2", "K1", "V1", 5099, "2019-04-01"),
    ("007", "R-3", "K2", "V2", -4999, "2020-02-29"),
    ("007", "R-4", "K9", None, 0, None),
    ("ost", "R-1", "K1", "V1", 800000000, "2021-07-31"),
    ("ost", "R-5", "K1", "V3", 150, "2021-08-01"),
]
ARCHIVE = [("R-0", "007", "K2", "V1", 2500, "2012-05-05")]


def demo_tables() -> dict[str, list[tuple]]:
    return {
        "invoices": CURRENT,
        "archived_invoices": ARCHIVE,
        "gross_sales": [(c, i, o, v, Decimal(a) / 100, d) for c, i, o, v, a, d in CURRENT],
        "ledger": list(CURRENT),
        "nested_invoices": [((c,), i, (o,), v, (a,), d) for c, i, o, v, a, d in CURRENT],
        "charges": [(c, i, o, v, abs(a), a < 0, d) for c, i, o, v, a, d in CURRENT],
        "owners": [("007", "K1", "Ida"), ("007", "K2", None), ("ost", "K1", "Ann"), ("ost", "K1", "Anna")],
        "pets": [("007", "T1", "K1", "Fips"), ("ost", "T1", "k1", "Rex")],
        "payments": [("007", "Z1", "R-2", 5099), ("007", "Z2", "R-0", 2500), ("ost", "Z1", "R-7", 10), ("ost", "Z2", "R-3", 5)],
        "vets": [
            ("V1", "Blum, later by revision only", True, "2020-01-01", 9),
            ("V1", "Dr. Blum", True, "2020-06-01", 2),
            ("V2", "Roth", True, "2019-01-01", 1),
            ("V2", "Roth", False, "2019-02-01", 1),
            ("V3", "Tie, inactive", False, "2020-01-01", 1),
            ("V3", "Lund", True, "2020-01-01", 1),
        ],
        "clinics": [("007", "Harbour"), ("ost", "East"), ("new", "No data yet")],
    }


def write_exports(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, EXPORT_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="session")
def demo_root(spark) -> str:
    return write_exports(spark, tempfile.mkdtemp(prefix="demo-exports-"), demo_tables())
