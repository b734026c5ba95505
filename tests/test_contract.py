import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from clinicshift.plans.quality import export_schema_check
from clinicshift.sources.contract import SchemaContractError, require_schema, schema_problems
from clinicshift.sources.exports import load_export
from clinicshift.sources.schemas import INVOICE_INPUT

from tests.conftest import demo_tables, write_exports


def schema(*fields):
    return StructType([StructField(n, t) for n, t in fields])


def test_extra_columns_and_order_are_allowed():
    actual = schema(*reversed([(f.name, f.dataType) for f in INVOICE_INPUT.fields]), ("extra", StringType()))
    assert schema_problems(actual, INVOICE_INPUT, "invoices") is None


def test_every_problem_is_listed_in_required_order():
    actual = schema(("clinic_id", StringType()), ("amount_cents", IntegerType()), ("Invoice_id", StringType()))
    assert schema_problems(actual, INVOICE_INPUT, "invoices") == (
        "invoices schema mismatch: missing invoice_id; missing client_id; missing vet_id; "
        "amount_cents: expected bigint, got int; missing invoice_date"
    )


def test_repeated_names_are_reported_sorted():
    actual = schema(("b", LongType()), ("a", LongType()), ("b", LongType()), ("a", StringType()))
    assert schema_problems(actual, INVOICE_INPUT, "t") == "t has duplicate column names: a, b"


def test_a_failing_table_is_refused(spark, scratch):
    tables = demo_tables()
    write_exports(spark, scratch, tables)
    broken = spark.createDataFrame([("c", "i")], "clinic_id string, invoice_id string")
    broken.write.parquet(f"{scratch}/broken.parquet")
    with pytest.raises(SchemaContractError):
        require_schema(spark.read.parquet(f"{scratch}/broken.parquet"), INVOICE_INPUT, "broken")
    result = {r.table_name: (r.ok, r.problems) for r in export_schema_check(spark, scratch).collect()}
    assert all(ok for ok, _ in result.values()) and len(result) == 11
    assert load_export(spark, scratch, "invoices").columns == list(INVOICE_INPUT.fieldNames())


def test_schema_check_reports_a_mistyped_export(spark, scratch):
    tables = demo_tables()
    del tables["invoices"]
    write_exports(spark, scratch, tables)
    spark.createDataFrame([("c", "i", 1)], "clinic_id string, invoice_id string, amount_cents int").write.parquet(
        f"{scratch}/invoices.parquet"
    )
    result = {r.table_name: (r.ok, r.problems) for r in export_schema_check(spark, scratch).collect()}
    assert result["invoices"] == (
        False,
        "invoices schema mismatch: missing client_id; missing vet_id; amount_cents: expected bigint, got int; "
        "missing invoice_date",
    )
    with pytest.raises(SchemaContractError):
        load_export(spark, scratch, "invoices")
