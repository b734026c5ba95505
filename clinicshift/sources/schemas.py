"""Declared schemas of the staged exports and of the target tables.

Dates are ISO ``YYYY-MM-DD`` text and stay text; money is signed bigint
cents, except source two's ``gross`` in major units.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
L = LongType()
B = BooleanType()

INVOICE_INPUT = _schema(
    ("clinic_id", S), ("invoice_id", S), ("client_id", S), ("vet_id", S), ("amount_cents", L), ("invoice_date", S)
)
INVOICE_COLUMNS = tuple(INVOICE_INPUT.fieldNames())

EXPORT_SCHEMAS: dict[str, StructType] = {
    "invoices": INVOICE_INPUT,
    "archived_invoices": _schema(
        ("invoice_id", S), ("clinic_id", S), ("client_id", S), ("vet_id", S), ("amount_cents", L), ("invoice_date", S)
    ),
    "gross_sales": _schema(
        ("clinic", S), ("document", S), ("owner", S), ("clinician", S), ("gross", DecimalType(18, 2)), ("issued", S)
    ),
    "ledger": _schema(("site", S), ("reference", S), ("account", S), ("staff", S), ("minor_units", L), ("date", S)),
    "nested_invoices": _schema(
        ("location", _schema(("id", S))),
        ("id", S),
        ("customer", _schema(("id", S))),
        ("vet_id", S),
        ("total", _schema(("cents", L))),
        ("date", S),
    ),
    "charges": _schema(
        ("branch", S), ("number", S), ("customer", S), ("vet_id", S), ("cents", L), ("is_credit", B), ("date", S)
    ),
    "owners": _schema(("clinic_id", S), ("client_id", S), ("name", S)),
    "pets": _schema(("clinic_id", S), ("pet_id", S), ("client_id", S), ("name", S)),
    "payments": _schema(("clinic_id", S), ("payment_id", S), ("invoice_id", S), ("amount_cents", L)),
    "vets": _schema(("vet_id", S), ("name", S), ("active", B), ("updated_at", S), ("revision", L)),
    "clinics": _schema(("clinic_id", S), ("clinic_name", S)),
}

CLIENT = _schema(("id", S), ("clinic_id", S), ("name", S))
PET = _schema(("id", S), ("clinic_id", S), ("client_id", S), ("name", S))
INVOICE = _schema(
    ("id", S),
    ("source", S),
    ("clinic_id", S),
    ("source_id", S),
    ("client_id", S),
    ("vet_name", S),
    ("amount_cents", L),
    ("invoice_date", S),
)
PAYMENT = _schema(("id", S), ("clinic_id", S), ("invoice_id", S), ("amount_cents", L))

TARGET_SCHEMAS: dict[str, StructType] = {
    "clients": CLIENT,
    "pets": PET,
    "invoices": INVOICE,
    "payments": PAYMENT,
}

FINDING = _schema(("entity", S), ("clinic_id", S), ("record_id", S), ("code", S))
PUBLISH_RESULT = _schema(("entity", S), ("clinic_id", S), ("rows_written", L))
