import os
from collections import Counter

import pytest

from clinicshift.operators.enrich import enrich_clinic
from clinicshift.operators.entities import map_payments
from clinicshift.plans import migration
from clinicshift.sinks import publish as pub
from clinicshift.sources.schemas import EXPORT_SCHEMAS, TARGET_SCHEMAS


def test_static_session_default_does_not_erase_other_clinics(spark, scratch):
    # Target invoices made up for the test.
    rows = [(f"id{c}", "s", c, "1", "k", None, 1, None) for c in ("a", "b")]
    frame = spark.createDataFrame(rows, TARGET_SCHEMAS["invoices"])
    path = os.path.join(scratch, "invoices")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        pub.publish_clinic_table(frame, "a", path)
        pub.publish_clinic_table(frame, "b", path)
        pub.publish_clinic_table(frame, "a", path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert sorted(r.clinic_id for r in pub.read_published(spark, path, "invoices").collect()) == ["a", "b"]


def test_null_amount_raises_when_read(spark):
    payments = spark.createDataFrame([("c", "p", "i", None)], EXPORT_SCHEMAS["payments"])
    with pytest.raises(Exception, match="null amount_cents"):
        map_payments(payments, "vet_system_one").collect()


def test_repeated_clinic_rows_never_multiply_invoices(spark):
    invoices = spark.createDataFrame(
        [("a", "i1", "k", None, 1, None), ("z", "i2", "k", None, 2, None)], EXPORT_SCHEMAS["invoices"]
    )
    clinics = spark.createDataFrame([("a", "A"), ("a", "A again")], EXPORT_SCHEMAS["clinics"])
    rows = enrich_clinic(invoices, clinics).collect()
    assert len(rows) == 2
    assert {r.invoice_id: r.clinic_name for r in rows} == {"i1": "A again", "i2": None}


def test_reruns_give_identical_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first = Counter(tuple(r) for r in migration.migrate_invoices(spark, root).collect())
    second = Counter(tuple(r) for r in migration.migrate_invoices(spark, root).collect())
    assert first == second
    ids = {(r.kind, r.clinic_id, r.source_id): r.id for r in migration.stable_ids(spark, root).collect()}
    again = {(r.kind, r.clinic_id, r.source_id): r.id for r in migration.stable_ids(spark, root).collect()}
    assert ids == again


def test_enrichment_keeps_count_and_total_on_real_exports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(os.path.join(root, "invoices.parquet"))
    enriched = migration.invoices_with_vet_names(spark, root)
    assert enriched.count() == raw.count()
    total = lambda df: df.groupBy().sum("amount_cents").first()[0]
    assert total(enriched) == total(raw)
