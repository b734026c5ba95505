"""Small hand-worked cases, and planted faults for checks that find nothing in
clean exports."""

import os

from pyspark.sql import functions as F

from clinicshift.operators import quality as q
from clinicshift.plans import analytics, quality
from clinicshift.sources.exports import load_export
from tests.conftest import demo_tables, write_exports


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_reports_on_the_invented_exports(spark, demo_root):
    settled = {(r.clinic_id, r.invoice_rows, r.invoiced_cents, r.payment_count, r.paid_cents, r.outstanding_cents) for r in analytics.invoice_settlement(spark, demo_root).collect()}
    assert ("007", 2, 10098, 1, 5099, 4999) in settled and len(settled) == 6
    assert rows(analytics.clinic_scorecard(spark, demo_root)) == [
        ("007", "Harbour", 5, 17149, 2, 2, 4), ("new", "No data yet", 0, 0, 0, 0, 0), ("ost", "East", 2, 800000150, 2, 2, 5),
    ]
    assert rows(analytics.payment_orphans_by_archive(spark, demo_root)) == [("007", 1, 1, 0), ("ost", 2, 0, 2)]
    top = [(r.clinic_id, r["rank"], r.amount_cents, r.invoice_count) for r in analytics.top_clients_by_spend(spark, demo_root).collect()]
    assert sorted(top) == [("007", 1, 22148, 3), ("007", 2, 0, 1), ("007", 3, -4999, 1), ("ost", 1, 800000150, 2)]


def test_orphan_causes_on_the_invented_exports(spark, demo_root):
    assert rows(quality.pet_orphan_causes(spark, demo_root)) == [("ost", "near_miss", 1)]
    assert rows(quality.invoice_orphan_causes(spark, demo_root)) == [("007", "absent", 1)]
    assert rows(quality.payment_orphan_causes(spark, demo_root)) == [("007", "archived", 1), ("ost", "absent", 1), ("ost", "other_clinic", 1)]


def test_repeated_rows_and_odd_keys_are_found(spark, scratch):
    tables = demo_tables()
    tables["pets"] = [("007", " T1", "K1", None)] * 3
    root = write_exports(spark, f"{scratch}/exports", tables)
    found = {r[0]: tuple(r)[1:] for r in quality.exact_duplicate_rows(spark, root).collect()}
    assert set(found["pets"]) == {3, 1, 2} and 0 in found["owners"]
    odd = [tuple(r) for r in quality.suspicious_source_keys(spark, root).collect()]
    assert [r for r in odd if r[0] == "pets"] == [("pets", "pet_id", "007", " T1", 3)]


def test_planted_faults_are_reported(spark, scratch):
    tables = demo_tables()
    tables["archived_invoices"] = [("R-3", "007", "K2", "V1", 1, None)]
    tables["clinics"] = [("007", "Harbour"), ("007", "Harbour again")]
    root = write_exports(spark, f"{scratch}/exports", tables)
    overlap = quality.archive_overlap(spark, root).collect()
    assert len(overlap) == 1 and "R-3" in tuple(overlap[0])
    faults = {str(tuple(r)) for r in quality.clinic_dimension_check(spark, root).collect()}
    assert any("007" in f for f in faults) and any("ost" in f for f in faults)
    shared = spark.createDataFrame([("same", "007"), ("own", "007")], "id string, clinic_id string")
    assert [r.id for r in q.id_collisions({"clients": shared, "pets": shared.where("id = 'same'")}).collect()] == ["same"]


def test_repeated_column_names_are_reported_and_other_tables_too(spark, demo_root, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = write_exports(spark, f"{scratch}/exports", {n: t for n, t in demo_tables().items() if n not in ("pets", "vets")})
    text = pa.array(["x"])
    os.makedirs(f"{root}/pets.parquet")
    pq.write_table(pa.table([text] * 5, names=["clinic_id", "pet_id", "client_id", "name", "name"]), f"{root}/pets.parquet/part-0.parquet")
    os.makedirs(f"{root}/vets.parquet")
    vets = pa.table([text, text, pa.array([True]), text, pa.array([1]), text], names=["vet_id", "name", "active", "updated_at", "revision", "NAME"])
    pq.write_table(vets, f"{root}/vets.parquet/part-0.parquet")
    found = {r.table_name: (r.ok, r.problems) for r in quality.export_schema_check(spark, root).collect()}
    assert found.pop("pets") == (False, "pets has duplicate column names: name")
    assert set(found.values()) == {(True, None)} and len(found) == 10
    # What the check admits can be loaded, next to other tables too.
    loaded = load_export(spark, root, "vets")
    assert rows(loaded.join(load_export(spark, root, "clinics"), loaded["vet_id"] != F.col("clinic_id")).select(loaded.columns).distinct()) == [("x", "x", True, "x", 1)]
