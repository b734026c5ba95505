import os
from collections import Counter

import pytest

from clinicshift.plans.batch import migrate
from clinicshift.sinks import publish as pub
from clinicshift.sources.schemas import TARGET_SCHEMAS


def invoices(spark, clinics):
    # Target invoices made up for the tests.
    rows = [
        (f"id-{c}-{i}", "s", c, str(i), "client", None, 100 * i, "2021-01-01")
        for c in clinics
        for i in range(1, 4)
    ]
    return spark.createDataFrame(rows, TARGET_SCHEMAS["invoices"])


def read(spark, path):
    return Counter(tuple(r) for r in pub.read_published(spark, path, "invoices").collect())


def test_republishing_one_clinic_keeps_the_others(spark, scratch):
    path = os.path.join(scratch, "invoices")
    first = invoices(spark, ["clinic_a", "clinic_b"])
    assert pub.publish_clinic_table(first, "clinic_a", path) == 3
    assert pub.publish_clinic_table(first, "clinic_b", path) == 3
    before_b = {k: v for k, v in read(spark, path).items() if k[2] == "clinic_b"}
    changed = first.where("clinic_id = 'clinic_a' and source_id = '1'")
    assert pub.publish_clinic_table(changed, "clinic_a", path) == 1
    after = read(spark, path)
    assert {k: v for k, v in after.items() if k[2] == "clinic_b"} == before_b
    assert sum(v for k, v in after.items() if k[2] == "clinic_a") == 1


def test_empty_republish_leaves_old_partition(spark, scratch):
    path = os.path.join(scratch, "invoices")
    frame = invoices(spark, ["clinic_a"])
    pub.publish_clinic_table(frame, "clinic_a", path)
    assert pub.publish_clinic_table(frame.limit(0), "clinic_a", path) == 0
    assert sum(read(spark, path).values()) == 3


@pytest.mark.parametrize("clinic", ["007", "a/b=c", "ost/b=2", "Zürich clinic"])
def test_clinic_ids_round_trip_as_text(spark, scratch, clinic):
    path = os.path.join(scratch, "invoices")
    pub.publish_clinic_table(invoices(spark, [clinic]), clinic, path)
    assert {k[2] for k in read(spark, path)} == {clinic}


def test_empty_clinic_is_rejected(spark, scratch):
    with pytest.raises(ValueError):
        pub.publish_clinic_table(invoices(spark, ["a"]), "", os.path.join(scratch, "x"))


def test_batch_publish_writes_four_tables_in_order(spark, demo_root, scratch):
    written = pub.publish_batch(migrate(spark, demo_root).tables(), "007", scratch)
    assert written == [("clients", "007", 2), ("pets", "007", 1), ("invoices", "007", 5), ("payments", "007", 2)]
    assert sorted(os.listdir(scratch)) == ["clients", "invoices", "payments", "pets"]


def test_publish_all_replaces_present_clinics_only(spark, demo_root, scratch):
    old = invoices(spark, ["clinic_z", "007"])
    pub.publish_clinic_table(old, "clinic_z", f"{scratch}/invoices")
    pub.publish_clinic_table(old, "007", f"{scratch}/invoices")
    counts = {(r.entity, r.clinic_id): r.rows_written for r in pub.publish_all_clinics(migrate(spark, demo_root).tables(), scratch).collect()}
    assert counts[("invoices", "007")] == 5 and counts[("invoices", "ost")] == 2
    assert ("invoices", "clinic_z") not in counts
    back = read(spark, f"{scratch}/invoices")
    assert sum(v for k, v in back.items() if k[2] == "clinic_z") == 3
    assert sum(v for k, v in back.items() if k[2] == "007") == 5
    assert all(k[1] == "vet_system_one" for k in back if k[2] == "007")


def test_audit_writes_once(spark, demo_root, scratch):
    path = os.path.join(scratch, "audit")
    frame = migrate(spark, demo_root).invoices
    pub.audit_export(frame, path, files=3)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 3
    with pytest.raises(Exception):
        pub.audit_export(frame, path, files=3)
    assert sorted(f for f in os.listdir(path) if f.endswith(".parquet")) == sorted(files)
    assert spark.read.parquet(path).count() == 7


def test_audit_has_the_default_file_count(spark, data_dir, scratch):
    path = os.path.join(scratch, "audit")
    pub.audit_export(migrate(spark, os.path.join(data_dir, "sf0.01")).invoices, path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 240


def test_publish_all_without_adaptive_execution(spark, demo_root, scratch):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = {(r.entity, r.clinic_id): r.rows_written for r in pub.publish_all_clinics(migrate(spark, demo_root).tables(), scratch).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert counts == {("clients", "007"): 2, ("clients", "ost"): 2, ("pets", "007"): 1, ("pets", "ost"): 1,
                      ("invoices", "007"): 5, ("invoices", "ost"): 2, ("payments", "007"): 2, ("payments", "ost"): 2}
    assert sum(read(spark, f"{scratch}/invoices").values()) == 7


def test_clinic_batch_publish_into_a_populated_root(spark, data_dir, scratch):
    from clinicshift.plans import publishing

    root = os.path.join(data_dir, "sf0.001")
    publishing.publish_all_clinics(spark, root, out_root=scratch).collect()
    before = {e: Counter(tuple(r) for r in pub.read_published(spark, f"{scratch}/{e}", e).collect()) for e in TARGET_SCHEMAS}
    written = {r.entity: r.rows_written for r in publishing.publish_clinic_batch(spark, root, "CLN-0001", out_root=scratch).collect()}
    after = {e: Counter(tuple(r) for r in pub.read_published(spark, f"{scratch}/{e}", e).collect()) for e in TARGET_SCHEMAS}
    assert after == before
    for entity, rows in after.items():
        assert written[entity] == sum(n for k, n in rows.items() if k[TARGET_SCHEMAS[entity].fieldNames().index("clinic_id")] == "CLN-0001")
