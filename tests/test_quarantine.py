"""Held-back rows: hand-worked chains of references, and whole exports."""

import os
from collections import Counter

from clinicshift import ENTITIES
from clinicshift.operators.findings import bad_keys, with_suspicion
from clinicshift.plans import publishing
from clinicshift.plans.batch import migrate
from clinicshift.sinks.publish import read_published
from clinicshift.sinks.quarantine import publish_consistent, read_quarantine
from clinicshift.sources.schemas import TARGET_SCHEMAS
from tests.sqlcheck import compare

# Made up for the tests: client c2 is there twice, so everything below it is held back.
TABLES = {
    "clients": [("c1", "007", "Ida"), ("c2", "007", "Ann"), ("c2", "007", "Anna"), ("c1x", "ost", "Bo")],
    "pets": [("p1", "007", "c1", "Rex"), ("p2", "007", "c2", "Tom"), ("p3", "007", "gone", "Kit"), ("p4", "007", None, "Zoe")],
    "invoices": [
        ("i1", "s", "007", "1", "c1", None, 10, None),
        ("i2", "s", "007", "2", "c2", "Dr. Lee", 20, None),
        ("i3", "s", "007", "3", "c1x", None, 30, None),
        (" ", "s", "007", "4", "c1", None, 40, None),
    ],
    "payments": [("z1", "007", "i1", 1), ("z2", "007", "i2", 2), ("z3", "007", "i3", 3), ("z4", "ost", "i1", 4), ("z1", "ost", "i1", 5), ("z5", "007", " ", 6)],
}


def publish(spark, scratch, limit):
    tables = {e: spark.createDataFrame(rows, TARGET_SCHEMAS[e]) for e, rows in TABLES.items()}
    counts = publish_consistent(tables, bad_keys(tables, limit), f"{scratch}/out{limit}", f"{scratch}/held{limit}")
    held = {e: {(*tuple(r)[:-1], tuple(r["reasons"])) for r in read_quarantine(spark, f"{scratch}/held{limit}", e).collect()} for e in ENTITIES}
    out = {e: {tuple(r) for r in read_published(spark, f"{scratch}/out{limit}/{e}", e).collect()} for e in ENTITIES}
    return {tuple(r) for r in counts.collect()}, out, held


def test_a_payment_is_held_back_through_its_invoices_client(spark, scratch):
    for limit in (1 << 20, 0):
        counts, out, held = publish(spark, scratch, limit)
        assert out["payments"] == set()
        assert ("z2", "007", "i2", 2, ("held_invoice_id",)) in held["payments"]
        assert ("z1", "007", "i1", 1, ("duplicate_id",)) in held["payments"]
        assert ("z1", "ost", "i1", 5, ("duplicate_id", "unresolved_invoice_id")) in held["payments"]
        assert ("i2", "s", "007", "2", "c2", "Dr. Lee", 20, None, ("held_client_id",)) in held["invoices"]
        assert (" ", "s", "007", "4", "c1", None, 40, None, ("missing_id",)) in held["invoices"]
        assert {r[0] for r in out["invoices"]} == {"i1"} and {r[0] for r in out["pets"]} == {"p1"}
        assert {r[0] for r in out["clients"]} == {"c1", "c1x"}
        assert {(r[0], r[-1]) for r in held["pets"]} == {("p2", ("held_client_id",)), ("p3", ("unresolved_client_id",)), ("p4", ("unresolved_client_id",))}
        assert counts == {
            ("clients", "007", 3, 1, 2, 0), ("clients", "ost", 1, 1, 0, 0), ("pets", "007", 4, 1, 2, 1),
            ("invoices", "007", 4, 1, 2, 1), ("payments", "007", 4, 0, 1, 3), ("payments", "ost", 2, 0, 2, 0),
        }


def test_no_row_is_lost_and_every_published_reference_resolves(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    counts = publishing.publish_with_quarantine(spark, root, f"{scratch}/out", f"{scratch}/held")
    assert compare(counts, root, publishing.CONSISTENT_ROWS_SQL) == []
    out = {e: read_published(spark, f"{scratch}/out/{e}", e) for e in ENTITIES}
    ids = {e: Counter((r.clinic_id, r.id) for r in frame.select("clinic_id", "id").collect()) for e, frame in out.items()}
    assert all(n == 1 for counter in ids.values() for n in counter.values())
    for child, key, parent in (("pets", "client_id", "clients"), ("invoices", "client_id", "clients"), ("payments", "invoice_id", "invoices")):
        assert all((r.clinic_id, r[key]) in ids[parent] for r in out[child].select("clinic_id", key).collect())
    for entity, frame in migrate(spark, root).tables().items():
        held = read_quarantine(spark, f"{scratch}/held", entity).drop("reasons")
        both = Counter(map(tuple, out[entity].collect())) + Counter(map(tuple, held.collect()))
        assert both == Counter(map(tuple, frame.collect()))


def test_rows_that_pass_are_told_apart_without_a_lookup(spark):
    tables = {e: spark.createDataFrame(rows, TARGET_SCHEMAS[e]) for e, rows in TABLES.items()}
    held = spark.createDataFrame([("007", "i2")], "clinic_id string, id string")
    payments = with_suspicion(tables["payments"], "payments", bad_keys(tables), others=[(["clinic_id", "invoice_id"], held)])
    assert "z3" in {r.id for r in payments.where("NOT suspect").collect()}
    assert {r.id for r in payments.where("suspect").collect()} == {"z1", "z2", "z4"}
