"""Broken references and their repairs, hand-worked."""

from clinicshift.plans import repair
from clinicshift.plans.migration import migrate_payments
from clinicshift.sinks.publish import read_published
from tests.conftest import demo_tables, write_exports


def test_references_are_relinked_only_to_a_single_candidate(spark, scratch):
    # Made up for the test: white space of several kinds, two owners that differ only by case.
    tables = demo_tables()
    tables["owners"] = [("007", "K1", "Ida"), ("007", "K1", "Ida"), ("007", "Ab", None), ("007", "aB", "Bo"), ("007", " ", "blank"), ("ost", "k2　", "Ann")]
    tables["pets"] = [("007", "T1", "\tk1\n", "Rex"), ("007", "T2", "\tk1\n", "Tom"), ("007", "T3", "AB", None), ("007", "T4", "", None), ("ost", "T5", "K2", None), ("ost", "T6", "K1", None)]
    tables["invoices"] = [("007", "R-1", " K1", None, 5, None), ("007", "R-2", "K1", None, 6, None)]
    tables["payments"] = [("007", "Z1", "r-1 ", 1), ("007", "Z2", "R-2", 2), ("ost", "Z3", "R-1", 3)]
    root = write_exports(spark, f"{scratch}/exports", tables)

    log = {tuple(r) for r in repair.repair_references(spark, root, f"{scratch}/out").collect()}
    assert log == {
        ("pets", "007", "\tk1\n", 1, "K1", 2), ("pets", "007", "AB", 2, None, 1), ("pets", "ost", "K2", 1, "k2　", 1),
        ("invoices", "007", " K1", 1, "K1", 1), ("payments", "007", "r-1 ", 1, "R-1", 1),
    }
    out = {e: read_published(spark, f"{scratch}/out/{e}", e).collect() for e in ("clients", "pets", "invoices", "payments")}
    clients = {(r.clinic_id, r.id) for r in out["clients"]}
    assert [len(out[e]) for e in out] == [6, 6, 2, 3]
    assert {r.client_id for r in out["invoices"]} == {r.id for r in out["clients"] if r.name == "Ida"}
    assert sum((r.clinic_id, r.client_id) in clients for r in out["pets"]) == 3
    invoices = {(r.clinic_id, r.id) for r in out["invoices"]}
    assert {r.amount_cents for r in out["payments"] if (r.clinic_id, r.invoice_id) in invoices} == {1, 2}
    assert {r.id for r in out["payments"]} == {r.id for r in migrate_payments(spark, root).collect()}
