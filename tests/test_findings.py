import os
from collections import Counter

from clinicshift.operators import findings as fnd
from clinicshift.plans.batch import migrate
from clinicshift.sources.schemas import TARGET_SCHEMAS

# A clean target batch invented for the tests; "north" is the larger clinic.
BATCH = {
    "clients": [("kn1", "north", "Uta"), ("kn2", "north", None), ("ks1", "south", "Per")],
    "pets": [("tn1", "north", "kn2", "Odin"), ("ts1", "south", "ks1", None)],
    "invoices": [("rn1", "s", "north", "A/1", "kn1", None, 75, None), ("rs1", "s", "south", "A/1", "ks1", "Dr. Moe", -75, "2018-11-30")],
    "payments": [("zn1", "north", "rn1", 50), ("zn2", "north", "rn1", 25), ("zs1", "south", "rs1", -75)],
}


def batch(spark, **changes):
    rows = {**BATCH, **changes}
    return {e: spark.createDataFrame(r, TARGET_SCHEMAS[e]) for e, r in rows.items()}


def findings(spark, **changes):
    return Counter(tuple(r) for r in fnd.batch_findings(batch(spark, **changes)).collect())


def test_clean_batch_has_no_findings(spark):
    assert findings(spark) == Counter()


def test_payment_of_an_unknown_invoice_is_an_orphan(spark):
    got = findings(spark, payments=[("zn1", "north", "rn9", 50), ("zn2", "north", None, 25)])
    assert got == Counter({("payments", "north", z, "unresolved_invoice_id"): 1 for z in ("zn1", "zn2")})


def test_every_row_of_a_repeated_id_is_reported(spark):
    got = findings(spark, pets=[("tn1", "north", "kn1", n) for n in ("Odin", "Thor", None)])
    assert got == Counter({("pets", "north", "tn1", "duplicate_id"): 3})


def test_null_ids_are_missing_not_duplicate(spark):
    got = findings(spark, clients=BATCH["clients"] + [(None, "north", "x"), (None, "north", "y")])
    assert got == Counter({("clients", "north", None, "missing_id"): 2})


def test_blank_ids_are_missing_and_duplicate_but_tabs_are_not_trimmed(spark):
    got = findings(spark, clients=BATCH["clients"] + [(" ", "north", "x"), (" ", "north", "y"), ("\t", "north", "z")])
    assert got[("clients", "north", " ", "missing_id")] == 2
    assert got[("clients", "north", " ", "duplicate_id")] == 2
    assert ("clients", "north", "\t", "missing_id") not in got


def test_parent_in_another_clinic_is_an_orphan(spark):
    got = findings(spark, pets=[("ts1", "south", "kn1", None)])
    assert got == Counter({("pets", "south", "ts1", "unresolved_client_id"): 1})


def test_duplicates_count_across_clinics(spark):
    got = findings(spark, clients=BATCH["clients"] + [("kn1", "south", "Copy")])
    assert got[("clients", "north", "kn1", "duplicate_id")] == 1
    assert got[("clients", "south", "kn1", "duplicate_id")] == 1


def test_standalone_checks_agree_with_the_batch(spark):
    tables = batch(spark, clients=BATCH["clients"] * 3 + [(" ", "north", "x")], payments=[("x", "north", "gone", 1)] * 2)
    combined = Counter(tuple(r) for r in fnd.batch_findings(tables).collect())
    separate = Counter()
    for entity, frame in tables.items():
        separate.update(tuple(r) for r in fnd.duplicate_ids(frame, entity).collect())
        separate.update(tuple(r) for r in fnd.missing_ids(frame, entity).collect())
    for child, key, parent in fnd.FOREIGN_KEYS:
        separate.update(tuple(r) for r in fnd.orphan_references(tables[child], tables[parent], key, child).collect())
    assert combined == separate
    summary = {(r.entity, r.code): r.affected_rows for r in fnd.findings_summary(tables).collect()}
    assert summary == {k: v for k, v in Counter((e, c) for e, _, _, c in combined.elements()).items()}


def test_counts_of_findings_look_up_no_row_again(spark):
    tables = batch(
        spark,
        clients=BATCH["clients"] + [("kn1", "south", "Copy"), ("kn1", "south", "Copy"), (None, "north", "x"), ("k", None, "y"), ("k", None, "z")],
        payments=[("x", "north", "gone", 1), ("x", "south", "gone", 1), (" ", None, "rn1", 1), ("y", "north", None, 1)],
    )
    found = fnd.batch_findings(tables).collect()
    for counts, by in ((fnd.findings_summary(tables), ("entity", "code")), (fnd.findings_per_clinic(tables), ("clinic_id",))):
        assert {tuple(r)[:-1]: r[-1] for r in counts.collect()} == Counter(tuple(r[c] for c in by) for r in found)
        # One scan finds the keys that repeat, two each the references of three tables, and one what is missing.
        assert counts._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 4 + 2 * 3 + 4


def test_many_bad_keys_are_looked_up_only_for_suspects(spark, data_dir):
    tables = migrate(spark, os.path.join(data_dir, "odd")).key_tables()
    sifted, marked = fnd.batch_findings(tables, broadcast_limit=0), fnd.batch_findings(tables)
    assert "getbit" in sifted._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(map(tuple, sifted.collect())) == Counter(map(tuple, marked.collect()))


def test_identifiers_are_compared_packed(spark):
    tables = batch(spark)
    for keys in (fnd.repeated_ids(tables["clients"], "clients"), fnd.unresolved_references(tables["pets"], tables["clients"], "client_id", "pets")):
        assert "unhex" in keys._jdf.queryExecution().optimizedPlan().toString()
