from collections import Counter

from clinicshift.operators.enrich import enrich_vet, salted_left_join
from clinicshift.operators.vets import history_anomalies, latest_active, latest_versions

SCHEMA = "vet_id string, name string, active boolean, updated_at string, revision bigint"


def active(spark, rows):
    return {r.vet_id: r.vet_name for r in latest_active(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_latest_first_then_active(spark):
    # Vet histories made up for the test.
    rows = [
        ("retired", "Old", True, "2020-01-01", 1),
        ("retired", "Retired", False, "2021-01-01", 2),
        ("later_date_wins", "Later", True, "2022-01-01", 1),
        ("later_date_wins", "Higher revision", False, "2021-01-01", 9),
        ("null_date_lowest", "Dated", True, "2020-01-01", 1),
        ("null_date_lowest", "Undated", False, None, 5),
        ("null_active", "Unknown", None, "2020-01-01", 1),
        ("unnamed", None, True, "2020-01-01", 1),
    ]
    assert active(spark, rows) == {"later_date_wins": "Later", "null_date_lowest": "Dated", "unnamed": None}


def test_exact_ties_are_resolved_the_same_way_every_time(spark):
    rows = [("v", "B", True, "2020-01-01", 1), ("v", "A", False, "2020-01-01", 1), ("v", "C", True, "2020-01-01", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert latest_versions(df).first()["name"] == "C"
    assert latest_versions(df.orderBy("name")).first()["name"] == "C"


def test_enrichment_keeps_every_invoice(spark):
    vets = spark.createDataFrame(
        [("V1", "One", True, "2020-01-01", 1), ("UNKNOWN", "Placeholder", False, "2020-01-01", 1)], SCHEMA
    )
    invoices = spark.createDataFrame(
        [("c", "i1", "V1"), ("c", "i1", "V1"), ("c", "i2", None), ("c", "i3", "UNKNOWN"), ("c", "i4", "absent")],
        "clinic_id string, invoice_id string, vet_id string",
    )
    rows = enrich_vet(invoices, vets).collect()
    assert len(rows) == 5
    assert sorted((r.invoice_id, r.vet_name) for r in rows) == [
        ("i1", "One"), ("i1", "One"), ("i2", None), ("i3", None), ("i4", None)
    ]


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(f"k{i % 3}", i) for i in range(200)] + [(None, -1)], "k string, v bigint")
    right = spark.createDataFrame([("k0", "zero"), ("k1", "one")], "k string, name string")
    plain = Counter(tuple(r) for r in left.join(right, "k", "left").collect())
    salted = Counter(tuple(r) for r in salted_left_join(left, right, "k", salts=7).collect())
    assert plain == salted and sum(salted.values()) == 201


def test_small_directory_is_broadcast(spark):
    vets = spark.createDataFrame([("V1", "One", True, "2020-01-01", 1)], SCHEMA)
    invoices = spark.createDataFrame([("c", "i1", "V1")], "clinic_id string, invoice_id string, vet_id string")
    plan = enrich_vet(invoices, vets)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_history_anomalies(spark):
    rows = [
        ("tie", "A", True, "2020-01-01", 2),
        ("tie", "B", False, "2020-01-01", 2),
        ("retired", "A", True, "2020-01-01", 1),
        ("retired", "B", False, "2021-01-01", 2),
        ("conflict", "A", True, "2021-01-01", 1),
        ("conflict", "B", True, "2020-01-01", 3),
        ("clean", "A", True, "2020-01-01", 1),
        ("clean", "B", True, None, 7),
    ]
    got = {r.vet_id: (r.versions, r.top_tie, r.retired, r.revision_conflict) for r in history_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "tie": (2, True, False, False),
        "retired": (2, False, True, False),
        "conflict": (2, False, False, True),
        "clean": (2, False, False, False),
    }
