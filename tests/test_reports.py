import pytest

from clinicshift.operators import reports as rep
from clinicshift.plans import reporting
from clinicshift.plans.batch import migrate
from clinicshift.sources.schemas import INVOICE_INPUT


def test_profile_of_each_source(spark, demo_root):
    for source in ("vet_system_one", "vet_system_two", "vet_system_five"):
        row = reporting.source_profile(spark, demo_root, source).collect()
        assert [tuple(r) for r in row] == [(source, 7, 2, 800017299, 1, 1, "2019-03-02", "2021-08-01")]


def test_profile_of_an_empty_feed_is_one_row_of_zeros(spark):
    empty = spark.createDataFrame([], INVOICE_INPUT)
    assert [tuple(r) for r in rep.source_profile(empty, "x").collect()] == [("x", 0, 0, 0, 0, 0, None, None)]
    assert rep.reconcile_total(empty).first()["amount_cents"] == 0


def test_inventory_coverage_and_reconciliation(spark, demo_root):
    batch = migrate(spark, demo_root, "vet_system_one")
    inventory = {(r.entity, r.clinic_id): (r.row_count, r.unique_ids) for r in rep.entity_inventory(batch.key_tables()).collect()}
    assert inventory == {
        ("clients", "007"): (2, 2), ("clients", "ost"): (2, 1), ("pets", "007"): (1, 1), ("pets", "ost"): (1, 1),
        ("invoices", "007"): (5, 4), ("invoices", "ost"): (2, 2), ("payments", "007"): (2, 2), ("payments", "ost"): (2, 2),
    }
    coverage = {r.clinic_id: tuple(r)[2:] for r in rep.invoice_coverage(batch.invoices).collect()}
    assert coverage == {"007": (5, 2, 3, "2019-03-02", "2020-02-29"), "ost": (2, 2, 0, "2021-07-31", "2021-08-01")}
    totals = {r.clinic_id: r.amount_cents for r in rep.reconcile_by_clinic(batch.invoices).collect()}
    assert totals == {"007": 17149, "ost": 800000150}
    assert rep.reconcile_total(batch.invoices).first()["amount_cents"] == 800017299


def test_vet_names_follow_the_latest_active_version(spark, demo_root):
    names = sorted((r.clinic_id, r.source_id, r.vet_name) for r in migrate(spark, demo_root).invoices.collect())
    assert names == [
        ("007", "R-1", None), ("007", "R-2", "Dr. Blum"), ("007", "R-2", "Dr. Blum"), ("007", "R-3", None), ("007", "R-4", None),
        ("ost", "R-1", "Dr. Blum"), ("ost", "R-5", "Lund"),
    ]


@pytest.mark.parametrize("rows", [-1, 101, 2.5, True])
def test_preview_bounds(spark, demo_root, rows):
    with pytest.raises(ValueError):
        reporting.invoice_preview(spark, demo_root, rows)


def test_preview_order_and_zero(spark, demo_root):
    assert reporting.invoice_preview(spark, demo_root, 0).count() == 0
    got = [(r.clinic_id, r.source_id) for r in reporting.invoice_preview(spark, demo_root, 3).collect()]
    assert got == [("007", "R-1"), ("007", "R-2"), ("007", "R-2")]


def test_ids_differ_across_clinics(spark, demo_root):
    ids = {(r.clinic_id, r.source_id): r.id for r in migrate(spark, demo_root).invoices.collect()}
    assert len(set(ids.values())) == 6
    assert ids["007", "R-1"] != ids["ost", "R-1"]
