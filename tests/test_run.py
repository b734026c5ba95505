import os

import pytest

from clinicshift.plans import run


def test_run_publishes_the_chosen_clinic(spark, demo_root, scratch):
    summary = run.run_migration(spark, demo_root, scratch, run.RunOptions("vet_system_two", "007", 10, True))
    assert summary.written == [("clients", "007", 2), ("pets", "007", 1), ("invoices", "007", 5), ("payments", "007", 2)]
    assert summary.grand_total == 800017299
    assert {(r.entity, r.code): r.affected_rows for r in summary.findings_summary} == {
        ("clients", "duplicate_id"): 2, ("invoices", "duplicate_id"): 2, ("invoices", "unresolved_client_id"): 1,
        ("pets", "unresolved_client_id"): 1, ("payments", "unresolved_invoice_id"): 3,
    }
    assert len(summary.preview) == 7
    assert {r.clinic_id: r.amount_cents for r in summary.totals_by_clinic} == {"007": 17149, "ost": 800000150}
    assert sorted(os.listdir(scratch)) == ["clients", "invoices", "payments", "pets"]


@pytest.mark.parametrize(
    "args", [("vet_system_six", "c", 10, True), ("vet_system_one", "", 10, True), ("vet_system_one", "c", 101, True)]
)
def test_bad_arguments_fail_before_reading(args):
    with pytest.raises(ValueError):
        run.RunOptions(*args)


def test_cache_is_released_when_a_consumer_fails(spark):
    frame = spark.range(10)
    with pytest.raises(RuntimeError):
        with run.persisted(frame) as cached:
            assert cached.is_cached
            raise RuntimeError("consumer failed")
    assert not frame.is_cached


def test_reliable_run_checkpoints_and_gives_the_same_result(spark, demo_root, scratch):
    plain = run.run_migration(spark, demo_root, f"{scratch}/a", run.RunOptions("vet_system_one", "007"))
    reliable = run.run_migration(spark, demo_root, f"{scratch}/b", run.RunOptions("vet_system_one", "007", reliable=True))
    assert plain.written == reliable.written
    assert plain.grand_total == reliable.grand_total == 800017299
    assert sorted(plain.findings_summary) == sorted(reliable.findings_summary)
