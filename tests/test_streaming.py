"""Streams over small files written by the tests themselves."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinicshift.sources.schemas import EXPORT_SCHEMAS
from clinicshift.streaming import invoices as stream
from clinicshift.streaming import payments, repeats

from tests.conftest import demo_tables

# The invented invoices and one of a third clinic.
ROWS = demo_tables()["invoices"] + [("new", "R-9", "K4", None, -7, None)]


def land(spark, landing, rows, export="invoices"):
    spark.createDataFrame(rows, EXPORT_SCHEMAS[export]).coalesce(1).write.mode("append").parquet(landing)


def test_totals_survive_restarts_without_double_counting(spark, scratch):
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    land(spark, landing, ROWS[:2])
    stream.start_clinic_totals(spark, landing, sink, checkpoint).awaitTermination()
    land(spark, landing, ROWS[2:])
    stream.start_clinic_totals(spark, landing, sink, checkpoint).awaitTermination()
    stream.start_clinic_totals(spark, landing, sink, checkpoint).awaitTermination()
    got = {r.clinic_id: (r.invoice_count, r.amount_cents) for r in stream.clinic_totals_result(spark, sink).collect()}
    assert got == {"007": (5, 17149), "ost": (2, 800000150), "new": (1, -7)}
    assert sorted(os.listdir(sink)) == ["slot=0", "slot=1"]


def test_readers_skip_unfinished_snapshots_and_replays_keep_finished_ones(spark, scratch):
    sink = f"{scratch}/snapshots"
    write, numbers = stream._snapshot_writer(sink), lambda n: spark.range(n)
    found = lambda: stream.latest_snapshot(spark, sink).count()
    with pytest.raises(FileNotFoundError):
        found()
    for batch in range(11):
        write(numbers(batch), batch)
        assert found() == batch
    # The next batch stops while its files are moved into place.
    numbers(99).write.mode("overwrite").parquet(f"{sink}/slot=1")
    assert found() == 10
    before = sorted(os.listdir(f"{sink}/slot=0"))
    write(numbers(10), 10)
    assert sorted(os.listdir(f"{sink}/slot=0")) == before
    write(numbers(11), 11)
    assert found() == 11


def test_profile_rolls_up_per_clinic_state(spark, scratch):
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    land(spark, landing, ROWS[:3])
    stream.start_clinic_profiles(spark, landing, sink, checkpoint).awaitTermination()
    land(spark, landing, ROWS[3:])
    stream.start_clinic_profiles(spark, landing, sink, checkpoint).awaitTermination()
    row = stream.feed_profile_result(spark, sink).first()
    assert tuple(row) == ("vet_system_one", 8, 3, 800017292, 2, 2, "2019-03-02", "2021-08-01")


def test_streamed_invoices_are_written_once(spark, demo_root, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    vets = spark.read.parquet(f"{demo_root}/vets.parquet")
    land(spark, landing, ROWS[:1])
    stream.start_invoice_publisher(spark, landing, vets, table, checkpoint).awaitTermination()
    land(spark, landing, ROWS[1:])
    stream.start_invoice_publisher(spark, landing, vets, table, checkpoint).awaitTermination()
    stream.start_invoice_publisher(spark, landing, vets, table, checkpoint).awaitTermination()
    got = Counter((r.clinic_id, r.source_id, r.vet_name) for r in stream.published_invoices(spark, table).collect())
    assert got == Counter({
        ("007", "R-1", None): 1, ("007", "R-2", "Dr. Blum"): 2, ("007", "R-3", None): 1, ("007", "R-4", None): 1,
        ("ost", "R-1", "Dr. Blum"): 1, ("ost", "R-5", "Lund"): 1, ("new", "R-9", None): 1,
    })


def test_payments_wait_for_their_invoice(spark, scratch):
    invoices, paid, table, checkpoint = (f"{scratch}/{name}" for name in ("invoices", "payments", "table", "checkpoint"))
    amounts = lambda: sorted((r.clinic_id, r.amount_cents) for r in payments.published_payments(spark, table).collect())
    run = lambda: payments.start_payment_publisher(spark, paid, invoices, table, checkpoint).awaitTermination()
    land(spark, invoices, ROWS[:1])
    land(spark, paid, [("007", "Z1", "R-1", 1), ("007", "Z2", "R-2", 2), ("007", "Z2", "R-2", 2), ("ost", "Z3", "R-2", 3)], "payments")
    run()
    assert amounts() == [("007", 1)]
    # R-2 arrives twice, and R-1 once more.
    land(spark, invoices, ROWS)
    land(spark, paid, [("007", "Z4", "R-1", 4), ("ost", "Z5", "r-1", 5)], "payments")
    run()
    run()
    assert amounts() == [("007", 1), ("007", 2), ("007", 2), ("007", 4)]


def test_published_payments_are_forgotten_and_a_repeated_batch_changes_nothing(spark, scratch):
    table, state = f"{scratch}/table", f"{scratch}/state"
    write = payments._table_writer(table, state, "vet_system_one")
    rows = [("007", "Z1", "R-1", 1, True), ("007", "Z2", "R-2", 2, True), ("007", None, "R-1", None, False)]
    first = spark.createDataFrame(rows, "clinic_id string, payment_id string, invoice_id string, amount_cents bigint, paid boolean")
    second = first.where("payment_id IS NULL").withColumn("invoice_id", F.lit("R-2"))
    for batch, number in ((first, 0), (first, 0), (second, 1), (second, 1)):
        write(batch, number)
    assert sorted(r.amount_cents for r in payments.published_payments(spark, table).collect()) == [1, 2]
    write(second, 2)
    assert payments.remembered(spark, f"{state}/payments", 3, payments.PAYMENTS).count() == 0


def test_repeats_are_counted_in_bulk_and_logged_once(spark, scratch):
    log, counts = f"{scratch}/log", f"{scratch}/counts"
    write = repeats._log_writer(log, counts)
    arrivals = spark.createDataFrame([("007", "R-1"), ("007", "R-2"), ("007", "R-2"), ("ost", "R-1")], "clinic_id string, invoice_id string")
    for number in (0, 0, 1, 1):
        write(arrivals, number)
    assert Counter(map(tuple, repeats.repeated_invoices(spark, log).collect())) == Counter(
        [("007", "R-1", 2), ("007", "R-2", 2), ("007", "R-2", 3), ("007", "R-2", 4), ("ost", "R-1", 2)]
    )
