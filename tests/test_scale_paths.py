"""Fallback plans for large inputs give the same answers as the fast paths."""

import os
from collections import Counter

from pyspark.sql import functions as F

from clinicshift.operators.entities import map_invoices
from clinicshift.plans.batch import migrate
from clinicshift.operators.sieve import sifted
from clinicshift.operators.sizing import broadcast_if_small, estimated_bytes
from clinicshift.sources.exports import load_export
from clinicshift.sources.feeds import load_feed


def test_salted_vet_join_equals_broadcast_join(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    feed, vets = load_feed(spark, root, "vet_system_one"), load_export(spark, root, "vets")
    broadcast = map_invoices(feed, vets, "vet_system_one")
    salted = map_invoices(feed, vets, "vet_system_one", broadcast_limit=0, salts=5)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in broadcast.collect())


def test_size_check_counts_text_bytes(spark):
    df = spark.createDataFrame([("a" * 1000,), (None,)], "v string")
    assert estimated_bytes(df) == 1000 + 2 * 32
    assert broadcast_if_small(df, 100) is None
    assert broadcast_if_small(df, 10_000) is not None


def test_exports_are_not_reshuffled_before_mapping(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = migrate(spark, root).payments._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_hot_clinic_and_hot_vet_keep_every_invoice(spark):
    # Made-up invoices: one clinic holds half the rows, one vet a third.
    rows = [
        ("HOT" if i % 2 == 0 else f"C{i % 7}", f"I{i}", f"K{i % 13}", "UNKNOWN" if i % 3 == 0 else f"V{i % 5}", i - 500, "2020-01-01")
        for i in range(3000)
    ]
    feed = spark.createDataFrame(rows, "clinic_id string, invoice_id string, client_id string, vet_id string, amount_cents bigint, invoice_date string")
    vets = spark.createDataFrame(
        [(f"V{i}", f"Vet {i}", True, "2020-01-01", 1) for i in range(5)],
        "vet_id string, name string, active boolean, updated_at string, revision bigint",
    )
    for limit in (None, 0):
        kwargs = {} if limit is None else {"broadcast_limit": 0, "salts": 8}
        out = map_invoices(feed, vets, "vet_system_one", **kwargs)
        agg = out.agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("s"), F.count("vet_name").alias("named")).first()
        assert (agg.n, agg.s, agg.named) == (3000, sum(r[4] for r in rows), sum(1 for r in rows if r[3] != "UNKNOWN"))


def test_a_sieve_keeps_every_match_and_few_others(spark):
    frame = spark.range(100_000).selectExpr("CAST(id AS string) AS id", "IF(id % 2 = 0, 'a', NULL) AS clinic_id")
    keys = frame.where("id % 100 < 2").select("clinic_id", "id")
    found = sifted(frame, "near", (["clinic_id", "id"], keys)).where("near")
    assert found.where("id % 100 < 2").count() == 2000
    assert found.count() < 2100
