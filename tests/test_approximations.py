"""Approximate reports against exact answers computed by brute force."""

import math
import os
from collections import Counter, defaultdict

from clinicshift.plans import analytics, migration


def test_distinct_clients_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = defaultdict(set)
    rows = Counter()
    for r in spark.read.parquet(f"{root}/owners.parquet").select("clinic_id", "client_id").collect():
        exact[r.clinic_id].add(r.client_id)
        rows[r.clinic_id] += 1
    for r in analytics.approx_clients_per_clinic(spark, root).collect():
        truth = len(exact[r.clinic_id])
        assert abs(r.approx_clients - truth) <= 0.05 * truth
        assert r.exact_rows == rows[r.clinic_id]


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    amounts = defaultdict(list)
    for r in migration.migrate_invoices(spark, root).select("clinic_id", "amount_cents").collect():
        amounts[r.clinic_id].append(r.amount_cents)
    for r in analytics.approx_amount_quantiles(spark, root).collect():
        values = sorted(amounts[r.clinic_id])
        n = len(values)
        assert r.invoice_count == n
        tolerance = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tolerance
