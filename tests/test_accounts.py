"""Settlement, open items, the totals cube and as-of vets, hand-worked."""

from collections import Counter

from clinicshift.operators import accounts
from clinicshift.operators.enrich import enrich_vet_as_of
from clinicshift.sources.schemas import EXPORT_SCHEMAS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMAS[name])


def rows(found):
    return Counter(map(tuple, found.collect()))


def test_an_invoice_in_two_months_counts_its_payments_once(spark):
    # Made up for the test.
    invoices = frame(spark, "invoices", [("c", "1", "k", None, 100, "2020-03-01"), ("c", "1", "k", None, 50, "2020-02-01"), ("c", "2", "k", None, 0, None)])
    payments = frame(spark, "payments", [("c", "p", "1", 60), ("c", "p", "1", 60), ("c", "q", "2", 5), ("c", "r", "gone", 9), ("d", "s", "1", 9)])
    assert rows(accounts.month_settlement(invoices, payments)) == Counter([
        ("c", "2020-02", 1, 50, 2, 120, -70, 2.4), ("c", "2020-03", 1, 100, 0, 0, 100, 0.0), ("c", None, 1, 0, 1, 5, -5, None),
    ])


def test_credit_pays_the_oldest_invoices_first(spark):
    # Made up for the test: k1 pays 60 and has a credit note of 50, so 110 go to invoices
    # of 40, 50 (same day) and 70 in part; k2 has credit over; k3 got more back than it paid.
    invoices = frame(spark, "invoices", [
        ("c", "b", "k1", None, 50, "2020-01-01"), ("c", "a", "k1", None, 40, "2020-01-01"), ("c", "z", "k1", None, 70, "2020-02-01"),
        ("c", "u", "k1", None, 30, None), ("c", "n", "k1", None, -50, "2021-01-01"),
        ("c", "x", "k2", None, 10, None), ("c", "x", "k4", None, 10, None), ("c", "y", "k3", None, 20, "2020-01-01"),
    ])
    payments = frame(spark, "payments", [("c", "1", "z", 45), ("c", "2", "u", 15), ("c", "3", "x", 25), ("c", "4", "y", -5), ("c", "5", "gone", 99)])
    found = rows(accounts.open_items(invoices, payments))
    assert found == Counter([
        ("c", "k1", "z", "2020-02-01", 70, 50), ("c", "k1", "u", None, 30, 30), ("c", "k2", None, None, None, -15),
        ("c", "k3", "y", "2020-01-01", 20, 20), ("c", "k3", None, None, None, 5), ("c", "k4", "x", None, 10, 10),
    ])
    assert sum(r[5] for r in found) == 190 + 10 + 10 + 20 - 50 - (45 + 15 + 25 - 5)


def test_subtotals_are_not_mixed_up_with_nulls(spark):
    invoices = frame(spark, "invoices", [("c", "1", "k", None, 5, None), ("c", "2", "k", "v", 7, "2020-01-05")])
    found = rows(accounts.totals_cube(invoices))
    assert found[(False, True, False, None, None, None, 1, 5)] == 1
    assert found[(False, False, False, None, None, None, 2, 12)] == 1
    assert found[(True, True, True, "c", None, None, 1, 5)] == 1 and sum(found.values()) == 14
    assert rows(accounts.totals_cube(invoices.limit(0))) == Counter({(False, False, False, None, None, None, 0, 0): 1})


def test_later_versions_never_rename_a_vet_on_earlier_invoices(spark):
    vets = frame(spark, "vets", [
        ("v", "Ann", True, None, 9), ("v", "Ann Lee", True, "2020-01-01", 2), ("v", "Ann L.", True, "2020-01-01", 1), ("v", "Ann Lee", False, "2021-01-01", 3),
    ])
    days = ["2019-12-31", "2020-01-01", "2020-12-31", "2021-01-01", None]
    invoices = frame(spark, "invoices", [("c", str(i), "k", "v", i, day) for i, day in enumerate(days)] + [("c", "x", "k", None, 9, days[0]), ("c", "y", "k", "w", 9, days[0])])
    expected = {("0", "Ann", 9), ("1", "Ann Lee", 2), ("2", "Ann Lee", 2), ("3", None, 3), ("4", None, None), ("x", None, None), ("y", None, None)}
    for limit in (1 << 20, 0):
        found = enrich_vet_as_of(invoices, vets, limit, salts=3).collect()
        assert {(r.invoice_id, r.vet_name, r.revision) for r in found} == expected and len(found) == 7
