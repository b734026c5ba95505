from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicshift import SOURCES
from clinicshift.functions.money import credit_flag_to_cents, major_to_cents
from clinicshift.plans import feeds
from clinicshift.sources.feeds import load_feed, load_feed_with_archive

from tests.conftest import CURRENT


def test_five_layouts_normalise_to_the_same_rows(spark, demo_root):
    expected = Counter(CURRENT)
    for source in SOURCES:
        rows = load_feed(spark, demo_root, source).collect()
        assert Counter(tuple(r) for r in rows) == expected, source


def test_archive_is_unioned_by_name(spark, demo_root):
    rows = load_feed_with_archive(spark, demo_root).collect()
    assert len(rows) == 8
    old = [r for r in rows if r.invoice_id == "R-0"]
    assert old[0].clinic_id == "007"
    assert sum(r.amount_cents for r in rows) == 800019799


def test_major_units_round_then_scale(spark):
    values = ["1.005", "-1.005", "1.004", "19.99", "0.00"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "g decimal(10,3)")
    got = [r.c for r in df.select(major_to_cents(F.col("g")).alias("c")).collect()]
    assert got == [101, -101, 100, 1999, 0]


def test_major_units_overflow_raises(spark):
    df = spark.createDataFrame([(Decimal("99999999999999999999.99"),)], "g decimal(22,2)")
    with pytest.raises(Exception):
        df.select(major_to_cents(F.col("g"))).collect()


def test_credit_flag_null_is_not_a_credit(spark):
    df = spark.createDataFrame([(5, None), (5, True), (5, False), (0, True)], "c bigint, f boolean")
    got = [r.x for r in df.select(credit_flag_to_cents(F.col("c"), F.col("f")).alias("x")).collect()]
    assert got == [5, -5, 5, 0]


def test_staged_scan_rejects_unknown_names(spark, demo_root):
    with pytest.raises(ValueError, match="no_such_export"):
        feeds.read_staged_export(spark, demo_root, "no_such_export")


def test_clinic_scope_is_exact_and_rejects_empty(spark, demo_root):
    assert feeds.payments_of_clinic(spark, demo_root, "ost").count() == 2
    assert feeds.payments_of_clinic(spark, demo_root, "OST").count() == 0
    with pytest.raises(ValueError):
        feeds.payments_of_clinic(spark, demo_root, "")


def test_clinic_filter_reaches_the_scan(spark, demo_root):
    plan = feeds.payments_of_clinic(spark, demo_root, "ost")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(clinic_id,ost)" in plan
