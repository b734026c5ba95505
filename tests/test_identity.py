import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicshift.functions.identity import packed, stable_id, unpacked, utf16_length

VECTORS = [
    ("vet_system_one", "clinic_a", "invoice", "inv_1", "10957dc0-7697-346b-9a9c-b47f5907a4aa"),
    ("vet_system_one", "clinic_b", "invoice", "inv_1", "249c2a8a-84db-3c42-9736-111ccdae1b91"),
    ("vet_system_two", "clinic_a", "invoice", "inv_1", "0cd36262-8269-35ff-8efb-482b00ae3de7"),
    ("vet_system_one", "clinic_a", "client", "client_1", "1dc758a1-2102-3ec2-931a-0eabd2f8c20f"),
    ("vet_system_one", "clinic_b", "client", "client_1", "3fbcfd5e-70e5-3a75-b6ea-3c6b4cd1264d"),
    ("vet_system_one", "clinic_a", "pet", "pet_1", "3df3fcc3-26f9-3f92-96bc-847f826be45b"),
    ("vet_system_one", "clinic_a", "payment", "pay_1", "e79af183-c868-3600-9585-3aad1af7aab7"),
    ("vet_system_one", "clinic_a", "invoice", "", "2aafce3a-7090-33b1-bb57-572352fcc42f"),
    ("vet_system_one", "clinic_a", "client", "é", "9330d9a1-a600-373b-b1d7-4e304e87c861"),
    ("vet_system_one", "clinic_a", "client", "\U0001F436", "7d56b4df-495b-3878-9905-411de5df0239"),
    ("s", "ab", "pet", "c", "044f6d4a-eb0a-3fe4-8c75-20e47b127ce8"),
    ("s", "a", "pet", "bc", "941a6458-8c92-3bc1-918f-0f237169b578"),
]


def model_id(source: str, clinic: str, kind: str, value: str) -> str:
    """Plain-Python model of the identifier recipe."""
    key = "".join(f"{len(v.encode('utf-16-be')) // 2}:{v}" for v in (source, clinic, kind, value))
    digest = hashlib.md5(key.encode("utf-8")).hexdigest()
    digits = list(digest)
    digits[12] = "3"
    digits[16] = "89ab"[int(digits[16], 16) & 3]
    h = "".join(digits)
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_vectors_match_with_columns_and_literals(spark):
    df = spark.createDataFrame(VECTORS, "s string, c string, k string, x string, want string")
    rows = df.select(
        "want",
        stable_id(F.col("s"), F.col("c"), F.col("k"), F.col("x")).alias("cols"),
    ).collect()
    assert [r.cols for r in rows] == [r.want for r in rows]
    lit_rows = df.where("s = 'vet_system_one' and k = 'invoice'").select(
        "want", stable_id("vet_system_one", F.col("c"), "invoice", F.col("x")).alias("lits")
    ).collect()
    assert all(r.lits == r.want for r in lit_rows) and len(lit_rows) == 3


def test_model_agrees_with_vectors():
    for s, c, k, x, want in VECTORS:
        assert model_id(s, c, k, x) == want


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=12), st.text(max_size=12)), min_size=1, max_size=20))
def test_ids_equal_plain_python_model(spark, pairs):
    df = spark.createDataFrame(pairs, "c string, x string")
    got = [r.i for r in df.select(stable_id("src", F.col("c"), "pet", F.col("x")).alias("i")).collect()]
    assert got == [model_id("src", c, "pet", x) for c, x in pairs]


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a\U0001F436",), ("é",), ("",), ("abc",)], "v string")
    assert [r.n for r in df.select(utf16_length(F.col("v")).alias("n")).collect()] == [3, 1, 0, 3]


@pytest.mark.parametrize("row", [(None, "x"), ("c", None)])
def test_null_key_part_raises_when_read(spark, row):
    df = spark.createDataFrame([row], "c string, x string")
    with pytest.raises(Exception, match="null part in identifier key"):
        df.select(stable_id("s", F.col("c"), "pet", F.col("x")).alias("i")).collect()


def test_packed_identifiers_are_short_and_come_back(spark):
    uuid = "0a1b2c3d-0000-3abc-8def-0123456789ab"
    values = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "a" * 16, "", " ", "\u00fc\U0001f600", None]
    frame = spark.createDataFrame([(v,) for v in values], "v string").withColumn("p", packed(F.col("v")))
    rows = frame.select("v", "p", unpacked(F.col("p")).alias("back")).collect()
    assert [r.back for r in rows] == values
    assert [r.v for r in rows if r.p is not None and len(r.p) == 16] == [uuid]
