"""Batch findings on random small batches against a plain-Python model."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clinicshift.operators import findings as fnd
from clinicshift.sources.schemas import TARGET_SCHEMAS

# Small made-up alphabets so that repeats, blanks and cross-clinic keys are common.
IDS = st.sampled_from(["a", "b", "c", " ", "", "\t", None])
CLINICS = st.sampled_from(["x", "y"])


def rows(width):
    return st.lists(st.tuples(IDS, CLINICS, *([IDS] * width)), max_size=8)


def model(tables):
    found = Counter()
    for entity, data in tables.items():
        counts = Counter(r[0] for r in data if r[0] is not None)
        for r in data:
            rid, clinic = r[0], r[1]
            if rid is not None and counts[rid] > 1:
                found[(entity, clinic, rid, "duplicate_id")] += 1
            if rid is None or rid.strip(" ") == "":
                found[(entity, clinic, rid, "missing_id")] += 1
    for child, key, parent in fnd.FOREIGN_KEYS:
        parents = {(r[1], r[0]) for r in tables[parent]}
        for r in tables[child]:
            if r[2] is None or (r[1], r[2]) not in parents:
                found[(child, r[1], r[0], f"unresolved_{key}")] += 1
    return found


@settings(max_examples=15, deadline=None)
@given(rows(0), rows(1), rows(1), rows(1))
def test_findings_match_model(spark, clients, pets, invoices, payments):
    raw = {"clients": clients, "pets": pets, "invoices": invoices, "payments": payments}
    frames = {}
    for entity, data in raw.items():
        schema = TARGET_SCHEMAS[entity]
        width = len(schema.fields)
        padded = [tuple(r) + (None,) * (width - len(r)) for r in data]
        if entity == "invoices":
            padded = [(r[0], "s", r[1], "1", r[2], None, 1, None) for r in data]
        elif entity == "payments":
            padded = [(r[0], r[1], r[2], 1) for r in data]
        frames[entity] = spark.createDataFrame(padded, schema)
    got = Counter(tuple(r) for r in fnd.batch_findings(frames).collect())
    assert got == model(raw)
