"""Rows with missing or repeated ids, and the stages from documents to token ids.

All rows are made up for the tests.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinicshift.llm import jobs, mixing, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, lines_dropped string, copy_no string"


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    docs = spark.range(10_000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("s").alias("source"))
    counts = Counter(r.text for r in mixing.mix_sources(docs).collect())
    assert sum(counts.values()) == pytest.approx(10_000, rel=0.05) and max(counts.values()) > 1 and 3000 < 10_000 - len(counts) < 4400


def test_pages_with_a_repeated_id_keep_their_own_payload(spark, scratch):
    rows = [(2, "u", "same"), (5, "u", "same"), (5, "u", "its own"), (5, "u", "its own"), (7, "u", "its own"), (None, "u", "same"), (9, "u", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", "2024-05-01T00:00:00Z")
    records = warc.read_archives(spark, f"{scratch}/w")
    assert {bytes(r.payload) for r in records.where("record_type = 'response'").collect()} == {b"same", b"its own", b""}
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_records(records).collect())
    assert found == Counter({
        (2, 4, "response", None): 1, (5, 4, "revisit", 2): 1, (5, 7, "response", None): 2, (7, 7, "revisit", 5): 1, (None, 4, "response", None): 1, (9, 0, "response", None): 1,
    })


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeforst") for _ in range(rng.randrange(2, 9)))
    good = lambda n: " ".join(word() for _ in range(n))
    bad = lambda n: " ".join(word() + rng.choice(["$$$", "%%", "&"]) for _ in range(n))
    row = lambda i, text: (i, text, "en", f"s{(i or 0) % 2}", len(text or ""), "own column", "own column")
    docs = [row(i, (good if i % 4 else bad)(rng.randrange(60, 200))) for i in range(400)]
    copied = good(120)
    docs += [row(500, copied)] * 3 + [row(501, copied), row(None, copied), row(None, bad(150)), row(None, good(90)), row(502, good(6000)), row(503, None), row(504, "")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root, docs, copied


def test_bad_documents_go_with_or_without_an_id(spark, corpus):
    root, docs, _ = corpus
    left = jobs.keep_good_quality(spark, jobs.table(spark, root, "documents"), root)
    texts = [r.text or "" for r in left.collect()]
    assert left.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert not any("$$$" in t and "%%" in t for t in texts)
    assert sum(len(t) > 200 for t in texts) >= 300


def test_repeated_rows_stay_once(spark, corpus):
    root, docs, copied = corpus
    left = jobs.keep_one_of_each_group(spark, jobs.table(spark, root, "documents"), root).collect()
    assert sum(r.text == copied for r in left) == 1
    assert {r.text for r in left} == {r[1] for r in docs}


def test_stages_keep_columns_that_are_called_like_their_own(spark, corpus):
    root, docs, _ = corpus
    frame = jobs.table(spark, root, "documents")
    for stage in (jobs.drop_recurring_lines, jobs.mix_to_weights):
        found = stage(spark, frame, root)
        assert found.columns == frame.columns
        assert {(r.lines_dropped, r.copy_no) for r in found.select("lines_dropped", "copy_no").distinct().collect()} == {("own column", "own column")}
    short = frame.select("doc_id", "text", "source")
    assert jobs.drop_recurring_lines(spark, short, root).count() == len(docs)


def test_stages_take_an_empty_table(spark, corpus):
    root, *_ = corpus
    nothing = jobs.table(spark, root, "documents").limit(0)
    for stage in (jobs.keep_good_quality, jobs.drop_recurring_lines, jobs.keep_one_of_each_group, jobs.mix_to_weights):
        assert stage(spark, nothing, root).count() == 0
