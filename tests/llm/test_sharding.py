"""Shards: whole results, even sizes, groups of copies."""

from collections import Counter, defaultdict

from clinicshift.llm import sharding

SCHEMA = "doc_id long, text string, shard string, number int"


def deal(spark, rows, shards):
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), shards).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    return found


def totals(found, column):
    sums = Counter()
    for row in found:
        sums[row["shard"]] += row[column] if column else 1
    return sums


def test_bytes_tokens_and_rows_are_even_and_copies_stay_together(spark):
    # Made-up texts of 1 to 40 words; every tenth is one of five common texts.
    rows = [(i, f"copy {i // 10 % 5} of a notice" if i % 10 == 0 else f"w{i} " * (i * 7 % 40 + 1), "x", 1) for i in range(2000)]
    found = deal(spark, rows, 4)
    for column, most in (("bytes", 1.01), ("tokens", 1.02), (None, 1.05)):
        sums = totals(found, column)
        assert max(sums.values()) <= most * min(sums.values())
    texts, shards = dict((r[0], r[1]) for r in rows), defaultdict(set)
    for row in found:
        shards[texts[row["doc_id"]]].add(row["shard"])
        assert row["bytes"] == len(texts[row["doc_id"]].encode()) + 1
        assert row["tokens"] == len(texts[row["doc_id"]].split())
    assert all(len(s) == 1 for s in shards.values())


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = [(i, "the same text in half of all rows" if i % 2 else f"text number {i} of its own kind", "x", 1) for i in range(4000)]
    sums = totals(deal(spark, rows, 8), "bytes")
    assert len(sums) == 8 and max(sums.values()) <= 1.05 * min(sums.values())


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "", "x", 1), (1, "", "x", 1), (2, None, "x", 1), (3, "ü" * 50_000, "x", 1)]
    found = deal(spark, rows, 3)
    assert {(r["doc_id"], r["bytes"], r["tokens"]) for r in found} == {(None, 1, 0), (1, 1, 0), (2, 1, 0), (3, 100_001, 1)}
    assert deal(spark, [], 3) == []


def test_shards_are_written_whole(spark, scratch):
    rows = [(i, f"text {i % 7}", "old", i) for i in range(50)] + [(None, None, None, 0)] * 2
    sharding.write_shards(spark.createDataFrame(rows, SCHEMA), f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter((r["doc_id"], r["text"], r["number"]) for r in back.collect()) == Counter((a, b, d) for a, b, _, d in rows)
    assert {r["shard"] for r in back.select("shard").distinct().collect()} <= {0, 1, 2, 3}
