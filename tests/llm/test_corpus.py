"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinicshift.llm import byte_bpe, language_model, line_templates, mixing, near_duplicates, neighbours, quality_model, quality_rules, repeated_passages, suffixes, warc

SCHEMA = "doc_id long, text string, source string, ids string"


def made_up_texts() -> list[tuple]:
    """Copies, near copies, shared passages, empty, null and odd texts."""
    rng = random.Random(4)
    words = ["the", "of", "rain", "Übung", "stone", "猫", "river,", "A1", "light", "über"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    base, passage = prose(120), prose(40)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), f"{prose(50)} {passage} {prose(50)}", f"{passage}\n{prose(30)}", "", None, " \t\n", "one", "one two", "ONE two", "ha " * 200, "a" * 350, "😀" * 60]
    texts += [prose(rng.randrange(1, 90)) for _ in range(20)]
    return [(i, t, f"s{i % 3}" if i % 5 else None, "other column") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text, *_ in made_up_texts():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, empty, size, percent):
    found = near_duplicates.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == components(size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 1)
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == components(3, 85)


def test_repeated_passages_match_brute_force(docs, empty):
    seen, expected = set(), {}
    for i, text, *_ in made_up_texts():
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(data[at : at + 100])
        expected[i] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(map(len, expected.values())) < sum(len((t or "").encode()) for _, t, *_ in made_up_texts())
    assert repeated_passages.digests(repeated_passages.remove_repeats(empty)).collect() == []


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = np.append(rng.integers(1, 4, rng.integers(1, 60)), 0)
        assert suffixes.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_permuted_prefixes_end_at_breaks():
    rng = np.random.default_rng(2)
    for _ in range(100):
        text = np.concatenate([np.append(rng.integers(2, 5, rng.integers(1, 30)), 1) for _ in range(rng.integers(1, 7))])
        text[-1] = 0
        ends = np.flatnonzero(text < 2)
        left = ends[np.searchsorted(ends, np.arange(len(text)))] - np.arange(len(text))
        order = suffixes.suffix_array(text, breaks=1)
        found = suffixes.permuted_prefixes(text, order, left)
        part = lambda i: text[i : i + left[i]].tobytes()
        width = text.itemsize
        for a, b in zip(order[:-1], order[1:], strict=True):
            assert found[b] == len(os.path.commonprefix([part(a), part(b)])) // width


def test_tokens_round_trip_and_match_the_reference_encoder(docs, empty):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = {i: t or "" for i, t, *_ in made_up_texts()}
    coded = byte_bpe.encode(docs, ranks, offsets=True)
    for row in coded.collect():
        assert row.ids == expected.encode_ordinary(texts[row.doc_id])
        assert not row.ids or (row.starts[0], row.ends[-1]) == (0, len(texts[row.doc_id]))
    decoded = byte_bpe.decode(coded, ranks)
    for row in decoded.withColumn("again", byte_bpe.readable("decoded")).collect():
        assert (bytes(row.decoded), row.again) == (texts[row.doc_id].encode(), texts[row.doc_id])
    cut = coded.where("doc_id = 13").select("doc_id", F.slice("ids", 1, 1).alias("ids"))
    assert "�" not in byte_bpe.decode(cut, ranks).select(byte_bpe.readable("decoded")).first()[0]
    assert byte_bpe.encode(empty, ranks).collect() == []


def test_language_model_beats_word_frequencies(spark, empty):
    rng = random.Random(2)
    kinds = [[f"{c}{i}{end}" for i in range(60)] for c, end in (("x", "ing"), ("y", "eux"))]
    rows = [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(80)), None, None) for i in range(120)] + [(120, None, None, None)]
    scored = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), quality_model.fold("doc_id", 7) == 2).collect()
    held = [r for r in scored if r.held_out and r.n_tokens > 1]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.train_tokens for r in scored} == {sum(r.n_tokens for r in scored if not r.held_out)}
    assert language_model.score_texts(empty, F.lit(False)).collect() == []


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(0)
    share = lambda *size: (x := rng.random(size)) / x.sum(-1, keepdims=True)
    chain = language_model.Chain(share(3), share(3, 3), share(3, 5))
    symbols, bounds = rng.integers(0, 5, 9), np.array([0, 4, 5, 9])
    for found, a, b in zip(chain.log10_likelihoods(symbols, bounds), bounds[:-1], bounds[1:], strict=True):
        paths = chain.start * chain.emit[:, symbols[a]]
        for s in symbols[a + 1 : b]:
            paths = np.array([sum(paths[i] * chain.step[i, j] for i in range(3)) * chain.emit[j, s] for j in range(3)])
        assert found == pytest.approx(np.log10(paths.sum()))


def test_training_counts_equal_forward_and_backward_passes_over_whole_texts():
    rng = np.random.default_rng(1)
    share = lambda *size: (x := rng.random(size)) / x.sum(-1, keepdims=True)
    states, signs = 3, language_model.CLASSES + 1
    chain = language_model.Chain(share(states), share(states, states), share(states, signs))
    bounds = np.cumsum([0, 4, 1, 90, 300, 90, 2])
    symbols = rng.integers(0, signs, bounds[-1]).astype(np.uint16)
    starts, steps, emissions = np.zeros(states), np.zeros((states, states)), np.zeros((states, signs))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        text = symbols[a:b]
        forward, backward = [chain.start * chain.emit[:, text[0]]], [np.ones(states)]
        for s in text[1:]:
            forward.append(forward[-1] @ chain.step * chain.emit[:, s] * 500)
        for s in text[:0:-1]:
            backward.insert(0, chain.step @ (chain.emit[:, s] * backward[0]) * 500)
        whole = forward[-1].sum()
        starts += forward[0] * backward[0] / whole
        for t, s in enumerate(text):
            emissions[:, s] += forward[t] * backward[t] / whole
            if t:
                steps += np.outer(forward[t - 1], chain.emit[:, s] * backward[t]) * chain.step * 500 / whole
    found = sum(chain.expected_counts(symbols, *part) for part in language_model._alike_in_length(bounds))
    assert found == pytest.approx(np.concatenate([starts, steps.ravel(), emissions.ravel()]), rel=1e-3, abs=1e-4)
    assert found[:states].sum() == pytest.approx(6)


def test_word_counts_and_base_score_equal_brute_force(spark):
    texts = ["Rain rain\tSTONE", "rain\nÜber über", "", None, "new rain", "stone " * 300]
    frame = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    lowered = [["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + ["\n"] for t in texts]
    counts = Counter(w for i, words in enumerate(lowered) if i != 4 for w in words)
    total = sum(counts.values())
    for row in language_model.score_texts(frame, F.col("doc_id") == 4).collect():
        words = lowered[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.held_out == (row.doc_id == 4)


@pytest.fixture(scope="module")
def labelled(spark):
    """Good prose, and bad texts full of signs."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeforst") for _ in range(rng.randrange(2, 9)))
    text = lambda good: " ".join(word() + ("" if good else rng.choice(["$$$", "%%", "&"])) for _ in range(rng.randrange(60, 200)))
    docs = [(i, text(i % 4 != 0), None, None) for i in range(400)] + [(400, None, None, None), (None, "few words", None, None)]
    labels = [(i, int(i % 4 != 0)) for i in range(400)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_model_on_held_out_rows(labelled, empty):
    scored = quality_model.score_quality(*labelled).collect()
    held = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held]) > 0.95
    assert quality_model.score_quality(empty, labelled[1]).collect() == []


def test_quality_rules_learn_the_signs(labelled, docs, empty):
    judged = quality_rules.judge(*labelled).collect()
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in judged if r.doc_id is not None and r.doc_id < 400]) > 0.95
    assert quality_rules.judge(empty, labelled[1]).collect() == []
    assert len(quality_rules.judge(docs, labelled[1].limit(0)).collect()) == len(made_up_texts())


def test_text_statistics_match_brute_force(docs):
    for r in quality_rules.text_statistics(docs).collect():
        text = made_up_texts()[r.doc_id][1] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_mixing_meets_the_weights(spark, docs, empty):
    many = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    shares = {r.source: r["count"] / 40_000 for r in mixing.mix_sources(many, {"rare": 3.0, "common": 1.0}).groupBy("source").count().collect()}
    assert shares == {"rare": pytest.approx(0.75, abs=0.02), "common": pytest.approx(0.25, abs=0.02)}
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy_no"]
    assert mixing.mix_sources(empty).collect() == []


def test_recurring_lines_go_and_copies_stay(spark, empty):
    rng = random.Random(5)
    line = lambda n=12: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))
    rows = [(i, f"{line()}\nread on page {i} of our shop today\n{line()}", None, None) for i in range(30)]
    copied = f"{line()}\n{line()}"
    rows += [(100 + i, copied, None, None) for i in range(30)] + [(200, None, None, None), (201, "", None, None)]
    found = {r.doc_id: r for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].lines_dropped == 1 and "shop" not in found[i].text for i in range(30))
    assert all(found[100 + i].text == copied for i in range(30)) and found[200].text is None
    assert line_templates.drop_recurring(empty).collect() == []


def test_copies_neither_shield_a_recurring_line_nor_make_one(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    line = lambda n=12: " ".join(word() for _ in range(n))
    common = "subscribe to our weekly letter"
    rows = [(i, f"{line()}\n{common}\n{line()}", None, None) for i in range(24)]
    rows += [(100 + i, rows[0][1], None, None) for i in range(25)]
    family = [line(20) for _ in range(5)]
    for i in range(1500):
        words = "\n".join(family).split(" ")
        words[rng.randrange(len(words))] = word()
        rows.append((1000 + i, " ".join(words), None, None))
    found = {r.doc_id: r for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].lines_dropped == 1 and common not in found[i].text for i, *_ in rows[:49])
    assert all(found[i].text == text for i, text, *_ in rows[49:])


def test_boilerplate_goes_from_pages_that_consist_largely_of_it(spark):
    rng = random.Random(12)
    line = lambda n=10: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    common = [line() for _ in range(20)]
    own = [[line() for _ in range(10)] for _ in range(400)]
    mixed = [rng.sample(common + lines, 30) for lines in own]
    found = line_templates.drop_recurring(spark.createDataFrame([(i, "\n".join(m), None, None) for i, m in enumerate(mixed)], SCHEMA))
    for r in found.collect():
        assert r.text.split("\n") == [x for x in mixed[r.doc_id] if x in own[r.doc_id]] and r.lines_dropped == 20


def test_lines_with_two_fields_share_a_template_and_short_lines_need_more_documents(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    line = lambda n=12: " ".join(word() for _ in range(n))
    greeting = lambda: f"dear customer, thank you {word()} for ordering our finest {word()} with express delivery"
    own = [(line(), line()) for _ in range(40)]
    rows = [(i, "\n".join([a, greeting(), "Next page", *(["Top"] if i < 20 else []), f"{i} 17 {i}", b]), None, None) for i, (a, b) in enumerate(own)]
    quote = line(30)
    rows += [(100 + i, f"{line()}\n{quote}", None, None) for i in range(3)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (a, b) in enumerate(own):
        assert found[i].split("\n") == [a, *(["Top"] if i < 20 else []), f"{i} 17 {i}", b]
    assert all(quote not in found[100 + i] and found[100 + i] for i in range(3))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(frame, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    assert set(found) == set(range(0, 300, 20))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(1)
        assert near == [i for i in np.lexsort([np.arange(300), -scores]) if i != query][:5]
    assert neighbours.nearest(frame.limit(0)).collect() == []


def test_memory_of_the_neighbour_search_does_not_grow_with_the_trees():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 16))
    longest = float(np.linalg.norm(vectors, axis=1).max())
    forest = neighbours.fit_forest(neighbours._lifted(vectors, longest), 4000, leaf=4)
    assert forest.depth == 9
    batch = pa.record_batch([pa.array(range(4000)), pa.array(list(vectors))], names=["key", "embedding"])
    tracemalloc.start()
    assert sum(found.num_rows for found in neighbours._members(forest, longest)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6


def test_neighbours_are_found_among_many_leaves(spark, monkeypatch):
    # Leaves of four vectors give a small table as many leaves as a large one has.
    fit = neighbours.fit_forest
    monkeypatch.setattr(neighbours, "fit_forest", lambda sample, rows: fit(sample, rows, leaf=4))
    vectors = np.random.default_rng(7).normal(size=(4000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, k=10, every=25).collect()}
    true = {(q, int(i)) for q in range(0, 4000, 25) for i in [i for i in np.argsort(-(vectors @ vectors[q]))[:11] if i != q][:10]}
    assert len(found & true) >= 0.9 * len(true)


def test_length_of_a_query_does_not_change_its_leaves():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, size=(3000, 1))
    longest = float(np.linalg.norm(vectors, axis=1).max())
    forest = neighbours.fit_forest(neighbours._lifted(vectors, longest), 3000, leaf=10)
    near = [vectors[np.argsort(-(vectors @ q))[:10]] for q in vectors[:50]]
    needed = [neighbours.leaves_needed(forest, longest, vectors[:50] * scale, near, 0.9) for scale in (1, 0.25, 0.01)]
    assert len(set(needed)) == 1


def test_archives_hold_each_payload_once(spark, scratch):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "WARC/1.1\r\n\r\nContent-Length: 9\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w", "2024-05-01T00:00:00Z")
    for r in warc.page_records(warc.read_archives(spark, f"{scratch}/w")).collect():
        data = (html[r.page_id] or "").encode()
        first = min(i for i, h in enumerate(html) if (h or "").encode() == data)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert tuple(r) == (r.page_id, len(data), digest, "response" if first == r.page_id else "revisit", None if first == r.page_id else first)
