"""Families whose members are not all linked to the same document.  All texts are made up."""

import random

import pytest

from clinicshift.llm import near_duplicates


def versions(rng: random.Random, n: int) -> list[str]:
    """A text and its later versions, each with one more word changed: neighbours are alike, the first and last are not."""
    words = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    found = []
    for i in range(n):
        words[(7 * i) % 80] = f"v{rng.randrange(10**6)}"
        found.append(" ".join(words))
    return found


def brute_force(rows: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {i: {tuple(text.split()[j : j + size]) for j in range(len(text.split()) - size + 1)} for i, text in rows}
    near = {a: [b for b in sets if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    root = {}
    for a in sorted(sets):
        todo = [] if a in root else [a]
        while todo:
            b = todo.pop()
            if b not in root:
                root[b] = a
                todo += near[b]
    return root


@pytest.mark.parametrize("members", [1024, 4])
def test_chains_of_versions_stay_connected(spark, monkeypatch, members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    rng = random.Random(members)
    texts = [text for n in (30, 12, 2, 1) for text in versions(rng, n)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows, 5, 80)
    assert len(set(expected.values())) == 4
    found = near_duplicates.near_duplicates(spark.createDataFrame([*rows, (None, texts[0]), (None, "a text without an id")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert {r.component_id for r in found if r.doc_id is None} == {expected[0], None}
