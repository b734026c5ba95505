"""Similar clients against a comparison of all pairs."""

import random
from collections import Counter

from clinicshift.operators.similar_names import similar_clients, similar_names

OWNERS = "clinic_id string, client_id string, name string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def clean(name):
    return " ".join((name or "").lower().split())


def expected(owners, pets):
    names, animals, found = {}, {}, Counter()
    for clinic, client, name in owners:
        if clean(name):
            names.setdefault((clinic, client), set()).add(clean(name))
    for clinic, client, name in pets:
        if clean(name):
            animals.setdefault((clinic, client), set()).add(clean(name))
    for a, own in names.items():
        for b, others in names.items():
            if a[0] == b[0] and a[1] < b[1]:
                near = [d for x in own for y in others if abs(len(x) - len(y)) <= 2 and (d := distance(x, y)) <= 2 and d * 5 <= max(len(x), len(y))]
                if near:
                    found[(*a, b[1], min(near), len(animals.get(a, set()) & animals.get(b, set())))] += 1
    return found


def test_no_similar_pair_is_missed(spark):
    # Names made up for the test: all lengths from 1 to 60, each with slips, some in two clinics.
    rng = random.Random(8)
    letters = "abcdeé 猫"
    owners = [("c", "none", None), ("c", "blank", " \t"), ("c", "one", "Ann  Lee"), ("c", "two", "ann\tlee"), ("d", "one", "ann lee")]
    for i in range(260):
        name = "".join(rng.choice(letters) for _ in range(i % 60 + 1))
        owners.append((rng.choice("cd"), f"k{i}", name))
        for copy in range(2):
            slipped = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(slipped) + 1)
                slipped[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            owners.append((owners[-1 - copy][0], f"k{i}-{copy}", "".join(slipped)))
    owners += [("c", "one", "Bob Stone"), ("c", "k3", "bob stome")] * 2
    pets = [(c, k, rng.choice(["Rex", " rex", "Tom", "Kit", None])) for c, k, _ in owners for _ in range(2)]
    found = similar_clients(spark.createDataFrame(owners, OWNERS), spark.createDataFrame(pets, OWNERS)).collect()
    wanted = expected(owners, pets)
    assert len(wanted) > 150 and Counter(map(tuple, found)) == wanted


def test_keys_of_names_are_not_sent_to_every_task(spark, scratch):
    # Two made-up names in a small file: its size says nothing about the number of keys.
    spark.createDataFrame([("c", "anna lindqvist"), ("c", "anna lindquist")], "clinic_id string, name string").write.parquet(f"{scratch}/names")
    found = similar_names(spark.read.parquet(f"{scratch}/names"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin [key#") == 2 and "BroadcastHashJoin [key#" not in plan
    assert [r.distance for r in found.collect()] == [1]
