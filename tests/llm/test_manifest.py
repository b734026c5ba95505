"""The manifest against a tree that is hashed in plain Python."""

import hashlib

from pyspark.sql import functions as F

from clinicshift.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, number int, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree_of(leaves):
    """The root and each leaf's proof, from the leaf up."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append((place, [digest for digest, _ in run[:place] + run[place + 1 :]]))
            parents.append((sha("".join(digest for digest, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0], proofs


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    trees = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5])))
        trees.append((own, *tree_of([leaf_of(*r[:5]) for r in own])))
    root, above = tree_of([subroot for _, subroot, _ in trees])
    for (own, subroot, proofs), top in zip(trees, above, strict=True):
        for row, proof in zip(own, proofs, strict=True):
            node = leaf_of(row[0], row[5], *row[2:5])
            for place, others in proof + top:
                node = sha("".join(others[:place] + [node] + others[place:]))
            siblings = "".join(digest for _, others in proof + top for digest in others)
            yield row[0], leaf_of(*row[:5]), subroot, root, sha(siblings), node, node == root


def check(spark, rows):
    found = manifest.verify(spark.createDataFrame(rows, SCHEMA), "received").collect()
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)
    return found


def test_every_leaf_leads_to_the_root_unless_its_copy_was_altered(spark):
    # Made-up documents: sources of 1, 2, 4 and 28 rows, nulls, an empty and a long text, a row twice.
    rows = [(i, f"line {i}\nend", "en", "many", i, f"line {i}\nend" if i % 5 else f"line {i}end", 0, "x") for i in range(28)]
    rows += [(100, None, None, None, None, None, None, None), (101, "", "de", "Zoë", 0, "", 1, "y")]
    rows += [(102, "größer " * 5000, "de", "Zoë", 1, "größer " * 5000, 1, "y"), (None, "no id", "en", "a", 5, "no id", 1, "y")]
    rows += [(7, "twice", "en", "a", 5, "twice", 1, "y")] * 2 + [(8, "changed", "en", "a", 7, None, 1, "y")]
    found = check(spark, rows)
    assert sum(not row["verified"] for row in found) == 7


def test_a_single_document_is_the_root(spark):
    found = check(spark, [(1, "alone", "en", "a", 5, "alone", 0, "x")])
    assert found[0]["leaf"] == found[0]["subroot"] == found[0]["root"] and found[0]["verified"]


def test_no_documents_have_no_root(spark):
    assert manifest.verify(spark.createDataFrame([], SCHEMA), "received").count() == 0


def test_proofs_of_chosen_leaves_only(spark):
    leaves = spark.range(30).select(F.lit("t").alias("tree"), F.col("id").alias("number"), F.lit(30).cast("long").alias("total"), F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), F.struct("id").alias("entry"))
    trees = manifest.grow(leaves, "chosen")
    starts = trees.roots.withColumn("path", F.array().cast(manifest.SEGMENTS))
    wanted = spark.createDataFrame([("t", 4), ("t", 29)], "tree string, number long")
    found = manifest.descend(trees, starts, wanted)
    folded = found.select("number", (manifest.fold(F.col("digest"), F.reverse("path")) == F.col("top")).alias("right")).collect()
    assert sorted(map(tuple, folded)) == [(4, True), (29, True)]
