"""A Merkle manifest of a dataset: one digest vouches for every document.

Each document's fields are hashed to a leaf.  Leaves of one source, in order of
their ids, form a tree in which every three consecutive nodes are hashed to
their parent; the last run of a level may be shorter.  The roots of the sources,
in order of the source, form another such tree, whose root names the dataset.

The inner nodes are stored as records from a digest to its children, level by
level.  Proofs are found by descent: requests start at the root, pick a child at
each record by the digits of the leaf's rank to the base three, and collect the
children that they do not pick.  Read from the leaf upwards, these segments are
the proof.  Requests with a common way travel as one row until they part, so the
upper levels have few rows and no digest is joined by more than its own children.

A null source is a source of its own, and null ids come first.  Rows that repeat
exactly are leaves of their own with equal digests.  An empty table has no root
and gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.numbering import numbered
from clinicshift.sinks.scratch import written

FANOUT = 3
#: Bytes of a digest; records hold them back to back.
SIZE = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENTS = "array<struct<place:int,others:binary>>"


def hexadecimal(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def node_digest(children: Column) -> Column:
    """The digest of a node: SHA-256 of its children's digests as hexadecimal text."""
    return F.unhex(F.sha2(hexadecimal(children), 256))


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes; a null is a dash."""
    texts = [value.cast("string") for value in fields.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def up(node: Column, segment: Column) -> Column:
        left = segment["place"] * F.lit(SIZE)
        others = segment["others"]
        return node_digest(F.concat(others.substr(F.lit(1), left), node, others.substr(left + 1, F.octet_length(others))))

    return F.aggregate(proof, digest, up)


def proof_digests(proof: Column) -> Column:
    """All digests of a proof as hexadecimal text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda segment: hexadecimal(segment["others"])), "")


@dataclass
class Trees:
    """``leaves`` (``tree, number, total, digest, entry``), the records by
    height (``tree, number, digest, children``; on the lowest, ``entries`` too)
    and the ``roots`` (``tree, digest, height``) of several trees."""

    leaves: DataFrame
    records: dict[int, DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame, label: str) -> Trees:
    """Hash numbered leaves level by level until every tree has one node.
    Every level is written, so a lost executor repeats one level at most."""
    widest = leaves.agg(F.max("total")).first()[0] or 0
    level, records = leaves, {}
    roots = leaves.where("total = 1").select("tree", "digest", F.lit(0).alias("height"))
    while widest > 1:
        height = len(records) + 1
        carried = ["digest", "entry"] if height == 1 else ["digest"]
        run = F.array_sort(F.collect_list(F.struct((F.col("number") % FANOUT).alias("place"), *carried)))
        nodes = (
            level.where("total > 1")
            .groupBy("tree", F.expr(f"number DIV {FANOUT}").alias("number"), F.expr(f"(total + {FANOUT - 1}) DIV {FANOUT}").alias("total"))
            .agg(run.alias("run"))
            .withColumn("children", F.aggregate("run", F.lit(b""), lambda all_, child: F.concat(all_, child["digest"])))
        )
        entries = [F.transform("run", lambda child: child["entry"]).alias("entries")] if height == 1 else []
        level = written(nodes.select("tree", "number", "total", node_digest(F.col("children")).alias("digest"), "children", *entries), f"{label}-records")
        records[height] = level
        roots = roots.unionByName(level.where("total = 1").select("tree", "digest", F.lit(height).alias("height")))
        widest = -(-widest // FANOUT)
    return Trees(leaves, records, roots)


def descend(trees: Trees, starts: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``tree, number, digest, entry`` of every leaf with its ``path``: the
    segments from the top down, and ``top``, its tree's root.  ``starts`` holds
    ``tree, digest, height`` and the ``path`` above each tree's root, ``wanted``
    the ``tree`` and ``number`` of the leaves asked for (all, if left out)."""
    here = ["tree", "number", "digest", "top", "path"]
    start = starts.withColumns({"number": F.lit(0).cast("long"), "top": F.col("digest")})

    def asked(front: DataFrame, height: int) -> DataFrame:
        if wanted is None:
            return front
        ways = wanted.select(F.col("tree").alias("__t"), F.expr(f"number DIV {FANOUT**height}").alias("__n")).distinct()
        return front.join(ways, F.col("tree").eqNullSafe(F.col("__t")) & (F.col("number") == F.col("__n")), "left_semi")

    def opened(front: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
        record = stored.select(F.col("tree").alias("__t"), F.col("number").alias("__n"), F.col("digest").alias("__d"), *columns)
        same = (F.col("digest") == F.col("__d")) & F.col("tree").eqNullSafe(F.col("__t")) & (F.col("number") == F.col("__n"))
        return front.join(record, same).drop("__t", "__n", "__d")

    left = F.col("place") * F.lit(SIZE)
    child = F.col("children").substr(left + 1, F.lit(SIZE))
    others = F.concat(F.col("children").substr(F.lit(1), left), F.col("children").substr(left + SIZE + 1, F.octet_length("children")))
    below = [
        "tree",
        (F.col("number") * FANOUT + F.col("place")).alias("number"),
        child.alias("digest"),
        "top",
        F.concat("path", F.array(F.struct("place", others.alias("others")))).alias("path"),
    ]
    lone = opened(start.where("height = 0").select(here), trees.leaves.where("total = 1"), ["entry"])
    found = asked(lone, 0).select(*here, "entry")
    front = None
    for height in sorted(trees.records, reverse=True):
        entering = start.where(F.col("height") == height).select(here)
        front = asked(entering if front is None else front.unionByName(entering), height)
        if height > 1:
            places = F.explode(F.sequence(F.lit(0), (F.octet_length("children") / SIZE).cast("int") - 1)).alias("place")
            front = opened(front, trees.records[height], ["children"]).select("*", places).select(below)
        else:
            leaves = opened(front, trees.records[1], ["children", "entries"])
            leaves = leaves.select(*here, "children", F.posexplode("entries").alias("place", "entry")).select(*below, "entry")
            found = found.unionByName(asked(leaves, 0))
    return found


def proofs(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every document's ``doc_id``, ``leaf``, ``subroot`` (its source's root),
    ``root`` and ``proof``, with the columns ``carried``.  Digests are binary.

    A proof lists, from the leaf up, the place of the node in its run and the
    digests of the others.  :func:`fold` leads from a leaf to the root."""
    digest = leaf_digest({name: F.col(name) for name in FIELDS})
    leaves = docs.select(F.col("source").alias("tree"), digest.alias("digest"), F.struct("doc_id", *carried).alias("entry"), F.col("doc_id").alias("__id"))
    leaves = numbered(written(leaves, "leaf-digests"), ["tree"], ["__id", "digest"], "leaves").drop("__id")
    sources = grow(leaves, "source")

    subroots = written(sources.roots, "subroots")
    tops = numbered(subroots.select("digest", F.struct("tree", "height").alias("entry"), F.col("tree").alias("__source")), [], ["__source"], "numbered-subroots")
    dataset = grow(tops.drop("__source").withColumn("tree", F.lit("dataset")), "dataset")
    root = dataset.roots.withColumn("path", F.array().cast(SEGMENTS))
    ways = descend(dataset, root).select(F.col("entry.tree").alias("tree"), "digest", F.col("entry.height").alias("height"), "path")
    ways = written(ways, "subroot-proofs")

    top = root.first()
    return descend(sources, ways).select(
        "entry.doc_id",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(bytes(top["digest"]) if top else None).cast("binary").alias("root"),
        F.reverse("path").alias("proof"),
        *[F.col("entry")[name].alias(name) for name in carried],
    )


def verify(docs: DataFrame, received: str) -> DataFrame:
    """Check copies of the documents against the manifest.

    ``received`` names the column with the text as it arrived; the other fields
    count as unchanged.  Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (over the digests of the proof), ``folded_root``, to which the
    received text leads, and ``verified``, whether that is the root.  Digests
    are lower-case hexadecimal."""
    fields = {name: F.col(received if name == "text" else name) for name in FIELDS}
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(fields))
    found = proofs(docs.withColumn("__changed", changed), ("__changed",))
    folded = found.withColumn("folded", fold(F.coalesce("__changed", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id",
        *[hexadecimal(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")],
        F.sha2(proof_digests(F.col("proof")), 256).alias("proof_sha256"),
        hexadecimal(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
