"""Near-duplicate documents: MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles.  Its signature holds the
low 16 bits of one MinHash per position.  The join finds signatures that differ
in few positions: it splits them into chunks of five, and if two signatures
differ in at most ``2 * chunks - 1`` positions, then some chunk differs in at
most one.  So each chunk is indexed five times, each time with another position
left out, and such a pair must meet under one of these keys.  There are enough
chunks for a pair at the threshold to be missed once in 100,000 times.

Texts with the same shingles are one class from the start.  All classes that
meet under a key belong to the family of the smallest one, its head.  Links are
confirmed on the full shingle sets: first every member is compared with the head.
Members linked to it are connected already, so only those that are not must be
compared with the rest of the family.  Families are cut into blocks of bounded
size, and a task compares two blocks at a time, in memory: no row is made for a
pair, and only a spanning set of links leaves the task.

Texts without words have no shingles and are linked with nothing.  Rows are
linked by content, so null and repeated ids are fine: a row without an id keeps
a null ``component_id`` unless its class has an id.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.words import LOWER, Texts, binary_rows, hash_ranges, mix, runs, split_words, text_slices
from clinicshift.sinks.scratch import written

CHUNK = 5
MISS = 1e-5
#: Shingles and members of a block.
BLOCK_SHINGLES = 1 << 19
BLOCK_MEMBERS = 1024
STEP = np.uint64(0x9E3779B97F4A7C15)


def chunks_for(threshold: float) -> int:
    """Chunks after which a pair at the threshold has differed twice in every one with probability MISS."""
    p = 1 - threshold
    missed = 1 - (1 - p) ** CHUNK - CHUNK * p * (1 - p) ** (CHUNK - 1)
    return max(1, math.ceil(math.log(MISS) / math.log(missed))) if missed > 0 else 1


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin."""
    data = LOWER[texts.data]
    words = split_words(texts)
    hashes = hash_ranges(data, words.starts, words.ends)
    ends = np.cumsum(words.counts(len(texts)))
    weights = [mix(np.array([i + 1], np.uint64) * STEP)[0] | np.uint64(1) for i in range(size)]
    windows = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i, weight in enumerate(weights):
        windows += hashes[i : i + len(windows)] * weight
    windows = mix(windows)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= size:
            sets.append(np.unique(windows[start : end - size + 1]))
        elif end > start:
            few = end - start
            short = (hashes[start:end] * np.array(weights[:few])).sum(keepdims=True)
            sets.append(mix(short + np.uint64(few)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def class_ids(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set's content; 0 for the empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ STEP))])
    total = sums[bounds[1:]] - sums[bounds[:-1]]
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, mix(total + size * STEP) | np.uint64(1), np.uint64(0)).view(np.int64)


def join_keys(sets: np.ndarray, bounds: np.ndarray, chunks: int) -> np.ndarray:
    """The keys of each non-empty set: for every chunk, one without each position."""
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return np.zeros((0, chunks * CHUNK), np.int64)
    keys = []
    for chunk in range(chunks):
        terms = []
        for i in range(chunk * CHUNK, (chunk + 1) * CHUNK):
            turn = mix(np.array([2 * i + 1, 2 * i + 2], np.uint64) * STEP)
            least = np.minimum.reduceat((sets ^ turn[0]) * (turn[1] | np.uint64(1)), bounds[full])
            bits = mix(least) & np.uint64(0xFFFF)
            terms.append(mix(bits + turn[0]))
        whole = sum(terms[1:], terms[0])
        keys += [mix(whole - term + np.uint64(chunk * CHUNK + j)) for j, term in enumerate(terms)]
    return np.stack(keys, 1).view(np.int64)


def signatures(docs: DataFrame, size: int, chunks: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` and ``keys`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sets, bounds = shingles(texts, size)
                keys = join_keys(sets, bounds, chunks)
                sizes = np.diff(bounds)
                lists = pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * keys.shape[1])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(class_ids(sets, bounds)),
                        pa.ListArray.from_arrays(lists, pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "class", "keys"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, class long, keys array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``class`` and ``shingles`` (sorted 64-bit hashes) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                sets, bounds = shingles(texts, size)
                yield pa.RecordBatch.from_arrays([pa.array(class_ids(sets, bounds)), binary_rows(sets, bounds)], names=["class", "shingles"])

    return docs.select("text").mapInArrow(run, "class long, shingles binary")


def families(classes: DataFrame) -> DataFrame:
    """``family`` and ``class``: all classes that meet under a key, under the
    smallest of them; families of one are left out."""
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("class").alias("family"), F.max("class").alias("last")).where("family != last")
    return keyed.join(shared.select("key", "family"), "key").select("family", "class").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected with, itself included."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        common = np.zeros((2, 2), np.int64)
        common[0, 1] = common[1, 0] = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
    else:
        owner, values = np.repeat(np.arange(n), sizes), np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        starts = runs(values[order])
        column = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        shared = np.repeat(np.diff(starts) > 1, np.diff(starts))
        owner, column = owner[order][shared], column[shared]
        common = np.zeros((n, n), np.float32)
        at = 0
        while at < len(column):
            end = int(np.searchsorted(column, column[at] + 2048))
            part = np.zeros((n, 2048), np.float32)
            part[owner[at:end], column[at:end] - column[at]] = 1
            common += part @ part.T
            at = end
        common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        new = np.where(near, label, n).min(1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def sets_by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """Place, class and shingles of sorted rows; a class that repeats at a place comes once."""
    last = None
    for batch in batches:
        for *place, own, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (place, own) != last:
                last = place, own
                yield tuple(place), own, np.frombuffer(data, np.uint64)


def compared_with_heads(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``family``, ``class``, its number ``n`` of shingles and whether it is
    ``near`` the head, for all ``members`` (with the ``blocks`` of their family)
    but the heads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["family", "class", "n", "near"])

        found = []
        for (family, _), block in groupby(sets_by_place(batches), key=lambda row: row[0]):
            _, _, head = next(block)  # the smallest class, which every block has
            for _, own, shingles in block:
                common = len(np.intersect1d(head, shingles, assume_unique=True))
                found.append((family, own, len(shingles), 100 * common >= percent * (len(head) + len(shingles) - common)))
                if len(found) == 1 << 14:
                    yield rows(found)
                    found = []
        yield rows(found)

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(F.when(F.col("class") == F.col("family"), every).otherwise(F.array(block_of("class", F.col("blocks")))))
    placed = members.select("family", block.alias("block"), "class").join(sets, "class").select("family", "block", "class", "shingles")
    return placed.repartition("family", "block").sortWithinPartitions("family", "block", "class").mapInArrow(run, "family long, class long, n long, near boolean")


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links within pairs of blocks, as (``a``, ``b``) with b the other's root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(sets_by_place(batches), key=lambda row: row[0]):
            _, classes, sets = zip(*block, strict=True)
            if len(sets) > 1:
                root = linked(list(sets), percent)
                found = [(classes[i], classes[r]) for i, r in enumerate(root.tolist()) if i != r]
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    place = ["family", "one", "other"]
    dealt = members.select(*place, "class", "shingles").repartition(*place).sortWithinPartitions(*place, "class")
    return dealt.mapInArrow(run, "a long, b long")


def block_of(column: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.greatest(blocks, F.lit(1))).cast("int")


def blocks_for(n: Column, members: Column) -> Column:
    """Blocks that hold ``members`` sets of ``n`` shingles in all."""
    return F.ceil(F.greatest(n / BLOCK_SHINGLES, members / BLOCK_MEMBERS)).cast("int")


def family_links(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked classes of each family."""
    sizes = sets.select("class", (F.octet_length("shingles") / 8).alias("n"))
    blocks = found.join(sizes, "class").groupBy("family").agg(blocks_for(F.sum("n"), F.count(F.lit(1))).alias("blocks"))
    compared = written(compared_with_heads(found.join(blocks, "family"), sets, percent), "compared-with-heads")

    # Blocks of members apart from the head come first, and every pair of blocks has one of them.
    counts = [blocks_for(F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)), F.count_if(side)) for side in (~F.col("near"), F.col("near"))]
    split = compared.groupBy("family").agg(counts[0].alias("apart"), counts[1].alias("beside")).where("apart > 0")
    mine = F.when(F.col("near"), F.col("apart") + block_of("class", F.col("beside"))).otherwise(block_of("class", F.col("apart")))
    total = F.col("apart") + F.col("beside")
    others = F.sequence(F.lit(0), F.when(F.col("near"), F.col("apart")).otherwise(total) - 1)
    placed = compared.join(split, "family").withColumn("mine", mine)
    placed = placed.select("family", "class", "mine", F.explode(F.filter(others, lambda other: (other != F.col("mine")) | (total == 1))).alias("met"))
    placed = placed.select("family", "class", F.least("mine", "met").alias("one"), F.greatest("mine", "met").alias("other"))
    near = compared.where("near").select(F.col("class").alias("a"), F.col("family").alias("b"))
    return near.unionByName(confirmed_links(placed.join(sets, "class"), percent))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node: each round points nodes to
    their least neighbour and goes on with the links between those."""
    links = written(links.where("a != b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")), "least-neighbours")
        steps.append(step)
        a, b = (step.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b"))
        links = written(links.join(a, "a").join(b, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a != b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("node").alias("root"), F.col("root").alias("further"))
        found = found.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return found


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` per cent of their union.  ``component_id`` is the smallest id
    that links lead to; ``kept`` marks that document.
    """
    own = written(signatures(docs, size, chunks_for(percent / 100)), "signatures")
    some = own.where("n_shingles > 0")
    found = written(families(some.where("doc_id IS NOT NULL").groupBy("class").agg(F.first("keys").alias("keys"))), "families")

    wanted = found.select(F.explode(F.array("family", "class")).alias("class")).distinct()
    first = some.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    wanted = first.join(wanted, "class", "left_semi")
    sets = written(shingle_sets(docs.join(wanted.select("doc_id"), "doc_id", "left_semi"), size), "shingle-sets")

    roots = components(family_links(found, sets, percent))

    joined = written(first.join(roots, F.col("class") == F.col("node"), "inner").select("class", "doc_id", "root"), "linked-classes")
    least = joined.groupBy("root").agg(F.min("doc_id").alias("least"))
    least = joined.join(least, "root").select("class", "least")
    least = first.join(least, "class", "left").select("class", F.coalesce("least", "doc_id").alias("component_id"))
    result = own.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
