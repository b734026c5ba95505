"""Exact removal of repeated passages with suffix arrays.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
earlier in the corpus: in a smaller document, or earlier in its own.

Sorting all suffixes of a corpus at once is neither possible nor needed.  Texts
are cut into overlapping neighbourhoods of anchors instead.  In every string of
``LENGTH`` bytes the 16 bytes with the least hash are an anchor, so equal strings
have equal anchors.  The strings with one anchor make up its neighbourhood.
Neighbourhoods go to tasks by their anchor's hash:

1. Only hashes travel at first, each task sending one row for neighbourhoods
   that are equal.  All but the first of equal ones are covered.
2. Different neighbourhoods can only share such a string if they agree in the
   anchor and the ``SIDE`` bytes to its left or right.  Where they do, their first
   occurrences are fetched and sorted in shards: suffix arrays by induced sorting,
   and common prefixes in text order.  Suffixes that share ``LENGTH`` bytes are
   repeats.

Null texts count as empty.  Documents without an id are left whole.  Rows with
the same id count as one document and are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.suffixes import permuted_prefixes, suffix_array
from clinicshift.llm.words import Texts, binary_rows, mix, runs, text_slices
from clinicshift.sinks.scratch import written

LENGTH = 100
ANCHOR = 16
#: A string of LENGTH bytes has so many bytes left or right of its anchor at least.
SIDE = (LENGTH - ANCHOR) // 2
#: Strings whose anchors are sought at once.
BLOCK = 1 << 16
#: Neighbourhoods that a task compares before it passes them on.
HELD = 1_500_000
SHARD_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15
PLACE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])
#: ``left`` and ``right`` are short hashes of an anchor with SIDE bytes beside it.
ROW = np.dtype([("anchor", "<i8"), ("content", "<i8"), ("doc", "<i8"), ("start", "<i4"), ("end", "<i4"), ("left", "<i4"), ("right", "<i4")])


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | (words[step:] << np.uint64(8 * step))
    return mix(words[:-8] * np.uint64(STEP) + mix(words[8:]))


def anchors(texts: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings in a slice of texts, by position, and their anchors."""
    data, ends, strings, found = texts.data, texts.bounds[1:], [], []
    low, windows = np.uint64(2 * BLOCK - 1), LENGTH - ANCHOR + 1
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        part = hashes[start : start + BLOCK + windows - 1]
        least, width = (part & ~low) | np.arange(len(part), dtype=np.uint64), 1
        while width < windows:
            step = min(width, windows - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        inside = np.ones(len(least), bool)
        near = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, start + len(least) + LENGTH)] - start
        for end in near.tolist():  # no string runs over a text's end
            inside[max(end - LENGTH + 1, 0) : end] = False
        strings.append(np.flatnonzero(inside) + start)
        found.append((least[inside] & low).astype(np.int64) + start)
    return np.concatenate(strings), np.concatenate(found)


def neighbourhoods(texts: Texts, ids: np.ndarray) -> np.ndarray:
    """The neighbourhoods in a slice of texts whose rows have the given ids."""
    if len(texts.data) < LENGTH:
        return np.zeros(0, ROW)
    hashes = anchor_hashes(texts.data)
    strings, at = anchors(texts, hashes)
    bounds = runs(at)
    at, start, end = at[bounds[:-1]], strings[bounds[:-1]], strings[bounds[1:] - 1] + LENGTH
    row = np.searchsorted(texts.bounds, at, "right") - 1
    content = (end - start).astype(np.uint64) * np.uint64(3) + (at - start).astype(np.uint64) * np.uint64(1 << 20)
    for i in range(0, 2 * LENGTH - ANCHOR, ANCHOR):
        content = content * np.uint64(STEP) + hashes[np.minimum(start + i, end - ANCHOR)]
    content = mix(content)
    out = np.empty(len(at), ROW)
    out["anchor"], out["content"], out["doc"] = hashes[at].view(np.int64), content.view(np.int64), ids[row]
    out["start"], out["end"] = start - texts.bounds[row], end - texts.bounds[row]
    for side, begin in (("left", at - SIDE), ("right", at)):
        whole = (begin >= start) & (begin + SIDE + ANCHOR <= end)
        begin = np.where(whole, begin, at)
        value = np.zeros(len(at), np.uint64)
        for i in (*range(0, SIDE, ANCHOR), SIDE):
            value = value * np.uint64(STEP) + hashes[np.minimum(begin + i, len(hashes) - 1)]
        out[side] = (np.where(whole, mix(value), content) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _shared(table: np.ndarray, side: str) -> np.ndarray:
    """Whether another row has the same anchor and the same bytes on a side."""
    order = np.lexsort([table[side], table["anchor"]])
    anchor, value = table["anchor"][order], table[side][order]
    same = (anchor[1:] == anchor[:-1]) & (value[1:] == value[:-1])
    out = np.zeros(len(table), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _first_of_equal(table: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each neighbourhood, and the places of all others."""
    order = np.lexsort([table["start"], table["doc"], table["content"], table["anchor"]])
    table = table[order]
    new = np.ones(len(table), bool)
    new[1:] = (table["anchor"][1:] != table["anchor"][:-1]) | (table["content"][1:] != table["content"][:-1])
    return table[new], np.concatenate([others, table[~new][["doc", "start", "end"]].astype(PLACE)])


def _merge(places: np.ndarray) -> np.ndarray:
    """Places of each document without overlaps."""
    if not len(places):
        return places
    places = places[np.lexsort([places["start"], places["doc"]])]
    first = runs(places["doc"])[:-1]
    # Ends are lifted by the document's number, so a running maximum stays within a document.
    number = np.zeros(len(places), np.int64)
    number[first[1:]] = 1
    lift = np.cumsum(number) << 32
    reach = np.maximum.accumulate(places["end"] + lift)
    new = np.ones(len(places), bool)
    new[1:] = places["start"][1:] + lift[1:] > reach[:-1]
    starts = np.flatnonzero(new)
    out = places[starts]
    out["end"] = (reach - lift)[np.append(starts[1:], len(places)) - 1]
    return out


def _by_document(places: np.ndarray) -> pa.Table:
    """Merged places as one row for each document."""
    places = _merge(places)
    bounds = runs(places["doc"])
    spans = np.stack([places["start"], places["end"]], 1).ravel()
    return pa.table([pa.array(places["doc"][bounds[:-1]]), binary_rows(spans, 2 * bounds)], names=["doc_id", "spans"])


def sent_neighbourhoods(docs: DataFrame) -> DataFrame:
    """One row for equal neighbourhoods of a task: its first, and ``others``,
    the merged places of the rest, on one of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, others = [], 0, np.zeros(0, PLACE)

        def rows(table: np.ndarray, others: np.ndarray) -> Iterator[pa.RecordBatch]:
            covered = [others.tobytes()] if len(others) else [None]
            for at in range(0, len(table), 20_000):
                part = table[at : at + 20_000]
                columns = [pa.array(np.ascontiguousarray(part[name])) for name in ROW.names]
                more = pa.array((covered if at == 0 else [None]) + [None] * (len(part) - 1), pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, more], names=[*ROW.names, "others"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                parts.append(neighbourhoods(texts, ids[texts.first_row :]))
                held += len(parts[-1])
                if held > HELD:
                    yield from rows(*_settle(parts, others))
                    parts, held, others = [], 0, np.zeros(0, PLACE)
        if parts:
            yield from rows(*_settle(parts, others))

    some = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return some.mapInArrow(run, "anchor long, content long, doc long, start int, end int, left int, right int, others binary")


def _settle(parts: list[np.ndarray], others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    table, others = _first_of_equal(np.concatenate(parts), others)
    return table, _merge(others)


def compared_neighbourhoods(sent: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of covered places, and with ``anchors`` the
    places whose neighbourhoods are to be compared byte by byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, others = [], [np.zeros(0, PLACE)]
        for batch in batches:
            own = np.empty(batch.num_rows, ROW)
            for name, column in zip(ROW.names, batch.columns, strict=False):
                own[name] = column.to_numpy()
            parts.append(own)
            others += [np.frombuffer(x, PLACE) for x in batch.column("others").drop_null().to_pylist()]
        if not parts:
            return
        table, others = _first_of_equal(np.concatenate(parts), np.concatenate(others))
        covered = _by_document(others)
        yield from covered.append_column("anchors", pa.nulls(len(covered), pa.binary())).to_batches(max_chunksize=20_000)
        table = table[_shared(table, "left") | _shared(table, "right")]
        table = table[np.argsort(table["doc"], kind="stable")]
        bounds = runs(table["doc"])
        spans = np.stack([table["start"], table["end"]], 1).ravel()
        asked = pa.table(
            [pa.array(table["doc"][bounds[:-1]]), binary_rows(spans, 2 * bounds), binary_rows(np.ascontiguousarray(table["anchor"]), bounds)],
            names=["doc_id", "spans", "anchors"],
        )
        yield from asked.to_batches(max_chunksize=20_000)

    return sent.repartition("anchor").mapInArrow(run, "doc_id long, spans binary, anchors binary")


def joined_texts(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Texts with the lists of places in them.  Both are shuffled by id at every
    size, since the places grow with the texts."""
    lists = places.groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in places.columns if c != "doc_id"))
    lists = lists.withColumnRenamed("doc_id", "__id").hint("merge")
    return docs.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("__id"), how).drop("__id")


def fetched(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """The bytes of the neighbourhoods that are to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans, hashes in zip(*(batch.column(i) for i in range(4)), strict=True):
                data = (text.as_py() or "").encode()
                spans = np.frombuffer(b"".join(spans.as_py()), np.int32).reshape(-1, 2)
                starts = pa.array(np.ascontiguousarray(spans[:, 0]))
                contents = pa.array([data[a:b] for a, b in spans.tolist()], pa.binary())
                hashes = pa.array(np.frombuffer(b"".join(hashes.as_py()), np.int64))
                yield pa.RecordBatch.from_arrays([hashes, pa.array(np.full(len(spans), doc.as_py())), starts, contents], names=["anchor", "doc", "start", "bytes"])

    texts = joined_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), asked, "inner")
    return texts.select("doc_id", "text", "spans", "anchors").mapInArrow(run, "anchor long, doc long, start int, bytes binary")


def repeats_in_shard(docs: np.ndarray, starts: np.ndarray, contents: list[bytes]) -> np.ndarray:
    """Places of strings that occur earlier, among neighbourhoods in one shard."""
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum([len(c) + 1 for c in contents]) - 1
    text[ends[:-1]], text[-1] = 1, 0
    order = suffix_array(text, breaks=1)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    left = ends[owner] - np.arange(len(text))
    shared = np.minimum(permuted_prefixes(text, order, left), left)
    whole = order[left[order] >= LENGTH]
    joined = np.zeros(len(whole), bool)
    joined[1:] = shared[whole[1:]] >= LENGTH
    doc, at = docs[owner[whole]], starts[owner[whole]] + whole - (ends[owner[whole]] - np.array([len(c) for c in contents])[owner[whole]])
    group = np.cumsum(~joined)
    by = np.lexsort([at, doc, group])
    group, doc, at = group[by], doc[by], at[by]
    first = np.repeat(runs(group)[:-1], np.diff(runs(group)))
    later = (doc != doc[first]) | (at != at[first])
    places = np.empty(int(later.sum()), PLACE)
    places["doc"], places["start"], places["end"] = doc[later], at[later], at[later] + LENGTH
    return _merge(places)


def repeats(contents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of repeats among fetched neighbourhoods."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, doc, start, data, size = [], [], [], [], 0

        def settle() -> Iterator[pa.RecordBatch]:
            yield from _by_document(repeats_in_shard(np.array(doc), np.array(start, np.int64), data)).to_batches()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SHARD_BYTES and row[0] != anchor[-1]:
                    yield from settle()
                    anchor, doc, start, data, size = [], [], [], [], 0
                for column, value in zip((anchor, doc, start, data), row, strict=True):
                    column.append(value)
                size += len(row[3])
        if data:
            yield from settle()

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, spans binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (the removed bytes as pairs of start
    and end) and ``kept`` (the remaining bytes) of every document."""
    compared = written(compared_neighbourhoods(sent_neighbourhoods(docs)), "neighbourhoods")
    asked = compared.where(F.col("anchors").isNotNull())
    found = written(repeats(fetched(docs, asked)), "repeats").unionByName(compared.where(F.col("anchors").isNull()).drop("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode()
                flat = np.frombuffer(b"".join(spans.as_py() or []), np.int32).reshape(-1, 2)
                places = np.zeros(len(flat), PLACE)
                places["start"], places["end"] = flat[:, 0], flat[:, 1]
                places = _merge(places)
                cuts = np.stack([places["start"], places["end"]], 1).ravel().tolist()
                sizes.append(len(data))
                removed.append(cuts)
                edges = [0, *cuts, len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int32())), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    texts = joined_texts(docs, found, "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, spans array<int>, kept binary")


def digests(removed: DataFrame) -> DataFrame:
    """Per document the bytes and runs removed, and the SHA-256 of the rest."""
    return removed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
