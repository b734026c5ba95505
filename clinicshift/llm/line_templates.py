"""Line dedup with a log-template tree.

Every line is parsed into a tree of fixed depth: first by its number of tokens,
then by its leading tokens, where a token with a digit counts as a variable.
The lines in a leaf are grouped into templates: a token that is much rarer at
its place in the leaf than the line's other tokens is a variable field, and
lines that agree in everything else share a template.

A template that recurs in many different documents is boilerplate, and its
lines are dropped.  Short lines recur by chance, so they must do so more often;
long ones don't, so a few documents are enough.  Lines that consist mostly of
numbers stay.

A line also recurs when its whole document was copied.  Such copies are left to
near-duplicate removal: a group of documents that share most of their word pairs
counts once, however large it is, so it neither makes a line boilerplate nor
shields one.  Pages with much text in common and some of their own are different.

Null texts count as empty.  Rows are told apart by id and text, so null and
repeated ids are fine: rows with the same id count as one document, and rows
that repeat exactly lose the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.near_duplicates import near_duplicates
from clinicshift.llm.words import Texts, hash_ranges, mix, runs, split_words, text_slices
from clinicshift.operators.sizing import broadcast_if_small
from clinicshift.sinks.scratch import written

LEADING = 3
#: Different documents that must share a template.
MIN_DOCUMENTS = 10
#: Lines of fewer tokens than SHORT need SHORT_FACTOR times as many documents; from LONG fixed tokens on, LONG_DOCUMENTS do.
SHORT, SHORT_FACTOR = 3, 3
LONG, LONG_DOCUMENTS = 20, 3
#: A token is a variable field if it is this many times rarer than the line's median token.
RARER = 4
#: Per cent of word pairs that copies of a document share.
COPIED = 80

DIGIT = np.zeros(256, np.uint8)
DIGIT[48:58] = 1
VARIABLE = np.uint64(0x2545F4914F6CDD1D)
STEP = np.uint64(0x9E3779B97F4A7C15)


class Lines:
    """The lines of some texts that hold mostly words: ``row`` and ``number`` of
    each, its ``leaf`` in the tree, a hash of the ``whole`` line and its ``size``
    in tokens; ``tokens(i)`` are the hashes of line i's tokens after the leading ones."""

    def __init__(self, texts: Texts) -> None:
        words = split_words(texts)
        hashes = hash_ranges(texts.data, words.starts, words.ends)
        digits = np.concatenate([[0], np.cumsum(DIGIT[texts.data], dtype=np.int64)])
        variable = digits[words.ends] > digits[words.starts]
        hashes[variable] = VARIABLE
        breaks = np.flatnonzero(texts.data == 10)
        before = np.searchsorted(breaks, words.starts)
        starts = runs(before + words.rows)
        first, size = starts[:-1], np.diff(starts)
        if not len(hashes):
            first = size = np.zeros(0, np.int64)
        place = np.arange(len(hashes)) - np.repeat(first, size)
        terms = mix(hashes + (place + 1).astype(np.uint64) * STEP)
        sums = lambda values: np.add.reduceat(values, first) if len(first) else values
        tail = size.astype(np.uint64) * VARIABLE
        wordy = 2 * sums(variable.astype(np.int64)) <= size
        leaf, whole = mix(sums(np.where(place < LEADING, terms, np.uint64(0))) + tail), mix(sums(terms) + tail + STEP)
        rows = words.rows[first]
        numbers = before[first] - np.searchsorted(breaks, texts.bounds[rows])
        self.row, self.number, self.leaf, self.whole, self.size, self._first = (c[wordy] for c in (rows, numbers, leaf, whole, size, first))
        self._hashes = hashes

    def tokens(self, i: int) -> np.ndarray:
        return self._hashes[self._first[i] + LEADING : self._first[i] + self.size[i]]


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Per document its lines: ``doc_id``, ``version`` (a hash of the text) and
    the lists ``line``, ``leaf``, ``whole`` and ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                lines = Lines(texts)
                bounds = pa.array(np.searchsorted(lines.row, np.arange(len(texts) + 1)).astype(np.int32))
                values = (lines.number.astype(np.int32), lines.leaf.view(np.int64), lines.whole.view(np.int64), lines.size.astype(np.int32))
                own = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), *(pa.ListArray.from_arrays(bounds, pa.array(v)) for v in values)],
                    names=["doc_id", "version", "line", "leaf", "whole", "size"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, version long, line array<int>, leaf array<long>, whole array<long>, size array<int>")


def line_tokens(docs: DataFrame) -> DataFrame:
    """``leaf``, ``whole`` and the later ``tokens`` of every line that has any;
    lines that repeat close together come once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                lines = Lines(texts)
                some = np.unique(lines.whole, return_index=True)[1]
                some = some[lines.size[some] > LEADING]
                tokens = [lines.tokens(i) for i in some]
                bounds = pa.array(np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32))
                values = np.concatenate([np.zeros(0, np.uint64), *tokens]).view(np.int64)
                ids = [pa.array(column[some].view(np.int64)) for column in (lines.leaf, lines.whole)]
                yield pa.RecordBatch.from_arrays([*ids, pa.ListArray.from_arrays(bounds, pa.array(values))], names=["leaf", "whole", "tokens"])

    return docs.select("text").mapInArrow(run, "leaf long, whole long, tokens array<long>")


def line_places(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``leaf``, ``whole``, ``size`` and ``document`` of every line, once for each
    group of documents that are copies of one another."""
    copies = near_duplicates(docs, size=2, percent=COPIED).where("doc_id != component_id")
    copies = written(copies.groupBy(F.col("doc_id").alias("__id")).agg(F.min("component_id").alias("__of")), "copies")
    document = F.coalesce(F.xxhash64(F.coalesce("__of", "doc_id")), F.lit(0))
    document = F.when(F.col("doc_id").isNull(), F.col("version")).otherwise(document).alias("document")
    named = lines.join(broadcast_if_small(copies, 16 << 20) or copies, F.col("doc_id") == F.col("__id"), "left")
    return named.select(document, F.inline(F.arrays_zip("leaf", "whole", "size"))).distinct()


def templates(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``whole``, ``template`` and its number of ``fixed`` tokens, for lines in
    leaves where different lines of different documents meet."""
    met = places.groupBy("leaf").agg(F.min("whole").alias("a"), F.max("whole").alias("b"), F.min("document").alias("c"), F.max("document").alias("d"))
    met = written(met.where("a != b AND c != d").select("leaf"), "shared-leaves")
    weights = places.groupBy("whole").agg(F.count(F.lit(1)).alias("weight"))
    tokens = line_tokens(docs).join(broadcast_if_small(met, 32 << 20) or met, "leaf", "left_semi").dropDuplicates(["whole"])
    tokens = written(tokens.join(weights, "whole"), "leaf-lines")

    cells = tokens.select("leaf", "whole", "weight", F.posexplode("tokens").alias("place", "token"))
    common = cells.groupBy("leaf", "place", "token").agg(F.sum("weight").alias("support"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    cells = cells.join(common, ["leaf", "place", "token"], "left").withColumn("support", F.coalesce("support", "weight"))
    found = cells.groupBy("leaf", "whole").agg(F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias("cells"))
    supports = F.sort_array("cells.support")
    median = F.element_at(supports, (F.size("cells") / 2).cast("int") + 1)
    found = found.withColumn("median", median)
    fixed = F.filter("cells", lambda c: c["support"] * RARER >= F.col("median"))
    found = found.select("leaf", "whole", F.size("cells").alias("later"), F.transform(fixed, lambda c: F.struct(c["place"], c["token"])).alias("kept"))
    # A template needs twice as many fixed tokens as fields; other lines stand for themselves.
    enough = F.size("kept") + LEADING >= 2 * (F.col("later") - F.size("kept"))
    return found.where(enough).select("whole", F.xxhash64("leaf", "later", "kept").alias("template"), (F.size("kept") + LEADING).alias("fixed"))


def documents_needed(size: Column, min_documents: int) -> Column:
    """How many different documents must share a template of ``size`` fixed tokens."""
    return F.when(size < SHORT, SHORT_FACTOR * min_documents).when(size >= LONG, min(LONG_DOCUMENTS, min_documents)).otherwise(min_documents)


def recurring_lines(docs: DataFrame, lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``whole`` of the lines whose template stands in many different documents."""
    places = written(line_places(docs, lines), "line-places")
    known = written(templates(docs, places), "line-templates")
    named = places.join(broadcast_if_small(known, 16 << 20) or known, "whole", "left")
    named = named.select("document", "whole", F.coalesce("template", "whole").alias("template"), F.coalesce("fixed", "size").alias("fixed"))
    counts = named.groupBy("template", "document").agg(F.min("fixed").alias("fixed")).groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("fixed").alias("fixed"))
    often = written(counts.where(F.col("n") >= documents_needed(F.col("fixed"), min_documents)).select("template"), "recurring-templates")
    return named.join(broadcast_if_small(often, 16 << 20) or often, "template", "left_semi").select("whole").distinct()


def drop_recurring(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines cut out of ``text``, and ``lines_dropped``
    (a column of that name is replaced)."""
    lines = written(parsed_lines(docs), "parsed-lines")
    recurring = written(recurring_lines(docs, lines, min_documents), "recurring-lines")
    recurring = broadcast_if_small(recurring, 16 << 20) or recurring
    hits = lines.select("doc_id", "version", F.inline(F.arrays_zip("line", "whole"))).join(recurring, "whole", "left_semi")
    dropped = hits.groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).agg(F.collect_set("line").alias("__dropped"))
    kept = [c for c in docs.columns if c != "lines_dropped"]
    same = (F.xxhash64("text") == F.col("__version")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__dropped", i)), "\n")
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(rest).alias("text")
    return docs.select(*kept).join(dropped, same, "left").select(
        *(text if c == "text" else c for c in kept), F.coalesce(F.size("__dropped"), F.lit(0)).alias("lines_dropped")
    )
