"""Hidden Markov language model over whole texts.

A text is a chain of hidden states.  Each state emits a word class, the ending
of the word hashed to one of ``CLASSES``, and the class emits the word by its
count in the training texts; every class keeps one count for words not seen.
The text ends with an end sign that is a class of its own.  So the model has a
fixed size for any vocabulary, and the probability of a text is exact: a scaled
forward pass over its classes times the words' shares of their classes.

Baum-Welch runs on all training texts from their first word to the end sign.
Tasks compute expected counts, Spark sums them over the cluster, and only these
sums, one per parameter, reach the driver.  The states start from the class
counts of texts of unlike kinds, summed over all training texts as well.

Word counts stay distributed.  The most frequent words, at most
``COMMON_WORDS``, are sent to all tasks; the others are joined.  This is exact and keeps the
join free of hot words.  Null texts count as empty: just the end sign.  Null and
repeated ids are fine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.words import LOWER, Texts, binary_rows, hash_ranges, mix, runs, split_words, text_slices
from clinicshift.sinks.scratch import written

CLASSES = 1024
END = CLASSES
STATES = 8
ROUNDS = 4
#: Symbols of texts that a task trains on at once; a longer text is taken on its own.
SYMBOLS = 1 << 20
#: Kinds of text are told apart by the signs of this many sums over their classes.
SIGNS = 6
COMMON_WORDS = 300_000
#: Distinct words that a task sums up before it passes them on.
HELD_WORDS = 1_500_000


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and class of every word, with A-Z in lower case."""
    data = LOWER[texts.data]
    words = split_words(texts)
    ending = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        inside = words.ends - back >= words.starts
        ending += np.where(inside, data[np.maximum(words.ends - back, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0)) << np.uint64(9 * back)
    return words.rows, hash_ranges(data, words.starts, words.ends).view(np.int64), (mix(ending) % np.uint64(CLASSES)).astype(np.uint16)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``class`` and count ``n`` over all texts."""

    def merged(parts: list[tuple]) -> tuple[np.ndarray, ...]:
        words, classes, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(words, kind="stable")
        starts = runs(words[order])[:-1]
        return words[order[starts]], classes[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            table = pa.table([pa.array(c) for c in merged(parts)], names=["word", "class", "n"])
            yield from table.set_column(1, "class", table.column(1).cast(pa.int32())).to_batches(max_chunksize=50_000)

        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, words, classes = tokens(part)
                parts.append(merged([(words, classes, np.ones(len(words), np.int64))]))
                held += len(parts[-1][0])
                if held > HELD_WORDS:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > HELD_WORDS // 2:
                        yield from rows()
                        parts, held = [], 0
        if parts:
            yield from rows()

    counted = texts.select("text").mapInArrow(run, "word long, class int, n long")
    return counted.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def common_words(counts: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """The count from which words are common, and their sorted hashes and counts."""
    level = F.floor(4 * F.log2("n")).cast("int")
    levels = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    total, lowest = 0, None
    for at, n in levels:
        total += n
        if total > COMMON_WORDS:
            break
        lowest = at
    if lowest is None:
        return float("inf"), np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = counts.where(level >= lowest).select("word", "n").toArrow()
    words, n = found.column("word").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(words)
    return lowest, words[order], n[order]


def coded_texts(docs: DataFrame, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Per document its classes (``symbols``, 16 bits each), number of words,
    sum of log10(count + 1) over common words, their number, and the others."""
    shared = docs.sparkSession.sparkContext.broadcast((common, np.log10(counts + 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, logs = shared.value
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                n = len(texts)
                rows, words, classes = tokens(texts)
                at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                per_row = lambda use, weights=None: np.bincount(rows[use], weights, minlength=n)
                ends = np.concatenate([[0], np.cumsum(per_row(slice(None)) + 1)])
                symbols = np.full(ends[-1], END, np.uint16)
                symbols[np.arange(len(rows)) + rows] = classes
                rare = np.concatenate([[0], np.cumsum(per_row(~known))]).astype(np.int32)
                own = batch.slice(texts.first_row, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column(0),
                        own.column(1),
                        binary_rows(symbols, ends),
                        pa.array(np.diff(ends)),
                        pa.array(per_row(known, logs[at[known]] if len(logs) else None).astype(float)),
                        pa.array(per_row(known).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~known])),
                    ],
                    names=["doc_id", "held_out", "symbols", "n_tokens", "logs", "known", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, symbols binary, n_tokens long, logs double, known long, rare array<long>"
    )


@dataclass
class Chain:
    """Start, step and emission probabilities of the hidden states."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scaled forward recursion over whole sequences, all in step."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, left = bounds[:-1][order], sizes[order]
        total = np.zeros(len(order))
        emit, alpha = self.emit.T.copy(), None
        going = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left")
        for t, active in enumerate(going.tolist()):
            own = emit[symbols[starts[:active] + t]]
            alpha = own * self.start if alpha is None else (alpha[:active] @ self.step) * own
            scale = alpha.sum(1)
            total[:active] += np.log10(scale)
            alpha /= scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of whole texts, as one vector: starts, steps, emissions.

        The texts, longest first, go forward and backward in step.  Rows are
        kept by place in the text, and the texts that go on come first."""
        going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        at = np.concatenate([[0], np.cumsum(going)])
        text = np.arange(at[-1]) - np.repeat(at[:-1], going)
        read = symbols[starts[text] + np.repeat(np.arange(len(going)), going)]
        own, step = self.emit.T.astype(np.float32)[read], self.step.astype(np.float32)

        alpha = np.empty_like(own)
        for t, active in enumerate(going.tolist()):
            now = own[at[t] : at[t + 1]]
            reached = self.start.astype(np.float32) if t == 0 else alpha[at[t - 1] : at[t - 1] + active] @ step
            ways = reached * now
            scale = np.maximum(ways.sum(1, keepdims=True), 1e-30)
            np.divide(ways, scale, out=alpha[at[t] : at[t + 1]])
            now /= scale
        beta, back = np.ones_like(own), np.ascontiguousarray(step.T)
        for t in range(len(going) - 1, 0, -1):
            onward = own[at[t] : at[t + 1]]
            onward *= beta[at[t] : at[t + 1]]
            np.matmul(onward, back, out=beta[at[t - 1] : at[t - 1] + going[t]])
        later = np.arange(going[0], at[-1])
        before = text[later] + np.repeat(at[:-2], going[1:])
        steps = (alpha[before].T @ own[later]) * self.step
        alpha *= beta
        emissions = [np.bincount(read, alpha[:, s], minlength=CLASSES + 1) for s in range(len(self.start))]
        return np.concatenate([alpha[: going[0]].sum(0), steps.ravel(), *emissions])

    @staticmethod
    def from_counts(counts: np.ndarray, states: int) -> Chain:
        share = lambda x, extra: (x + extra) / (x + extra).sum(-1, keepdims=True)
        emissions = counts[states + states**2 :].reshape(states, -1)
        floor = 1e-3 + 0.02 * emissions.sum(0) / max(emissions.sum(), 1)
        return Chain(share(counts[:states], 1.0), share(counts[states : states + states**2].reshape(states, states), 1.0), share(emissions, floor))


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) // 2
    return np.frombuffer(data, np.uint16)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _alike_in_length(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and sizes of texts of similar length, longest first, about SYMBOLS at a time."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    total = np.cumsum(sizes[order])
    first = 0
    while first < len(order):
        before = total[first] - sizes[order[first]]
        last = max(first + 1, int(np.searchsorted(total, before + SYMBOLS, "right")))
        yield bounds[order[first:last]], sizes[order[first:last]]
        first = last


def kinds_of_text(texts: DataFrame, average: np.ndarray) -> np.ndarray:
    """Class counts of the kinds of text, over all whole texts.  The kind says on
    which side of the ``average`` text a text lies, in SIGNS random directions."""
    ways = np.random.default_rng(2).choice(np.array([-1, 1], np.float32), (CLASSES + 1, SIGNS))
    middle = average @ ways / max(average.sum(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2**SIGNS) * (CLASSES + 1), np.int64)
        for batch in batches:
            symbols, bounds = _sequences(batch.column(0))
            if len(bounds) > 1:
                sides = np.add.reduceat(ways[symbols], bounds[:-1]) / np.diff(bounds)[:, None] > middle
                kinds = np.repeat(sides @ (1 << np.arange(SIGNS)), np.diff(bounds))
                counts += np.bincount(kinds * (CLASSES + 1) + symbols, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], names=["cell", "n"])

    summed = texts.select("symbols").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2**SIGNS) * (CLASSES + 1))
    counts[summed.column("cell").to_numpy()] = summed.column("n").to_numpy()
    counts = counts.reshape(-1, CLASSES + 1)
    return counts[counts.any(1)] if counts.any() else np.ones((1, CLASSES + 1))


def first_chain(counts: np.ndarray) -> Chain:
    """States that start from unlike kinds of text; the other kinds join the nearest."""
    ways = np.sqrt(counts / counts.sum(1, keepdims=True))
    chosen = [int(np.argmax(counts.sum(1)))]
    common = counts.sum(1) >= np.median(counts.sum(1))
    while len(chosen) < STATES:
        chosen.append(int(np.argmin(np.where(common, (ways @ ways[chosen].T).max(1), 2))))
    nearest = np.argmax(ways @ ways[chosen].T, 1)
    emissions = np.array([counts[nearest == s].sum(0) + counts[chosen[s]] for s in range(STATES)]) + 0.5 * counts.mean(0)
    return Chain.from_counts(np.concatenate([np.ones(STATES), (np.eye(STATES) * 20 + 0.2).ravel(), emissions.ravel()]), STATES)


def train(texts: DataFrame, average: np.ndarray, rounds: int = ROUNDS) -> Chain:
    """Baum-Welch on the ``symbols`` of all given texts; ``average`` holds their class counts."""
    chain = first_chain(kinds_of_text(texts, average))
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], chain: Chain = chain) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES**2 + STATES * (CLASSES + 1))
            for batch in batches:
                symbols, bounds = _sequences(batch.column(0))
                for starts, sizes in _alike_in_length(bounds):
                    total += chain.expected_counts(symbols, starts, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["parameter", "n"])

        summed = texts.select("symbols").mapInArrow(run, "parameter int, n double").groupBy("parameter").agg(F.sum("n").alias("n")).toArrow()
        if not summed.num_rows:
            break
        counts = np.zeros(summed.num_rows)
        counts[summed.column("parameter").to_numpy()] = summed.column("n").to_numpy()
        chain = Chain.from_counts(counts, STATES)
    return chain


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, learned from those not ``held_out``:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (this model)."""
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    counts = written(word_counts(docs.where(~F.col("held_out"))), "word-counts")
    n_texts = docs.where(~F.col("held_out")).count()
    by_class = np.zeros((2, CLASSES + 1))
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        by_class[:, row["class"]] = row["n"], row["words"]
    n_train, vocabulary = int(by_class[0].sum()) + n_texts, int(by_class[1].sum()) + (n_texts > 0)
    lowest, common, common_counts = common_words(counts)

    coded = coded_texts(docs, common, common_counts).withColumn("row", F.monotonically_increasing_id())
    coded = written(coded, "coded-texts")
    by_class[0, END] = n_texts
    chain = train(coded.where(~F.col("held_out")), by_class[0])
    by_class[0, END] = 0

    others = counts.where(F.floor(4 * F.log2("n")) < lowest).select("word", "n")
    rare = coded.select("row", F.explode("rare").alias("word")).join(others, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count(F.lit(1)).alias("rare_known"))

    class_logs = np.log10(by_class.sum(0) + 1)
    class_logs[END] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, bounds = _sequences(batch.column(5))
            likelihoods = chain.log10_likelihoods(symbols, bounds)
            if len(likelihoods):
                likelihoods -= np.add.reduceat(class_logs[symbols], bounds[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(likelihoods)], names=["row", "doc_id", "held_out", "n_tokens", "known", "chain"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chained = coded.select("row", "doc_id", "held_out", "n_tokens", F.struct("logs", "known").alias("known"), "symbols").mapInArrow(
        run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, known struct<logs: double, known: long>, chain double"
    )
    logs = F.col("known.logs") + F.coalesce("rare_logs", F.lit(0.0))
    end = float(np.log10(n_texts + 1))
    return chained.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known.known") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (logs + end - F.col("n_tokens") * float(np.log10(n_train + vocabulary + 1))).alias("base_score"),
        (F.col("chain") + logs).alias("score"),
    )
