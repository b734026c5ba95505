"""Quality classifier: a kernel ridge model over document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
the whole text.  Tasks sum the normal equations of their rows, these sums are
added row by row over the cluster, the driver solves the one system that is
left, and isotonic regression turns the ridge scores into probabilities.

The model learns from at most ``MAX_LABELLED`` labelled rows; statistics and
scores cover every row.  Null texts count as empty and are scored like any
other.  Ids and other columns are never inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.llm.words import Texts, hash_ranges, mix, runs, split_words, text_slices
from clinicshift.sinks.scratch import written

MAX_LABELLED = 200_000
WAVES = 256
RIDGE = 1e-3
SUM_TASKS = 16

#: Character groups: capitals, small letters, digits, closing marks, full stops and commas, signs, other than ASCII.
GROUPS = (
    (*range(65, 91),),
    (*range(97, 123),),
    (*range(48, 58),),
    (*b"!?",),
    (*b".,;:",),
    (*b"#*$%&|<>{}[]=_~^\\/@+",),
    (*range(128, 256),),
)


def _share_repeated(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Share of a row's hashes that repeat an earlier one."""
    if not len(rows):
        return np.zeros(n)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    distinct = np.bincount((keys[runs(keys)[:-1]] >> np.uint64(48)).astype(np.int64), minlength=n)
    total = np.bincount(rows, minlength=n)
    return 1 - distinct / np.maximum(total, 1)


def statistics(texts: Texts) -> np.ndarray:
    """One row of statistics for each text."""
    n, data, bounds = len(texts), texts.data, texts.bounds
    sizes = np.diff(bounds)
    words = split_words(texts)
    hashes = hash_ranges(data, words.starts, words.ends)
    count = words.counts(n)
    letters = np.bincount(words.rows, words.ends - words.starts, minlength=n)
    full = np.flatnonzero(sizes)
    columns = [np.log1p(count), letters / np.maximum(count, 1)]
    for group in GROUPS:
        member = np.zeros(256, np.uint8)
        member[list(group)] = 1
        share = np.zeros(n)
        if len(full):
            share[full] = np.add.reduceat(member[data], bounds[full], dtype=np.int64) / np.maximum(letters[full], 1)
        columns.append(share)
    lines = np.flatnonzero(data == 10)
    columns.append(np.log1p(np.bincount(np.searchsorted(bounds, lines, "right") - 1, minlength=n) / np.maximum(count, 1)))
    columns.append(_share_repeated(words.rows, hashes, n))
    same = words.rows[2:] == words.rows[:-2]
    triples = mix(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7))
    columns.append(_share_repeated(words.rows[2:][same], triples[same], n))
    return np.stack(columns, 1)


N_STATISTICS = 4 + len(GROUPS) + 1


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (an array) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(texts) for texts in text_slices(batch.column(1))]
            flat = np.concatenate(found).ravel() if found else np.zeros(0)
            stats = pa.FixedSizeListArray.from_arrays(pa.array(flat), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], names=["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, stats array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), N_STATISTICS)


@dataclass
class Waves:
    """Random cosine waves over standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best non-decreasing fit of labels to scores, by pooling
    neighbours that are out of order.  Each pool is drawn towards the overall
    mean by one observation, so no score is quite 0 or 1."""
    order = np.argsort(scores, kind="stable")
    prior = labels.mean()
    pools: list[list[float]] = []
    for score, label in zip(scores[order], labels[order], strict=True):
        pools.append([score, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            s, l, n = pools.pop()
            pools[-1] = [pools[-1][0] + s, pools[-1][1] + l, pools[-1][2] + n]
    s, l, n = np.array(pools).T
    return s / n, np.maximum.accumulate((l + prior) / (n + 1))


@dataclass
class QualityModel:
    waves: Waves
    weights: np.ndarray
    points: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.waves(stats) @ self.weights

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        """Probability of a good label: linear between the calibration's
        points, with a slight slope beyond them so that order is kept."""
        raw = self.raw(stats)
        return np.clip(np.interp(raw, self.points, self.levels) + 1e-4 * np.tanh(raw - 0.5), 0, 1)


def fit(labelled: DataFrame, seed: int = 5) -> QualityModel:
    """Fit on rows of ``doc_id``, ``stats`` and ``quality`` (0 or 1).

    A fifth of the rows, chosen by a hash, is kept for the calibration.
    """
    n = labelled.count()
    if not n:
        flat = Waves(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros((N_STATISTICS, 1)), np.zeros(1))
        return QualityModel(flat, np.zeros(2), np.zeros(1), np.full(1, 0.5))
    if n > MAX_LABELLED:
        labelled = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < F.lit(int(1e6 * MAX_LABELLED / n)))
    labelled = labelled.withColumn("calibrates", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(5)) == 0).repartition(SUM_TASKS, "doc_id")
    moments = labelled.agg(
        *(F.avg(F.get("stats", F.lit(i))).alias(f"m{i}") for i in range(N_STATISTICS)),
        *(F.stddev_pop(F.get("stats", F.lit(i))).alias(f"s{i}") for i in range(N_STATISTICS)),
    ).first()
    rng = np.random.default_rng(seed)
    waves = Waves(
        np.array(moments[:N_STATISTICS], float),
        np.maximum(np.array(moments[N_STATISTICS:], float), 1e-6),
        rng.normal(size=(N_STATISTICS, WAVES)) / np.sqrt(N_STATISTICS),
        rng.uniform(0, 2 * np.pi, WAVES),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            use = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            z = waves(matrix(batch.column(0))[use])
            y = batch.column(1).to_numpy(zero_copy_only=False)[use].astype(float)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], names=["row", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[row] = total.get(row, 0) + np.frombuffer(own)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["row", "sums"])

    parts = labelled.select("stats", "quality", "calibrates").mapInArrow(sums, "row int, sums binary")
    parts = sorted(parts.repartition("row").mapInArrow(added, "row int, sums binary").collect())
    total = np.stack([np.frombuffer(part["sums"]) for part in parts])
    rows = max(total[-1, -2], 1)
    weights = np.linalg.solve(total[:, :-1] / rows + RIDGE / WAVES * np.eye(WAVES + 1), total[:, -1] / rows)
    model = QualityModel(waves, weights, np.zeros(1), np.full(1, 0.5))
    held = labelled.where("calibrates").select("stats", "quality").toArrow().combine_chunks()
    if held.num_rows:
        column = held.column(0)
        stats = matrix(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
        model.points, model.levels = isotonic(model.raw(stats), held.column(1).to_numpy().astype(float))
    return model


def fold(doc_id: str, folds: int) -> Column:
    """crc32 of the id as text, modulo the folds; a null id counts as empty."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    The model learns only from labelled rows outside fold 0 of 5.
    """
    stats = written(document_statistics(docs), "document-statistics")
    marked = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("__id"), "quality")
    labelled = stats.where(fold("doc_id", 5) != 0).join(marked, F.col("doc_id") == F.col("__id")).select("doc_id", "stats", "quality")
    model = fit(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model(matrix(batch.column(1))))], names=["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    scored = stats.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
