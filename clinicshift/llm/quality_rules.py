"""Quality rules: a decision list learned from labelled documents.

Everything is built from DataFrame functions.  Text statistics are computed
once per document.  The labelled ones are then counted in a grid of threshold
bins, which has a fixed greatest size, and sequential covering works on that
grid: it grows a conjunction of thresholds on two thirds of the documents,
prunes it on the rest, removes what the rule covers, and goes on until no rule
is precise enough.  The rules become one ordered ``CASE WHEN`` expression.

Null texts count as empty: no words, base rule failed.  Rows are independent,
so null or repeated ids pass through.  Without labels there are no rules, and
only the base rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicshift.sinks.scratch import written

SPACES = r"[\x20\x09-\x0D]+"
FEATURES = ("n_words", "word_length", "symbol_share", "capital_share", "mark_share", "repeat_share")
#: Quantiles of the labelled documents at which a feature may be cut.
CUTS = (0.02, 0.06, 0.15, 0.5, 0.85, 0.94, 0.98)
MAX_CONDITIONS = 3
MAX_RULES = 12
MIN_PRECISION = 0.8


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words within three-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        again = F.filter(
            windows,
            lambda w, i: (w["hash"] == F.get(windows, i + 1)["hash"]) | (w["hash"] == F.get(windows, i - 1)["hash"]),
        )
        starts = F.sort_array(F.transform(again, lambda w: w["at"]))
        return bind(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(bind(F.sort_array(windows), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over its whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda signs: (F.length("__text") - F.length(F.regexp_replace("__text", signs, ""))).cast("long")
    words = F.filter(F.split("__text", SPACES), lambda word: word != "")
    of_words = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return (
        docs.select("doc_id", text.alias("__text"))
        .select(
            "doc_id",
            of_words.alias("w"),
            without(r"[#*$%&|<>]").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            without(r"\p{Lu}").alias("n_capitals"),
            without(r"[!?]").alias("n_marks"),
        )
        .select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "n_capitals", "n_marks")
    )


def features() -> list[Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [
        F.col("n_words").cast("double").alias("n_words"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_marks", "word_chars").alias("mark_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
    ]


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A feature above a cut, or up to it."""

    feature: int
    cut: int
    above: bool

    def holds(self, bins: tuple) -> bool:
        return (bins[self.feature] > self.cut) == self.above


def label_grid(labelled: DataFrame, cuts: list[list[float]]) -> list[tuple[tuple, list[int]]]:
    """Counts of (growing, pruning) x (bad, good) documents for each
    combination of bins, at most (cuts + 1) ** features of them."""
    bins = [sum(((F.col(name) > F.lit(c)).cast("int") for c in own), F.lit(0)).alias(name) for name, own in zip(FEATURES, cuts, strict=True)]
    pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    sums = [
        F.sum(((pruning == F.lit(p)) & (F.col("quality") == q)).cast("long")).alias(f"n{p:d}{q}") for p in (False, True) for q in (0, 1)
    ]
    rows = labelled.select(*bins, "quality", "doc_id").groupBy(*FEATURES).agg(*sums).collect()
    return sorted((tuple(r[: len(FEATURES)]), list(r[len(FEATURES) :])) for r in rows)


def _grow(cells: list, cuts: list[list[float]]) -> list[Condition]:
    """Add the condition that lifts precision most, weighed by what it covers."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        bad = sum(c[1][0] for c in cells)
        good = sum(c[1][1] for c in cells)
        if not bad or not good:
            break
        best, gain = None, 0.0
        for f, own in enumerate(cuts):
            by_bin = [[0, 0] for _ in range(len(own) + 1)]
            for bins, n in cells:
                by_bin[bins[f]][0] += n[0]
                by_bin[bins[f]][1] += n[1]
            below = [0, 0]
            for cut in range(len(own)):
                below = [below[0] + by_bin[cut][0], below[1] + by_bin[cut][1]]
                for above, (b, g) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    now = b * ((b + 1) / (b + g + 2) - (bad + 1) / (bad + good + 2))
                    if now > gain:
                        best, gain = Condition(f, cut, above), now
        if best is None:
            break
        rule.append(best)
        cells = [c for c in cells if best.holds(c[0])]
    return rule


def _precision(rule: list[Condition], cells: list, at: int) -> float:
    covered = [n for bins, n in cells if all(c.holds(bins) for c in rule)]
    bad, good = sum(n[at] for n in covered), sum(n[at + 1] for n in covered)
    return (bad + 1) / (bad + good + 2)


def covering_rules(cells: list, cuts: list[list[float]]) -> list[list[Condition]]:
    """Conjunctions that mark bad documents, most useful first."""
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        rule = _grow(cells, cuts)
        while len(rule) > 1 and _precision(rule[:-1], cells, 2) >= _precision(rule, cells, 2):
            rule = rule[:-1]
        if not rule or min(_precision(rule, cells, 0), _precision(rule, cells, 2)) < MIN_PRECISION:
            break
        rules.append(rule)
        cells = [c for c in cells if not all(x.holds(c[0]) for x in rule)]
    return rules


def learn_rules(statistics: DataFrame, labels: DataFrame) -> Column:
    """The verdict as an ordered conditional expression over ``FEATURES``:
    false where a rule holds, else true."""
    marked = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("__id"), "quality")
    labelled = statistics.where(~base_failed()).join(marked, F.col("doc_id") == F.col("__id")).select("doc_id", "quality", *features())
    asked = [F.percentile_approx(name, list(CUTS), 1000).alias(name) for name in FEATURES]
    found = labelled.agg(*asked).first()
    if found[0] is None:
        return F.lit(True)
    cuts = [sorted(set(found[name])) for name in FEATURES]
    verdict = F
    for rule in covering_rules(label_grid(labelled, cuts), cuts):
        holds = F.lit(True)
        for c in rule:
            cut = F.lit(cuts[c.feature][c.cut])
            holds = holds & ((F.col(FEATURES[c.feature]) > cut) if c.above else (F.col(FEATURES[c.feature]) <= cut))
        verdict = verdict.when(holds, F.lit(False))
    return F.lit(True) if verdict is F else verdict.otherwise(F.lit(True))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every document."""
    statistics = written(text_statistics(docs), "text-statistics")
    verdict = learn_rules(statistics, labels)
    counts = [c for c in statistics.columns if c not in ("n_capitals", "n_marks")]
    shares = [c for c in features()[1:]]
    return (
        statistics.select(*statistics.columns, *shares)
        .select(*counts, base_failed().alias("base_failed"), (~base_failed() & verdict).alias("kept"), "n_capitals", "n_marks")
    )
