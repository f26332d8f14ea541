"""Learn readable quality rules from labelled documents.

The rules form a decision list: each is a conjunction of thresholds on text
statistics and rejects what it matches.  Sequential covering finds them one by
one.  A rule grows by the condition that gains most on one part of the
labelled documents, is pruned on the other part, and the documents it covers
are then set aside for the next rule.  The list becomes one ordered
conditional expression, so applying it needs neither a join nor a shuffle.

Learning never moves labelled rows to Spark's driver: each step counts them
per statistic and threshold interval, which gives a few hundred rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.tables import read_table, write_and_reread
from petrostar.llm.text_statistics import with_statistics
from petrostar.session import fresh_dir

# What the rules may test, from the columns of ``with_statistics``.
MEASURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word length": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines per word": "n_dup_lines / greatest(n_words, 1)",
    "repeated words share": "n_repeat_words / greatest(n_words, 1)",
    "capitals share": "n_capitals / greatest(word_chars, 1)",
    "marks per word": "n_marks / greatest(n_words, 1)",
}

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Settings:
    """How to learn.  At most about ``sample_rows`` labelled documents are
    used, chosen by a hash of their id."""

    sample_rows: int = 40_000
    intervals: int = 24
    max_rules: int = 8
    max_conditions: int = 3
    min_precision: float = 0.95
    min_support: int = 5


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({MEASURES[self.measure]}) {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document is rejected by the first that matches."""

    rules: tuple[tuple[Condition, ...], ...]

    def rule(self) -> Column:
        """The number of the first matching rule, from 1; null if none matches."""
        out = F.lit(None).cast("int")
        for i in range(len(self.rules), 0, -1):
            out = F.when(F.expr(" AND ".join(c.sql() for c in self.rules[i - 1])), F.lit(i)).otherwise(out)
        return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, settings: Settings) -> DataFrame:
    """Statistics of a bounded sample of labelled documents, with ``bad`` set
    where the label says quality 0.  Rows without an id or label are left out."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.col("doc_id").alias("_labelled"), (F.col("quality") == 0).alias("bad"))
    share = settings.sample_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_labelled"))
    grow = F.pmod(F.xxhash64("row._labelled", F.lit(1)), F.lit(3)) > 0
    return with_statistics(found).select(
        F.col("row.bad").alias("bad"), grow.alias("grow"),
        *(F.expr(sql).alias(f"m{i}") for i, sql in enumerate(MEASURES.values())))


def learn_rules(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DecisionList:
    """A decision list that rejects documents like those labelled quality 0.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality``.  Without labels of both kinds the list is empty.
    """
    spark = docs.sparkSession
    rows = write_and_reread(labelled_statistics(docs, labels, settings), f"{fresh_dir(spark, 'quality-rules')}/labelled")
    steps = [i / settings.intervals for i in range(1, settings.intervals)]
    quantiles = rows.groupBy("bad").agg(
        *(F.percentile_approx(f"m{i}", steps, 10_000).alias(f"m{i}") for i in range(len(MEASURES)))).collect()
    if len(quantiles) < 2:
        return DecisionList(())
    thresholds = [sorted({q for r in quantiles for q in r[f"m{i}"]}) for i in range(len(MEASURES))]
    intervals = [_interval(F.col(f"m{i}"), t) for i, t in enumerate(thresholds)]
    binned = write_and_reread(
        rows.groupBy("bad", "grow", *(b.alias(f"b{i}") for i, b in enumerate(intervals))).count().coalesce(1),
        f"{fresh_dir(spark, 'quality-rules')}/binned")
    names = list(MEASURES)

    def matches(rule: list[tuple[int, bool, int]]) -> Column:
        out = F.lit(True)
        for measure, above, t in rule:
            out = out & (F.col(f"b{measure}") > t if above else F.col(f"b{measure}") <= t)
        return out

    rules, left = [], binned
    while len(rules) < settings.max_rules:
        rule = _prune(left, _grow(left, matches, thresholds, settings), matches, settings)
        if not rule:
            break
        rules.append(tuple(Condition(names[m], above, thresholds[m][t]) for m, above, t in rule))
        left = left.where(~matches(rule))
    return DecisionList(tuple(rules))


def _interval(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def _grow(left: DataFrame, matches, thresholds: list, settings: Settings) -> list[tuple[int, bool, int]]:
    """Add the condition of greatest information gain until no good document
    matches or nothing is gained."""
    rule: list[tuple[int, bool, int]] = []
    stacked = F.explode(F.array(*(F.struct(F.lit(i).alias("m"), F.col(f"b{i}").alias("b")) for i in range(len(thresholds)))))
    while len(rule) < settings.max_conditions:
        counts = (left.where(F.col("grow") & matches(rule)).select("bad", "count", stacked.alias("x"))
                  .groupBy("x.m", "x.b").agg(F.sum(F.when(F.col("bad"), F.col("count")).otherwise(0)).alias("bad"),
                                             F.sum("count").alias("all")).collect())
        at = defaultdict(lambda: (0, 0), {(r.m, r.b): (r.bad, r["all"]) for r in counts})
        bad, every = (sum(v[k] for (m, _), v in at.items() if m == 0) for k in (0, 1))
        if not bad or bad == every:
            break
        best = (0.0, None)
        for m, cuts in enumerate(thresholds):
            low_bad = low_all = 0
            for t in range(len(cuts)):
                low_bad, low_all = low_bad + at[m, t][0], low_all + at[m, t][1]
                for above, b, n in ((False, low_bad, low_all), (True, bad - low_bad, every - low_all)):
                    if b >= settings.min_support:
                        best = max(best, (b * (math.log2(b / n) - math.log2(bad / every)), (m, above, t)),
                                   key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(left: DataFrame, rule: list, matches, settings: Settings) -> list[tuple[int, bool, int]]:
    """The beginning of ``rule`` that does best on the documents held back;
    nothing if even that is not precise enough."""
    if not rule:
        return []
    sums = [F.sum(F.when(matches(rule[:k]) & which, F.col("count")).otherwise(0))
            for k in range(1, len(rule) + 1) for which in (F.col("bad"), ~F.col("bad"))]
    counts = [n or 0 for n in left.where(~F.col("grow")).agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()]
    scores = [((b - g) / (b + g) if b + g else -1.0, -k, b, g) for k, (b, g) in enumerate(zip(counts[::2], counts[1::2]), 1)]
    _, k, bad, good = max(scores)
    return rule[:-k] if bad and bad >= settings.min_precision * (bad + good) else []


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``row`` (the document), its statistics, ``base_failed``, ``rule`` (the
    first that rejects it, if any) and ``kept``.

    ``base_failed`` marks texts of under ten words and those of which more
    than a fifth lies in repeated passages; these are never kept.
    """
    judged = with_statistics(docs).withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", rules.rule())
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good_documents(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The documents that pass, with their own columns.

    The rules are learned from the labelled ones of ``examples``, which are
    ``docs`` where not given.  An earlier filter leaves few bad documents to
    learn from, so ``examples`` should be the documents before it.
    """
    return judge_quality(docs, learn_rules(docs if examples is None else examples, labels)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, learn_rules(docs, read_table(spark, data_dir, "labels")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
