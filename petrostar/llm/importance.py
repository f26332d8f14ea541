"""Select documents that resemble a target by importance resampling.

Two generative models over hashed words and word pairs are counted: one of
good labelled documents, one of all documents.  A document's log ratio under
the two says how much likelier it is as a good text than as any text.  Adding
Gumbel noise and taking the largest keys samples documents, without
replacement, in proportion to that ratio.

A few abusive words hardly change that ratio, so toxic texts have a model of
their own, over the beginnings of words.  It counts a word once per pair of
neighbours: words that toxic texts use in many places stand out, and the other
words of a text with thousands of copies do not.  Documents likelier toxic than
not are never taken.

The models come from all documents; labels are used from a bounded sample.
Only the models, of a fixed size, and counts reach Spark's driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.hashing import WordHasher, window_hashes
from petrostar.llm.tables import read_table

BUCKET_BITS = 18
# Added to observed and expected counts alike, so rare features say little.
SMOOTHING = 4.0
SAMPLE_ROWS = 40_000
# The toxic model: labels it is counted from, and letters of a word it looks at.
TOXIC_SAMPLE_ROWS = 10_000
BEGINNING = 5
# A word marks toxic texts if it is this many times as frequent there, and that
# many standard deviations more frequent, than in other texts.
MARKER_RATIO = 4.0
MARKER_DEVIATIONS = 5.0
_TOKENS = re.compile(r"\w+|[^\w\s]+")
_BINS = 4_096


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _feature_buckets(tokens: np.ndarray) -> np.ndarray:
    return _buckets(np.concatenate([window_hashes(tokens, 1), window_hashes(tokens, 2)]))


def features(text: str | None, hasher: WordHasher) -> np.ndarray:
    """The hash buckets of a text's words, runs of signs, and their pairs."""
    return _feature_buckets(hasher(_TOKENS.findall(text or "")))


@dataclass(frozen=True)
class ToxicModel:
    """Log ratio per bucket of toxic to other text, and the sum of ratios above
    which a document is likelier toxic than not."""

    weights: np.ndarray
    limit: float


def _beginning_hasher() -> WordHasher:
    return WordHasher(part=lambda word: word[:BEGINNING].lower())


@dataclass(frozen=True)
class Selection:
    """Log ratio per bucket, the smallest key that is taken, and what is toxic."""

    weights: np.ndarray
    least_key: float
    toxic: ToxicModel

    def ratios(self, text: Column | str) -> Column:
        """``log_ratio`` and ``toxic_ratio`` of a text, as a struct."""
        weights, toxic = self.weights, self.toxic.weights

        @F.arrow_udf("log_ratio double, toxic_ratio double")
        def score(texts: pa.Array) -> pa.Array:
            words, beginnings = WordHasher(), _beginning_hasher()
            out = np.zeros((2, len(texts)))
            for i, text in enumerate(texts):
                tokens = _TOKENS.findall(text.as_py() or "")
                out[0, i] = weights[_feature_buckets(words(tokens))].sum()
                out[1, i] = toxic[_buckets(beginnings(tokens))].sum()
            return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], names=["log_ratio", "toxic_ratio"])

        return score(text)

    def taken(self, ratios: Column, doc_id: Column | str) -> Column:
        return (sample_key(ratios["log_ratio"], doc_id) >= self.least_key) & (ratios["toxic_ratio"] <= self.toxic.limit)


def _log_ratio(weights: np.ndarray, text: Column | str) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher = WordHasher()
        return pa.array([float(weights[features(t.as_py(), hasher)].sum()) for t in texts], pa.float64())

    return score(text)


def sample_key(log_ratio: Column, doc_id: Column | str, seed: int = 17) -> Column:
    """``log_ratio`` plus Gumbel noise that depends on the id and seed alone."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return log_ratio - F.log(-F.log(uniform))


def _count_models(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of ``docs(text, good)``: all rows, and those marked good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, good in zip(*(c.to_pylist() for c in batch.columns)):
                found = features(text, hasher)
                np.add.at(counts[0], found, 1)
                if good:
                    np.add.at(counts[1], found, 1)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         names=["bucket", "every", "good"])

    summed = docs.mapInArrow(run, "bucket BIGINT, every BIGINT, good BIGINT").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good")).toPandas()
    counts = np.zeros((2, 1 << BUCKET_BITS))
    counts[:, summed["bucket"].to_numpy(np.int64)] = summed[["every", "good"]].to_numpy(float).T
    return counts[0], counts[1]


def _labelled_sample(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labels, or all if fewer, chosen by a hash of the id."""
    share = rows / max(labels.count(), 1)
    return labels if share >= 1 else labels.where(
        F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_toxic_model(docs: DataFrame, labels: DataFrame, sample_rows: int = TOXIC_SAMPLE_ROWS) -> ToxicModel:
    """Learn from ``labels(doc_id, toxic)`` which beginnings of words mark toxic
    texts.  Without labels of both kinds nothing is toxic."""
    known = _labelled_sample(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").alias("_labelled"), (F.col("toxic") == 1).alias("toxic")), sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_labelled"))

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One number per use: the word's bucket, then a hash of the word and its neighbours.
        hasher = _beginning_hasher()
        low = np.uint64((1 << 64 - BUCKET_BITS) - 1)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = hasher(_TOKENS.findall(text or ""))
                around = window_hashes(np.concatenate([[0], tokens, [0]]).astype(np.uint64), 3)
                found = np.unique((tokens & ~low) | (around & low)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([toxic] * len(found), pa.bool_())],
                                                 names=["use", "toxic"])

    counted = (texts.select("text", "toxic").mapInArrow(uses, "use BIGINT, toxic BOOLEAN").distinct()
               .groupBy(F.shiftrightunsigned("use", 64 - BUCKET_BITS).alias("bucket"))
               .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).toPandas())
    kinds = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    toxic, other = counted["toxic"].to_numpy(float), counted["other"].to_numpy(float)
    if len(kinds) < 2 or not toxic.sum() or not other.sum():
        return ToxicModel(weights, float("inf"))
    expected = other * toxic.sum() / other.sum()
    marks = ((toxic - expected > MARKER_DEVIATIONS * np.sqrt(expected + 1))
             & (toxic + 1 > MARKER_RATIO * (expected + 1)))
    # Markers take their share of toxic text from all other words alike.
    weights += np.log1p(-(toxic - expected)[marks].sum() / toxic.sum())
    weights[counted["bucket"].to_numpy(np.int64)[marks]] += np.log((toxic + 1) / (expected + 1))[marks]
    return ToxicModel(weights, float(np.log(kinds[False] / kinds[True])))


def best_cut(keys: np.ndarray, good: np.ndarray) -> float:
    """The key that best parts good from other documents, both kinds counting
    alike; half-way between the keys on either side."""
    order = np.argsort(keys)
    keys, good = keys[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    left = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    at = int(np.argmin(lost + left))
    edges = np.concatenate([[keys[0] - 1], keys, [keys[-1] + 1]])
    return float((edges[at] + edges[at + 1]) / 2)


def kth_largest(keys: DataFrame, k: int) -> float:
    """The ``k``-th largest value of the one column ``key``, without a sort:
    values are counted in ever finer bins around it."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or k < 1:
        return float("inf")
    while high > low and (width := (high - low) / _BINS) > 0:
        bin_ = F.least(F.floor((F.col("key") - low) / width), F.lit(_BINS - 1))
        counts = keys.where(F.col("key").between(low, high)).groupBy(bin_.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for row in sorted(counts, reverse=True):
            if k <= row.n:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            break
        low, high = row.low, row.high
        if k == 1:
            return high
        if k == row.n:
            return low
    return low


def fit_selection(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Selection:
    """Learn from ``labels(doc_id, quality, toxic)`` what to take of ``docs``.

    Good documents have quality 1 and are not toxic.  About ``sample_rows``
    labels, chosen by a hash of the id, are used: two thirds for the target
    model, one third to find the key that best parts good from other
    documents.  All documents that reach it are then taken, but for toxic ones,
    so how many are depends on the documents and not on the mix of labels.
    Without labels of both kinds all are.
    """
    toxic_model = fit_toxic_model(docs, labels)
    known = _labelled_sample(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.col("doc_id").alias("_labelled"), (F.col("quality") == 1).alias("good"),
        F.expr("coalesce(toxic, 0) = 1").alias("toxic")), sample_rows)
    fit = F.pmod(F.xxhash64("_labelled", F.lit(3)), F.lit(3)) > 0
    joined = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_labelled"), "left")
    every, good = _count_models(joined.select("text", (F.col("good") & ~F.col("toxic") & fit).alias("good")))
    expected = every * (good.sum() / max(every.sum(), 1))
    weights = np.log((good + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)

    held = joined.where(~fit & ~F.col("toxic")).select(
        sample_key(_log_ratio(weights, "text"), "doc_id").alias("key"), "good").toPandas()
    scores, is_good = held["key"].to_numpy(float), held["good"].to_numpy(bool)
    if not is_good.any() or is_good.all():
        return Selection(weights, float("-inf"), toxic_model)
    return Selection(weights, best_cut(scores, is_good), toxic_model)


def judge_importance(docs: DataFrame, selection: Selection) -> DataFrame:
    """``doc_id``, ``log_ratio``, ``toxic_ratio`` and ``kept`` of every document.

    A null or empty text has no features and ratios of 0.  The noise
    depends on the id, so repeated rows are taken or left together.
    """
    scored = docs.select("doc_id", selection.ratios("text").alias("ratios"))
    return scored.select("doc_id", "ratios.*", selection.taken(F.col("ratios"), "doc_id").alias("kept"))


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are taken, with their own columns."""
    selection = fit_selection(docs, labels)
    return docs.where(selection.taken(selection.ratios("text"), "doc_id"))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents resemble those labelled good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_importance(docs, fit_selection(docs, read_table(spark, data_dir, "labels")))
