"""Importance sampling takes what resembles good documents, held-out ones too."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from petrostar.llm.importance import (
    Selection,
    best_cut,
    document_importance,
    fit_selection,
    fit_toxic_model,
    judge_importance,
    kth_largest,
    select_documents,
)
from petrostar.llm.tables import read_table

DOCS = "doc_id BIGINT, text STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"


def made_up(i):
    r = random.Random(i)
    return " ".join(f"{'junk' if i % 4 == 0 else 'word'}{r.randrange(60)}" for _ in range(40))


def test_kth_largest_equals_a_sort(spark):
    r = random.Random(2)
    values = [r.gauss(0, 1) for _ in range(3_000)] + [0.5] * 300 + [1e9, -1e9]
    keys = spark.createDataFrame([(v,) for v in values], "key DOUBLE").cache()
    order = sorted(values, reverse=True)
    for k in (1, 2, 700, 1_000, 3_302):
        assert kth_largest(keys, k) == order[k - 1]
    assert kth_largest(keys.limit(0), 1) == float("inf")


def test_best_cut():
    assert best_cut(np.array([1.0, 2.0, 3.0, 4.0]), np.array([False, False, True, True])) == 2.5


def test_unlabelled_junk_is_left_out(spark):
    docs = spark.createDataFrame([(i, made_up(i)) for i in range(800)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)] + [(None, 1, 0), (3, None, None)], LABELS)
    judged = judge_importance(docs, fit_selection(docs, labels)).where("doc_id >= 400").collect()
    assert sum(r.kept == (r.doc_id % 4 > 0) for r in judged) > 0.97 * len(judged)


def test_mix_of_labels_does_not_set_how_many_are_taken(spark):
    docs = spark.createDataFrame([(i, made_up(i)) for i in range(1_600)], DOCS).cache()
    for good, junk in ((16, 4), (4, 16)):
        # Of the first 800 documents, every fourth is junk; one kind is labelled less often.
        labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(800) if i % 16 < (good if i % 4 else junk)], LABELS)
        judged = judge_importance(docs, fit_selection(docs, labels)).where("doc_id >= 800").collect()
        assert sum(r.kept == (r.doc_id % 4 > 0) for r in judged) > 0.97 * len(judged), (good, junk)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "a", 3), (1, "a", 3)], DOCS + ", good INT")
    labels = spark.createDataFrame([], LABELS)
    kept = select_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 4
    assert select_documents(docs.limit(0), labels).count() == 0


def test_labels_of_the_table_are_found_again(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = document_importance(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    share = {(r.quality, r.toxic): r.kept for r in judged.groupBy("quality", "toxic").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1, 0] > 0.95 and share[0, 0] < 0.05 and share[1, 1] < 0.1


def test_copies_of_a_toxic_text_mark_only_its_abusive_words(spark):
    # Made-up texts: "slur" words stand for abuse.
    def text(i, toxic):
        r = random.Random(i)
        return " ".join(f"slur{r.randrange(3)}" if toxic and k % 10 == 0 else f"{r.randrange(900)}word" for k in range(60))

    rows = [(i, text(i if i % 8 or i < 600 else 0, i % 8 == 0), int(i % 8 == 0)) for i in range(1_600)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = fit_toxic_model(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 1200"))
    assert 0 < (model.weights > 0).sum() <= 3
    judged = docs.select("toxic", Selection(model.weights, 0.0, model).ratios("text")["toxic_ratio"].alias("ratio")).collect()
    assert all((r.ratio > model.limit) == (r.toxic == 1) for r in judged)
