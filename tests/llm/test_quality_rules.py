"""Learned rules separate labelled junk from good text, on documents held back too."""

import os

import pytest

from petrostar.llm.quality_rules import DecisionList, judge_quality, keep_good_documents, learn_rules, quality_verdicts
from petrostar.llm.tables import read_table

DOCS = "doc_id BIGINT, text STRING"
LABELS = "doc_id BIGINT, quality INT"


def made_up(i):
    """A good text for even ``i``, one full of symbols for odd ``i``."""
    words = [f"word{(i * 7 + k * 13) % 1009}{k}" for k in range(20 + i % 30)]
    return " ".join(w + "$$" if i % 2 else w for w in words)


@pytest.fixture(scope="module")
def learned(spark):
    docs = spark.createDataFrame([(i, made_up(i)) for i in range(400)], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(None, 0), (5, None), (9999, 0)], LABELS)
    return docs, labels, learn_rules(docs, labels)


def test_unlabelled_documents_are_judged_right(learned):
    docs, _, rules = learned
    assert rules.rules
    assert all(r.kept == (r.row.doc_id % 2 == 0) for r in judge_quality(docs, rules).collect())


def test_without_labels_only_the_base_rules_hold(spark, learned):
    docs, labels, _ = learned
    assert learn_rules(docs, labels.limit(0)) == DecisionList(())
    assert learn_rules(docs, labels.where("quality = 1")) == DecisionList(())
    assert keep_good_documents(docs, labels.limit(0)).count() == 400
    assert keep_good_documents(docs.limit(0), labels).count() == 0


def test_documents_keep_their_columns(spark, learned):
    _, labels, rules = learned
    odd = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (2, made_up(2), "c"), (2, made_up(2), "c")],
                                DOCS + ", n_words STRING")
    kept = judge_quality(odd, rules).where("kept").select("row.*")
    assert kept.columns == odd.columns
    assert kept.collect() == [(2, made_up(2), "c")] * 2


def test_labelled_quality_is_found_again(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = quality_verdicts(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    count = {(r.quality, r.kept): r["count"] for r in judged.where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert count[0, False] > 0.95 * (count[0, False] + count.get((0, True), 0))
    assert count[1, True] > 0.98 * (count[1, True] + count.get((1, False), 0))
