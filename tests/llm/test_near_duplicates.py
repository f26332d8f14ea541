"""Groups of near copies equal those of comparing all pairs."""

import os
import random
import re

import numpy as np
import pytest

from petrostar.llm import near_duplicates as nd
from petrostar.llm.hashing import mix
from petrostar.llm.near_duplicates import document_duplicates, drop_near_duplicates, near_duplicates, sketch
from petrostar.llm.tables import read_table
from tests.llm.test_components import simple_components

DOCS = "doc_id BIGINT, text STRING"


def windows(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: windows(t) for i, t in rows}
    holders, links = {}, []
    for i, s in sets.items():
        for w in s:
            holders.setdefault(w, []).append(i)
    for i, s in sets.items():
        common = {}
        for w in s:
            for j in holders[w]:
                common[j] = common.get(j, 0) + 1
        links += [(i, j) for j, n in common.items() if j > i and 100 * n >= 75 * (len(s) + len(sets[j]) - n)]
    component = simple_components(links)
    return {(i, len(s), component.get(i, i), component.get(i, i) == i) for i, s in sets.items()}


def varied(count, seed, words=60, changes=6):
    """Made-up copies of one text, each with some words changed."""
    r = random.Random(seed)
    base = [f"w{r.randrange(10_000)}" for _ in range(words)]
    for _ in range(count):
        text = list(base)
        for _ in range(r.randrange(changes)):
            text[r.randrange(words)] = f"x{r.randrange(10_000)}"
        yield " ".join(text)


def test_estimates_lie_near_the_similarity():
    base = mix(np.arange(1, 12_001, dtype=np.uint64))
    for common, own in ((300, 50), (3_000, 500), (9_000, 1_500)):
        a, b = np.sort(base[:common + own]), np.sort(np.concatenate([base[:common], base[common + own:common + 2 * own]]))
        assert abs((sketch(a) == sketch(b)).mean() - common / (common + 2 * own)) < 0.16


@pytest.mark.parametrize("per_block", [1_024, 16])
def test_large_groups_with_texts_just_over_and_under_the_limit(spark, monkeypatch, per_block):
    monkeypatch.setattr(nd, "MEMBERS_PER_BLOCK", per_block)
    texts = [t for seed, n in enumerate((150, 40, 2, 3)) for t in varied(n, seed)]
    texts += [f"common opening of every text {i} {i * 7} {i * 11}" for i in range(50)]
    rows = list(enumerate(texts, 10))
    random.Random(1).shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert set(map(tuple, got)) == expected(rows)


def test_small_pairs_exactly_at_the_limit(spark):
    rows = []
    for pair in range(6_000):
        # Three of every four windows are shared.
        words = [f"p{pair}n{i}" for i in range(4 * (1 + pair % 12) + 4)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:3 * (1 + pair % 12) + 4]))]
    got = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(8))
    assert got.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_odd_documents(spark):
    rows = [(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE"), (10, "one two"), (11, "é"), (12, "É"), (13, "a b c d e f g"),
            (14, "a b c d e f"), (15, "a b c d e f g h")]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert set(map(tuple, got)) == expected(rows)
    more = spark.createDataFrame([(*r, "x") for r in [*rows, (None, "one"), (None, None), (8, "one")]], DOCS + ", component_id STRING")
    kept = drop_near_duplicates(more)
    assert kept.columns == more.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, *sorted(i for i, *_, k in expected(rows) if k)]
    assert drop_near_duplicates(more.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert set(map(tuple, document_duplicates(spark, folder).collect())) == expected(rows)
