"""Building blocks against brute-force versions."""

import random
from pyspark.sql import functions as F
from petrostar.operators.ids import sequential_ids
from petrostar.operators.ranking import top_k, top_k_per_group


def test_sequential_ids_follow_the_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(50), i, rnd.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k BIGINT, i BIGINT, s STRING").repartition(13)
    out = sequential_ids(df, ["k", "i"], start=101).collect()
    got = sorted((r.id, r.k, r.i) for r in out)
    want = [(101 + n, k, i) for n, (k, i, _) in enumerate(sorted((k, i, s) for k, i, s in rows))]
    assert got == want


def test_sequential_ids_number_each_group_on_its_own(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("xyz"), rnd.randrange(1000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g STRING, k BIGINT, i BIGINT").repartition(7)
    got = sorted((r.g, r.id, r.k, r.i) for r in sequential_ids(df, ["k", "i"], start=5, group="g").collect())
    want = [(g, n, k, i) for g in "xyz" for n, (_, k, i) in enumerate(sorted(r for r in rows if r[0] == g), 5)]
    assert got == want


def test_sequential_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k BIGINT")
    assert sequential_ids(df, ["k"]).count() == 0


def test_top_k_ties_and_nulls(spark):
    # Invented totals: ties at the cut, a NULL name and a NULL total.
    rows = [(1, "b", 10), (2, None, 10), (3, "a", 10), (4, "c", 5), (5, "d", None), (6, "e", -3)]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, total BIGINT")
    top = [(r.rank, r.id) for r in top_k(df, 3, "total", "name", "id").orderBy("rank").collect()]
    assert top == [(1, 2), (2, 3), (3, 1)]
    low = [(r.rank, r.id) for r in top_k(df, 3, "total", "name", "id", descending=False).orderBy("rank").collect()]
    assert low == [(1, 6), (2, 4), (3, 2)]
    grouped = df.withColumn("g", F.col("id") % 2)
    per = top_k_per_group(grouped, "g", 1, "total", "name", "id").collect()
    assert sorted((r.g, r.id) for r in per) == [(0, 2), (1, 3)]
