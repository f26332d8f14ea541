"""Shards hold nearly equal bytes, keep copies together and number rows without gaps."""

import os
import zlib
from collections import defaultdict

from petrostar.llm.sharding import deal_into_shards, document_shards
from petrostar.llm.tables import read_table

ROWS = "doc_id BIGINT, content STRING, size BIGINT"


def sizes_and_slots(rows):
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_equal_bytes_and_copies_together(spark):
    rows = [(i, f"text {i // 3}", 1 + i % 50) for i in range(9_000)]
    dealt = deal_into_shards(spark.createDataFrame(rows, ROWS), 8).collect()
    sizes = sizes_and_slots(dealt)
    mean = sum(r[2] for r in rows) / 8
    assert len(dealt) == len(rows) and all(abs(s - mean) < 0.01 * mean for s in sizes.values())
    together = defaultdict(set)
    for r in dealt:
        together[r.content].add(r.shard)
    assert sum(len(s) > 1 for s in together.values()) <= 7


def test_one_content_repeated_by_most_rows_is_still_split(spark):
    rows = [(i, "same" if i % 3 else f"own {i}", 100) for i in range(6_000)]
    sizes = sizes_and_slots(deal_into_shards(spark.createDataFrame(rows, ROWS), 4).collect())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * 150_000


def test_odd_rows(spark):
    rows = [(None, None, 5), (None, None, 5), (1, None, 1), (1, "a", 1000), (2, "", 1)]
    dealt = deal_into_shards(spark.createDataFrame(rows, ROWS), 8)
    assert dealt.count() == 5 and set(sizes_and_slots(dealt.collect())) <= set(range(8))
    assert deal_into_shards(spark.createDataFrame([], ROWS), 8).count() == 0


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = document_shards(spark, folder).collect()
    texts = sorted((d.doc_id, d.text or "") for d in read_table(spark, folder, "documents").collect())
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts]
    sizes = sizes_and_slots(rows)
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r.size for r in rows)
