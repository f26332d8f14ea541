"""Streams read a table that is a folder of part files in full."""

import os

import pytest

from petrostar import jobs
from tests.conftest import GOLDEN, SECOND_BATCH, feed_frames

BROKEN = ['{"year": 2010, "sale": 1}', '{"cut', "[]"]  # made up for the test

FOUND = {
    "feed_stream_quarantine": (("position", "reason"), [(12, "missing_country"), (13, "malformed"), (14, "malformed")]),
    "stream_country_extremes": (("side", "rank", "country", "total_sale"), [
        ("bottom", 1, "Fenn", 0), ("bottom", 2, "Dorn", 11), ("bottom", 3, "Aland", 100),
        ("top", 1, "Gale", 505), ("top", 2, "Cyra", 440), ("top", 3, "Borea", 260)]),
    "stream_dedup_landing_repeats": (("batch_id", "position"), [(1, n) for n in range(15)] + [(2, n) for n in range(3)]),
    "stream_landed_hourly_volume": (("lines", "valid", "total_sale"), [(3, 3, 514), (15, 12, 902)]),
    "stream_product_running_totals": (("product", "total_sale", "n_records"), [
        ("Bitumen", 500, 1), ("Diesel", 206, 6), ("Kerosene", 100, 2), ("LPG", 0, 1), ("Petrol", 610, 5)]),
    "stream_reject_alerts": (("source", "rejected", "lines"), [("provider_01", 3, 18)]),
    "stream_load_complete_deliveries": (("batch_id", "position"), [(1, n) for n in range(12)] + [(2, n) for n in range(3)]),
    "feed_stream_load": (("product", "sale"), sorted((r["petroleum_product"], r["sale"]) for r in GOLDEN + SECOND_BATCH)),
}


@pytest.mark.parametrize("name", FOUND)
def test_all_part_files_are_streamed(spark, tmp_root, name):
    lines, batches = feed_frames(spark, {1: GOLDEN + BROKEN, 2: SECOND_BATCH})
    lines.repartition(3, "position").write.parquet(os.path.join(tmp_root, "feed_records.parquet"))
    batches.repartition(2, "batch_id").write.parquet(os.path.join(tmp_root, "feed_batches.parquet"))
    columns, rows = FOUND[name]
    found = getattr(jobs, name)(spark, tmp_root).select(*columns)
    assert sorted(map(tuple, found.collect())) == rows
