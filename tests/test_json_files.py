"""Delivered JSON array files: write one per batch, read them back."""

import os

import pytest

from petrostar import jobs
from petrostar.operators.typed import parse_lines
from petrostar.plans.loads import load_array_files, load_replace


def _deliver(root, files):
    """Write each text as the file of its batch."""
    for batch_id, text in files.items():
        os.makedirs(f"{root}/batch_id={batch_id}")
        with open(f"{root}/batch_id={batch_id}/delivery.json", "w", encoding="utf-8", newline="") as f:
            f.write(text)


# Made-up records as careless exporters write them: repeated keys, numbers as
# names, brackets, quotes and escapes in strings, and values that are no objects.
ELEMENTS = [
    '{"country": "Aland", "country": "Borea", "petroleum_product": "Petrol", "year": 2009, "sale": 5}',
    '{"country": 1.50, "petroleum_product": 1e3, "year": "2009", "sale": 7}',
    '{"notes": "a } b ] c , \\" { \\\\", "country": "}{", "petroleum_product": "[,]", "year": 2010, "sale": 1.9}',
    '{"country": "É日\\u00e9", "petroleum_product": null, "year": 2011, "sale": 3, "more": {"country": ["x", {"y": "}"}]}}',
    '"a string, with } and \\" in it"', "null", "[]", '[{"sale": 1}, 2]', "12.50", "{}", '"{\\"sale\\": 1}"',
]
BROKEN = ['[{"year": "20]', '[{"sale": 1}', '{"sale": 1}', " ", "[1,]", "[1,,2]", "[1] 2", "[1][2]", "[1}", '[{"sale": 1]}', "[tru]",
          '["open]', "[[1]"]


def test_scan_equals_typed_records_of_clean_batches(spark, data_root, tmp_root):
    folder = os.path.join(data_root, "sf0.01")
    scanned = jobs.json_array_file_scan(spark, folder, tmp_root + "/scan")
    bad = {r.batch_id for r in spark.read.parquet(tmp_root + "/scan/broken_files").collect()}
    assert bad
    typed = jobs.feed_typed_records(spark, folder)
    want = sorted(tuple(r) for r in typed.collect() if r.batch_id not in bad)
    assert sorted(tuple(r) for r in scanned.collect()) == want
