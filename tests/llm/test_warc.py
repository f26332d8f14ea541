"""What is archived reads back the same, all of it or by selection."""

import gzip
import hashlib
import os

from petrostar.llm import warc
from petrostar.llm.tables import read_table
from petrostar.llm.warc import archived_pages, joined_ranges, read_records, write_archives

PAGES = "page_id BIGINT, url STRING, html STRING"


def test_close_ranges_are_read_together(monkeypatch):
    monkeypatch.setattr(warc, "READ_GAP", 10)
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    rows = [("a", 0, 20), ("a", 25, 20), ("a", 60, 50), ("a", 110, 30), ("b", 0, 500), ("b", 500, 1)]
    assert list(joined_ranges(rows)) == [("a", 0, 45, [0, 1]), ("a", 60, 140, [2, 3]), ("b", 0, 500, [4]), ("b", 500, 501, [5])]


def test_odd_pages_round_trip(spark, tmp_root):
    long = "<p>é\r\n\r\n</p>" * 40
    rows = [(1, "http://a/x y", long), (3, None, long), (2, "http://a/\r\nWARC-Type: x", long), (None, "http://b", long),
            (4, "http://c", None), (5, "http://d", ""), (6, "u", "short"), (7, "u", "short"), (1, "http://a/x y", long)]
    df = spark.createDataFrame([(*r, "x") for r in rows], PAGES + ", digest STRING")
    index = write_archives(df, f"{tmp_root}/w")
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else r.payload.decode())
           for r in read_records(index, f"{tmp_root}/w").collect()}
    size = len(long.encode())
    assert index.count() == 9 and got == {
        (1, "response", None, size, long), (2, "revisit", 1, size, None), (3, "revisit", 1, size, None),
        (None, "revisit", 1, size, None), (4, "response", None, 0, ""), (5, "response", None, 0, ""),
        (6, "response", None, 5, "short"), (7, "response", None, 5, "short")}
    selected = read_records(index.where("page_id = 6"), f"{tmp_root}/w").collect()
    assert [(r.page_id, r.url, bytes(r.payload)) for r in selected] == [(6, "u", b"short")]
    assert write_archives(df.limit(0), f"{tmp_root}/empty").count() == 0


def test_archives_are_plain_gzip(spark, tmp_root):
    write_archives(spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], PAGES).coalesce(1), f"{tmp_root}/w")
    (name,) = os.listdir(f"{tmp_root}/w/archives")
    with gzip.open(f"{tmp_root}/w/archives/{name}") as f:
        assert f.read().count(b"WARC/1.1\r\n") == 2


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, folder, "pages").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = set()
    for i, html in pages.items():
        again = len(html) >= 100 and first[html] != i
        want.add((i, len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert set(map(tuple, archived_pages(spark, folder).collect())) == want
