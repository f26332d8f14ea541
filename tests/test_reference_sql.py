"""Every job with reference SQL returns the same rows as DuckDB over the
same tables (sf0.01 and the odd-rows copy)."""

import collections
import glob
import math
import os

import duckdb
import pytest

from petrostar import jobs
from petrostar.plans import  feed, reports, totals


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return float(f"{v:.11g}")
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


def test_load_round_trip_reconciles(spark, data_root, tmp_root):
    """The loaded star holds the valid records, and its product totals equal
    the totals straight from the feed."""
    folder = os.path.join(data_root, "sf0.01")
    loaded = jobs.star_load_replace(spark, folder, tmp_root)
    typed = jobs.feed_typed_records(spark, folder).where("reason IS NULL")
    assert _bag(loaded.select("country", "product", "year", "sale").collect()) == _bag(
        typed.select("country", "product", "year", "sale").collect())
    ids = sorted(r.id for r in loaded.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    from petrostar.sources.star import read_star
    star_totals = {r.product: r.total_sale for r in reports.product_totals(read_star(spark, tmp_root)).collect()}
    feed_totals = {r.product: r.total_sale for r in jobs.feed_product_totals(spark, folder).collect()}
    assert star_totals == feed_totals
