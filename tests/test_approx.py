"""Approximate summaries stay within their stated error of exact answers."""

import os

from pyspark.sql import functions as F

from petrostar import jobs
from petrostar.plans.reports import products
from petrostar.sources.star import read_star


def test_approx_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    star = read_star(spark, folder)
    facts = star.sales.join(products(star).select("product_id"), "product_id", "left_semi")
    exact = {r.product_id: r.n for r in facts.groupBy("product_id").agg(F.countDistinct("country_id").alias("n")).collect()}
    approx = {r.product_id: r.n_countries for r in jobs.approx_distinct_countries_per_product(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    sales = {}
    for r in facts.where("sale IS NOT NULL").select("product_id", "sale").collect():
        sales.setdefault(r.product_id, []).append(r.sale)
    for r in jobs.approx_sale_percentiles_per_product(spark, folder).collect():
        values = sorted(sales[r.product_id])
        n = len(values)
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)

    counts = {r.country_id: r.n for r in star.sales.join(
        star.countries.selectExpr("id AS country_id"), "country_id", "left_semi")
        .groupBy("country_id").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    hitters = {r.country_id: r.est_share for r in jobs.approx_heavy_hitter_countries(spark, folder).collect()}
    for cid, n in counts.items():
        share = n / total
        if share >= 0.05:
            assert abs(hitters[cid] - share) <= 0.01
        if share < 0.04:
            assert cid not in hitters


def test_feed_member_estimates(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    typed = jobs.feed_typed_records(spark, folder).where("reason IS NULL")
    exact = {c: typed.select(c).where(F.col(c).isNotNull()).distinct().count() for c in ("country", "product", "year")}
    for r in jobs.approx_distinct_feed_members(spark, folder).collect():
        assert abs(r.n_members - exact[r.dimension]) <= 0.05 * exact[r.dimension]
