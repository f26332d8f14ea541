"""Integrity checks on a damaged star."""

from petrostar.plans import audit, loads, reports
from petrostar.sources.star import Star, read_star
from tests.conftest import GOLDEN, feed_frames


def _damaged(spark, root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_replace(spark, lines, batches, root)
    star = read_star(spark, root)
    # Invented damage: a fact with three dangling keys, one missing only its
    # country, and a second id for an existing country name.
    extra_facts = spark.createDataFrame([(13, 0, 0, 0, 999), (14, 99, 1, 1, 8)], star.sales.schema)
    extra_country = spark.createDataFrame([(7, "Aland")], star.countries.schema)
    return Star(star.countries.unionByName(extra_country), star.products, star.years,
                star.sales.unionByName(extra_facts))


def test_audit_counts(spark, tmp_root):
    star = _damaged(spark, tmp_root)
    got = {r.check_name: r.n_violations for r in audit.integrity_audit(star).collect()}
    assert got == {"country_orphans": 2, "product_orphans": 1, "year_orphans": 1,
                   "country_null_keys": 0, "product_null_keys": 0, "year_null_keys": 0,
                   "country_duplicate_names": 1, "product_duplicate_names": 0, "year_duplicate_values": 0}
    orphans = {r.id: (r.country_broken, r.product_broken, r.year_broken) for r in audit.orphan_facts(star).collect()}
    assert orphans == {13: (True, True, True), 14: (True, False, False)}
    dups = [(r.dimension, r.member, r.n_ids, r.min_id, r.max_id)
            for r in audit.duplicate_dimension_members(star).collect()]
    assert dups == [("country", "Aland", 2, 1, 7)]


def test_reports_drop_only_their_broken_keys(spark, tmp_root):
    star = _damaged(spark, tmp_root)
    totals = {r.product: r.total_sale for r in reports.product_totals(star).collect()}
    assert totals["Petrol"] == 609
    avg = {(r.product, r.year_interval): r.average_sale for r in reports.period_averages(star).collect()}
    assert avg[("Petrol", "2007-2010")] == 103.0
    top = [(r.country, r.total_sale) for r in reports.top_countries(star).orderBy("rank").collect()]
    assert top == [("Cyra", 440), ("Borea", 251), ("Aland", 100)]


def test_clean_star_has_zero_counts(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_replace(spark, lines, batches, tmp_root)
    got = audit.integrity_audit(read_star(spark, tmp_root)).collect()
    assert len(got) == 9 and all(r.n_violations == 0 for r in got)
