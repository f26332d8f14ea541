"""Loading feeds into the star: ids, reloads, appends and reports."""

import pytest
from pyspark.sql import functions as F

from petrostar.plans import loads, reports
from petrostar.sources.star import Star, read_star, replace_star
from tests.conftest import GOLDEN, SECOND_BATCH, feed_frames


def _members(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_golden_load_and_reports(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    out = loads.load_replace(spark, lines, batches, tmp_root)
    star = read_star(spark, tmp_root)
    assert _members(star.countries, "country") == ["Aland", "Borea", "Cyra", "Dorn", "Elva", "Fenn"]
    assert _members(star.products, "product") == ["Petrol", "Diesel", "Kerosene", "LPG"]
    assert _members(star.years, "year") == [2007, 2010, 2011, 2014, 2008, 2009, 2012, 2006, 2015, 2013]
    assert [r.id for r in star.sales.orderBy("id").collect()] == list(range(1, 13))
    got = sorted((r.country, r.product, str(r.year), r.sale) for r in out.collect())
    want = sorted((g["country"], g["petroleum_product"], g["year"], g["sale"]) for g in GOLDEN)
    assert got == want

    totals = {r.product: r.total_sale for r in reports.product_totals(star).collect()}
    assert totals == {"Diesel": 201, "Kerosene": 100, "LPG": 0, "Petrol": 601}
    ext = {(r.side, r.rank): (r.country, r.total_sale) for r in reports.country_extremes(star).collect()}
    assert [ext[("top", i)] for i in (1, 2, 3)] == [("Cyra", 440), ("Borea", 251), ("Aland", 100)]
    assert [ext[("bottom", i)] for i in (1, 2, 3)] == [("Fenn", 0), ("Dorn", 11), ("Aland", 100)]
    avgs = [(r.product, r.year_interval, r.average_sale)
            for r in reports.period_averages_ordered(star).orderBy("position").collect()]
    assert avgs == [("Diesel", "2007-2010", 50.0), ("Diesel", "2011-2014", 57.0),
                    ("Kerosene", "2007-2010", 40.0), ("Kerosene", "2011-2014", 60.0),
                    ("Petrol", "2007-2010", 150.5), ("Petrol", "2011-2014", 300.0)]
    fixed = {(r.product, r.period) for r in reports.period_averages_fixed_width(star).collect()}
    assert ("Kerosene", "2003-2006") in fixed and ("Kerosene", "2015-2018") in fixed


def test_replace_twice_is_stable(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    first = sorted(loads.load_replace(spark, lines, batches, tmp_root).collect())
    second = sorted(loads.load_replace(spark, lines, batches, tmp_root).collect())
    assert first == second and len(second) == 12


def test_a_stopped_replacement_leaves_the_earlier_star(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    before = sorted(loads.load_replace(spark, lines, batches, tmp_root).collect())
    open_report = reports.product_totals(read_star(spark, tmp_root))
    totals = sorted(open_report.collect())
    changed, batches2 = feed_frames(spark, {2: SECOND_BATCH})
    star, _ = loads.build_star(loads.arrival_records(loads.typed_once(changed), batches2))
    # The facts fail while they are written, after the members.
    failing = Star(star.countries, star.products, star.years,
                   star.sales.withColumn("sale", F.raise_error(F.lit("disk lost")).cast("bigint")))
    with pytest.raises(Exception, match="disk lost"):
        replace_star(spark, failing, tmp_root)
    assert sorted(loads.loaded_facts(read_star(spark, tmp_root)).collect()) == before
    after = loads.load_replace(spark, changed, batches2, tmp_root)
    assert sorted(r.country for r in after.collect()) == ["Borea", "Gale", "Gale"]
    assert sorted(open_report.collect()) == totals
    more = loads.load_append(spark, lines, batches, tmp_root)
    assert more.count() == 12 and read_star(spark, tmp_root).sales.count() == 15


def test_append_second_batch(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_replace(spark, lines, batches, tmp_root)
    lines2, batches2 = feed_frames(spark, {2: SECOND_BATCH})
    new = loads.load_append(spark, lines2, batches2, tmp_root)
    assert sorted((r.id, r.country_id, r.product_id, r.year_id, r.sale) for r in new.collect()) == [
        (13, 2, 1, 4, 9), (14, 7, 5, 11, 500), (15, 7, 2, 1, 5)]
    star = read_star(spark, tmp_root)
    assert star.countries.where("id = 7").first().country == "Gale"
    assert star.products.where("id = 5").first().product == "Bitumen"
    assert star.years.where("id = 11").first().year == 2016
    totals = {r.product: r.total_sale for r in reports.product_totals(star).collect()}
    assert totals == {"Bitumen": 500, "Diesel": 206, "Kerosene": 100, "LPG": 0, "Petrol": 610}
    top = [(r.country, r.total_sale) for r in reports.top_countries(star).orderBy("rank").collect()]
    assert top == [("Gale", 505), ("Cyra", 440), ("Borea", 260)]


def test_replay_equals_replace(spark, tmp_root):
    feed = {1: GOLDEN[:5], 2: GOLDEN[5:9], 3: SECOND_BATCH, 4: GOLDEN[9:]}
    lines, batches = feed_frames(spark, feed, unlisted=(2,))
    replace = sorted(loads.load_replace(spark, lines, batches, tmp_root + "/a").collect())
    replay = sorted(loads.replay_batches(spark, lines, batches, tmp_root + "/b").collect())
    assert replace == replay
    # The unlisted batch arrives last.
    last_ids = {r.id for r in replace if r.sale in (-20, 70, 40)}
    assert min(last_ids) > len(replace) - 4


def test_replay_never_reads_stored_facts_between_appends(spark, tmp_root, monkeypatch):
    # Made-up deliveries; the last two bring no new members.
    lines, batches = feed_frames(spark, {1: GOLDEN, 2: SECOND_BATCH, 3: GOLDEN[:2], 4: SECOND_BATCH[:1]})
    reads = []
    monkeypatch.setattr(loads, "read_star", lambda *args: reads.append(args) or read_star(*args))
    replayed = sorted(loads.replay_batches(spark, lines, batches, tmp_root + "/a").collect())
    assert len(reads) == 2
    assert replayed == sorted(loads.load_replace(spark, lines, batches, tmp_root + "/b").collect())
    facts = spark.read.parquet(tmp_root + "/a/fact_sale.parquet")
    assert sorted(r["count"] for r in facts.groupBy("load_id").count().collect()) == [1, 2, 3, 12]


def test_strict_load_writes_nothing(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN + ['{"year": 2010, "sale": 1}']})
    with pytest.raises(loads.FeedRejectedError):
        loads.load_strict(spark, lines, batches, tmp_root)
    import os
    assert not os.path.exists(tmp_root + "/fact_sale.parquet")
    clean, clean_batches = feed_frames(spark, {1: GOLDEN})
    assert loads.load_strict(spark, clean, clean_batches, tmp_root).count() == 12


def test_quarantine_and_null_member(spark, tmp_root):
    # Invented dirty feed: two NULL countries, a case variant, two rejects.
    feed = GOLDEN[:2] + [
        {"year": 2009, "petroleum_product": "Petrol", "country": None, "sale": 5},
        {"year": 2009, "petroleum_product": "Petrol", "country": None, "sale": 6},
        {"year": 2009, "petroleum_product": "Petrol", "country": "aland", "sale": 7},
        '{"year": 2009, "sale": 1}', '{"broken',
    ]
    lines, batches = feed_frames(spark, {1: feed})
    loads.load_replace(spark, lines, batches, tmp_root)
    star = read_star(spark, tmp_root)
    assert _members(star.countries, "country") == ["Aland", "Borea", None, "aland"]
    totals = {r.country: r.total_sale for r in reports.country_totals(star).collect()}
    assert totals[None] == 11 and totals["aland"] == 7
    rejects = spark.read.parquet(tmp_root + "/feed_rejects.parquet")
    assert sorted((r.position, r.reason) for r in rejects.collect()) == [(5, "missing_country"), (6, "malformed")]


def test_empty_feed_gives_empty_reports(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: []})
    assert loads.load_replace(spark, lines, batches, tmp_root).count() == 0
    star = read_star(spark, tmp_root)
    assert reports.product_totals(star).count() == 0
    assert reports.country_extremes(star).count() == 0
    assert reports.period_averages(star).columns == ["product_id", "product", "year_interval", "average_sale"]


def test_sum_overflow_raises(spark, tmp_root):
    feed = [{"year": 2009, "petroleum_product": "P", "country": "A", "sale": 9223372036854775807},
            {"year": 2009, "petroleum_product": "P", "country": "A", "sale": 1}]
    lines, batches = feed_frames(spark, {1: feed})
    loads.load_replace(spark, lines, batches, tmp_root)
    with pytest.raises(Exception, match="(?i)overflow"):
        reports.product_totals(read_star(spark, tmp_root)).collect()


def test_upsert_keeps_stored_members(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_replace(spark, lines, batches, tmp_root)
    lines2, batches2 = feed_frames(spark, {2: SECOND_BATCH})
    members = loads.upsert_dimensions(spark, lines2, batches2, tmp_root)
    got = {(r.dimension, r.id): r.member for r in members.collect()}
    assert got[("country", 7)] == "Gale" and got[("product", 5)] == "Bitumen" and got[("year", 11)] == "2016"
    assert len([k for k in got if k[0] == "country"]) == 7
    assert read_star(spark, tmp_root).sales.count() == 12
    assert members.where(F.col("dimension") == "year").count() == 11


def test_create_if_absent_keeps_rows_and_fills_gaps(spark, tmp_root):
    from petrostar.sources.star import STAR_TABLES, create_star_if_absent
    create_star_if_absent(spark, tmp_root)
    counts = {r.table_name: r.n_rows for r in loads.star_row_counts(spark, tmp_root).collect()}
    assert counts == {name: 0 for name in STAR_TABLES}
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_replace(spark, lines, batches, tmp_root)
    create_star_if_absent(spark, tmp_root)
    create_star_if_absent(spark, tmp_root)
    counts = {r.table_name: r.n_rows for r in loads.star_row_counts(spark, tmp_root).collect()}
    assert counts == {"dim_country": 6, "dim_product": 4, "dim_year": 10, "fact_sale": 12}
    assert read_star(spark, tmp_root).sales.columns == ["id", "country_id", "product_id", "year_id", "sale"]


def test_clusters_cover_every_country(spark, tmp_root):
    from petrostar.plans.analytics import country_clusters_by_product_mix
    lines, batches = feed_frames(spark, {1: GOLDEN + SECOND_BATCH})
    loads.load_replace(spark, lines, batches, tmp_root)
    star = read_star(spark, tmp_root)
    rows = country_clusters_by_product_mix(star, k=3).collect()
    positive = {r.country for r in star.countries.collect()} - {"Fenn"}
    assert {r.country for r in rows} == positive
    assert all(0 <= r.cluster < 3 for r in rows)
    main = {r.country: r.main_product for r in rows}
    assert main["Cyra"] == "Petrol" and main["Gale"] == "Bitumen"
