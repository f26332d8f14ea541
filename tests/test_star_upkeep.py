"""Repair, publication, re-delivered files, and batch and stream side by side."""

from datetime import datetime

from petrostar.plans import audit, deliveries, loads
from petrostar.plans.repair import repair_star
from petrostar.sources.catalog import create_tables, publish_star, table_row_counts
from petrostar.sources.star import DELIVERIES_SCHEMA, DELIVERIES_TABLE, Star, read_star, replace_star, table_path
from tests.conftest import BATCHES_SCHEMA, GOLDEN, SECOND_BATCH, feed_frames


def _records(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repair_merges_members_and_clears_dangling_keys(spark, tmp_root):
    # A made-up star: one country under three ids, two NULL members, and facts without members.
    star = Star(spark.createDataFrame([(1, "A"), (2, None), (5, "A"), (6, None), (9, "A"), (10, "a")], "id BIGINT, country STRING"),
                spark.createDataFrame([(1, "P")], "id BIGINT, product STRING"),
                spark.createDataFrame([(1, 2010), (2, 2010)], "id BIGINT, year BIGINT"),
                spark.createDataFrame([(1, 9, 1, 2, 5), (2, 6, 7, None, 5), (3, 10, 1, 1, None), (4, 0, 1, 1, 5)],
                                      "id BIGINT, country_id BIGINT, product_id BIGINT, year_id BIGINT, sale BIGINT"))
    replace_star(spark, star, tmp_root)
    facts = _records(repair_star(spark, tmp_root))
    assert facts == [(1, 1, 1, 1, 5), (2, 2, None, None, 5), (3, 10, 1, 1, None), (4, None, 1, 1, 5)]
    found = {r.check_name: r.n_violations for r in audit.integrity_audit(read_star(spark, tmp_root)).collect()}
    assert not any(n for name, n in found.items() if not name.endswith("null_keys"))
    assert _records(repair_star(spark, tmp_root)) == facts
    removed = spark.read.parquet(f"{tmp_root}/removed_members.parquet").select("dimension", "id", "replaced_by")
    assert _records(removed) == [("country", 5, 1), ("country", 6, 2), ("country", 9, 1), ("year", 2, 1)]
    cleared = spark.read.parquet(f"{tmp_root}/cleared_keys.parquet").select("id", "dimension", "old_key")
    assert _records(cleared) == [(2, "product", 7), (4, "country", 0)]


def test_published_tables_show_later_facts(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_replace(spark, lines, batches, tmp_root)
    star = read_star(spark, tmp_root)
    assert publish_star(spark, star, "published").count() == 12
    spark.sql("INSERT INTO published.fact_sale VALUES (13, 1, 99, NULL, 7)")
    create_tables(spark, "published")
    view = publish_star(spark, star, "published")
    assert view.count() == 13 and view.where("id = 13").first()[1:] == (1, "Aland", 99, None, None, None, 7)
    create_tables(spark, "unfilled")
    assert {r.n_rows for r in table_row_counts(spark, "unfilled").collect()} == {0}


def test_a_file_delivered_again_replaces_its_earlier_delivery(spark, tmp_root):
    # Made-up deliveries: 3 and 4 repeat the file of 1, and 9 isn't listed.
    feed = {1: GOLDEN[:4], 2: GOLDEN[4:6], 3: [*GOLDEN[:2], '{"sale": 1}'], 9: SECOND_BATCH[:1]}
    lines, _ = feed_frames(spark, feed)
    day = [datetime(2024, 1, d) for d in range(1, 6)]
    batches = spark.createDataFrame([(1, "s", "a.json", day[0], day[0], 4), (2, "s", "b.json", day[0], day[1], 2),
                                     (3, "s", "a.json", day[0], day[2], 3), (4, "s", "a.json", day[0], day[3], 0)], BATCHES_SCHEMA)

    def load(*ids):
        some = f"batch_id IN {(*ids, -1)}"
        deliveries.load_deliveries(spark, lines.where(some), batches.where(some), tmp_root)
        return [tuple(r[:2]) for r in _records(deliveries.delivered_records(spark, tmp_root))]

    others = [(2, 0), (2, 1), (9, 0)]
    assert load(1, 2, 9) == [(1, 0), (1, 1), (1, 2), (1, 3), *others]
    assert load(3) == [*others[:2], (3, 0), (3, 1), others[2]]
    assert load(1, 3, 9) == [*others[:2], (3, 0), (3, 1), others[2]]
    assert read_star(spark, tmp_root).sales.count() == 5
    assert load(4) == others


def test_a_load_by_delivery_writes_one_partition_and_can_be_run_again(spark, tmp_root):
    lines, batches = feed_frames(spark, {n: [*GOLDEN[n:n + 2], "no object"] for n in range(8)})  # made up for the test
    deliveries.load_deliveries(spark, lines, batches, tmp_root)
    for table in ("fact_sale", "feed_rejects"):
        loads_of_table = spark.read.parquet(f"{tmp_root}/{table}.parquet").select("load_id").distinct()
        assert loads_of_table.count() == 1
    before = _records(deliveries.delivered_records(spark, tmp_root))
    # The list of deliveries is written last, so without it the load has stopped midway.
    listed = table_path(tmp_root, DELIVERIES_TABLE)
    spark.createDataFrame([], DELIVERIES_SCHEMA).write.mode("overwrite").parquet(listed)
    assert deliveries.delivered_records(spark, tmp_root).count() == 0
    deliveries.load_deliveries(spark, lines, batches, tmp_root)
    assert _records(deliveries.delivered_records(spark, tmp_root)) == before and len(before) == 16
    assert spark.read.parquet(f"{tmp_root}/feed_rejects.parquet").count() == 8
