"""Kept totals, product totals by month and the keys that providers send."""

from datetime import date, datetime

from pyspark.sql import functions as F

from petrostar.plans import deliveries, loads, totals
from petrostar.plans.history import product_totals_by_month
from petrostar.plans.profile import feed_key_profile
from petrostar.sources.star import append_star, read_star, read_stored_facts, table_path, withdraw_deliveries, write_load
from tests.conftest import BATCHES_SCHEMA, GOLDEN, LINES_SCHEMA, SECOND_BATCH, feed_frames


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _counted_anew(spark, root):
    star = read_star(spark, root)
    out = None
    for members, name in ((star.countries, "country"), (star.products, "product")):
        one = (star.sales.drop("id").join(members.withColumnRenamed("id", f"{name}_id"), f"{name}_id")
               .groupBy(F.lit(name).alias("dimension"), F.col(name).alias("member"))
               .agg(F.sum("sale").alias("total_sale"), F.count("*").alias("n_facts")))
        out = one if out is None else out.unionByName(one)
    return _rows(out)


def test_kept_totals_follow_every_kind_of_load(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN, 2: SECOND_BATCH})

    def check():
        totals.refresh_totals(spark, tmp_root)
        assert _rows(totals.kept_totals(spark, tmp_root)) == _counted_anew(spark, tmp_root)

    loads.load_append(spark, lines.where("batch_id = 1"), batches, tmp_root)
    check()
    check()
    deliveries.load_deliveries(spark, lines, batches, tmp_root)
    check()
    # Facts without a key, without a member and without a sale.
    star = read_star(spark, tmp_root)
    odd = spark.createDataFrame([(90, None, 1, 1, 5), (91, 77, 1, 1, 5), (92, 1, 1, 1, None)], star.sales.schema)
    append_star(spark, type(star)(star.countries.limit(0), star.products.limit(0), star.years.limit(0), odd), tmp_root)
    check()
    withdraw_deliveries(spark, batches.where("batch_id = 1"), tmp_root)
    assert _rows(totals.kept_totals(spark, tmp_root)) == _counted_anew(spark, tmp_root)
    # A replacement starts with no totals.
    loads.load_replace(spark, lines, batches, tmp_root)
    check()


def test_a_refresh_mends_the_totals_of_a_stopped_load(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN})
    loads.load_append(spark, lines, batches, tmp_root)
    load_id = read_stored_facts(spark, tmp_root).first().load_id
    facts = read_star(spark, tmp_root).sales.checkpoint()
    # Totals were taken while only half of the load's facts were written.
    write_load(facts.where("id <= 6"), table_path(tmp_root, "fact_sale"), load_id, "replay")
    totals.refresh_totals(spark, tmp_root)
    write_load(facts, table_path(tmp_root, "fact_sale"), load_id, "replay")
    totals.refresh_totals(spark, tmp_root)
    assert _rows(totals.kept_totals(spark, tmp_root)) == _counted_anew(spark, tmp_root)


def test_months_keep_what_was_known_then(spark):
    # Made-up deliveries: the January file comes again in April with one record fewer, and in May without any.
    feed = {1: [{"year": 2010, "petroleum_product": p, "country": "A", "sale": s} for p, s in (("P", 5), ("Q", 7))],
            2: [{"year": 2010, "petroleum_product": "P", "country": "A", "sale": 3}], 3: [], 4: GOLDEN[:1]}
    lines, _ = feed_frames(spark, feed)
    days = {1: datetime(2024, 1, 31, 23), 2: datetime(2024, 4, 1), 3: datetime(2024, 5, 2)}
    batches = spark.createDataFrame([(b, "s", "a.json", d, d, 1) for b, d in days.items()], BATCHES_SCHEMA)
    expected = [(date(2024, m, 1), p, s, 1, s if m == 1 else 0) for m in (1, 2, 3) for p, s in (("P", 5), ("Q", 7))]
    expected.append((date(2024, 4, 1), "P", 3, 1, -2))
    assert _rows(product_totals_by_month(lines, batches)) == sorted(expected, key=str)
    assert _rows(product_totals_by_month(lines, batches.where("batch_id = 1"))) == sorted(expected[:2], key=str)
    assert product_totals_by_month(lines, batches.limit(0)).count() == 0


def test_profile_tells_types_and_escaped_keys(spark):
    # Made-up lines with repeated keys, escapes and text that looks like other types.
    bodies = [r'{"a": 1, "a": "1", "a": 2, "ab": null, "": true, "n": {"k": 1, "k": 2}, "l": ["x"]}',
              r'{"a": "true", "q\"\\": "\\", "e": -1.5e3, "s": "{\"a\": [", "t": "\\\""}', "[1]", "{}", None,
              '{"a": "' + r"\\\"" * 200_000 + '"}']
    lines = spark.createDataFrame([(1, i, b) for i, b in enumerate(bodies)] + [(1, 0, bodies[0]), (2, 0, '{"a": false}')], LINES_SCHEMA)
    _, batches = feed_frames(spark, {1: []})
    found = {(r.source, r.key, r.value_type): r.n_lines for r in feed_key_profile(lines, batches).collect()}
    p = "provider_01"
    assert found == {(p, "a", "number"): 1, (p, "a", "string"): 3, (p, "ab", "null"): 1, (p, "", "boolean"): 1,
                     (p, "n", "object"): 1, (p, "l", "array"): 1, (p, 'q"\\', "string"): 1, (p, "e", "number"): 1,
                     (p, "s", "string"): 1, (p, "t", "string"): 1, (None, "a", "boolean"): 1}


def test_totals_of_many_deliveries_are_one_partition(spark, tmp_root):
    lines, batches = feed_frames(spark, {n: GOLDEN[n:n + 1] for n in range(6)})
    deliveries.load_deliveries(spark, lines, batches, tmp_root)
    totals.refresh_totals(spark, tmp_root)
    kept = spark.read.parquet(table_path(tmp_root, totals.TOTALS_TABLE))
    assert kept.select("load_id").distinct().count() == 1 and kept.select("batch_id").distinct().count() == 6
