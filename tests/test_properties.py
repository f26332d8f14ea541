"""Generated feeds: a load keeps every valid record, ids stay dense, the
star reconciles with the feed, and nothing depends on partitioning."""

import collections
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from petrostar.operators.typed import typed_records
from petrostar.plans import loads, reports
from petrostar.sources.star import read_star
from tests.conftest import feed_frames

# Invented values, with case and space variants, NULLs and rejectable ones.
NAMES = st.sampled_from(["Aland", "aland", "Aland ", "Borea", "Café", "Café", None, ""])
YEARS = st.one_of(st.integers(2003, 2018), st.sampled_from(['"2009"', '" 2010 "', "2011.0", '"n/a"', "null"]))
SALES = st.one_of(st.integers(-10**6, 10**6), st.sampled_from(['"17"', "3.9", "true", '"1_000"', "[1]"]))


def _body(country, product, year, sale):
    def j(v):
        return v if isinstance(v, str) and v[:1] in '"[nt' or isinstance(v, str) and v[:1].isdigit() else json.dumps(v)
    return ('{"country": %s, "petroleum_product": %s, "year": %s, "sale": %s}'
            % (json.dumps(country), json.dumps(product), j(year), j(sale)))


FEEDS = st.dictionaries(
    st.integers(1, 6),
    st.lists(st.tuples(NAMES, NAMES, YEARS, SALES).map(lambda t: _body(*t)), max_size=12),
    min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(FEEDS)
def test_load_laws(spark, tmp_root, feed):
    lines, batches = feed_frames(spark, feed)
    valid = typed_records(lines).where("reason IS NULL")
    want = collections.Counter(tuple(r) for r in valid.select("country", "product", "year", "sale").collect())
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        root = f"{tmp_root}/p{partitions}-{abs(hash(json.dumps(feed, sort_keys=True)))}"
        out = loads.load_replace(spark, lines.repartition(int(partitions)), batches, root).collect()
        assert collections.Counter((r.country, r.product, r.year, r.sale) for r in out) == want
        assert sorted(r.id for r in out) == list(range(1, len(out) + 1))
        star = read_star(spark, root)
        totals = {r.product: r.total_sale for r in reports.product_totals(star).collect()}
        feed_totals = collections.defaultdict(int)
        for (_, product, _, sale), n in want.items():
            feed_totals[product] += sale * n
        assert totals == dict(feed_totals)
        results.append((sorted(out), sorted(read_star(spark, root).countries.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
