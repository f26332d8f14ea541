"""Physical plans keep the work distributed and pushed down."""

import os

from petrostar import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_push_filters_and_prune_columns(spark, data_root):
    plan = _plan(jobs.averagesales(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThan(sale,0)" in plan
    assert "ReadSchema: struct<product_id:bigint,year_id:bigint,sale:bigint>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_fact_aggregation_is_partial_before_the_shuffle(spark, data_root):
    df = jobs.totalsales(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_feed_parsing_stays_in_the_jvm(spark, data_root):
    plan = _plan(jobs.feed_typed_records(spark, os.path.join(data_root, "sf0.01")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # Only typed columns cross the shuffle, never the raw line.
    exchange_inputs = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchange_inputs and all("body" not in line for line in exchange_inputs)


def test_key_profile_reads_the_keys_of_each_line_once(spark, data_root):
    plan = _plan(jobs.feed_key_profile(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("from_json(MapType") == 1


def test_load_looks_up_members_by_broadcast(spark, data_root):
    """Facts are never shuffled on their (skewed) member values."""
    from petrostar.plans import loads
    from petrostar.sources.feed import read_feed_batches, read_feed_lines
    folder = os.path.join(data_root, "sf0.01")
    typed = loads.typed_once(read_feed_lines(spark, folder))
    star, _ = loads.build_star(loads.arrival_records(typed, read_feed_batches(spark, folder)))
    plan = _plan(star.sales)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "hashpartitioning(coalesce(country" not in plan


def test_broadcast_check_falls_back_beyond_the_bound(spark):
    from petrostar.operators.joins import broadcast_if_bounded
    df = spark.range(50)
    assert "broadcast" in broadcast_if_bounded(df, max_rows=100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_bounded(df, max_rows=10)._jdf.queryExecution().logical().toString().lower()
