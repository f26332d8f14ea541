"""Job entry points.

Each job takes a session and the folder holding its input tables (one
``<name>.parquet`` per table: the landed feed ``feed_records``, its manifest
``feed_batches`` and the stored star ``dim_country``, ``dim_product``,
``dim_year``, ``fact_sale``) and returns the job's result as a DataFrame.

Report jobs return lazy DataFrames.  Load jobs write tables under ``target``
(a fresh folder under the session's checkpoint folder when not given) and
return a DataFrame over what they wrote.  Jobs that add to a stored star
work on a snapshot of the input star, never on the input folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from petrostar.plans import analytics, approx, audit, deliveries, feed, history, loads, profile, rehearsal, repair, reports, spellings, totals
from petrostar.session import fresh_dir
from petrostar.sources import catalog
from petrostar.sources.feed import read_feed_batches, read_feed_lines, stream_path
from petrostar.sources.star import copy_star, read_star


def _star(spark: SparkSession, data_dir: str):
    return read_star(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, data_dir)


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_batches(spark, data_dir)


# ------------------------------------------------------------------ reports

def totalsales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sale per product: the first report."""
    return reports.product_totals(_star(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_totals(_star(spark, data_dir))


def top3countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three highest- and three lowest-selling countries: the second report."""
    return reports.country_extremes(_star(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(_star(spark, data_dir))


def bottom_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bottom_countries(_star(spark, data_dir))


def averagesales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average positive sale per product and period: the third report."""
    return reports.period_averages(_star(spark, data_dir))


def averagesales_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_averages_ordered(_star(spark, data_dir))


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_buckets(_star(spark, data_dir))


def period_averages_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_averages_fixed_width(_star(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_totals(_star(spark, data_dir))


def product_period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_period_pivot(_star(spark, data_dir))


# ------------------------------------------------------------------ audit

def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.integrity_audit(_star(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_facts(_star(spark, data_dir))


def duplicate_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_dimension_members(_star(spark, data_dir))


# ------------------------------------------------------------------ analytics

def product_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_year_totals(_star(spark, data_dir))


def country_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_product_totals(_star(spark, data_dir))


def country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_year_totals(_star(spark, data_dir))


def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_share(_star(spark, data_dir))


def country_share_within_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_share_within_product(_star(spark, data_dir))


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_concentration(_star(spark, data_dir))


def product_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_yoy_change(_star(spark, data_dir))


def country_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_yoy_change(_star(spark, data_dir))


def top_countries_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_countries_per_product(_star(spark, data_dir))


def country_rank_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_rank_per_year(_star(spark, data_dir))


def product_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_cumulative_totals(_star(spark, data_dir))


def product_moving_average_3y(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_moving_average_3y(_star(spark, data_dir))


def nonpositive_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.nonpositive_sales_summary(_star(spark, data_dir))


def sale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sale_outliers(_star(spark, data_dir))


def year_coverage_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_coverage_per_country(_star(spark, data_dir))


def missing_years_per_country_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.missing_years_per_country_product(_star(spark, data_dir))


def product_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_trend_forecast(_star(spark, data_dir))


def country_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_trend_forecast(_star(spark, data_dir))


# ------------------------------------------------------------------ approximate

def approx_distinct_countries_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_countries_per_product(_star(spark, data_dir))


def approx_median_sale_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_sale_per_product(_star(spark, data_dir))


def approx_sale_percentiles_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_sale_percentiles_per_product(_star(spark, data_dir))


def approx_heavy_hitter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_countries(_star(spark, data_dir))


def approx_distinct_feed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_feed_members(_lines(spark, data_dir))


# ------------------------------------------------------------------ feed

def feed_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_typed_records(_lines(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.reject_reason_counts(_lines(spark, data_dir))


def landing_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.landing_repeats(_lines(spark, data_dir))


def orphan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.orphan_batches(_lines(spark, data_dir), _batches(spark, data_dir))


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_batches(_batches(spark, data_dir))


def feed_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_batch_quality(_lines(spark, data_dir), _batches(spark, data_dir))


def duplicate_records_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.duplicate_records_in_batch(_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.redelivered_files(_lines(spark, data_dir), _batches(spark, data_dir))


def feed_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_product_totals(_lines(spark, data_dir))


def feed_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_source_totals(_lines(spark, data_dir), _batches(spark, data_dir))


def feed_extraction_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_extraction_day_totals(_lines(spark, data_dir), _batches(spark, data_dir))


def feed_member_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_member_first_seen(_lines(spark, data_dir), _batches(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.country_name_variants(_lines(spark, data_dir))


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types that each provider sends, and since when."""
    return profile.feed_key_profile(_lines(spark, data_dir), _batches(spark, data_dir))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product totals of the feed as they read at the end of each month."""
    return history.product_totals_by_month(_lines(spark, data_dir), _batches(spark, data_dir))


def feed_rejects_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every rejected line with its reason and text to a quarantine
    table under ``target`` and return the table."""
    target = target or fresh_dir(spark, "quarantine")
    path = f"{target}/{loads.QUARANTINE_TABLE}.parquet"
    feed.feed_rejects(_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def json_array_file_scan(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one JSON array file per delivered batch under ``target``/files,
    read all files back in parallel and return the records of readable
    files; the files that fail to parse are written to ``target``/broken_files."""
    from petrostar.sources.json_files import scan_array_files, write_batch_files
    target = target or fresh_dir(spark, "delivered")
    write_batch_files(_lines(spark, data_dir), _batches(spark, data_dir), f"{target}/files")
    records, broken = scan_array_files(spark, f"{target}/files")
    broken.write.mode("errorifexists").parquet(f"{target}/broken_files")
    return records


# ------------------------------------------------------------------ loads

def star_load_replace(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "star")
    return loads.load_replace(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def star_load_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write each delivery as the JSON array file it came as, then load the files."""
    from petrostar.sources.json_files import write_batch_files
    target = target or fresh_dir(spark, "star")
    batches = _batches(spark, data_dir)
    write_batch_files(_lines(spark, data_dir), batches, f"{target}/delivered")
    return loads.load_array_files(spark, f"{target}/delivered", batches, f"{target}/star")


def star_load_strict(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "star")
    return loads.load_strict(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def _snapshot(spark: SparkSession, data_dir: str, target: str | None) -> str:
    if target is None:
        target = fresh_dir(spark, "star")
        copy_star(spark, data_dir, target)
    return target


def star_load_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = _snapshot(spark, data_dir, target)
    return loads.load_append(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def star_replace_all_or_nothing(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """What readers of the stored star see after a refused, a stopped and a
    complete attempt to replace it."""
    target = _snapshot(spark, data_dir, target)
    return rehearsal.rehearse_replacement(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def star_dimension_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = _snapshot(spark, data_dir, target)
    return loads.upsert_dimensions(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def _new_database() -> str:
    return f"petroleum_{uuid.uuid4().hex}"


def star_create_if_absent(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create the four star tables where absent in a database that already
    holds the stored star, and count their rows."""
    database = database or _new_database()
    catalog.publish_star(spark, _star(spark, data_dir), database)
    catalog.create_tables(spark, database)
    return catalog.table_row_counts(spark, database)


def star_publish_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish the stored star in ``database`` (a new one when not given) and
    read its wide sales view by name."""
    return catalog.publish_star(spark, _star(spark, data_dir), database or _new_database())


def star_repair(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Give every member value one id again and clear keys that point nowhere."""
    return repair.repair_star(spark, _snapshot(spark, data_dir, target))


def star_merge_spellings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the feed to the stored star, then give each country and product one
    member, however it is spelled."""
    target = _snapshot(spark, data_dir, target)
    return spellings.load_and_merge(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def star_replace_redelivered_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load all deliveries so that only the last one of each file counts."""
    target = target or fresh_dir(spark, "star")
    deliveries.load_in_order(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)
    return deliveries.delivered_records(spark, target)


def star_totals_kept_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The kept country and product totals before, while and after the feed is
    added to the stored star and superseded deliveries are withdrawn."""
    target = _snapshot(spark, data_dir, target)
    return totals.totals_through_loads(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


def batch_replay_in_order(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "star")
    return loads.replay_batches(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)


REPORTS = {
    "totalsales": reports.product_totals,
    "top3countries": reports.country_extremes,
    "averagesales": reports.period_averages_ordered,
}


def import_then_report(spark: SparkSession, data_dir: str, report: str = "totalsales",
                       target: str | None = None) -> DataFrame:
    """Load the feed into a fresh star, then run one of the three named
    reports over it."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(REPORTS)}")
    target = target or fresh_dir(spark, "star")
    loads.load_replace(spark, _lines(spark, data_dir), _batches(spark, data_dir), target)
    return REPORTS[report](read_star(spark, target))


# ------------------------------------------------------------------ streams
# The stream jobs read the landed-lines table itself as a file stream; a
# deployment points ``streaming.feed_stream.landing_lines`` at its landing
# folder instead.  Each run keeps its checkpoint under ``target`` and stops
# once it has caught up.

def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from petrostar.streaming.feed_stream import landing_lines
    return landing_lines(spark, stream_path(data_dir, "feed_records"))


def stream_dedup_landing_repeats(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-dedup")
    fs.append_to_table(fs.dedup_landing_repeats(_line_stream(spark, data_dir)),
                       f"{target}/lines", f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/lines")


def feed_stream_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-quarantine")
    fs.append_to_table(fs.quarantine_rejects(_line_stream(spark, data_dir)),
                       f"{target}/feed_rejects", f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/feed_rejects")


def stream_product_running_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-product-totals")
    fs.keep_current_totals(fs.product_running_totals(_line_stream(spark, data_dir)),
                           f"{target}/totals", f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/totals")


def stream_country_extremes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-country-extremes")
    fs.keep_current_totals(fs.country_running_totals(_line_stream(spark, data_dir)),
                           f"{target}/extremes", f"{target}/_checkpoint", fs.country_extremes_of)
    return spark.read.parquet(f"{target}/extremes")


def stream_landed_hourly_volume(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-hourly")
    fs.keep_current_totals(fs.delivery_running_counts(_line_stream(spark, data_dir)), f"{target}/hourly",
                           f"{target}/_checkpoint",
                           lambda counts: fs.landed_hourly_volume(counts, _batches(spark, data_dir)))
    return spark.read.parquet(f"{target}/hourly")


def stream_reject_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-alerts")
    fs.keep_current_totals(fs.delivery_running_counts(_line_stream(spark, data_dir)), f"{target}/alerts",
                           f"{target}/_checkpoint",
                           lambda counts: fs.reject_alerts(counts, _batches(spark, data_dir)))
    return spark.read.parquet(f"{target}/alerts")


def feed_stream_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    from petrostar.streaming import feed_stream as fs
    target = target or fresh_dir(spark, "stream-star")
    fs.stream_load(_line_stream(spark, data_dir), f"{target}/star", f"{target}/_checkpoint")
    return fs.loaded_rows(spark, f"{target}/star")


def stream_load_complete_deliveries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load streamed deliveries once all their announced lines have landed."""
    from petrostar.streaming import whole_deliveries as wd
    target = target or fresh_dir(spark, "stream-whole")
    wd.stream_whole_deliveries(_line_stream(spark, data_dir), wd.landing_manifest(spark, stream_path(data_dir, "feed_batches")),
                               f"{target}/star", f"{target}/_checkpoint")
    return deliveries.delivered_records(spark, f"{target}/star")


def star_backfill_and_stream(spark: SparkSession, data_dir: str, target: str | None = None,
                             cut_over: str = "2025-04-01 00:00:00") -> DataFrame:
    """Add deliveries that landed before ``cut_over`` to the stored star by a
    batch load and all others by a stream."""
    from petrostar.streaming import backfill
    target = _snapshot(spark, data_dir, target)
    batches = _batches(spark, data_dir)
    backfill.backfill(spark, _lines(spark, data_dir), batches, target, cut_over)
    backfill.stream_current(_line_stream(spark, data_dir), batches, target, f"{target}/_stream", cut_over)
    return backfill.facts_by_load(spark, target)


def country_clusters_by_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries grouped by how their sales split across products."""
    return analytics.country_clusters_by_product_mix(_star(spark, data_dir))


def feed_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: valid feed totals against the stored star's totals."""
    return feed.feed_star_reconciliation(_lines(spark, data_dir), _star(spark, data_dir))


def member_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored members whose id a fresh load of the feed would change."""
    return loads.member_id_drift(loads.typed_once(_lines(spark, data_dir)), _batches(spark, data_dir),
                                 _star(spark, data_dir))
