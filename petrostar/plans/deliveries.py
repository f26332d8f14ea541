"""Loading by delivery: a file delivered again replaces its earlier delivery.

Facts keep the delivery and position of their feed line, and the star lists
the deliveries it holds and the load that wrote each.  Readers see the facts of a listed delivery that is
the last one of its file.  So the new row in that list is what makes a delivery
appear and what withdraws the earlier one, both at the same moment; a load that
stops before changes nothing for readers and can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrostar.operators.joins import broadcast_if_bounded
from petrostar.operators.typed import LINE_KEY
from petrostar.plans.feed import TYPED_LINES_SQL
from petrostar.plans.loads import QUARANTINE_TABLE, arrival_records, build_star, typed_once
from petrostar.sources.star import (
    BY_DELIVERY,
    DELIVERIES_SCHEMA,
    DELIVERIES_TABLE,
    LOAD_COLUMN,
    create_star_if_absent,
    current_root,
    last_deliveries,
    new_load_id,
    read_facts,
    read_if_present,
    read_known_star,
    read_star,
    table_path,
    write_load,
    write_members,
)


def write_new_rejects(spark: SparkSession, rejects: DataFrame, root: str, load_id: str) -> None:
    """Add the rejected lines that no load by delivery has set aside yet, so
    that a load run again after a stop doesn't repeat them."""
    table = table_path(root, QUARANTINE_TABLE)
    known = read_if_present(spark, table, f"batch_id BIGINT, position BIGINT, {LOAD_COLUMN} STRING")
    if known is not None:
        known = known.where(F.col(LOAD_COLUMN).startswith(f"{BY_DELIVERY}-"))
        rejects = rejects.join(known.select(*LINE_KEY), list(LINE_KEY), "left_anti")
    write_load(rejects, table, load_id)


def load_deliveries(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> None:
    """Load the deliveries of ``lines`` and ``batches`` that the star under
    ``root`` doesn't hold yet.

    Deliveries of equal ``file_name`` replace each other, the last by
    ``landed_at`` and ``batch_id`` stays, even if it has no valid record.
    Those missing from ``batches`` have no file name and all stay.
    """
    create_star_if_absent(spark, root)
    folder = current_root(spark, root)
    table = table_path(folder, DELIVERIES_TABLE)
    held = read_if_present(spark, table, DELIVERIES_SCHEMA)
    held = (spark.createDataFrame([], DELIVERIES_SCHEMA) if held is None else held).select("batch_id", "file_name", "landed_at")
    typed = typed_once(lines)
    arrived = (typed.select("batch_id").distinct()
               .join(batches.select("batch_id", "file_name", "landed_at"), "batch_id", "full"))
    fresh = arrived.join(held.select("batch_id"), "batch_id", "left_anti").checkpoint(eager=True)
    loaded = broadcast_if_bounded(last_deliveries(held.unionByName(fresh)).select("batch_id")
                                  .join(fresh.select("batch_id"), "batch_id", "left_semi"))
    load_id = new_load_id(BY_DELIVERY)
    write_new_rejects(spark, typed.where("reason IS NOT NULL").select(*LINE_KEY, "reason", "body"), root, load_id)
    records = arrival_records(typed, batches).join(loaded, "batch_id", "left_semi")
    star, _ = build_star(records, read_known_star(spark, root), keep=LINE_KEY)
    write_members(star, folder, "append")
    write_load(star.sales, table_path(folder, "fact_sale"), load_id)
    fresh.withColumn("facts_load", F.lit(load_id)).coalesce(1).write.mode("append").parquet(table)


def load_in_order(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> None:
    """Load the first delivery of every file, then those delivered again."""
    order = Window.partitionBy("file_name").orderBy("landed_at", "batch_id")
    again = broadcast_if_bounded(batches.withColumn("_n", F.row_number().over(order)).where("_n > 1").select("batch_id"))
    for which in ("left_anti", "left_semi"):
        load_deliveries(spark, lines.join(again, "batch_id", which), batches.join(again, "batch_id", which), root)


def delivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Facts loaded by delivery as records: their feed line and values."""
    star = read_star(spark, root)
    facts = read_facts(spark, root).where("batch_id IS NOT NULL")
    for members, value in ((star.countries, "country"), (star.products, "product"), (star.years, "year")):
        facts = facts.join(broadcast_if_bounded(members.withColumnRenamed("id", f"{value}_id")), f"{value}_id", "left")
    return facts.select(*LINE_KEY, "country", "product", "year", "sale")


LAST_DELIVERIES_SQL = "WITH " + TYPED_LINES_SQL + """,
ranked AS (SELECT batch_id, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY landed_at DESC, batch_id DESC) AS newest
           FROM feed_batches)
SELECT batch_id, position, country, product, year, sale FROM valid
WHERE batch_id NOT IN (SELECT batch_id FROM ranked WHERE newest > 1)
"""
