"""Country and product totals kept beside the star's facts.

The table ``member_totals`` holds what each load adds to each member's total,
so a new load costs one pass over its own facts, and a report adds up a few
rows for each load and member instead of all sales.  Totals of a withdrawn
delivery stop counting with its facts, as both are read by the same list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.operators.dimensions import DIMENSIONS
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.plans.deliveries import load_deliveries
from petrostar.plans.feed import TYPED_LINES_SQL
from petrostar.sources.star import (
    LOAD_COLUMN,
    current_root,
    last_deliveries,
    only_shown,
    read_if_present,
    read_star_dimensions,
    read_stored_facts,
    table_path,
    withdraw_deliveries,
    write_load,
)

TOTALS_TABLE = "member_totals"
TOTALS_SCHEMA = f"batch_id BIGINT, dimension STRING, member_id BIGINT, total_sale BIGINT, n_facts BIGINT, {LOAD_COLUMN} STRING"
TOTALED = tuple(d for d in DIMENSIONS if d.name != "year")


def member_sums(facts: DataFrame) -> DataFrame:
    """Total sale and number of facts for each load, delivery, dimension and
    member id; facts without a key are summed under a NULL id."""
    keys = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.key).alias("member_id")) for d in TOTALED])
    return (facts.select(LOAD_COLUMN, "batch_id", "sale", F.inline(keys))
            .groupBy(LOAD_COLUMN, "batch_id", "dimension", "member_id")
            .agg(F.sum("sale").alias("total_sale"), F.count(F.lit(1)).alias("n_facts")))


def _kept(spark: SparkSession, root: str) -> DataFrame:
    kept = read_if_present(spark, table_path(current_root(spark, root), TOTALS_TABLE), TOTALS_SCHEMA)
    return spark.createDataFrame([], TOTALS_SCHEMA) if kept is None else kept


def refresh_totals(spark: SparkSession, root: str) -> None:
    """Bring the kept totals up to date with the facts stored under ``root``.

    Only loads whose number of facts differs from the number in their totals
    are added up, and they replace what was kept of them.  So a load or a
    refresh that stopped midway is put right by the next refresh, and running
    it again counts nothing twice.  Facts that no load wrote are always added up.
    """
    facts = read_stored_facts(spark, root)
    stored = facts.groupBy(LOAD_COLUMN).agg(F.count(F.lit(1)).alias("stored"))
    kept = (_kept(spark, root).where(F.col("dimension") == TOTALED[0].name)
            .groupBy(F.col(LOAD_COLUMN).alias("_load")).agg(F.sum("n_facts").alias("kept")))
    sizes = stored.join(kept, stored[LOAD_COLUMN] == kept["_load"], "left").drop("_load").checkpoint(eager=True)
    # Joined on the partition column, so only the files of these loads are read.
    changed = broadcast_if_bounded(sizes.where("kept IS NULL OR stored <> kept").select(LOAD_COLUMN))
    fresh = facts.join(changed, LOAD_COLUMN, "left_semi").unionByName(facts.where(F.col(LOAD_COLUMN).isNull()))
    write_load(member_sums(fresh), table_path(current_root(spark, root), TOTALS_TABLE), F.col(LOAD_COLUMN), "replay")


def kept_totals(spark: SparkSession, root: str) -> DataFrame:
    """``dimension``, ``member``, ``total_sale`` and ``n_facts`` of every
    country and product with facts, from the kept totals alone.

    Ids that share a value are counted together.  A fact whose key names no
    member is left out of that dimension.
    """
    tables = read_star_dimensions(spark, root)
    members = None
    for dim in TOTALED:
        named = tables[dim.table].select(F.lit(dim.name).alias("dimension"), F.col("id").alias("member_id"),
                                         F.col(dim.value).alias("member"))
        members = named if members is None else members.unionByName(named)

    def added(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy("dimension", key).agg(F.sum("total_sale").alias("total_sale"), F.sum("n_facts").alias("n_facts"))

    by_id = added(only_shown(spark, root, _kept(spark, root)), "member_id")
    return added(by_id.join(members, ["dimension", "member_id"]), "member")


def superseded(batches: DataFrame) -> DataFrame:
    """Deliveries whose file was delivered again later."""
    return batches.join(last_deliveries(batches).select("batch_id"), "batch_id", "left_anti")


def totals_through_loads(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Add all deliveries to the star under ``root``, then withdraw those that
    were delivered again; return the kept totals before, between and after."""
    def stage(name: str) -> DataFrame:
        refresh_totals(spark, root)
        return kept_totals(spark, root).select(F.lit(name).alias("stage"), "*").checkpoint(eager=True)

    stored = stage("stored")
    # Deliveries listed without a file name don't replace each other.
    load_deliveries(spark, lines, batches.withColumn("file_name", F.lit(None).cast("string")), root)
    appended = stage("appended")
    withdraw_deliveries(spark, superseded(batches), root)
    return stored.unionByName(appended).unionByName(stage("withdrawn"))


TOTALS_THROUGH_LOADS_SQL = "WITH " + TYPED_LINES_SQL + """,
ranked AS (SELECT batch_id, ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY landed_at DESC, batch_id DESC) AS newest
           FROM feed_batches),
sales AS (
  SELECT 'country' AS dimension, c.country AS member, f.sale, 0 AS since, 2 AS until FROM fact_sale f JOIN dim_country c ON f.country_id = c.id
  UNION ALL
  SELECT 'product', p.product, f.sale, 0, 2 FROM fact_sale f JOIN dim_product p ON f.product_id = p.id
  UNION ALL
  SELECT d.dimension, CASE d.dimension WHEN 'country' THEN v.country ELSE v.product END, v.sale, 1,
         CASE WHEN r.newest > 1 THEN 1 ELSE 2 END
  FROM valid v LEFT JOIN ranked r USING (batch_id) CROSS JOIN (VALUES ('country'), ('product')) d(dimension))
SELECT s.stage, dimension, member, CAST(SUM(sale) AS BIGINT) AS total_sale, COUNT(*) AS n_facts
FROM sales JOIN (VALUES (0, 'stored'), (1, 'appended'), (2, 'withdrawn')) s(number, stage) ON s.number BETWEEN since AND until
GROUP BY s.stage, dimension, member
"""
