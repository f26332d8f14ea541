"""Repair of a stored star whose declared keys no longer hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.operators.dimensions import DIMENSIONS, stored_lookup
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.sources.star import Star, new_load_id, read_star, replace_star, table_path, write_load

REMOVED_TABLE = "removed_members"
CLEARED_TABLE = "cleared_keys"


def surviving_ids(members: DataFrame, value: str) -> DataFrame:
    """``id`` and ``kept`` of every member: the lowest id with the same value."""
    kept = stored_lookup(members, value).select(F.col(value).alias("_value"), F.col("id").alias("kept"))
    return members.join(kept, members[value].eqNullSafe(kept["_value"])).select("id", "kept").distinct()


def repair_star(spark: SparkSession, root: str) -> DataFrame:
    """Merge members of equal value in the star under ``root`` and clear keys
    that name no member; return the repaired facts.

    The table ``removed_members`` lists each removed id with the one that took
    its place, ``cleared_keys`` the facts that lost a key and the key.  Readers
    see the damaged star until the repaired one is complete.  Facts become one
    load, so later withdrawals don't reach them.
    """
    star, load_id = read_star(spark, root), new_load_id()
    facts, members, removed, cleared = star.sales, [], None, None
    for dim in DIMENSIONS:
        stored = star.tables()[dim.table]
        survivors = surviving_ids(stored, dim.value).checkpoint(eager=True)
        gone = survivors.where("id <> kept").select(F.lit(dim.name).alias("dimension"), "id", F.col("kept").alias("replaced_by"))
        removed = gone if removed is None else removed.unionByName(gone)
        members.append(stored.join(gone.select("id"), "id", "left_anti").select("id", dim.value))
        look = broadcast_if_bounded(survivors.withColumnRenamed("id", "_id"))
        facts = (facts.join(look, facts[dim.key] == look["_id"], "left")
                 .withColumn(f"_old_{dim.name}", F.when(F.col("kept").isNull(), F.col(dim.key)))
                 .withColumn(dim.key, F.col("kept")).drop("_id", "kept"))
    for dim in DIMENSIONS:
        lost = facts.where(F.col(f"_old_{dim.name}").isNotNull()).select(
            "id", F.lit(dim.name).alias("dimension"), F.col(f"_old_{dim.name}").alias("old_key"))
        cleared = lost if cleared is None else cleared.unionByName(lost)
    write_load(removed, table_path(root, REMOVED_TABLE), load_id)
    write_load(cleared, table_path(root, CLEARED_TABLE), load_id)
    replace_star(spark, Star(*members, facts), root)
    return read_star(spark, root).sales


REPAIRED_FACTS_SQL = """
WITH c AS (SELECT id, MIN(id) OVER (PARTITION BY country) AS kept FROM dim_country),
p AS (SELECT id, MIN(id) OVER (PARTITION BY product) AS kept FROM dim_product),
y AS (SELECT id, MIN(id) OVER (PARTITION BY year) AS kept FROM dim_year)
SELECT f.id, c.kept AS country_id, p.kept AS product_id, y.kept AS year_id, f.sale
FROM fact_sale f LEFT JOIN c ON f.country_id = c.id LEFT JOIN p ON f.product_id = p.id LEFT JOIN y ON f.year_id = y.id
"""
