"""One member for each name that the star holds under several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.functions.names import canonical_name
from petrostar.operators.dimensions import DIMENSIONS
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.plans.feed import TYPED_LINES_SQL
from petrostar.plans.loads import load_append
from petrostar.plans.repair import surviving_ids
from petrostar.sources.star import SPELLINGS_TABLE, Star, read_spellings, read_star, replace_star

NAMED = tuple(d for d in DIMENSIONS if d.name != "year")


def merge_spellings(spark: SparkSession, root: str) -> None:
    """Merge countries and products of the star under ``root`` whose names
    differ only in case, outer white space or Unicode form.

    The member with the lowest id stays, as it is spelled.  The table
    ``spellings`` keeps every spelling and its member, and later loads find
    members by it.  Readers see the earlier star until the merged one is
    complete.  Facts become one load, so later withdrawals don't reach them.
    """
    star, earlier = read_star(spark, root), read_spellings(spark, root)
    tables, facts, spellings = star.tables(), star.sales, None
    for dim in NAMED:
        stored = tables[dim.table]
        kept = surviving_ids(stored.withColumn("_name", canonical_name(dim.value)), "_name").checkpoint(eager=True)
        tables[dim.table] = stored.join(kept.where("id = kept"), "id", "left_semi")
        spelled = (stored.select("id", F.col(dim.value).alias("spelling"))
                   .unionByName(earlier.where(F.col("dimension") == dim.name).select("id", "spelling"))
                   .join(kept, "id").select(F.lit(dim.name).alias("dimension"), "spelling", F.col("kept").alias("id")).distinct())
        spellings = spelled if spellings is None else spellings.unionByName(spelled)
        look = broadcast_if_bounded(kept.withColumnRenamed("id", "_id"))
        # Keys that name no member stay as they are.
        facts = (facts.join(look, facts[dim.key] == look["_id"], "left")
                 .withColumn(dim.key, F.coalesce("kept", dim.key)).drop("_id", "kept"))
    replace_star(spark, Star(tables["dim_country"], tables["dim_product"], star.years, facts), root, {SPELLINGS_TABLE: spellings})


def merged_members(spark: SparkSession, root: str) -> DataFrame:
    """Every country and product with its number of spellings and of facts and
    its total sale."""
    star, out = read_star(spark, root), None
    spelled = read_spellings(spark, root).groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("n_spellings"))
    for dim in NAMED:
        sold = star.sales.groupBy(F.col(dim.key).alias("id")).agg(F.count(F.lit(1)).alias("n_facts"), F.sum("sale").alias("total_sale"))
        members = (star.tables()[dim.table].join(spelled.where(F.col("dimension") == dim.name).drop("dimension"), "id", "left")
                   .join(sold, "id", "left")
                   .select(F.lit(dim.name).alias("dimension"), F.col(dim.value).alias("member"),
                           F.coalesce("n_spellings", F.lit(1)).alias("n_spellings"),
                           F.coalesce("n_facts", F.lit(0)).alias("n_facts"), "total_sale"))
        out = members if out is None else out.unionByName(members)
    return out


def load_and_merge(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Append the feed to the star under ``root`` and merge all spellings."""
    load_append(spark, lines, batches, root)
    merge_spellings(spark, root)
    return merged_members(spark, root)


def _merged_sql(value: str) -> str:
    return f"""
SELECT '{value}' AS dimension, ARG_MIN(COALESCE(spelling, ''), place) AS text, BOOL_OR(spelling IS NULL) AS missing,
       COUNT(DISTINCT COALESCE(spelling, '')) AS n_spellings, COALESCE(SUM(n), 0) AS n_facts, SUM(sale) AS total_sale
FROM (SELECT d.{value} AS spelling, (0, d.id) AS place, COUNT(f.id) AS n, SUM(f.sale) AS sale
      FROM dim_{value} d LEFT JOIN fact_sale f ON f.{value}_id = d.id GROUP BY d.{value}, d.id
      UNION ALL
      SELECT {value}, (1, MIN(arrival)), COUNT(*), SUM(sale) FROM arrivals GROUP BY {value})
GROUP BY spelling IS NULL, lower(trim(nfc_normalize(spelling)))"""


MERGED_MEMBERS_SQL = "WITH " + TYPED_LINES_SQL + f""",
arrivals AS (SELECT v.*, ROW_NUMBER() OVER (ORDER BY b.batch_id IS NULL, b.landed_at, v.batch_id, v.position) AS arrival
             FROM valid v LEFT JOIN feed_batches b USING (batch_id)),
merged AS ({_merged_sql("country")} UNION ALL {_merged_sql("product")})
SELECT dimension, CASE WHEN NOT missing THEN text END AS member, n_spellings, CAST(n_facts AS BIGINT) AS n_facts,
       CAST(total_sale AS BIGINT) AS total_sale FROM merged
"""
