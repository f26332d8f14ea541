"""Integrity of the stored star: orphan and missing foreign keys and member
values stored under more than one id.

The star's declared keys are not enforced by Parquet, so these checks find
the facts that reports drop silently and the damaged members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrostar.operators.dimensions import DIMENSIONS
from petrostar.operators.joins import broadcast_if_bounded
from petrostar.sources.star import Star


def _dim_tables(star: Star) -> dict[str, DataFrame]:
    return {"country": star.countries, "product": star.products, "year": star.years}


def flag_broken_keys(star: Star, sales: DataFrame | None = None) -> DataFrame:
    """Facts with ``<dim>_null`` and ``<dim>_orphan`` flags per dimension.

    Each dimension contributes its distinct ids only; they are broadcast
    once a count bounds their size, so facts are not shuffled on their keys.
    """
    out = star.sales if sales is None else sales
    dims = _dim_tables(star)
    for dim in DIMENSIONS:
        ids = broadcast_if_bounded(
            dims[dim.name].select(F.col("id").alias("_id")).distinct().withColumn("_hit", F.lit(True)))
        out = (out.join(ids, out[dim.key] == ids["_id"], "left")
               .withColumn(f"{dim.name}_null", F.col(dim.key).isNull())
               .withColumn(f"{dim.name}_orphan", F.col(dim.key).isNotNull() & F.col("_hit").isNull())
               .drop("_id", "_hit"))
    return out


def integrity_audit(star: Star) -> DataFrame:
    """Nine counts, zero when clean: orphan keys, NULL keys and duplicated
    member values per dimension.

    Facts are first reduced to one row per distinct key triple with its fact
    count, so the key checks run on that small table.
    """
    keys = star.sales.groupBy("country_id", "product_id", "year_id").agg(
        F.count(F.lit(1)).alias("_n"))
    flagged = flag_broken_keys(star, keys)
    checks = []
    for dim in DIMENSIONS:
        checks.append((f"{dim.name}_orphans", F.col(f"{dim.name}_orphan")))
        checks.append((f"{dim.name}_null_keys", F.col(f"{dim.name}_null")))
    fact_counts = flagged.agg(*[
        F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint").alias(name)
        for name, cond in checks])
    stack = ", ".join(f"'{name}', {name}" for name, _ in checks)
    fact_rows = fact_counts.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, n_violations)")
    dup_names = {"country": "country_duplicate_names", "product": "product_duplicate_names",
                 "year": "year_duplicate_values"}
    dims = _dim_tables(star)
    dup_rows = None
    for dim in DIMENSIONS:
        held = dims[dim.name].groupBy(dim.value).agg(F.countDistinct("id").alias("_ids"))
        row = held.agg(F.count(F.when(F.col("_ids") >= 2, True)).alias("n_violations")).select(
            F.lit(dup_names[dim.name]).alias("check_name"), "n_violations")
        dup_rows = row if dup_rows is None else dup_rows.unionByName(row)
    return fact_rows.unionByName(dup_rows)


INTEGRITY_AUDIT_SQL = """
SELECT 'country_orphans' AS check_name, COUNT(*) AS n_violations FROM fact_sale f
  WHERE f.country_id IS NOT NULL AND f.country_id NOT IN (SELECT id FROM dim_country)
UNION ALL SELECT 'product_orphans', COUNT(*) FROM fact_sale f
  WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT id FROM dim_product)
UNION ALL SELECT 'year_orphans', COUNT(*) FROM fact_sale f
  WHERE f.year_id IS NOT NULL AND f.year_id NOT IN (SELECT id FROM dim_year)
UNION ALL SELECT 'country_null_keys', COUNT(*) FROM fact_sale WHERE country_id IS NULL
UNION ALL SELECT 'product_null_keys', COUNT(*) FROM fact_sale WHERE product_id IS NULL
UNION ALL SELECT 'year_null_keys', COUNT(*) FROM fact_sale WHERE year_id IS NULL
UNION ALL SELECT 'country_duplicate_names', COUNT(*) FROM
  (SELECT country FROM dim_country GROUP BY country HAVING COUNT(DISTINCT id) >= 2)
UNION ALL SELECT 'product_duplicate_names', COUNT(*) FROM
  (SELECT product FROM dim_product GROUP BY product HAVING COUNT(DISTINCT id) >= 2)
UNION ALL SELECT 'year_duplicate_values', COUNT(*) FROM
  (SELECT year FROM dim_year GROUP BY year HAVING COUNT(DISTINCT id) >= 2)
"""


def orphan_facts(star: Star) -> DataFrame:
    """Facts some report drops: a NULL or dangling country, product or year key."""
    flagged = flag_broken_keys(star)
    broken = {d.name: F.col(f"{d.name}_null") | F.col(f"{d.name}_orphan") for d in DIMENSIONS}
    return (flagged.select("id", *[broken[d.name].alias(f"{d.name}_broken") for d in DIMENSIONS], "sale")
            .where(F.col("country_broken") | F.col("product_broken") | F.col("year_broken")))


ORPHAN_FACTS_SQL = """
SELECT * FROM (
  SELECT f.id,
         (f.country_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_country d WHERE d.id = f.country_id)) AS country_broken,
         (f.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.id = f.product_id)) AS product_broken,
         (f.year_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_year d WHERE d.id = f.year_id)) AS year_broken,
         f.sale
  FROM fact_sale f) t
WHERE country_broken OR product_broken OR year_broken
"""


def duplicate_dimension_members(star: Star) -> DataFrame:
    """Each member value stored under two or more ids, per dimension."""
    dims = _dim_tables(star)
    out = None
    for dim in DIMENSIONS:
        df = (dims[dim.name].groupBy(dim.value)
              .agg(F.countDistinct("id").alias("n_ids"), F.min("id").alias("min_id"),
                   F.max("id").alias("max_id"))
              .where(F.col("n_ids") >= 2)
              .select(F.lit(dim.name).alias("dimension"), F.col(dim.value).cast("string").alias("member"),
                      "n_ids", "min_id", "max_id"))
        out = df if out is None else out.unionByName(df)
    return out


DUPLICATE_DIMENSION_MEMBERS_SQL = """
SELECT 'country' AS dimension, country AS member, COUNT(DISTINCT id) AS n_ids, MIN(id) AS min_id, MAX(id) AS max_id
FROM dim_country GROUP BY country HAVING COUNT(DISTINCT id) >= 2
UNION ALL
SELECT 'product', product, COUNT(DISTINCT id), MIN(id), MAX(id) FROM dim_product GROUP BY product HAVING COUNT(DISTINCT id) >= 2
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), COUNT(DISTINCT id), MIN(id), MAX(id) FROM dim_year GROUP BY year HAVING COUNT(DISTINCT id) >= 2
"""
