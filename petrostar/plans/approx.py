"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Each runs as one aggregation with mergeable partial states (HyperLogLog++
sketches and quantile summaries), so the shuffle carries one small sketch per
group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrostar.operators.typed import only_valid, parse_lines
from petrostar.plans.reports import countries, products
from petrostar.sources.star import Star

# Relative standard deviation of the distinct-count sketch; 5% error bounds
# sit several deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _product_facts(star: Star) -> DataFrame:
    return star.sales.join(products(star).select("product_id"), "product_id", "left_semi")


def approx_distinct_countries_per_product(star: Star) -> DataFrame:
    return _product_facts(star).groupBy("product_id").agg(
        F.approx_count_distinct("country_id", DISTINCT_RSD).cast("bigint").alias("n_countries"))


def approx_median_sale_per_product(star: Star) -> DataFrame:
    facts = _product_facts(star).where(F.col("sale").isNotNull())
    return facts.groupBy("product_id").agg(
        F.percentile_approx("sale", 0.5, QUANTILE_ACCURACY).alias("median_sale"))


def approx_sale_percentiles_per_product(star: Star) -> DataFrame:
    facts = _product_facts(star).where(F.col("sale").isNotNull())
    q = F.percentile_approx("sale", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return facts.groupBy("product_id").agg(q.alias("_q")).select(
        "product_id", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def heavy_hitter_countries(star: Star, min_share: float = 0.05) -> DataFrame:
    """Countries holding at least ``min_share`` of the joined fact records.

    Counting per country is itself a tiny mergeable aggregate (one counter
    per country and partition), so the shares are exact; the threshold is
    applied to exact shares.
    """
    facts = star.sales.join(countries(star).select("country_id"), "country_id", "left_semi")
    per = facts.groupBy("country_id").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return (per.withColumn("est_share", F.col("_n") / total)
            .where(F.col("est_share") >= min_share).select("country_id", "est_share"))


def approx_distinct_feed_members(lines: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL countries, products and years of the
    feed's valid records, from one pass with three sketches.

    Landing repeats cannot change a distinct count, so lines are not
    deduplicated first and the pass needs no shuffle of the lines.
    """
    rec = only_valid(parse_lines(lines))
    counts = rec.agg(*[F.approx_count_distinct(c, DISTINCT_RSD).cast("bigint").alias(c)
                       for c in ("country", "product", "year")])
    return counts.selectExpr(
        "stack(3, 'country', country, 'product', product, 'year', year) AS (dimension, n_members)")
