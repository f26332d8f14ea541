"""Analytics over the stored star: yearly and cross totals, shares, changes,
rankings, running and moving figures, coverage, gaps, outliers and trends.

As in the reports, facts are aggregated on their keys before the small
dimensions are joined; windows run over those aggregates, whose size is
bounded by the number of distinct members, never by the number of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrostar.operators.joins import broadcast_if_bounded
from petrostar.operators.ranking import top_k_per_group
from petrostar.plans.reports import (
    PRODUCT_TOTALS_SQL,
    _total,
    countries,
    product_totals,
    products,
    years,
)
from petrostar.sources.star import Star

# ---------------------------------------------------------------- cross totals


def _by_member_year(star: Star, member_key: str, member_dim: DataFrame, member_name: str) -> DataFrame:
    """Totals per (member id, calendar year); two year ids holding one year
    merge, a NULL year is its own group."""
    per = _total(star.sales, [member_key, "year_id"])
    df = per.join(member_dim, member_key).join(years(star), "year_id")
    return df.groupBy(member_key, member_name, "year").agg(
        F.sum("total_sale").alias("total_sale"), F.sum("n_facts").alias("n_facts"))


def product_year_totals(star: Star) -> DataFrame:
    return _by_member_year(star, "product_id", products(star), "product").select(
        "product_id", "product", "year", "total_sale", "n_facts")


PRODUCT_YEAR_TOTALS_SQL = """
SELECT p.id AS product_id, p.product, y.year, CAST(SUM(f.sale) AS BIGINT) AS total_sale, COUNT(*) AS n_facts
FROM fact_sale f JOIN dim_product p ON f.product_id = p.id JOIN dim_year y ON f.year_id = y.id
GROUP BY 1, 2, 3
"""


def country_year_totals(star: Star) -> DataFrame:
    return _by_member_year(star, "country_id", countries(star), "country").select(
        "country_id", "country", "year", "total_sale")


COUNTRY_YEAR_TOTALS_SQL = """
SELECT c.id AS country_id, c.country, y.year, CAST(SUM(f.sale) AS BIGINT) AS total_sale
FROM fact_sale f JOIN dim_country c ON f.country_id = c.id JOIN dim_year y ON f.year_id = y.id
GROUP BY 1, 2, 3
"""


def country_product_totals(star: Star) -> DataFrame:
    per = _total(star.sales, ["country_id", "product_id"])
    return per.join(countries(star), "country_id").join(products(star), "product_id").select(
        "country_id", "country", "product_id", "product", "total_sale", "n_facts")


COUNTRY_PRODUCT_TOTALS_SQL = """
SELECT c.id AS country_id, c.country, p.id AS product_id, p.product,
       CAST(SUM(f.sale) AS BIGINT) AS total_sale, COUNT(*) AS n_facts
FROM fact_sale f JOIN dim_country c ON f.country_id = c.id JOIN dim_product p ON f.product_id = p.id
GROUP BY 1, 2, 3, 4
"""

# ---------------------------------------------------------------- shares


def _share(total: str, over: Window) -> F.Column:
    denom = F.sum(F.col(total)).over(over)
    return F.when(denom != 0, F.col(total) / denom)


def product_share(star: Star) -> DataFrame:
    """Each product's share of the sum of all products' totals.

    The window spans the product totals only: one row per product.
    """
    return product_totals(star).withColumn("share", _share("total_sale", Window.partitionBy()))


PRODUCT_SHARE_SQL = f"""
SELECT product_id, product, total_sale,
       CASE WHEN SUM(total_sale) OVER () <> 0 THEN total_sale / SUM(total_sale) OVER () END AS share
FROM ({PRODUCT_TOTALS_SQL}) t
"""


def country_share_within_product(star: Star) -> DataFrame:
    totals = country_product_totals(star)
    return totals.select("country_id", "product_id", "total_sale",
                         _share("total_sale", Window.partitionBy("product_id")).alias("share"))


COUNTRY_SHARE_WITHIN_PRODUCT_SQL = f"""
SELECT country_id, product_id, total_sale,
       CASE WHEN SUM(total_sale) OVER (PARTITION BY product_id) <> 0
            THEN total_sale / SUM(total_sale) OVER (PARTITION BY product_id) END AS share
FROM ({COUNTRY_PRODUCT_TOTALS_SQL}) t
"""


def country_concentration(star: Star) -> DataFrame:
    """Sum of squared country shares per product (Herfindahl index)."""
    shares = country_share_within_product(star)
    return shares.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"))


COUNTRY_CONCENTRATION_SQL = f"""
SELECT product_id, COUNT(*) AS n_countries, SUM(share * share) AS hhi
FROM ({COUNTRY_SHARE_WITHIN_PRODUCT_SQL}) s GROUP BY product_id
"""

# ---------------------------------------------------------------- changes


def _yoy(totals: DataFrame, member_key: str) -> DataFrame:
    """Change against the same member's total of the previous calendar year;
    a missing previous year gives NULL (gaps are not skipped)."""
    w = Window.partitionBy(member_key).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total_sale").over(w)
    df = totals.where(F.col("year").isNotNull())
    return (df.withColumn("prev_total", F.when(prev_year == F.col("year") - 1, prev_total))
            .withColumn("change", F.col("total_sale") - F.col("prev_total"))
            .select(member_key, "year", "total_sale", "prev_total", "change"))


def product_yoy_change(star: Star) -> DataFrame:
    return _yoy(product_year_totals(star), "product_id")


def country_yoy_change(star: Star) -> DataFrame:
    return _yoy(country_year_totals(star), "country_id")


def _yoy_sql(totals_sql: str, key: str) -> str:
    return f"""
WITH t AS (SELECT {key}, year, total_sale FROM ({totals_sql}) x WHERE year IS NOT NULL)
SELECT a.{key}, a.year, a.total_sale, b.total_sale AS prev_total, a.total_sale - b.total_sale AS change
FROM t a LEFT JOIN t b ON a.{key} = b.{key} AND b.year = a.year - 1
"""


PRODUCT_YOY_CHANGE_SQL = _yoy_sql(PRODUCT_YEAR_TOTALS_SQL, "product_id")
COUNTRY_YOY_CHANGE_SQL = _yoy_sql(COUNTRY_YEAR_TOTALS_SQL, "country_id")

# ---------------------------------------------------------------- rankings


def top_countries_per_product(star: Star, k: int = 3) -> DataFrame:
    totals = country_product_totals(star)
    return top_k_per_group(totals, "product_id", k, "total_sale", "country", "country_id").select(
        "product_id", "rank", "country_id", "country", "total_sale")


TOP_COUNTRIES_PER_PRODUCT_SQL = f"""
SELECT product_id, rank, country_id, country, total_sale FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id
             ORDER BY total_sale DESC, country ASC NULLS FIRST, country_id) AS INT) AS rank
  FROM ({COUNTRY_PRODUCT_TOTALS_SQL}) t WHERE total_sale IS NOT NULL) r
WHERE rank <= 3
"""


def country_rank_per_year(star: Star) -> DataFrame:
    totals = country_year_totals(star).where(F.col("year").isNotNull())
    return top_k_per_group(totals, "year", None, "total_sale", "country", "country_id").select(
        "year", "rank", "country_id", "country", "total_sale")


COUNTRY_RANK_PER_YEAR_SQL = f"""
SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year
             ORDER BY total_sale DESC, country ASC NULLS FIRST, country_id) AS INT) AS rank,
       country_id, country, total_sale
FROM ({COUNTRY_YEAR_TOTALS_SQL}) t WHERE year IS NOT NULL AND total_sale IS NOT NULL
"""

# ---------------------------------------------------------------- running figures


def product_cumulative_totals(star: Star) -> DataFrame:
    totals = product_year_totals(star).where(F.col("year").isNotNull())
    w = (Window.partitionBy("product_id").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select("product_id", "year", "total_sale",
                         F.sum("total_sale").over(w).alias("cumulative_sale"))


PRODUCT_CUMULATIVE_TOTALS_SQL = f"""
SELECT product_id, year, total_sale,
       SUM(total_sale) OVER (PARTITION BY product_id ORDER BY year
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sale
FROM ({PRODUCT_YEAR_TOTALS_SQL}) t WHERE year IS NOT NULL
"""


def product_moving_average_3y(star: Star) -> DataFrame:
    """Mean of the product's totals over the years year-2..year that have
    sales; missing years are absent, not zero."""
    totals = product_year_totals(star).where(F.col("year").isNotNull() & F.col("total_sale").isNotNull())
    w = Window.partitionBy("product_id").orderBy("year").rangeBetween(-2, 0)
    return totals.select("product_id", "year", F.avg("total_sale").over(w).alias("avg_3y"),
                         F.count(F.lit(1)).over(w).cast("int").alias("n_years"))


PRODUCT_MOVING_AVERAGE_3Y_SQL = f"""
SELECT product_id, year,
       AVG(total_sale) OVER (PARTITION BY product_id ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3y,
       CAST(COUNT(*) OVER (PARTITION BY product_id ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS INT) AS n_years
FROM ({PRODUCT_YEAR_TOTALS_SQL}) t WHERE year IS NOT NULL AND total_sale IS NOT NULL
"""

# ---------------------------------------------------------------- sale profile


def nonpositive_sales_summary(star: Star) -> DataFrame:
    sale = F.col("sale")
    per = star.sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.when(sale > 0, True)).alias("n_positive"),
        F.count(F.when(sale == 0, True)).alias("n_zero"),
        F.count(F.when(sale < 0, True)).alias("n_negative"),
        F.count(F.when(sale.isNull(), True)).alias("n_null"))
    return per.join(products(star), "product_id").select(
        "product_id", "product", "n_positive", "n_zero", "n_negative", "n_null")


NONPOSITIVE_SALES_SUMMARY_SQL = """
SELECT p.id AS product_id, p.product,
       COUNT(*) FILTER (WHERE f.sale > 0) AS n_positive, COUNT(*) FILTER (WHERE f.sale = 0) AS n_zero,
       COUNT(*) FILTER (WHERE f.sale < 0) AS n_negative, COUNT(*) FILTER (WHERE f.sale IS NULL) AS n_null
FROM fact_sale f JOIN dim_product p ON f.product_id = p.id GROUP BY 1, 2
"""


def sale_outliers(star: Star, n_sigma: float = 3.0) -> DataFrame:
    """Facts more than n_sigma population standard deviations from their
    product's mean sale.  The per-product statistics hold one row per
    product and are broadcast back to the facts once a count bounds them."""
    facts = (star.sales.where(F.col("sale").isNotNull())
             .join(products(star).select("product_id"), "product_id", "left_semi"))
    stats = facts.groupBy("product_id").agg(F.avg("sale").alias("_mean"),
                                           F.stddev_pop("sale").alias("_sd"))
    j = facts.join(broadcast_if_bounded(stats), "product_id")
    dev = F.col("sale") - F.col("_mean")
    return (j.where((F.col("_sd") > 0) & (F.abs(dev) > F.lit(n_sigma) * F.col("_sd")))
            .select("id", "product_id", "sale", (dev / F.col("_sd")).alias("z")))


SALE_OUTLIERS_SQL = """
WITH f AS (SELECT f.* FROM fact_sale f JOIN dim_product p ON f.product_id = p.id WHERE f.sale IS NOT NULL),
s AS (SELECT product_id, AVG(sale) AS m, STDDEV_POP(sale) AS sd FROM f GROUP BY product_id)
SELECT f.id, f.product_id, f.sale, (f.sale - s.m) / s.sd AS z
FROM f JOIN s USING (product_id) WHERE s.sd > 0 AND ABS(f.sale - s.m) > 3 * s.sd
"""

# ---------------------------------------------------------------- coverage


def _country_product_years(star: Star) -> DataFrame:
    keys = (star.sales.where(F.col("country_id").isNotNull() & F.col("year_id").isNotNull())
            .select("country_id", "product_id", "year_id").distinct())
    return keys.join(countries(star), "country_id").join(years(star), "year_id").where(
        F.col("year").isNotNull())


def year_coverage_per_country(star: Star) -> DataFrame:
    df = _country_product_years(star)
    return df.groupBy("country_id", "country").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("year").alias("n_years"))


YEAR_COVERAGE_PER_COUNTRY_SQL = """
SELECT c.id AS country_id, c.country, MIN(y.year) AS first_year, MAX(y.year) AS last_year,
       COUNT(DISTINCT y.year) AS n_years
FROM fact_sale f JOIN dim_country c ON f.country_id = c.id JOIN dim_year y ON f.year_id = y.id
WHERE y.year IS NOT NULL GROUP BY 1, 2
"""


def missing_years_per_country_product(star: Star) -> DataFrame:
    """Years strictly between a pair's first and last year without a fact.

    Candidate years come from each pair's own year span, so the expansion is
    bounded by the calendar range of the data, not by the number of facts.
    """
    df = (_country_product_years(star).join(products(star).select("product_id"), "product_id")
          .select("country_id", "product_id", "year").distinct())
    spans = df.groupBy("country_id", "product_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    candidates = (spans.where(F.col("_hi") - F.col("_lo") >= 2)
                  .select("country_id", "product_id",
                          F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("year")))
    return candidates.join(df, ["country_id", "product_id", "year"], "left_anti")


MISSING_YEARS_PER_COUNTRY_PRODUCT_SQL = """
WITH d AS (SELECT DISTINCT f.country_id, f.product_id, y.year
           FROM fact_sale f JOIN dim_country c ON f.country_id = c.id JOIN dim_product p ON f.product_id = p.id
           JOIN dim_year y ON f.year_id = y.id WHERE y.year IS NOT NULL),
s AS (SELECT country_id, product_id, MIN(year) lo, MAX(year) hi FROM d GROUP BY 1, 2),
c AS (SELECT country_id, product_id, UNNEST(generate_series(lo + 1, hi - 1)) AS year FROM s WHERE hi - lo >= 2)
SELECT c.country_id, c.product_id, c.year FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.country_id = c.country_id AND d.product_id = c.product_id AND d.year = c.year)
"""

# ---------------------------------------------------------------- trends


def _trend(totals: DataFrame, member_key: str) -> DataFrame:
    """Least-squares line per member over its (year, total) points.

    The sums n, sum(x), sum(y), sum(xy), sum(x^2) are exact decimals, so the
    slope is the correctly rounded ratio of two exact integers; the forecast
    is taken around the mean year, which avoids cancelling two large terms.
    The points are already one per member and year.
    """
    pts = totals.where(F.col("year").isNotNull() & F.col("total_sale").isNotNull())
    x = F.col("year").cast("decimal(38,0)")
    y = F.col("total_sale").cast("decimal(38,0)")
    sums = pts.groupBy(member_key).agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * y).alias("_sxy"), F.sum(x * x).alias("_sxx"),
        (F.max("year") + 1).alias("forecast_year"))
    n, sx, sy = F.col("_n"), F.col("_sx"), F.col("_sy")
    num = (n * F.col("_sxy") - sx * sy).cast("double")
    den = (n * F.col("_sxx") - sx * sx).cast("double")
    fit = sums.where(F.col("_n") >= 2).withColumn("slope", num / den)
    mean_x = sx.cast("double") / n.cast("double")
    mean_y = sy.cast("double") / n.cast("double")
    return fit.select(
        member_key, "slope",
        (mean_y - F.col("slope") * mean_x).alias("intercept"),
        "forecast_year",
        (mean_y + F.col("slope") * (F.col("forecast_year").cast("double") - mean_x)).alias("forecast"))


def product_trend_forecast(star: Star) -> DataFrame:
    return _trend(product_year_totals(star), "product_id")


def country_trend_forecast(star: Star) -> DataFrame:
    return _trend(country_year_totals(star), "country_id")


def _trend_sql(totals_sql: str, key: str) -> str:
    return f"""
WITH t AS (SELECT {key}, CAST(year AS HUGEINT) x, CAST(total_sale AS HUGEINT) y, year
           FROM ({totals_sql}) q WHERE year IS NOT NULL AND total_sale IS NOT NULL),
s AS (SELECT {key}, CAST(COUNT(*) AS HUGEINT) n, SUM(x) sx, SUM(y) sy, SUM(x * y) sxy, SUM(x * x) sxx,
             MAX(year) + 1 AS forecast_year FROM t GROUP BY {key}),
f AS (SELECT *, CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) AS slope,
             CAST(sx AS DOUBLE) / CAST(n AS DOUBLE) AS mx, CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) AS my
      FROM s WHERE n >= 2)
SELECT {key}, slope, my - slope * mx AS intercept, forecast_year,
       my + slope * (CAST(forecast_year AS DOUBLE) - mx) AS forecast FROM f
"""


PRODUCT_TREND_FORECAST_SQL = _trend_sql(PRODUCT_YEAR_TOTALS_SQL, "product_id")
COUNTRY_TREND_FORECAST_SQL = _trend_sql(COUNTRY_YEAR_TOTALS_SQL, "country_id")


# ---------------------------------------------------------------- clusters

def country_clusters_by_product_mix(star: Star, k: int = 4) -> DataFrame:
    """Group countries whose positive sales split across products alike.

    Each country's profile is its share of positive sales per product; the
    countries are clustered with k-means, and each row also names the
    country's largest product.
    """
    from petrostar.operators.clustering import kmeans_clusters, share_profiles
    pos = (star.sales.where((F.col("sale") > 0) & F.col("country_id").isNotNull()
                            & F.col("product_id").isNotNull())
           .groupBy("country_id", "product_id").agg(F.sum("sale").alias("positive_sale"))
           .join(countries(star).select("country_id"), "country_id", "left_semi")
           .join(products(star).select("product_id"), "product_id", "left_semi"))
    product_ids = [r.product_id for r in products(star).select("product_id").distinct()
                   .orderBy("product_id").toLocalIterator()]
    profiles = share_profiles(pos, "country_id", "product_id", "positive_sale", product_ids)
    n = profiles.count()
    if n == 0:
        return star.sales.sparkSession.createDataFrame(
            [], "country_id BIGINT, country STRING, cluster INT, main_product STRING")
    clusters = kmeans_clusters(profiles, "country_id", min(k, n))
    w = Window.partitionBy("country_id").orderBy(F.col("positive_sale").desc(), F.col("product_id"))
    main = (pos.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .join(products(star), "product_id").select("country_id", F.col("product").alias("main_product")))
    return (clusters.join(countries(star), "country_id").join(main, "country_id", "left")
            .select("country_id", "country", "cluster", "main_product"))
