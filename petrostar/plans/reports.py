"""The reports over the stored star.

Facts are aggregated on their foreign keys before any dimension is joined:
the shuffle carries only partial sums (one row per key and partition), and
the join meets two small tables, whatever the dimension sizes.  Each report
joins only the dimensions it names, so a fact with a broken key is dropped
only from the reports that need that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrostar.functions.periods import fixed_period, open_period
from petrostar.operators.ranking import top_k
from petrostar.sources.star import Star


def countries(star: Star) -> DataFrame:
    return star.countries.select(F.col("id").alias("country_id"), "country")


def products(star: Star) -> DataFrame:
    return star.products.select(F.col("id").alias("product_id"), "product")


def years(star: Star) -> DataFrame:
    return star.years.select(F.col("id").alias("year_id"), "year")


def _total(sales: DataFrame, keys: list[str]) -> DataFrame:
    facts = sales
    for k in keys:
        facts = facts.where(F.col(k).isNotNull())
    return facts.groupBy(*keys).agg(F.sum("sale").alias("total_sale"),
                                    F.count(F.lit(1)).alias("n_facts"))


# ---------------------------------------------------------------- totals

def product_totals(star: Star) -> DataFrame:
    """Total sale per product id, the first report.  Zero and negative sales
    count; a sum beyond 64 bits raises (ANSI arithmetic)."""
    per = _total(star.sales, ["product_id"])
    return per.join(products(star), "product_id").select("product_id", "product", "total_sale")


PRODUCT_TOTALS_SQL = """
SELECT p.id AS product_id, p.product, CAST(SUM(f.sale) AS BIGINT) AS total_sale
FROM fact_sale f JOIN dim_product p ON f.product_id = p.id
GROUP BY p.id, p.product
"""


def country_totals(star: Star) -> DataFrame:
    """Total sale per country id, the basis of the country rankings."""
    per = _total(star.sales, ["country_id"])
    return per.join(countries(star), "country_id").select("country_id", "country", "total_sale")


COUNTRY_TOTALS_SQL = """
SELECT c.id AS country_id, c.country, CAST(SUM(f.sale) AS BIGINT) AS total_sale
FROM fact_sale f JOIN dim_country c ON f.country_id = c.id
GROUP BY c.id, c.country
"""

# ---------------------------------------------------------------- rankings

RANK_K = 3


def top_countries(star: Star, k: int = RANK_K) -> DataFrame:
    """The k countries with the highest total; ties by name, then id."""
    return top_k(country_totals(star), k, "total_sale", "country", "country_id", True).select(
        "rank", "country_id", "country", "total_sale")


def bottom_countries(star: Star, k: int = RANK_K) -> DataFrame:
    """The k countries with the lowest total; ties by name, then id."""
    return top_k(country_totals(star), k, "total_sale", "country", "country_id", False).select(
        "rank", "country_id", "country", "total_sale")


def country_extremes(star: Star, k: int = RANK_K) -> DataFrame:
    """Highest and lowest k countries in one result, the second report.

    Both ends come from one country-totals plan; Spark reuses its exchange.
    """
    totals = country_totals(star)
    top = top_k(totals, k, "total_sale", "country", "country_id", True)
    bottom = top_k(totals, k, "total_sale", "country", "country_id", False)
    cols = ["side", "rank", "country_id", "country", "total_sale"]
    return (top.withColumn("side", F.lit("top")).select(*cols)
            .unionByName(bottom.withColumn("side", F.lit("bottom")).select(*cols)))


_RANKED_COUNTRIES_SQL = """
WITH t AS ({totals}), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_sale DESC, country ASC NULLS FIRST, country_id) AS INT) AS top_rank,
            CAST(ROW_NUMBER() OVER (ORDER BY total_sale ASC, country ASC NULLS FIRST, country_id) AS INT) AS bottom_rank
  FROM t WHERE total_sale IS NOT NULL)
"""

TOP_COUNTRIES_SQL = _RANKED_COUNTRIES_SQL.format(totals=COUNTRY_TOTALS_SQL) + """
SELECT top_rank AS rank, country_id, country, total_sale FROM r WHERE top_rank <= 3
"""

BOTTOM_COUNTRIES_SQL = _RANKED_COUNTRIES_SQL.format(totals=COUNTRY_TOTALS_SQL) + """
SELECT bottom_rank AS rank, country_id, country, total_sale FROM r WHERE bottom_rank <= 3
"""

COUNTRY_EXTREMES_SQL = _RANKED_COUNTRIES_SQL.format(totals=COUNTRY_TOTALS_SQL) + """
SELECT 'top' AS side, top_rank AS rank, country_id, country, total_sale FROM r WHERE top_rank <= 3
UNION ALL
SELECT 'bottom' AS side, bottom_rank AS rank, country_id, country, total_sale FROM r WHERE bottom_rank <= 3
"""

# ---------------------------------------------------------------- periods


def _positive_by_product_year(star: Star) -> DataFrame:
    """Per (product id, year id): sum (as double, like a SQL average) and
    count of positive sales, joined to the product and year values."""
    pos = (star.sales.where((F.col("sale") > 0) & F.col("product_id").isNotNull()
                            & F.col("year_id").isNotNull())
           .groupBy("product_id", "year_id")
           .agg(F.sum(F.col("sale").cast("double")).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    return pos.join(products(star), "product_id").join(years(star), "year_id")


def _average(df: DataFrame, period_col: str) -> DataFrame:
    return df.groupBy("product_id", "product", period_col).agg(
        (F.sum("_sum") / F.sum("_n")).alias("average_sale"))


def period_averages(star: Star) -> DataFrame:
    """Mean positive sale per product and open-ended period, the third report.

    The mean is per fact, unrounded; a product without a positive sale in a
    period has no row there.
    """
    df = _positive_by_product_year(star).withColumn("year_interval", open_period("year"))
    return _average(df, "year_interval").select("product_id", "product", "year_interval",
                                                "average_sale")


PERIOD_AVERAGES_SQL = """
SELECT p.id AS product_id, p.product,
       CASE WHEN y.year <= 2010 THEN '2007-2010' ELSE '2011-2014' END AS year_interval,
       AVG(f.sale) AS average_sale
FROM fact_sale f JOIN dim_product p ON f.product_id = p.id JOIN dim_year y ON f.year_id = y.id
WHERE f.sale > 0
GROUP BY 1, 2, 3
"""


def period_averages_ordered(star: Star) -> DataFrame:
    """The third report with its print order as ``position``: product name
    (NULL first, binary order), period, product id.

    The result has at most two rows per product, so numbering it with one
    ordered window is cheap.
    """
    from pyspark.sql import Window
    avgs = period_averages(star)
    w = Window.orderBy(F.col("product").asc_nulls_first(), F.col("year_interval").asc(),
                       F.col("product_id").asc())
    return avgs.withColumn("position", F.row_number().over(w)).select(
        "position", "product_id", "product", "year_interval", "average_sale")


PERIOD_AVERAGES_ORDERED_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product ASC NULLS FIRST, year_interval, product_id) AS INT) AS position,
       product_id, product, year_interval, average_sale
FROM ({PERIOD_AVERAGES_SQL}) a
"""


def period_buckets(star: Star) -> DataFrame:
    """Each stored year with its open-ended and its fixed 4-year period."""
    return star.years.select("id", "year", open_period("year").alias("year_interval"),
                             fixed_period("year").alias("fixed_interval"))


PERIOD_BUCKETS_SQL = """
SELECT id, year,
       CASE WHEN year <= 2010 THEN '2007-2010' ELSE '2011-2014' END AS year_interval,
       CAST(year - ((year - 2007) % 4 + 4) % 4 AS VARCHAR) || '-' ||
       CAST(year - ((year - 2007) % 4 + 4) % 4 + 3 AS VARCHAR) AS fixed_interval
FROM dim_year
"""


def period_averages_fixed_width(star: Star) -> DataFrame:
    """Mean positive sale per product over true 4-year periods from 2007.
    Facts with a NULL year are left out."""
    df = (_positive_by_product_year(star).where(F.col("year").isNotNull())
          .withColumn("period", fixed_period("year")))
    return _average(df, "period").select("product_id", "product", "period", "average_sale")


PERIOD_AVERAGES_FIXED_WIDTH_SQL = """
SELECT p.id AS product_id, p.product,
       CAST(y.year - ((y.year - 2007) % 4 + 4) % 4 AS VARCHAR) || '-' ||
       CAST(y.year - ((y.year - 2007) % 4 + 4) % 4 + 3 AS VARCHAR) AS period,
       AVG(f.sale) AS average_sale
FROM fact_sale f JOIN dim_product p ON f.product_id = p.id JOIN dim_year y ON f.year_id = y.id
WHERE f.sale > 0 AND y.year IS NOT NULL
GROUP BY 1, 2, 3
"""


def period_totals(star: Star) -> DataFrame:
    """Total sale and fact count per product and open-ended period, all
    sales counted."""
    per = _total(star.sales, ["product_id", "year_id"])
    df = (per.join(products(star), "product_id").join(years(star), "year_id")
          .withColumn("year_interval", open_period("year")))
    return df.groupBy("product_id", "product", "year_interval").agg(
        F.sum("total_sale").alias("total_sale"), F.sum("n_facts").alias("n_facts"))


PERIOD_TOTALS_SQL = """
SELECT p.id AS product_id, p.product,
       CASE WHEN y.year <= 2010 THEN '2007-2010' ELSE '2011-2014' END AS year_interval,
       CAST(SUM(f.sale) AS BIGINT) AS total_sale, COUNT(*) AS n_facts
FROM fact_sale f JOIN dim_product p ON f.product_id = p.id JOIN dim_year y ON f.year_id = y.id
GROUP BY 1, 2, 3
"""


def product_period_pivot(star: Star) -> DataFrame:
    """One row per product with its total in each of the two periods."""
    from petrostar.functions.periods import EARLY_PERIOD, LATE_PERIOD
    totals = period_totals(star)
    return totals.groupBy("product_id", "product").agg(
        F.max(F.when(F.col("year_interval") == EARLY_PERIOD, F.col("total_sale"))).alias("total_2007_2010"),
        F.max(F.when(F.col("year_interval") == LATE_PERIOD, F.col("total_sale"))).alias("total_2011_2014"))


PRODUCT_PERIOD_PIVOT_SQL = f"""
SELECT product_id, product,
       MAX(CASE WHEN year_interval = '2007-2010' THEN total_sale END) AS total_2007_2010,
       MAX(CASE WHEN year_interval = '2011-2014' THEN total_sale END) AS total_2011_2014
FROM ({PERIOD_TOTALS_SQL}) t GROUP BY product_id, product
"""
