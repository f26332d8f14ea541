"""The star under table names, for users who query and browse by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrostar.sources.star import STAR_SCHEMAS, Star

SALES_VIEW = "sales"

WIDE_SALES_SQL = """
SELECT f.id, f.country_id, c.country, f.product_id, p.product, f.year_id, y.year, f.sale
FROM {0}fact_sale f
LEFT JOIN {0}dim_country c ON f.country_id = c.id
LEFT JOIN {0}dim_product p ON f.product_id = p.id
LEFT JOIN {0}dim_year y ON f.year_id = y.id
"""


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the four star tables in ``database`` where they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in STAR_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({schema}) USING parquet")


def publish_star(spark: SparkSession, star: Star, database: str) -> DataFrame:
    """Publish ``star`` as four tables of ``database`` and the view ``sales``,
    which has every fact with its members' values; return the view.

    Tables that exist stay as they are, with whatever was added to them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in star.tables().items():
        df.write.mode("ignore").saveAsTable(f"`{database}`.{name}")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{SALES_VIEW} AS {WIDE_SALES_SQL.format(f'`{database}`.')}")
    return spark.table(f"`{database}`.{SALES_VIEW}")


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name`` and ``n_rows`` of the four tables of ``database``."""
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows FROM `{database}`.{name}"
                                        for name in STAR_SCHEMAS))
