"""Reports as they read at an earlier time.

A delivery counts from the month it landed in until the month in which its file
was delivered again.  Each delivery's totals are added in the first and taken
off in the second, so every month's figures are a running sum of small rows
and the records themselves are read once, however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrostar.operators.joins import broadcast_if_bounded
from petrostar.operators.typed import only_valid, typed_records
from petrostar.plans.feed import TYPED_LINES_SQL


def counting_months(batches: DataFrame) -> DataFrame:
    """``batch_id``, the first month in whose final state it counts and the
    first in which it no longer does, NULL if it still counts."""
    landed = F.trunc("landed_at", "month")
    again = F.lead(landed).over(Window.partitionBy("file_name").orderBy("landed_at", "batch_id"))
    return batches.select("batch_id", landed.alias("since"), again.alias("until"))


def product_totals_by_month(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Each product's total sale and number of records as known at the end of
    each month, and the change from the month before.

    Months run from the first to the last landing in ``batches``.  Products
    without a record in a month have no row there.
    """
    months = broadcast_if_bounded(counting_months(batches))
    last = batches.agg(F.trunc(F.max("landed_at"), "month")).first()[0]
    per_delivery = (only_valid(typed_records(lines)).groupBy("batch_id", "product")
                    .agg(F.sum("sale").alias("sale"), F.count(F.lit(1)).alias("n")).join(months, "batch_id"))
    steps = F.array(F.struct(F.col("since").alias("month"), F.col("sale"), F.col("n")),
                    F.struct(F.col("until").alias("month"), (-F.col("sale")).alias("sale"), (-F.col("n")).alias("n")))
    changes = (per_delivery.select("product", F.inline(steps)).where("month IS NOT NULL")
               .groupBy("product", "month").agg(F.sum("sale").alias("sale"), F.sum("n").alias("n")))
    by_month = Window.partitionBy("product").orderBy("month")
    # Figures hold until the month before their product's next change.
    spans = changes.select(
        "product", "month", F.sum("sale").over(by_month).alias("total_sale"), F.sum("n").over(by_month).alias("n_records"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date")).alias("_until"))
    known = (spans.where("n_records > 0")
             .select(F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                     "product", "total_sale", "n_records"))
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    before = F.when(follows, F.lag("total_sale").over(by_month))
    return known.select("month", "product", "total_sale", "n_records",
                        (F.col("total_sale") - F.coalesce(before, F.lit(0))).alias("change"))


PRODUCT_TOTALS_BY_MONTH_SQL = "WITH " + TYPED_LINES_SQL + """,
months AS (SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(landed_at)), date_trunc('month', MAX(landed_at)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM feed_batches),
known AS (SELECT m.month, b.batch_id,
                 ROW_NUMBER() OVER (PARTITION BY m.month, b.file_name ORDER BY b.landed_at DESC, b.batch_id DESC) AS newest
          FROM months m JOIN feed_batches b ON b.landed_at < m.month + INTERVAL 1 MONTH),
totals AS (SELECT month, product, CAST(SUM(sale) AS BIGINT) AS total_sale, COUNT(*) AS n_records
           FROM known JOIN valid USING (batch_id) WHERE newest = 1 GROUP BY month, product)
SELECT t.month, t.product, t.total_sale, t.n_records, t.total_sale - COALESCE(b.total_sale, 0) AS change
FROM totals t LEFT JOIN totals b ON b.month = t.month - INTERVAL 1 MONTH AND b.product IS NOT DISTINCT FROM t.product
"""
