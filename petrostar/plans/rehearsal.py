"""Rehearsal of replacing a star: what readers see when a load is refused,
stops midway or ends well."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.plans.analytics import COUNTRY_PRODUCT_TOTALS_SQL, country_product_totals
from petrostar.plans.loads import (
    STAR_LOAD_REPLACE_SQL,
    FeedRejectedError,
    arrival_records,
    build_star,
    load_replace,
    load_strict,
    typed_once,
)
from petrostar.sources.star import new_version, read_star, write_members


def rehearse_replacement(spark: SparkSession, lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Try three loads on the star under ``root`` and read it after each.

    ``strict`` refuses to load if any line is invalid, ``stopped`` writes its
    members and then stops, and ``completed`` loads all valid lines.  Returns
    the totals per country and product that readers see after each ``stage``.
    """
    def seen(stage: str) -> DataFrame:
        return country_product_totals(read_star(spark, root)).select(F.lit(stage).alias("stage"), "*")

    try:
        load_strict(spark, lines, batches, root)
    except FeedRejectedError:
        pass
    out = seen("strict")
    star, _ = build_star(arrival_records(typed_once(lines), batches))
    write_members(star, posixpath.join(root, new_version()), "errorifexists")
    out = out.unionByName(seen("stopped"))
    load_replace(spark, lines, batches, root)
    return out.unionByName(seen("completed"))


# For a feed with rejected lines, which the strict load refuses.
REPLACEMENT_STAGES_SQL = f"""
WITH stored AS ({COUNTRY_PRODUCT_TOTALS_SQL}), loaded AS ({STAR_LOAD_REPLACE_SQL})
SELECT 'strict' AS stage, * FROM stored
UNION ALL SELECT 'stopped', * FROM stored
UNION ALL SELECT 'completed', country_id, country, product_id, product, CAST(SUM(sale) AS BIGINT), COUNT(*)
FROM loaded GROUP BY 2, 3, 4, 5
"""
