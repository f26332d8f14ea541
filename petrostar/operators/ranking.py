"""Top-k and ranking over aggregated totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(value: str, name: str, key: str, descending: bool) -> list[Column]:
    """Order by value, ties by name ascending (NULL first), then key ascending."""
    first = F.col(value).desc() if descending else F.col(value).asc()
    return [first, F.col(name).asc_nulls_first(), F.col(key).asc()]


def top_k(totals: DataFrame, k: int, value: str, name: str, key: str,
          descending: bool = True) -> DataFrame:
    """The k rows with the highest (or lowest) non-NULL value, numbered 1..k.

    The sort and limit plan as a take-ordered step: each partition keeps its
    own k best rows and only those meet, so the rank window sees k rows.
    """
    order = rank_order(value, name, key, descending)
    best = totals.where(F.col(value).isNotNull()).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(totals: DataFrame, group: str | list[str], k: int | None, value: str,
                    name: str, key: str, descending: bool = True) -> DataFrame:
    """Rank rows within each group; keep ranks up to k (all when k is None).

    The input is an aggregate (one row per group member), so each group's
    window holds at most the number of distinct members.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*rank_order(value, name, key, descending))
    ranked = totals.where(F.col(value).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)
