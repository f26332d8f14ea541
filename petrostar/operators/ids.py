"""Dense sequential ids over a global order, without a single-task window.

A window ordered over the whole table would move every row into one task.
Instead the rows are range-partitioned on the order, sorted within each
partition and numbered locally; a small table of per-partition counts gives
each partition its offset.  The numbered rows are checkpointed once, because
range bounds come from sampling and a recomputation must not move rows
between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrostar.session import checkpoint_root

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def sequential_ids(df: DataFrame, order: list[Column | str], id_col: str = "id",
                   start: int | str = 1, group: str | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order``.

    With ``group``, rows are numbered separately within each group value.
    ``start`` is a number or the name of a column holding each group's first
    id.  ``order`` must be a total order within a group for the ids to be
    deterministic.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    first = F.col(start) if isinstance(start, str) else F.lit(start)
    keys = ([F.col(group)] if group else []) + cols
    g = F.col(group) if group else F.lit(0)
    numbered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_sid", F.monotonically_increasing_id())
                .withColumn("_grp", g)
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_sid"), _PARTITION_SHIFT)
    counts = numbered.groupBy(part.alias("_part"), "_grp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_sid").alias("_first"))
    before = Window.partitionBy("_grp").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group: its size is bounded by the partition
    # count times the number of groups, never by the data.
    offsets = counts.select("_part", "_grp", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.withColumn("_part", part).join(F.broadcast(offsets), ["_part", "_grp"])
    ids = first + F.col("_offset") + (F.col("_sid") - F.col("_first"))
    return joined.withColumn(id_col, ids.cast("bigint")).drop("_part", "_grp", "_offset", "_sid", "_first")
