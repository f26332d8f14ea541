"""Joining large fact rows to small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task: a million (id, value) rows is a
# few tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast once a count shows it holds at most
    ``max_rows`` rows; beyond that the join is left to Spark, which shuffles
    both sides and splits skewed partitions at run time.

    The count stops after ``max_rows + 1`` rows, so checking a large table
    costs little.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_all_if_bounded(tables: dict[str, DataFrame],
                             max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, DataFrame]:
    """``broadcast_if_bounded`` for several tables, counted in one job."""
    counts = None
    for name, df in tables.items():
        row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        counts = row if counts is None else counts.unionByName(row)
    sizes = {r.t: r.n for r in counts.collect()} if counts is not None else {}
    return {name: F.broadcast(df) if sizes[name] <= max_rows else df for name, df in tables.items()}
