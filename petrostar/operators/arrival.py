"""Arrival order of feed records.

Records arrive with their delivery: by the batch's landing time (batches
missing from the manifest last), then batch id, then position in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrostar.operators.joins import broadcast_if_bounded

ARRIVAL_ORDER = ("_unlisted", "landed_at", "batch_id", "position")


def with_landing(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach ``landed_at`` and the unlisted flag from the delivery manifest.

    The manifest has one row per delivery; it is broadcast when a count
    bounds its size, so records are not shuffled on their batch (one
    delivery can hold a large share of all records).
    """
    manifest = broadcast_if_bounded(batches.select("batch_id", "landed_at"))
    return (records.join(manifest, "batch_id", "left")
            .withColumn("_unlisted", F.col("landed_at").isNull()))


def arrival_key() -> Column:
    """A struct ordering records by arrival."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def arrival_columns() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL_ORDER]
