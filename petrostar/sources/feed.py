"""The landed feed: one row per JSON array element of a delivered file, and
the manifest of deliveries."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

FEED_LINES_SCHEMA = "batch_id BIGINT, position BIGINT, body STRING"
FEED_BATCHES_SCHEMA = (
    "batch_id BIGINT, source STRING, file_name STRING, extracted_at TIMESTAMP_NTZ, "
    "landed_at TIMESTAMP_NTZ, declared_records BIGINT"
)


def _path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """The path of a table for a file stream, be it one file or a folder of
    part files.  A stream takes a plain path for a folder, but a pattern as it
    is, so the name is given as a pattern that only itself matches."""
    return posixpath.join(data_dir, f"{{{name}.parquet}}")


def read_feed_lines(spark: SparkSession, data_dir: str, name: str = "feed_records") -> DataFrame:
    """Landed feed lines ``(batch_id, position, body)``, in the splits they are stored in."""
    return spark.read.parquet(_path(data_dir, name)).select("batch_id", "position", "body")


def read_feed_batches(spark: SparkSession, data_dir: str, name: str = "feed_batches") -> DataFrame:
    """The delivery manifest, one row per delivered file.

    Timestamps are wall-clock values without a zone, so they are read as
    TIMESTAMP_NTZ and never shift with the session time zone.
    """
    df = spark.read.parquet(_path(data_dir, name))
    return df.selectExpr(
        "batch_id", "source", "file_name",
        "CAST(extracted_at AS TIMESTAMP_NTZ) AS extracted_at",
        "CAST(landed_at AS TIMESTAMP_NTZ) AS landed_at",
        "declared_records")
