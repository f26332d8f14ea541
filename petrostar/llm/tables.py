"""Reading the input tables of this package's jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at the new folder ``path`` and read it back.

    Later steps then read committed rows: a lost executor never makes them
    recompute, or see another outcome of, the work above.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
