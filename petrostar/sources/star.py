"""The stored star: three dimensions and one fact table.

A star lives in one folder (local path or any Hadoop file system URI) with one
Parquet table per name, ``<root>/<table>.parquet``.  Schemas are fixed.

Facts and rejected lines are partitioned by the load that wrote them, whether
a batch load or a stream's micro-batch, so loads of either kind can share a
star.  Facts written elsewhere may also lie in the table's folder itself.

Replacing a star writes four new tables into a folder of their own under
``<root>/versions``.  Only then does one new row in the table ``star_versions``
name that folder, and from that moment every reader of ``<root>`` sees the new
star.  A load that stops before leaves readers the earlier star in full, and
those still reading an earlier star keep its files.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrostar.operators.joins import broadcast_if_bounded

STAR_TABLES = ("dim_country", "dim_product", "dim_year", "fact_sale")

STAR_SCHEMAS = {
    "dim_country": "id BIGINT, country STRING",
    "dim_product": "id BIGINT, product STRING",
    "dim_year": "id BIGINT, year BIGINT",
    "fact_sale": "id BIGINT, country_id BIGINT, product_id BIGINT, year_id BIGINT, sale BIGINT",
}


# What fact files hold besides: the feed line of facts loaded by delivery.
FACT_ORIGIN = "batch_id BIGINT, position BIGINT"

DELIVERIES_TABLE = "deliveries"
# ``facts_load`` is the load by delivery that wrote the facts, where one did.
DELIVERIES_SCHEMA = "batch_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, facts_load STRING"
WITHDRAWN_TABLE = "withdrawn_deliveries"

SPELLINGS_TABLE = "spellings"
SPELLINGS_SCHEMA = "dimension STRING, spelling STRING, id BIGINT"

VERSIONS_TABLE = "star_versions"
_VERSIONS_SCHEMA = "number BIGINT, folder STRING"

# Partition column of the tables that every load adds to.
LOAD_COLUMN = "load_id"
# The load of facts that were copied from another star.
STORED = "stored"


# How the ids of loads by delivery begin.
BY_DELIVERY = "delivery"


def new_load_id(kind: str = "batch") -> str:
    """A partition value that no other load uses."""
    return f"{kind}-{uuid.uuid4().hex}"


def write_load(df: DataFrame, path: str, load_id: str | Column, mode: str = "append", by: tuple[str, ...] = ()) -> None:
    """Add ``df`` to the table at ``path`` as load ``load_id``, or as one load
    for each value of that column; mode ``overwrite`` removes all other loads,
    ``replay`` only the rows of the same loads.  With ``by`` the table is
    partitioned by these columns too."""
    replay = mode == "replay"
    loaded = df.withColumn(LOAD_COLUMN, F.lit(load_id))
    if by or isinstance(load_id, Column):
        # Gathered first, so that each partition gets a file or two and not one
        # from every task; Spark splits a partition that is large.
        loaded = loaded.hint("rebalance", *map(F.col, (*by, LOAD_COLUMN)))
    (loaded.write.mode("overwrite" if replay else mode)
     .option("partitionOverwriteMode", "dynamic" if replay else "static").partitionBy(*by, LOAD_COLUMN).parquet(path))


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _last_version(spark: SparkSession, root: str):
    versions = read_if_present(spark, table_path(root, VERSIONS_TABLE), _VERSIONS_SCHEMA)
    return versions and versions.orderBy(F.desc("number")).first()


def current_root(spark: SparkSession, root: str) -> str:
    """The folder with the tables that readers of ``root`` see now."""
    last = _last_version(spark, root)
    return posixpath.join(root, last.folder) if last else root


def new_version() -> str:
    """A folder, relative to the star's, for tables not yet seen by readers."""
    return f"versions/{uuid.uuid4().hex}"


def show_version(spark: SparkSession, root: str, folder: str) -> None:
    """Switch readers of ``root`` to the tables in ``folder``, all at once.

    The switch is one row in one file, which appears whole or not at all.
    Loads that replace a star must not run at the same time.
    """
    last = _last_version(spark, root)
    row = spark.range(1).select(F.lit(last.number + 1 if last else 1).cast("bigint").alias("number"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(table_path(root, VERSIONS_TABLE))


def _columns(name: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in STAR_SCHEMAS[name].split(",")]


@dataclass(frozen=True)
class Star:
    """The four star tables as DataFrames with their fixed columns."""

    countries: DataFrame
    products: DataFrame
    years: DataFrame
    sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_country": self.countries, "dim_product": self.products,
                "dim_year": self.years, "fact_sale": self.sales}


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    # The schema is given because a table without facts has no files to take it from.
    df = spark.read.schema(STAR_SCHEMAS[name]).parquet(table_path(root, name))
    casts = [f"CAST({col} AS {typ}) AS {col}"
             for col, typ in (part.strip().split(" ") for part in STAR_SCHEMAS[name].split(","))]
    return df.selectExpr(*casts)


def read_star_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three dimension tables under ``root`` by table name."""
    root = current_root(spark, root)
    return {name: _read(spark, root, name) for name in STAR_TABLES if name != "fact_sale"}


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the four tables of the star stored under ``root``."""
    folder = current_root(spark, root)
    members = (_read(spark, folder, name) for name in STAR_TABLES if name != "fact_sale")
    return Star(*members, read_facts(spark, root).select(*_columns("fact_sale")))


def read_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of countries and products with their member's id."""
    table = read_if_present(spark, table_path(current_root(spark, root), SPELLINGS_TABLE), SPELLINGS_SCHEMA)
    return spark.createDataFrame([], SPELLINGS_SCHEMA) if table is None else table


def read_known_star(spark: SparkSession, root: str) -> Star:
    """The star as loads look members up: with one row for each spelling too."""
    star, spellings = read_star(spark, root), read_spellings(spark, root)

    def known(members: DataFrame, name: str) -> DataFrame:
        return members.unionByName(spellings.where(F.col("dimension") == name).select("id", F.col("spelling").alias(name)))

    return Star(known(star.countries, "country"), known(star.products, "product"), star.years, star.sales)


def last_deliveries(deliveries: DataFrame) -> DataFrame:
    """The last delivery of every file, and all without a file name."""
    newest = Window.partitionBy("file_name").orderBy(F.desc("landed_at"), F.desc("batch_id"))
    named = deliveries.where("file_name IS NOT NULL")
    return (named.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest")
            .unionByName(deliveries.where("file_name IS NULL")))


def read_stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """All stored facts with their origin and ``load_id``, those of deliveries
    that don't count included."""
    return spark.read.schema(f"{STAR_SCHEMAS['fact_sale']}, {FACT_ORIGIN}, {LOAD_COLUMN} STRING").parquet(
        table_path(current_root(spark, root), "fact_sale"))


def only_shown(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` without those whose ``batch_id`` is a delivery that doesn't
    count: not listed as loaded, not the last one of its file, or withdrawn.
    What a stopped load by delivery wrote of it doesn't count either."""
    folder = current_root(spark, root)
    deliveries = read_if_present(spark, table_path(folder, DELIVERIES_TABLE), DELIVERIES_SCHEMA)
    if deliveries is None:
        return rows
    counted = last_deliveries(deliveries).select(F.col("batch_id").alias("_shown"), F.col("facts_load").alias("_by"))
    withdrawn = read_if_present(spark, table_path(folder, WITHDRAWN_TABLE), "batch_id BIGINT")
    if withdrawn is not None:
        counted = counted.join(withdrawn, counted["_shown"] == withdrawn["batch_id"], "left_anti")
    shown = broadcast_if_bounded(counted)
    stopped = F.col("_by").isNotNull() & F.col(LOAD_COLUMN).startswith(f"{BY_DELIVERY}-") & (F.col(LOAD_COLUMN) != F.col("_by"))
    return (rows.join(shown, rows["batch_id"] == shown["_shown"], "left")
            .where(F.col("batch_id").isNull() | (F.col("_shown").isNotNull() & ~F.coalesce(stopped, F.lit(False)))).drop("_shown", "_by"))


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """The star's facts with ``batch_id`` and ``position`` of the feed line
    they come from and ``load_id``, each NULL where it isn't known.

    Facts loaded by delivery show only while theirs is listed as loaded, is
    the last one of its file and isn't withdrawn.
    """
    return only_shown(spark, root, read_stored_facts(spark, root))


def withdraw_deliveries(spark: SparkSession, deliveries: DataFrame, root: str) -> None:
    """Take the facts of ``deliveries`` out of the star, all at once.

    An earlier delivery of the same file doesn't come back.
    """
    deliveries.select("batch_id").coalesce(1).write.mode("append").parquet(table_path(current_root(spark, root), WITHDRAWN_TABLE))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], STAR_SCHEMAS[name])


def create_star_if_absent(spark: SparkSession, root: str, tables: tuple[str, ...] = STAR_TABLES) -> None:
    """Create each of the tables with its fixed schema unless it exists.

    Save mode ``ignore`` leaves an existing table and its rows untouched.
    """
    root = current_root(spark, root)
    for name in tables:
        if name == "fact_sale":
            write_load(empty_table(spark, name), table_path(root, name), new_load_id(), "ignore")
        else:
            empty_table(spark, name).write.mode("ignore").parquet(table_path(root, name))


def write_members(star: Star, folder: str, mode: str) -> None:
    for name, df in star.tables().items():
        if name != "fact_sale":
            df.select(*_columns(name)).write.mode(mode).parquet(table_path(folder, name))


def write_facts(star: Star, folder: str, mode: str) -> None:
    write_load(star.sales.select(*_columns("fact_sale")), table_path(folder, "fact_sale"), new_load_id(), mode)


def append_star(spark: SparkSession, star: Star, root: str) -> None:
    """Add rows to the star under ``root``: members first, then facts, so a
    stop in between leaves only unused members."""
    folder = current_root(spark, root)
    write_members(star, folder, "append")
    write_facts(star, folder, "append")


def replace_star(spark: SparkSession, star: Star, root: str, others: dict[str, DataFrame] | None = None) -> None:
    """Replace the star under ``root`` as one unit, with the tables ``others``
    beside it."""
    folder = new_version()
    for name, df in (others or {}).items():
        df.write.parquet(table_path(posixpath.join(root, folder), name))
    write_members(star, posixpath.join(root, folder), "errorifexists")
    write_facts(star, posixpath.join(root, folder), "errorifexists")
    show_version(spark, root, folder)


def copy_star(spark: SparkSession, source_root: str, target_root: str) -> None:
    """Snapshot the star under ``source_root`` into ``target_root``."""
    star = read_star(spark, source_root)
    write_members(star, target_root, "errorifexists")
    write_load(star.sales, table_path(target_root, "fact_sale"), STORED, "errorifexists")
