"""Dimension members and surrogate keys.

Each dimension holds one member per distinct value, compared exactly (case,
spaces and Unicode form kept; NULL is one member).  Member ids count up in
the order the values first arrived, and stored ids never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrostar.operators.arrival import ARRIVAL_ORDER, arrival_key
from petrostar.operators.ids import sequential_ids
from petrostar.operators.joins import broadcast_all_if_bounded


@dataclass(frozen=True)
class Dimension:
    name: str        # 'country', 'product' or 'year'
    table: str       # stored table name
    value: str       # value column in records and in the table
    key: str         # foreign key column in the fact table


DIMENSIONS = (
    Dimension("country", "dim_country", "country", "country_id"),
    Dimension("product", "dim_product", "product", "product_id"),
    Dimension("year", "dim_year", "year", "year_id"),
)


def stored_lookup(dim: DataFrame, value: str) -> DataFrame:
    """Value to id over a stored dimension; a value under several ids maps to
    the lowest."""
    return dim.groupBy(value).agg(F.min("id").alias("id"))


def resolve_keys(records: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Replace each dimension value with its member id.

    ``lookups`` maps a dimension name to ``(value, id)`` with one row per
    value.  A lookup is broadcast when its size is checked to be small, so
    the records are never shuffled on their (skewed) values; the join is
    null-safe so a NULL value finds the NULL member.
    """
    out = records
    checked = broadcast_all_if_bounded(
        {d.name: lookups[d.name].select(F.col(d.value).alias("_v"), F.col("id").alias(d.key))
         for d in DIMENSIONS})
    for dim in DIMENSIONS:
        look = checked[dim.name]
        out = out.join(look, out[dim.value].eqNullSafe(look["_v"]), "left").drop("_v")
    return out


def stacked_first_seen(records: DataFrame) -> DataFrame:
    """First arrival and record count of every member of all three
    dimensions in one aggregation: ``(dimension, text, number, first,
    n_records)`` where names sit in ``text`` and years in ``number``."""
    def member(name: str, text, number):
        return F.struct(F.lit(name).alias("dimension"), text.alias("text"), number.alias("number"))

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    members = F.array(member("country", F.col("country"), no_number),
                      member("product", F.col("product"), no_number),
                      member("year", no_text, F.col("year")))
    stacked = records.select(*ARRIVAL_ORDER, F.explode(members).alias("_m")).select(
        *ARRIVAL_ORDER, F.col("_m.dimension").alias("dimension"), F.col("_m.text").alias("text"),
        F.col("_m.number").alias("number"))
    # A delivery's records share its landing time, so a hash aggregation per
    # member and delivery (first position, count) shrinks the rows before
    # the ordered minimum over the arrival struct.
    per_batch = stacked.groupBy("dimension", "text", "number", "_unlisted", "landed_at", "batch_id").agg(
        F.min("position").alias("position"), F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy("dimension", "text", "number").agg(
        F.min(arrival_key()).alias("first"), F.sum("_n").alias("n_records"))


def _member_value(dim: Dimension) -> F.Column:
    return F.col("number") if dim.name == "year" else F.col("text")


def number_stacked_members(members: DataFrame, starts: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Number stacked members per dimension in order of first arrival and
    split them into one ``(id, value)`` table per dimension."""
    starts = starts or {}
    start = F.lit(1).cast("bigint")
    for dim in DIMENSIONS:
        start = F.when(F.col("dimension") == dim.name, F.lit(starts.get(dim.name, 1))).otherwise(start)
    order = [F.col(f"first.{c}") for c in ARRIVAL_ORDER]
    # One row per member: the members are materialised before numbering (the
    # numbering counts them, then reads them) and the result once more, since
    # every dimension table, lookup and size check reads it.
    members = members.withColumn("_start", start).checkpoint(eager=True)
    numbered = (sequential_ids(members, order, start="_start", group="dimension")
                .select("dimension", "text", "number", "id").checkpoint(eager=True))
    return {dim.name: numbered.where(F.col("dimension") == dim.name)
            .select("id", _member_value(dim).alias(dim.value)) for dim in DIMENSIONS}


def unseen_stacked(members: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Stacked members without an exactly equal stored member."""
    known = None
    for dim in DIMENSIONS:
        values = stored[dim.name].select(F.col(dim.value).alias("_v")).distinct()
        values = values.select(
            F.lit(dim.name).alias("_d"),
            (F.col("_v") if dim.name != "year" else F.lit(None).cast("string")).alias("_t"),
            (F.col("_v") if dim.name == "year" else F.lit(None).cast("bigint")).alias("_n"))
        known = values if known is None else known.unionByName(values)
    cond = ((members["dimension"] == known["_d"]) & members["text"].eqNullSafe(known["_t"])
            & members["number"].eqNullSafe(known["_n"]))
    return members.join(known, cond, "left_anti")


def max_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Largest id of each table (0 when empty), in one job."""
    rows = None
    for name, df in tables.items():
        row = df.agg(F.max("id").alias("m")).select(F.lit(name).alias("t"), "m")
        rows = row if rows is None else rows.unionByName(row)
    return {r.t: r.m or 0 for r in rows.collect()}
