"""Streamed deliveries that enter the star as a whole, once every line that
their provider announced has landed.

Lines and manifest rows arrive in one stream, in any order.  Which lines have
landed is kept as one bit for each position, in bitmaps for blocks of positions,
so a repeat is recognised in any later micro-batch without a key for every line.
Valid lines wait in a table by delivery, which is read again only when their
delivery is complete.  A delivery's new row in the star's list of deliveries
then shows all of its facts at the same moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.operators.joins import broadcast_if_bounded
from petrostar.operators.typed import LINE_KEY, parse_lines
from petrostar.plans.feed import TYPED_LINES_SQL
from petrostar.plans.loads import QUARANTINE_TABLE
from petrostar.sources.star import (
    DELIVERIES_SCHEMA,
    DELIVERIES_TABLE,
    LOAD_COLUMN,
    create_star_if_absent,
    current_root,
    read_if_present,
    table_path,
    write_load,
)
from petrostar.streaming.feed_stream import add_records, micro_batch_id, run_until_caught_up

WAITING_TABLE = "waiting_lines"
_WAITING_SCHEMA = "batch_id BIGINT, position BIGINT, country STRING, product STRING, year BIGINT, sale BIGINT, delivery_group INT"
LANDED_TABLE = "landed_positions"
_LANDED_SCHEMA = "batch_id BIGINT, block BIGINT, landed BINARY, delivery_group INT"
ANNOUNCED_TABLE = "announced_deliveries"
_ANNOUNCED_SCHEMA = "batch_id BIGINT, declared_records BIGINT"

# Both tables are partitioned by groups of deliveries: a micro-batch reads only
# the groups of its own deliveries, and writes few files however many they are.
_GROUPS = 64

# Spark's bitmaps hold 2 ** 15 bits.
_BLOCK_BITS = 15
_BLOCK = 1 << _BLOCK_BITS


def landing_manifest(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Stream of announced deliveries from the manifest's Parquet files in ``folder``."""
    reader = spark.readStream.schema(_ANNOUNCED_SCHEMA)
    return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(folder)


def _group() -> Column:
    return F.pmod("batch_id", F.lit(_GROUPS)).cast("int")


def _byte(bitmap: Column, index: Column) -> Column:
    """The byte at ``index``, 0 beyond the bitmap's end."""
    return F.coalesce(F.conv(F.hex(F.substring(bitmap, index + 1, F.lit(1))), 16, 10).try_cast("bigint"), F.lit(0))


def has_bit(bitmap: Column, position: Column) -> Column:
    """Whether the bit of ``position`` is set in its block's bitmap."""
    bit = position.bitwiseAND(_BLOCK - 1).cast("int")
    return F.getbit(_byte(bitmap, F.shiftright(bit, 3)), bit.bitwiseAND(7)) == 1


def bits_below(bitmap: Column, bound: Column) -> Column:
    """Number of bits set among the first ``bound`` ones."""
    n = F.least(F.greatest(bound, F.lit(0)), F.lit(_BLOCK)).cast("int")
    whole = F.shiftright(n, 3)
    rest = _byte(bitmap, whole).bitwiseAND(F.pow(F.lit(2), n.bitwiseAND(7)).cast("bigint") - 1)
    return F.bitmap_count(F.substring(bitmap, F.lit(1), whole)) + F.bit_count(rest)


def landed_bitmaps(lines: DataFrame) -> DataFrame:
    """Positions that landed, as one bitmap for each delivery and block."""
    return (lines.groupBy("batch_id", F.shiftright("position", _BLOCK_BITS).alias("block"))
            .agg(F.bitmap_construct_agg(F.col("position").bitwiseAND(_BLOCK - 1)).alias("landed")))


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    schema = f"{schema}, {LOAD_COLUMN} STRING"
    table = read_if_present(spark, table_path(root, name), schema)
    return spark.createDataFrame([], schema) if table is None else table


def load_whole_deliveries(root: str):
    """A foreachBatch function for the events of ``stream_whole_deliveries``.

    Everything is written as the micro-batch's own load and compared with other
    loads only, so a replayed micro-batch writes the same rows again.
    """
    def load(events: DataFrame, epoch_id: int) -> None:
        spark, load_id = events.sparkSession, micro_batch_id(events.sparkSession, epoch_id)
        create_star_if_absent(spark, root)
        deliveries = table_path(current_root(spark, root), DELIVERIES_TABLE)
        if read_if_present(spark, deliveries, DELIVERIES_SCHEMA) is None:
            write_load(spark.createDataFrame([], DELIVERIES_SCHEMA), deliveries, load_id, "ignore")
        events = events.persist()
        try:
            # Stored, as every table is compared with these deliveries.
            touched = broadcast_if_bounded(events.select("batch_id").distinct().checkpoint(eager=True))
            groups = [r[0] for r in touched.select(_group()).distinct().collect()]

            def in_groups(name: str, schema: str) -> DataFrame:
                return _read(spark, root, name, schema).where(F.col("delivery_group").isin(groups)).drop("delivery_group")

            def known(rows: DataFrame) -> DataFrame:
                return rows.join(touched, "batch_id", "left_semi")

            def merged(bitmaps: DataFrame) -> DataFrame:
                return bitmaps.groupBy("batch_id", "block").agg(F.bitmap_or_agg("landed").alias("landed"))

            others = F.col(LOAD_COLUMN).isNull() | (F.col(LOAD_COLUMN) != load_id)
            seen = merged(known(in_groups(LANDED_TABLE, _LANDED_SCHEMA)).where(others))
            lines = events.where("position IS NOT NULL").drop("declared_records").distinct()
            fresh = (lines.withColumn("block", F.shiftright("position", _BLOCK_BITS)).join(seen, ["batch_id", "block"], "left")
                     .where(F.col("landed").isNull() | ~has_bit(F.col("landed"), F.col("position")))
                     .drop("block", "landed").checkpoint(eager=True))
            valid = fresh.where("reason IS NULL").drop("reason", "body")
            write_load(fresh.where("reason IS NOT NULL").select(*LINE_KEY, "reason", "body"),
                       table_path(root, QUARANTINE_TABLE), load_id, "replay")
            for rows, name in ((valid, WAITING_TABLE), (landed_bitmaps(fresh), LANDED_TABLE)):
                write_load(rows.withColumn("delivery_group", _group()), table_path(root, name), load_id, "replay", by=("delivery_group",))
            write_load(events.where("position IS NULL").select("batch_id", "declared_records"),
                       table_path(root, ANNOUNCED_TABLE), load_id, "replay")

            listed = broadcast_if_bounded(_read(spark, current_root(spark, root), DELIVERIES_TABLE, DELIVERIES_SCHEMA)
                                          .where(others).select("batch_id").join(touched, "batch_id", "left_semi").checkpoint(eager=True))
            announced = (known(_read(spark, root, ANNOUNCED_TABLE, _ANNOUNCED_SCHEMA)).join(listed, "batch_id", "left_anti")
                         .groupBy("batch_id").agg(F.max("declared_records").alias("declared_records")))
            bound = F.col("declared_records") - F.shiftleft("block", _BLOCK_BITS)
            landed = (merged(known(in_groups(LANDED_TABLE, _LANDED_SCHEMA)).where("block >= 0")).join(announced, "batch_id")
                      .groupBy("batch_id").agg(F.sum(bits_below(F.col("landed"), bound)).alias("n_landed")))
            complete = broadcast_if_bounded(
                announced.join(landed, "batch_id", "left").where("declared_records <= COALESCE(n_landed, 0)")
                .select("batch_id").checkpoint(eager=True))
            # This micro-batch's own lines are at hand, so only those of others are read from the table.
            waiting = in_groups(WAITING_TABLE, _WAITING_SCHEMA).where(others).drop(LOAD_COLUMN)
            shown = broadcast_if_bounded(complete.unionByName(listed))
            add_records(spark, waiting.join(complete, "batch_id", "left_semi")
                        .unionByName(valid.join(shown, "batch_id", "left_semi")), root, load_id, keep=LINE_KEY)
            # Without a file name, deliveries of one file don't replace each other.
            write_load(complete.selectExpr("batch_id", "CAST(NULL AS STRING) AS file_name",
                                           "CAST(NULL AS TIMESTAMP_NTZ) AS landed_at"), deliveries, load_id, "replay")
        finally:
            events.unpersist()
    return load


def stream_whole_deliveries(lines: DataFrame, manifest: DataFrame, root: str, checkpoint: str) -> None:
    """Load the stream ``lines`` into the star under ``root``, each delivery once
    it is complete by the stream ``manifest``; resume from ``checkpoint``.

    A delivery is complete when all positions below its ``declared_records``
    have landed, valid or not.  Its lines beyond these and those landing later
    are loaded as well.
    """
    typed = parse_lines(lines, keep_body=True).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    events = typed.unionByName(manifest.select("batch_id", "declared_records"), allowMissingColumns=True)
    run_until_caught_up(events.writeStream.foreachBatch(load_whole_deliveries(root)), checkpoint)


def held_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that have not entered the star: the number of their landed
    lines and of those announced, NULL where no announcement landed."""
    landed = (_read(spark, root, LANDED_TABLE, _LANDED_SCHEMA).groupBy("batch_id")
              .agg(F.sum(F.bitmap_count("landed")).alias("n_landed")))
    announced = (_read(spark, root, ANNOUNCED_TABLE, _ANNOUNCED_SCHEMA).groupBy("batch_id")
                 .agg(F.max("declared_records").alias("declared_records")))
    listed = _read(spark, current_root(spark, root), DELIVERIES_TABLE, DELIVERIES_SCHEMA)
    return (landed.join(announced, "batch_id", "full").join(listed, "batch_id", "left_anti")
            .select("batch_id", F.coalesce("n_landed", F.lit(0)).alias("n_landed"), "declared_records"))


WHOLE_DELIVERIES_SQL = "WITH " + TYPED_LINES_SQL + """,
complete AS (SELECT b.batch_id FROM feed_batches b
             LEFT JOIN lines l ON l.batch_id = b.batch_id AND l.position BETWEEN 0 AND b.declared_records - 1
             GROUP BY b.batch_id, b.declared_records HAVING COUNT(DISTINCT l.position) >= b.declared_records)
SELECT batch_id, position, country, product, year, sale FROM valid WHERE batch_id IN (SELECT batch_id FROM complete)
"""
