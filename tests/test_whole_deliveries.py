"""Streamed deliveries that load once all their announced lines have landed."""

from pyspark.sql import functions as F

from petrostar.plans.deliveries import delivered_records
from petrostar.streaming import whole_deliveries as wd
from tests.conftest import GOLDEN, SECOND_BATCH, feed_frames


def test_bits_tell_landed_positions(spark):
    positions = [-40_000, -1, 0, 7, 8, 9, 4095, 32_767, 32_768, 40_000, 2**62]
    lines = spark.createDataFrame([(1, p) for p in positions], "batch_id BIGINT, position BIGINT")
    bitmaps = wd.landed_bitmaps(lines)
    probes = sorted({p + d for p in positions for d in (-1, 0, 1)})
    asked = spark.createDataFrame([(p,) for p in probes], "p BIGINT").withColumn("block", F.shiftright("p", 15))
    found = asked.join(bitmaps, "block").where(wd.has_bit(F.col("landed"), F.col("p")))
    assert sorted(r.p for r in found.collect()) == positions
    for bound in (-5, 0, 1, 7, 8, 9, 10, 4096, 32_767, 32_768, 32_769, 40_001):
        n = (bitmaps.where("block >= 0").select(wd.bits_below(F.col("landed"), F.lit(bound) - F.shiftleft("block", 15)).alias("n"))
             .agg(F.sum("n")).first()[0])
        assert n == sum(0 <= p < bound for p in positions), bound


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_root):
    lines, batches = feed_frames(spark, {1: GOLDEN[:4], 2: SECOND_BATCH})
    typed = wd.parse_lines(lines, keep_body=True)
    load = wd.load_whole_deliveries(tmp_root)
    announced = batches.select("batch_id", "declared_records")
    first = typed.where("batch_id = 1 AND position < 3").unionByName(announced, allowMissingColumns=True)
    second = typed.where("position >= 3 OR batch_id = 2").unionByName(announced.limit(0), allowMissingColumns=True)
    for epoch, events in ((0, first), (0, first), (1, second), (1, second)):
        load(events, epoch)
        assert delivered_records(spark, tmp_root).count() == (0, 7)[epoch]


def test_a_micro_batch_reads_only_waiting_lines_of_others(spark, tmp_root, monkeypatch):
    lines, batches = feed_frames(spark, {1: GOLDEN[:4], 2: SECOND_BATCH})
    typed = wd.parse_lines(lines, keep_body=True)
    announced = batches.select("batch_id", "declared_records")
    added = []

    def count(spark, records, *_, **__):
        added.append((records.count(), records.where(F.input_file_name().contains(wd.WAITING_TABLE)).count()))

    monkeypatch.setattr(wd, "add_records", count)
    load = wd.load_whole_deliveries(tmp_root)
    load(typed.where("batch_id = 1 AND position < 3").unionByName(announced, allowMissingColumns=True), 0)
    load(typed.where("position >= 3 OR batch_id = 2").unionByName(announced.limit(0), allowMissingColumns=True), 1)
    assert added == [(0, 0), (7, 3)]
