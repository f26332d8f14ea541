"""Deal rows into shards of nearly equal bytes with one exchange.

A histogram sort: rows have a place in one order, and the shards are
consecutive ranges of it.  Where to cut is found by counting exact bytes
between candidate boundaries on all partitions at once, then counting again,
with finer boundaries, only inside the ranges that a cut falls into, until
every cut is within tolerance.  Only these counts reach Spark's driver.

The order is a hash of the row's content, then a hash of its id.  Copies stand
together and share a shard, yet content repeated without end can still be cut
between its ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.tables import read_table, write_and_reread
from petrostar.operators.ids import sequential_ids
from petrostar.session import fresh_dir

# A place is two hashes of 60 bits, read as digits of 12 bits each.
_HASH_BITS = 60
_DIGIT_BITS = 12
_DIGITS = 2 * _HASH_BITS // _DIGIT_BITS


def _digit(i: int) -> Column:
    column, at = divmod(i, _DIGITS // 2)
    shift = _HASH_BITS - _DIGIT_BITS * (at + 1)
    return F.shiftright(("_place_content", "_place_id")[column], shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1)).cast("int")


def _histograms(places: DataFrame, prefixes: set[tuple[int, ...]]) -> dict[tuple[int, ...], list[tuple]]:
    """Exact bytes and rows per next digit below each of the equally long prefixes."""
    depth = len(next(iter(prefixes)))
    digits = [_digit(i).alias(f"d{i}") for i in range(depth + 1)]
    inside = F.lit(depth == 0)
    for prefix in prefixes if depth else ():
        match = F.lit(True)
        for i, digit in enumerate(prefix):
            match = match & (_digit(i) == digit)
        inside = inside | match
    counts = places.where(inside).groupBy(*digits).agg(F.sum("size"), F.count(F.lit(1))).collect()
    found: dict[tuple[int, ...], list[tuple]] = {}
    for row in sorted(map(tuple, counts)):
        found.setdefault(row[:depth], []).append(row[depth:])
    return found


def find_cuts(places: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first place of each shard but shard 0, as one number.

    ``places`` has ``_place_content``, ``_place_id`` and ``size``.  Each cut is off its
    ideal position by at most ``tolerance`` of a shard's bytes, or by one row
    where rows are larger than that.
    """
    cuts: dict[int, int] = {}
    sought = {shard: ((), 0) for shard in range(1, shards)}
    total = 0
    for depth in range(_DIGITS):
        histograms = _histograms(places, {prefix for prefix, _ in sought.values()})
        if not histograms:
            return []
        total = total or sum(size for _, size, _ in histograms[()])
        for shard, (prefix, before) in list(sought.items()):
            target = total * shard / shards
            for digit, size, rows in histograms[prefix]:
                if before + size >= target:
                    break
                before += size
            short, over = target - before, before + size - target
            if min(short, over) <= tolerance * total / shards or rows == 1 or depth == _DIGITS - 1:
                number = 0
                for d in (*prefix, digit + (over < short)):
                    number = (number << _DIGIT_BITS) + d
                cuts[shard] = number << _DIGIT_BITS * (_DIGITS - depth - 1)
                del sought[shard]
            else:
                sought[shard] = ((*prefix, digit), before)
        if not sought:
            break
    return sorted(cuts.values())


def deal_into_shards(rows: DataFrame, shards: int, *, size_col: str = "size", content_col: str = "content",
                     id_col: str = "doc_id", tolerance: float = 0.002) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place there from 0.

    ``size_col`` holds each row's bytes.  Rows with equal ``content_col`` stay
    together unless a shard's size forbids it; null content and null ids are
    values like any other.  Rows equal in content and id cannot be told apart,
    so they share a shard.  No rows give no rows.  All columns of ``rows``
    travel in the one exchange; drop those that are not wanted first.
    """
    mask = F.lit((1 << _HASH_BITS) - 1)
    placed = rows.withColumns({"_place_content": F.xxhash64(content_col).bitwiseAND(mask),
                               "_place_id": F.xxhash64(id_col, F.lit(1)).bitwiseAND(mask)})
    places = write_and_reread(placed.select("_place_content", "_place_id", F.col(size_col).alias("size")),
                              f"{fresh_dir(rows.sparkSession, 'sharding')}/places")
    shard = F.lit(0)
    for cut in find_cuts(places, shards, tolerance):
        content, own = divmod(cut, 1 << _HASH_BITS)
        after = (F.col("_place_content") > content) | ((F.col("_place_content") == content) & (F.col("_place_id") >= own))
        shard = shard + after.cast("int")
    return sequential_ids(placed.withColumn("shard", shard), ["_place_content", "_place_id"], id_col="slot", start=0,
                          group="shard").drop("_place_content", "_place_id")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"))
    return deal_into_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
