"""Find near copies among all documents with HyperMinHash sketches.

Two documents are linked when their sets of five-word windows overlap by a
Jaccard similarity of 0.75 or more.

1. Each document's set becomes a small sketch: the window hashes are dealt
   into buckets, and a bucket keeps its smallest hash as the number of leading
   zeros and the ten bits after them.  Documents with equal sets go on as one.
2. Groups of registers (bands) that two documents share make them candidates.
   Within a band, the similarity estimated from the sketches, corrected for
   registers that agree by chance, decides which belong to one pool.
3. Each pool's full sets are compared exactly, which gives the links.

Neither step 2 nor step 3 returns all similar pairs.  A task compares its
group and returns only links that connect it, fewer than it has members.  A
group too large for one task is cut into blocks, and each pair of blocks is a
task, so none is left out and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.components import connected_components
from petrostar.llm.hashing import WordHasher, window_hashes
from petrostar.llm.tables import read_table, write_and_reread
from petrostar.session import fresh_dir

WINDOW = 5
PERCENT = 75

REGISTERS = 128
_REGISTER_BITS = 7
MANTISSA_BITS = 10
BAND = 4
# Chance that registers of unrelated sets agree, for this many mantissa bits.
CHANCE = 0.169919487159739 / (1 << MANTISSA_BITS)
# How many deviations below the limit an estimate may lie.
_DEVIATIONS = 5

MEMBERS_PER_BLOCK = 1_024
WINDOWS_PER_BLOCK = 500_000
_TEXTS_PER_BATCH = 1_024
_LINKS_PER_BATCH = 10_000

# Where an empty bucket borrows: all buckets in an order of its own, itself first.
_LENDERS = np.stack([np.concatenate([[i], np.delete(p := np.random.default_rng(i).permutation(REGISTERS), np.argmax(p == i))])
                     for i in range(REGISTERS)])


def window_set(text: str, hasher: WordHasher) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word windows.

    Letters A to Z count as lower case; words end at spaces and the control
    characters tab to carriage return.  A text of one to four words is one
    window; a text without words has none.
    """
    words = hasher(text.encode("utf-8", "surrogatepass").lower().split())
    return np.unique(window_hashes(words, min(WINDOW, len(words)))) if len(words) else words


def sketch(windows: np.ndarray) -> np.ndarray:
    """The registers of a sorted, non-empty set of 64-bit hashes."""
    buckets = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _REGISTER_BITS)
    at = np.searchsorted(windows, buckets)
    smallest = windows[np.minimum(at, len(windows) - 1)]
    filled = (at < len(windows)) & (smallest >> np.uint64(64 - _REGISTER_BITS) == np.arange(REGISTERS, dtype=np.uint64))
    rest = smallest << np.uint64(_REGISTER_BITS) | np.uint64((1 << _REGISTER_BITS) - 1)
    # A float's exponent and mantissa are the leading zeros and the bits after them.
    bits = rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    registers = (bits & np.uint64(0xFFFF)).astype(np.uint16)
    if filled.all():
        return registers
    lender = np.argmax(filled[_LENDERS], axis=1)
    return registers[_LENDERS[np.arange(REGISTERS), lender]]


SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, content BINARY, registers BINARY"


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Set size, digest of the full set and registers of each document; the
    last two are null where there are no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_PER_BATCH):
                part = batch.slice(i, _TEXTS_PER_BATCH)
                sets = [window_set(text or "", hasher) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], names=["doc_id", "n_shingles", "content", "registers"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, SKETCH_SCHEMA)


def spanning_links(ids: list[int], linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects: one per member and its
    group's first.  ``linked(some, others)`` says which others are linked with
    any of some."""
    left, out = np.arange(len(ids)), []
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = np.array([first])
        while len(reached) and len(left):
            hit = linked(reached, left)
            reached, left = left[hit], left[~hit]
            out += [(ids[first], ids[i]) for i in reached]
    return out


def estimate_floor(size: np.ndarray) -> np.ndarray:
    """The least estimate for pairs at the limit whose larger set has ``size``
    windows.  Small sets fill few registers, so their estimates spread wider
    and the floor is lower; the exact comparison decides on what passes."""
    limit = PERCENT / 100
    filled = REGISTERS * -np.expm1(-size / REGISTERS)
    return limit - _DEVIATIONS * np.sqrt(limit * (1 - limit) / filled)


def _links_by_estimate(rows: list[tuple]) -> list[tuple[int, int]]:
    ids, sizes, registers = zip(*rows)
    sizes, registers = np.array(sizes), np.frombuffer(b"".join(registers), np.uint16).reshape(len(ids), REGISTERS)

    def linked(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), bool)
        for i in some:
            open_ = np.flatnonzero(~hit)
            if not len(open_):
                break
            other = others[open_]
            agree = (registers[other] == registers[i]).mean(axis=1)
            close = 100 * np.minimum(sizes[i], sizes[other]) >= PERCENT * np.maximum(sizes[i], sizes[other])
            floor = estimate_floor(np.maximum(sizes[i], sizes[other]))
            hit[open_[close & ((agree - CHANCE) / (1 - CHANCE) >= floor)]] = True
        return hit

    return spanning_links(ids, linked)


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets reach the similarity limit, by exact counts."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((often > 1).sum()), 2_048):
        low, high = np.searchsorted(column, (start, start + 2_048))
        held = np.zeros((len(sets), 2_048), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    return 100 * common >= PERCENT * (sizes[:, None] + sizes - common)


def _links_by_texts(rows: list[tuple]) -> list[tuple[int, int]]:
    ids, texts = zip(*rows)
    hasher = WordHasher()
    similar = similar_sets([window_set(text or "", hasher) for text in texts])
    return spanning_links(ids, lambda some, others: similar[np.ix_(some, others)].any(axis=0))


def _links_per_group(members: DataFrame, per_block: int, contents: DataFrame,
                     find: Callable[[list[tuple]], list[tuple[int, int]]]) -> DataFrame:
    """Links ``a``, ``b`` that ``find`` sees within each group.

    ``members`` has ``grp``, ``id`` and ``weight``; ``contents`` has ``id``
    and the columns that ``find`` compares.  A group is cut into blocks of
    about ``MEMBERS_PER_BLOCK`` members and ``per_block`` units of weight, and
    every two of its blocks meet in one call.
    """
    totals = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight")).where("n > 1")
    blocks = totals.select("grp", F.greatest(F.ceil(F.col("n") / MEMBERS_PER_BLOCK), F.ceil(F.col("weight") / per_block))
                           .cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (members.select("grp", "id").join(blocks, "grp")
           .select("grp", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("id", "grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda row: row[:3]):
            links += find([row[3:] for row in group])
            if len(links) >= _LINKS_PER_BATCH:
                yield _link_batch(links)
                links = []
        yield _link_batch(links)

    compared = [c for c in contents.columns if c != "id"]
    return (met.join(contents, "id").select("grp", "i", "j", "id", *compared)
            .repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j", "id")
            .mapInArrow(run, "a BIGINT, b BIGINT"))


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near copies among ``docs(doc_id, text)``.

    One row per document: ``doc_id``, ``n_shingles`` (the size of its set of
    five-word windows), ``component_id`` (the smallest id it is linked with,
    directly or through others, or its own) and ``kept`` (whether that is its
    own).  A null text counts as empty; documents without words are linked
    with nothing.  Rows with the same id count as one document.  Rows without
    an id stay as they are: no component, and kept.
    """
    folder = fresh_dir(docs.sparkSession, "near-duplicates")
    sketches = write_and_reread(sketch_documents(docs), f"{folder}/sketches")
    distinct = write_and_reread(
        sketches.where("content IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("content", "n_shingles", "registers").agg(F.min("doc_id").alias("id")), f"{folder}/distinct")

    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda band: F.xxhash64(
        band, F.substring("registers", band * (2 * BAND) + 1, F.lit(2 * BAND))))
    bands = distinct.select("id", F.lit(1).alias("weight"), F.explode(keys).alias("grp"))
    candidates = _links_per_group(bands, MEMBERS_PER_BLOCK, distinct.select("id", "n_shingles", "registers"),
                                  _links_by_estimate)
    pools = write_and_reread(connected_components(candidates), f"{folder}/pools")

    members = distinct.join(pools, F.col("id") == F.col("node")).select(
        "id", F.col("component").alias("grp"), F.col("n_shingles").alias("weight"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    links = _links_per_group(members, WINDOWS_PER_BLOCK, texts, _links_by_texts)
    linked = connected_components(links)

    firsts = distinct.select("content", F.col("id").alias("first"))
    component = F.coalesce("component", "first", "doc_id")
    return (sketches.join(firsts, "content", "left").join(linked, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near copies, the one with the
    smallest id, and all rows without an id."""
    found = near_duplicates(docs).where("doc_id IS NOT NULL AND kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    found = write_and_reread(found, f"{fresh_dir(docs.sparkSession, 'near-duplicates')}/kept")
    single, repeated = (docs.join(found.where(rows).select("doc_id"), "doc_id", "left_semi") for rows in ("n = 1", "n > 1"))
    return (single.unionByName(repeated.dropDuplicates(["doc_id"])).unionByName(docs.where("doc_id IS NULL"))
            .select(*docs.columns))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
