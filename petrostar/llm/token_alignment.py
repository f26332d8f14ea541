"""How two tokenizers cut the same texts, and how often their tokens meet.

Where a token of vocabulary A and one of vocabulary B end at the same byte,
both cut the text there; the tokens between two such places form a group.  An
A token and a B token of one group are linked.

The corpus-wide index has a compressed bitmap of documents for every pair of
linked ids.  Documents are numbered within blocks; a pair's bitmap in a block
is a list of numbers where they are few and a row of bits where they are many.
Ids linked several times in a document are in further bitmaps, one for each
binary digit of the repeats.  A pair's document count is the number of bits
set in its bitmaps, and the counts go back to the documents through the same
bitmaps.  Nothing is ever gathered per pair but its count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrostar.llm.byte_tokens import ByteTokens
from petrostar.llm.piece_tokens import PieceTokens
from petrostar.llm.tables import read_table, write_and_reread
from petrostar.llm.vocabulary import vocabulary_path
from petrostar.session import fresh_dir

BLOCK_DOCUMENTS = 1 << 16
# A block also ends after so many tokens, to fit into a task's memory.
BLOCK_TOKENS = 1 << 21
# Longer lists of document numbers become bits.
_LONGEST_LIST = BLOCK_DOCUMENTS // 16
_TEXTS_PER_CALL = 256
_ROWS_PER_BATCH = 50_000

DOCUMENT_COLUMNS = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT"
INDEX_SCHEMA = (f"block BIGINT, slot INT, {DOCUMENT_COLUMNS}, groups_sha256 STRING, "
                "a INT, b INT, n_docs BIGINT, weight BIGINT, docs BINARY")
ALIGNED_SCHEMA = f"{DOCUMENT_COLUMNS}, n_best BIGINT, count_sum BIGINT, groups_sha256 STRING"


class Aligner:
    """Cuts texts by both vocabularies and finds the groups.

    A reads a space before the text, as B's model adds one.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.a, self.b = ByteTokens(byte_vocabulary), PieceTokens(piece_model)
        self.bytes_a = [self.a.token_bytes.get(i, b"") for i in range(max(self.a.token_bytes) + 1)]
        self.lengths_a = np.array([len(x) for x in self.bytes_a], np.int64)
        self._written = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(self.b.lengths))) for sign in ",|;"]

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids by A and by B and the group number of each.

        There are none for a text that is null or empty or that either
        vocabulary cannot spell exactly.
        """
        none = np.empty(0, np.int64)
        for text, (b, _, _) in zip(texts, self.b.encode_batch([text or "" for text in texts])):
            a = self.a.encode_plain(f" {text}") if text else none
            whole = f" {text}".encode()
            if (not text or b"".join(map(self.bytes_a.__getitem__, a.tolist())) != whole
                    or b"".join(map(self.b.token_bytes.__getitem__, b.tolist())) != whole):
                yield none, none, none, none
                continue
            ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.b.lengths[b])
            shared_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
            shared_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
            yield a.astype(np.int64), b.astype(np.int64), np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b

    def written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.append(side[1:] != side[:-1], True)
        sign = np.where(last, 1 + side % 2, 0)
        return "".join(map(self._written.__getitem__, (3 * np.concatenate([a, b])[order] + sign).tolist()))[:-1]


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(byte_vocabulary, piece_model)


def _distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def linked_pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, slots: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every linked pair of ids ``a * width + b`` with each document number
    that holds it and the number of links there, sorted by pair and document.

    ``slots`` gives the document number of each group.
    """
    empty = np.empty(0, np.int64)
    if not len(a):
        return empty, empty, empty
    base = int(max(a.max(), b.max())) + 1
    one_a, times_a = _distinct(group_a * base + a, np.ones(len(a), np.int64))
    one_b, times_b = _distinct(group_b * base + b, np.ones(len(b), np.int64))
    group = one_a // base
    first = np.searchsorted(one_b, group * base)
    partners = np.searchsorted(one_b, (group + 1) * base) - first
    left = np.repeat(np.arange(len(one_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
    pairs = one_a[left] % base * width + one_b[right] % base
    keys, links = _distinct(pairs * BLOCK_DOCUMENTS + slots[group[left]], times_a[left] * times_b[right])
    return keys // BLOCK_DOCUMENTS, keys % BLOCK_DOCUMENTS, links


def compress(slots: np.ndarray) -> bytes:
    """A set of sorted document numbers: 16 bits for each, or one bit for
    every number of a block where that is shorter."""
    if len(slots) < _LONGEST_LIST:
        return slots.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCUMENTS, bool)
    bits[slots] = True
    return np.packbits(bits).tobytes()


def decompress(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < BLOCK_DOCUMENTS // 8:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def bitmap_rows(pairs: np.ndarray, slots: np.ndarray, links: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, list[bytes]]]:
    """Bitmaps of ``linked_pairs``: pairs, document counts, weight, bitmaps.

    The first hold every document of a pair and count one link for each.
    Those after them hold the documents whose further links, as a binary
    number, have the digit that ``weight`` stands for; they count no documents.
    """
    more, weight = links, 0
    while len(pairs):
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        ends = np.append(starts[1:], len(pairs))
        bitmaps = [compress(slots[i:j]) for i, j in zip(starts.tolist(), ends.tolist())]
        yield pairs[starts], (ends - starts) * (weight == 0), max(weight, 1), bitmaps
        if weight == 0:
            all_pairs, all_slots, more = pairs, slots, links - 1
        weight = max(2 * weight, 1)
        while weight <= more.max() and not (more & weight).any():
            weight *= 2
        held = more & weight > 0
        pairs, slots = all_pairs[held], all_slots[held]


def _index_blocks(byte_vocabulary: str, piece_model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_vocabulary, piece_model)
        block, rows, parts, groups, tokens = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_PER_CALL):
                part = batch.slice(i, _TEXTS_PER_CALL)
                for doc_id, found in zip(part.column(0).to_pylist(), both.align(part.column(1).to_pylist())):
                    a, b, group_a, group_b = found
                    count = int(group_a[-1]) + 1 if len(a) else 0
                    links = int(np.bincount(group_a, minlength=count) @ np.bincount(group_b, minlength=count)) if count else 0
                    digest = hashlib.sha256(both.written(*found).encode()).hexdigest() if count else ""
                    parts.append((a, b, group_a + groups, group_b + groups, np.full(count, len(rows))))
                    rows.append((block, len(rows), doc_id, len(a), len(b), count, links, digest))
                    groups, tokens = groups + count, tokens + len(a) + len(b)
                    if len(rows) == BLOCK_DOCUMENTS or tokens >= BLOCK_TOKENS:
                        yield from _block(rows, parts, len(both.b.lengths))
                        block, rows, parts, groups, tokens = block + 1, [], [], 0, 0
        if rows:
            yield from _block(rows, parts, len(both.b.lengths))

    return run


_INDEX = pa.schema([("block", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                    ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                    ("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int64()), ("weight", pa.int64()), ("docs", pa.binary())])


def _block(rows: list[tuple], parts: list[tuple], width: int) -> Iterator[pa.RecordBatch]:
    """The index rows of one block: its documents, then its bitmaps."""

    def batch(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                           for f in _INDEX], schema=_INDEX)

    yield batch(**dict(zip(_INDEX.names, map(list, zip(*rows)))))
    for pairs, n_docs, weight, bitmaps in bitmap_rows(*linked_pairs(*map(np.concatenate, zip(*parts)), width)):
        for i in range(0, len(pairs), _ROWS_PER_BATCH):
            some = slice(i, i + _ROWS_PER_BATCH)
            size = len(pairs[some])
            yield batch(block=np.full(size, rows[0][0]), a=pairs[some] // width, b=pairs[some] % width,
                        n_docs=n_docs[some], weight=np.full(size, weight), docs=bitmaps[some])


def _score_block(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """Add to each document of a block what its pairs' bitmaps bring."""
    scores = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    for batch in postings.select(["docs", "best", "count"]).to_batches():
        found = [decompress(bitmap) for bitmap in batch.column(0).to_pylist()]
        if found:
            slots, sizes = np.concatenate(found), np.array(list(map(len, found)))
            for row, column in zip(scores, batch.columns[1:]):
                np.add.at(row, slots, np.repeat(column.to_numpy(), sizes))
    n_best, count_sum = scores[:, documents["slot"].to_numpy()]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return pa.table([pa.array(n_best) if n == "n_best" else pa.array(count_sum) if n == "count_sum" else documents[n]
                     for n in names], names=names)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align both tokenizers on every text and score the links corpus-wide.

    One row per row of ``docs``: ``doc_id``, tokens by A and B (``n_a``,
    ``n_b``), ``n_groups``, ``n_links``, ``groups_sha256`` of the groups as
    text, and two scores.  A pair of ids counts the documents in which it is
    linked: ``count_sum`` adds up that count over the links, and ``n_best`` is
    the number of links whose count is the highest of their A id, ties
    included.

    A text that is null or empty, or that either vocabulary cannot spell
    exactly, has no tokens: zeros and an empty digest.  Repeated and null ids
    are documents of their own, and other columns are ignored.
    """
    columns = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    index = write_and_reread(columns.mapInArrow(_index_blocks(byte_vocabulary, piece_model), INDEX_SCHEMA),
                             f"{fresh_dir(docs.sparkSession, 'alignment')}/index")
    postings = index.where("a IS NOT NULL")
    # Blocks hold different documents, so a pair's counts add up.
    counts = postings.groupBy("a", "b").agg(F.sum("n_docs").alias("n"))
    # One A id has at most as many rows here as B has ids.
    highest = F.max("n").over(Window.partitionBy("a"))
    counts = counts.select("a", "b", "n", (F.col("n") == highest).cast("bigint").alias("is_best"))
    scored = postings.join(counts, ["a", "b"]).select(
        F.col("block").alias("scored"), "docs", (F.col("weight") * F.col("is_best")).alias("best"), (F.col("weight") * F.col("n")).alias("count"))
    documents = index.where("a IS NULL").select("block", "slot", *[c.split()[0] for c in DOCUMENT_COLUMNS.split(", ")], "groups_sha256")
    return documents.groupBy("block").cogroup(scored.groupBy("scored")).applyInArrow(_score_block, ALIGNED_SCHEMA)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document."""
    return align_tokens(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"),
                        vocabulary_path("piece_bpe_32k.model"))
