"""Pack documents, in order, into fixed-length training sequences.

The token streams of a partition's documents are laid end to end and cut into
windows of at most ``length`` tokens.  Dynamic programming picks the cuts: a
window costs its padding, a cut inside a document costs a penalty, smaller at
a sentence end than within a sentence.  The cheapest predecessor of a cut is
the minimum over a sliding range of earlier cuts, which a monotone queue
gives in constant time, so the work is linear in the number of sentences.

Every partition is packed where it is read; nothing is shuffled.  Memory is
bounded by ``BUFFER_WINDOWS`` windows plus one document and one Arrow batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.tables import read_table
from petrostar.llm.vocabulary import vocabulary_path
from petrostar.llm.word_tokens import word_tokens

BUFFER_WINDOWS = 64
_TEXTS_PER_CALL = 256
_PARTITION_SHIFT = 33

PIECE_SCHEMA = ("doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
                "sequence_id BIGINT, offset BIGINT")
_ARROW_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                           ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                           ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass(frozen=True)
class Costs:
    """Penalties in units of one padding token."""

    sentence_cut: float = 1.0
    inner_cut: float = 6.0
    inner_step: int = 24


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int, last: bool = True) -> list[int]:
    """The cheapest cut positions, the first of ``positions`` left out.

    ``positions`` ascend by at most ``length`` from one to the next;
    ``penalties`` holds what a cut at each costs.  The last position is a cut
    if ``last``; otherwise, as more text follows, the cuts may end at any
    position less than ``length`` before it.
    """
    at, penalty = positions.tolist(), penalties.tolist()
    # A cut's key is its cost plus its position: the window from cut j to
    # position p then costs key[j] + length - p.
    key, back = [float(at[0])], [0]
    queue = deque([0])
    for i in range(1, len(at)):
        while at[queue[0]] < at[i] - length:
            queue.popleft()
        best = queue[0]
        own = key[best] + length + penalty[i]
        key.append(own)
        back.append(best)
        while queue and key[queue[-1]] >= own:
            queue.pop()
        queue.append(i)
    i = len(at) - 1
    if not last:
        i = min((j for j in range(1, len(at)) if at[j] > at[-1] - length), key=lambda j: key[j] - at[j])
    cuts = []
    while i:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


def split_remainder(size: int, length: int, cut_cost: float) -> list[int]:
    """Lengths for the last ``size`` tokens of a stream.

    A sequence whose length is a power of two needs no padding, so the rest
    is cut into such lengths where that costs less than padding it.
    """
    powers = [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]
    return powers if (len(powers) - 1) * cut_cost < length - size else [size]


class _Stream:
    """The tokens of one partition that are not yet in a sequence."""

    def __init__(self, ends_sentence: np.ndarray, length: int, costs: Costs, first_sequence: int):
        self.ends_sentence, self.length, self.costs = ends_sentence, length, costs
        self.sequence = first_sequence
        self.documents: deque = deque()  # (doc_id, ids, tokens already packed)
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, ids, 0))
        self.size += len(ids)

    def _cuts(self, last: bool) -> list[int]:
        positions, penalties, base = [np.zeros(1, np.int64)], [np.zeros(1)], 0
        for _, ids, done in self.documents:
            rest = ids[done:]
            ends = np.flatnonzero(self.ends_sentence[rest]) + 1
            inner = np.setdiff1d(np.arange(self.costs.inner_step, len(rest), self.costs.inner_step), ends)
            ends = ends[ends < len(rest)]
            at = np.concatenate([ends, inner, [len(rest)]])
            cost = np.repeat([self.costs.sentence_cut, self.costs.inner_cut, 0.0], [len(ends), len(inner), 1])
            order = np.argsort(at)
            positions.append(at[order] + base)
            penalties.append(cost[order])
            base += len(rest)
        return choose_cuts(np.concatenate(positions), np.concatenate(penalties), self.length, last)

    def take(self, last: bool) -> Iterator[tuple]:
        """Pieces of full windows; of all remaining tokens if ``last``."""
        if not self.size:
            return
        sizes = np.diff([0, *self._cuts(last)]).tolist()
        if last:
            sizes[-1:] = split_remainder(sizes[-1], self.length, self.costs.inner_cut)
        for size in sizes:
            yield from self._sequence(size)

    def _sequence(self, size: int) -> Iterator[tuple]:
        offset = 0
        while offset < size:
            doc_id, ids, done = self.documents.popleft()
            n = min(size - offset, len(ids) - done)
            yield doc_id, done, n, ids[done:done + n].astype("<u4").tobytes(), len(ids), self.sequence, offset
            offset += n
            if done + n < len(ids):
                self.documents.appendleft((doc_id, ids, done + n))
        self.size -= size
        self.sequence += 1


def pack_documents(docs: DataFrame, vocabulary: str, *, length: int = 2048, end_id: int = 1,
                   costs: Costs = Costs(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of ``docs`` laid into sequences of at most ``length``.

    Each document is its text's ids followed by ``end_id``.  One row per piece:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` within the sequence.  Documents keep the order in which
    they are read.  A null or empty text is a document of ``end_id`` alone;
    null and repeated ids are packed like any other row; other columns are
    ignored; no documents give no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(vocabulary)
        stream = _Stream(encoder.ends_sentence, length, costs, TaskContext.get().partitionId() << _PARTITION_SHIFT)
        end = np.array([end_id], np.uint32)

        def rows(last: bool) -> pa.RecordBatch:
            pieces = list(stream.take(last))
            columns = zip(*pieces) if pieces else [[]] * len(_ARROW_SCHEMA)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

        for batch in batches:
            for i in range(0, len(batch), _TEXTS_PER_CALL):
                part = batch.slice(i, _TEXTS_PER_CALL)
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode_batch(texts)):
                    stream.add(doc_id, np.concatenate([ids, end]))
                    if stream.size >= BUFFER_WINDOWS * length:
                        yield rows(last=False)
        yield rows(last=True)

    columns = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(pack, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of ``documents`` lies in the packed sequences, with a
    checksum of every piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
