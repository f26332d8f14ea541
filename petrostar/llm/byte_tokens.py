"""Byte-level BPE ids of whole texts, and the way back.

Documents share passages.  A rolling hash cuts every text where its content
says so, hence a shared passage falls into the same chunks wherever it
stands, and a chunk met again takes its ids from memory.  Ids near a chunk's
edges may differ from those of the whole text.  So around each join the text
is encoded anew, out to the nearest places on both sides where chunk and
whole text are sure to agree: a single space between two other characters
always starts a unit of the vocabulary's splitter, and nothing before a unit's
start changes how the text after it is split.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.tables import read_table
from petrostar.llm.vocabulary import byte_symbols, read_model, vocabulary_path

# How byte-level vocabularies of this family split text into units.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_BITS = 9
_WINDOW_STEPS = (1, 2, 4, 8, 16)
_STEP = np.uint32(0x9E3779B1)
_TEXTS_PER_CALL = 256
_AGREEMENT = re.compile(r"(?<=\S) (?=\S)")
# White space as the splitter knows it.  It recurses along a run, so long runs
# are cut out before.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def chunk_cuts(text: str, bits: int = CHUNK_BITS) -> list[int]:
    """Places to cut ``text``, one in ``2 ** bits`` characters on average;
    each depends on the 32 characters after it and on nothing else."""
    rolling = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    for step in _WINDOW_STEPS:
        if len(rolling) <= step:
            return []
        rolling = (rolling[:-step] * _STEP ^ rolling[:-step] >> np.uint32(15)) + rolling[step:]
    found = np.flatnonzero(rolling * _STEP >> np.uint32(32 - bits) == 0)
    return found[found > 0].tolist()


class ByteTokens:
    """Encodes as ``tokenizers`` does with the vocabulary at ``path`` and
    ``add_special_tokens=False``; the ids of up to ``capacity`` chunks are
    remembered between calls."""

    def __init__(self, path: str, capacity: int = 30_000):
        model, symbols = read_model(path), byte_symbols()
        with open(path, encoding="utf-8") as f:
            special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, token)): i
                 for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"][a + b] for a, b in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=UNITS, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = dict(zip(ranks.values(), ranks)) | {i: token.encode() for token, i in special.items()}
        self.special = special
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.capacity = capacity
        self.encoded_chunks = 0
        self._known: dict[str, tuple[int, int, np.ndarray]] = {}

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of ``text`` in one go, where special tokens' strings are plain text."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character belongs to what follows the run.
            end = run.end() - (run.end() < len(text))
            parts += [self.encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      np.array(self.encoding._encode_single_piece(text[run.start():end]), np.uint32)]
            at = end
        rest = self.encoding.encode_to_numpy(text[at:], disallowed_special=())
        return np.concatenate([*parts, rest]) if parts else rest

    def _encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.concatenate([np.array([self.special[part]], np.uint32) if part in self.special else self.encode_plain(part)
                                   for part in self._special.split(text)])
        return self.encode_plain(text)

    def _chunk(self, chunk: str) -> tuple[int, int, np.ndarray]:
        """First and last place of agreement in ``chunk``, and the ids between."""
        found = self._known.get(chunk)
        if found is None:
            if len(self._known) >= self.capacity:
                self._known.clear()
            first = _AGREEMENT.search(chunk)
            start = end = len(chunk)
            if first:
                start, end = first.start(), chunk.rfind(" ")
                while not _AGREEMENT.match(chunk, end):
                    end = chunk.rfind(" ", 0, end)
            found = self._known[chunk] = start, end, self._encode(chunk[start:end])
            self.encoded_chunks += 1
        return found

    def encode(self, text: str) -> np.ndarray:
        parts, join, at = [], "", 0
        for cut in [*chunk_cuts(text), len(text)]:
            chunk, at = text[at:cut], cut
            start, end, ids = self._chunk(chunk)
            join += chunk[:start]
            if start < len(chunk):
                parts += [self._encode(join), ids]
                join = chunk[end:]
        parts.append(self._encode(join))
        return np.concatenate(parts)

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids, errors="replace")


@lru_cache(maxsize=1)
def byte_tokens(path: str) -> ByteTokens:
    """One encoder per Python worker, so tasks share the chunks it knows."""
    return ByteTokens(path)


def encode_texts(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text.

    A null text counts as empty and has no ids.  Rows are handled one by one
    where they are read, so null and repeated ids pass through; other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens(vocabulary)
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_PER_CALL):
                part = batch.slice(i, _TEXTS_PER_CALL)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])

    columns = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(encode, "doc_id BIGINT, ids ARRAY<INT>")


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of ids, special tokens written out; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = byte_tokens(vocabulary)
        return pa.array([None if x.values is None else encoder.decode(x.values.to_numpy().tolist()) for x in lists],
                        pa.string())

    return decode(ids)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's ids and of the text they decode to."""
    path = vocabulary_path("byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", path), 256).alias("decoded_sha256"))
