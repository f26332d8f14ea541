"""SentencePiece ids of whole texts, where each piece stands in its text, and
the way back.

Texts are normalised here, by the character map compiled into the model,
because the map's alignment is what leads from a piece back to the bytes of
the original text.  The library then cuts the normalised text into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from petrostar.llm.character_map import SPACE_SIGN, CharacterMap, compiled_rules
from petrostar.llm.tables import read_table
from petrostar.llm.vocabulary import vocabulary_path

_TEXTS_PER_CALL = 256
ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>"


class PieceTokens:
    """Encodes and decodes as ``sentencepiece`` does with the model at ``path``,
    without begin and end ids.

    The model must spell characters it lacks as bytes, so that every id has a
    fixed number of bytes, and must mark words by a space before them.
    """

    def __init__(self, path: str):
        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models with byte fallback and leading spaces are supported")
        spec = model.normalizer_spec
        self.characters = CharacterMap(compiled_rules(spec.precompiled_charsmap), leading_space=spec.add_dummy_prefix,
                                       single_spaces=spec.remove_extra_whitespaces)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.token_bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                            else p.piece.replace(SPACE_SIGN, " ").encode() for p in model.pieces]
        self.lengths = np.array([len(b) for b in self.token_bytes], np.int64)
        self._decoder = SentencePieceProcessor(model_proto=model.SerializeToString())
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self._encoder = SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode_batch(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids and the first and the end byte of each in the
        text's UTF-8 form.

        A character spelt as several bytes has a piece for each.  Where a rule
        of the character map changed characters, all pieces made from them
        span all of them.
        """
        aligned = [self.characters.normalise(text) for text in texts]
        out = []
        for source, ids in zip(aligned, self._encoder.encode_as_numpy([a.text for a in aligned])):
            end = np.cumsum(self.lengths[ids])
            out.append((ids, *source.spans(end - self.lengths[ids], end)))
        return out

    def decode_batch(self, ids: list[list[int]]) -> list[str]:
        return self._decoder.decode(ids, num_threads=1)


@lru_cache(maxsize=1)
def piece_tokens(path: str) -> PieceTokens:
    """One encoder per Python worker."""
    return PieceTokens(path)


def encode_pieces(docs: DataFrame, model: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and the byte span of each id
    in the text, from ``starts`` to before ``ends``.

    A null text counts as empty and has no ids.  Rows are handled one by one
    where they are read, so null and repeated ids pass through; other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokens(model)
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_PER_CALL):
                part = batch.slice(i, _TEXTS_PER_CALL)
                found = encoder.encode_batch([text or "" for text in part.column(1).to_pylist()])
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)], dtype=np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(column).astype(np.int32)))
                         for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], names=["doc_id", "ids", "starts", "ends"])

    columns = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(encode, ENCODED_SCHEMA)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """The text of a column of ids; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        encoder, out = piece_tokens(model), []
        for i in range(0, len(lists), _TEXTS_PER_CALL):
            part = lists.slice(i, _TEXTS_PER_CALL)
            texts = encoder.decode_batch([ids or [] for ids in part.to_pylist()])
            out += [text if known else None for text, known in zip(texts, part.is_valid().to_pylist())]
        return pa.array(out, pa.string())

    return decode(ids)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's ids and of the text they decode to."""
    path = vocabulary_path("piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", path), 256).alias("decoded_sha256"))
