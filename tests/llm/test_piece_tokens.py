"""Pieces equal the library's, and their spans lie where the library puts them."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from petrostar.llm.character_map import CharacterMap, compiled_rules
from petrostar.llm.piece_tokens import PieceTokens, decode_pieces, encode_pieces, piece_digests
from petrostar.llm.tables import read_table
from petrostar.llm.vocabulary import vocabulary_path

PATH = vocabulary_path("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
ENCODER = PieceTokens(PATH)

PARTS = ["word", " ", "  ", "\n", "é", "é", "日本", "ﬁ", "Ⅷ", "▁", "\t", "𝔘", "　", "<s>", "<0x0A>", "\0",
         "ｶﾞ", "a" * 20, "​", "½"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=60))
def test_same_ids_as_the_library(parts):
    text = "".join(parts)
    [(ids, starts, ends)] = ENCODER.encode_batch([text])
    assert ids.tolist() == LIBRARY.encode(text)
    assert ENCODER.decode_batch([ids.tolist()]) == [LIBRARY.decode(ids.tolist())]
    raw = text.encode()
    for i, start, end in zip(ids.tolist(), starts.tolist(), ends.tolist()):
        found = raw[start:end].replace("▁".encode(), b" ")
        assert ENCODER.token_bytes[i] == (b" " if start == 0 else b"") + found or ENCODER.token_bytes[i] == found
    assert b"".join(raw[s:e] for s, e in zip(starts, ends)) == raw


@pytest.fixture(scope="module", params=["nmt_nfkc", "nfkc_cf"])
def compiled(request):
    """A normaliser of the library and the same one read from its compiled map."""
    library = SentencePieceNormalizer(rule_name=request.param)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = CharacterMap(compiled_rules(spec.precompiled_charsmap), leading_space=spec.add_dummy_prefix,
                       single_spaces=spec.remove_extra_whitespaces)
    return library, own


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from([p for p in PARTS if p not in ("▁", "\0")]), max_size=40))
def test_compiled_map_gives_the_librarys_text_and_offsets(compiled, parts):
    library, own = compiled
    text = "".join(parts)
    want, offsets = library.normalize(text, with_offsets=True)
    got = own.normalise(text)
    assert got.text.replace(" ", "▁") == want.replace(" ", "▁")
    if got.starts is not None:
        at = [0]
        for character in text:
            at.append(at[-1] + len(character.encode()))
        byte = 0
        for character, offset in zip(got.text, offsets):
            assert got.starts[byte] == at[offset]
            byte += len(character.encode())


def test_a_changed_character_keeps_its_place():
    own = CharacterMap({"ﬁ": "fi", "é": "é"}, single_spaces=True)
    got = own.normalise(" ﬁne é ")
    assert got.text == " fine é"
    assert list(zip(got.starts.tolist(), got.ends.tolist())) == [
        (1, 1), (1, 4), (1, 4), (4, 5), (5, 6), (6, 7), (7, 10), (7, 10)]


def test_long_runs():
    for text in (" " * 300_000, "a" * 100_000, "\n" * 100_000, "日本語" * 30_000):
        assert ENCODER.encode_batch([text])[0][0].tolist() == LIBRARY.encode(text)


def test_whole_table_matches_the_library(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = set()
    for d in read_table(spark, folder, "documents").collect():
        ids = LIBRARY.encode(d.text or "")
        want.add((d.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()))
    assert set(map(tuple, piece_digests(spark, folder).collect())) == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (1, "", None)], "doc_id BIGINT, text STRING, ids STRING")
    rows = encode_pieces(docs, PATH)
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (1, [], [], []), (1, [], [], []), (None, LIBRARY.encode("a b"), [0, 1], [1, 3])]
    assert [r[0] for r in rows.select(decode_pieces("ids", PATH)).distinct().orderBy(decode_pieces("ids", PATH)).collect()] == ["", "a b"]
    assert encode_pieces(docs.limit(0), PATH).count() == 0
