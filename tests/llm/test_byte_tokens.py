"""Chunked encoding equals encoding the whole text."""

import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from petrostar.llm.byte_tokens import ByteTokens, chunk_cuts, encode_texts, token_digests
from petrostar.llm.tables import read_table
from petrostar.llm.vocabulary import vocabulary_path

PATH = vocabulary_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = ByteTokens(PATH, capacity=100)


def expected(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(
    ["word", " ", "  ", "\n", "'s", "é", "日本", "<|endoftext|>", "12", "!!", "\t", " ", "a" * 40, "\x1c", "\x85"]),
    max_size=400))
def test_same_ids_as_the_tokenizer(pieces):
    text = "".join(pieces)
    ids = ENCODER.encode(text).tolist()
    assert ids == expected(text)
    assert ENCODER.decode(ids) == text


def test_texts_without_spaces_and_long_runs():
    for text in ("", "x" * 20_000, " " * 5_000 + "a", "日本語" * 3_000, "ab " * 9_000):
        assert ENCODER.encode(text).tolist() == expected(text)


def test_very_long_white_space():
    # Made-up texts, as broken exports can hold them.
    for text in (" " * 2_000_000, "\n" * 2_000_000, "a" + " " * 1_500_000 + "b<|endoftext|>" + "\t \u3000" * 20_000 + "\nc d"):
        assert ENCODER.encode(text).tolist() == expected(text)


def test_a_shared_passage_is_encoded_once():
    passage = " ".join(f"word{i * i}" for i in range(2_000))
    assert len(chunk_cuts(passage)) > 10
    encoder = ByteTokens(PATH)
    encoder.encode("An opening. " + passage)
    first = encoder.encoded_chunks
    encoder.encode("Another start, and then: " + passage + " The end.")
    assert encoder.encoded_chunks - first <= 3


def test_whole_table_matches_the_tokenizer(spark, data_root):
    rows = token_digests(spark, os.path.join(data_root, "sf0.001")).collect()
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").collect()
    want = set()
    for d in docs:
        ids = expected(d.text or "")
        decoded = TOKENIZER.decode(ids, skip_special_tokens=False)
        want.add((d.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256(decoded.encode()).hexdigest()))
    assert set(map(tuple, rows)) == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (1, "", None)], "doc_id BIGINT, text STRING, ids STRING")
    assert sorted(encode_texts(docs, PATH).collect(), key=str) == [(1, []), (1, []), (None, expected("a b"))]
    assert encode_texts(docs.limit(0), PATH).count() == 0
