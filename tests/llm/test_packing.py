"""Packing keeps every token once and picks the cheapest cuts."""

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petrostar.llm.packing import choose_cuts, pack_documents, packed_pieces, split_remainder
from petrostar.llm.vocabulary import vocabulary_path
from petrostar.llm.word_tokens import WordTokens

VOCABULARY = "word_bpe_49k.json"


def cost(cuts, penalty, length):
    edges = [0, *cuts]
    if any(b - a > length for a, b in zip(edges, edges[1:])):
        return float("inf")
    return sum(length - (b - a) + penalty[b] for a, b in zip(edges, edges[1:]))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 5)), min_size=1, max_size=8))
def test_cuts_cost_no_more_than_any_other_choice(steps):
    positions = np.cumsum([0] + [s for s, _ in steps])
    penalties = np.array([0.0] + [p for _, p in steps])
    penalty = dict(zip(positions.tolist(), penalties.tolist()))
    inner, end = positions[1:-1].tolist(), int(positions[-1])
    every = [[*c, end] for n in range(len(inner) + 1) for c in combinations(inner, n)]
    best = min(cost(c, penalty, 8) for c in every)
    assert cost(choose_cuts(positions, penalties, 8), penalty, 8) == best


def test_remainder_is_cut_into_powers_of_two_only_where_that_pays():
    assert split_remainder(1536, 2048, 16) == [1024, 512]
    assert split_remainder(2047, 2048, 16) == [2047]
    assert split_remainder(1024, 2048, 16) == [1024]


def test_encoder_agrees_with_the_tokenizer_on_odd_text():
    path = vocabulary_path(VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    texts = ["", " ", "a..b, c.", "don't stop; it's", "İ. Σας Σ ǅ,", "x<|endoftext|>y <|startoftext|>", "\0 \x85 \x1c",
             "é. ́", "日本 語。", "a\r\nb\tc", "1,000.5 ² ½", *(f"a{chr(c)}b {chr(c)}." for c in range(1, 0x500))]
    encoded = WordTokens(path, capacity=50).encode_batch(texts)
    assert [e.tolist() for e in encoded] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_token_lies_in_one_piece(spark):
    text = "One sentence here. Another one follows, a bit longer than the first! "
    rows = [(1, text * 400), (2, None), (3, ""), (None, "no id"), (5, text), (5, text), (6, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumns(
        {"start": F.lit("x"), "offset": F.lit("y")}).coalesce(1)
    pieces = pack_documents(docs, vocabulary_path(VOCABULARY), length=256).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY))
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows]
    ordered = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in ordered]).tolist()
    assert ids == [i for w in want for i in w]
    sequences = defaultdict(int)
    for p in ordered:
        assert p.offset == sequences[p.sequence_id] and p.length * 4 == len(p.ids)
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 256


def test_no_documents_give_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert pack_documents(empty, vocabulary_path(VOCABULARY)).count() == 0


def test_little_padding(spark, data_root):
    pieces = packed_pieces(spark, os.path.join(data_root, "sf0.01"))
    sizes = [r.n for r in pieces.groupBy("sequence_id").agg({"length": "sum"}).toDF("s", "n").collect()]
    padding = sum(2048 - n for n in sizes if n & (n - 1))
    assert padding < 0.01 * sum(sizes)

