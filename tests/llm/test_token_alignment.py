"""Alignment against a plain count over all links."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from petrostar.llm.tables import read_table
from petrostar.llm.token_alignment import align_tokens, aligned_documents, bitmap_rows, compress, decompress
from petrostar.llm.vocabulary import byte_symbols, vocabulary_path

BYTES, PIECES = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


def brute_force(docs):
    """The result rows for ``(doc_id, text)`` pairs, link by link."""
    by_a, by_b, symbols = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), byte_symbols()
    by_a.encode_special_tokens = True
    groups_of, held = [], defaultdict(set)
    for number, (_, text) in enumerate(docs):
        groups_of.append([])
        if not text:
            continue
        a = [(i, bytes(symbols[c] for c in by_a.id_to_token(i))) for i in by_a.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if by_b.is_byte(i) else p.replace("▁", " ").encode())
             for i in by_b.encode(text) for p in [by_b.id_to_piece(i)]]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            continue
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        start = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [side.index(end, s) + 1 for side, s in zip(ends, start)]
            groups_of[-1].append(([i for i, _ in a[start[0]:stop[0]]], [i for i, _ in b[start[1]:stop[1]]]))
            start = stop
        for some, others in groups_of[-1]:
            for pair in ((i, j) for i in some for j in others):
                held[pair].add(number)
    best = defaultdict(int)
    for (i, _), where in held.items():
        best[i] = max(best[i], len(where))
    rows = []
    for (doc_id, _), groups in zip(docs, groups_of):
        links = [(i, j) for some, others in groups for i in some for j in others]
        text = ";".join(",".join(map(str, some)) + "|" + ",".join(map(str, others)) for some, others in groups)
        rows.append((doc_id, sum(len(x) for x, _ in groups), sum(len(x) for _, x in groups), len(groups), len(links),
                     sum(len(held[p]) == best[p[0]] for p in links), sum(len(held[p]) for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return Counter(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert Counter(map(tuple, aligned_documents(spark, folder).collect())) == brute_force(docs)


def test_odd_rows(spark):
    # Made-up texts with signs that one vocabulary or both spell as bytes.
    docs = [(1, "the cat the cat"), (1, "the cat the cat"), (None, "a▁b"), (2, None), (3, ""), (4, "<|endoftext|> <s>"),
            (5, "日本語 𝔘𝔘𝔘 \n\n  x"), (6, "a" * 3_000 + " " * 500), (7, "12345 " * 200)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id BIGINT, text STRING, a STRING").repartition(3)
    assert Counter(map(tuple, align_tokens(table, BYTES, PIECES).collect())) == brute_force(docs)
    assert align_tokens(table.limit(0), BYTES, PIECES).count() == 0


def test_bitmaps():
    for size in (0, 1, 4_095, 4_096, 60_000):
        slots = np.sort(np.random.default_rng(size).permutation(1 << 16)[:size])
        assert decompress(compress(slots)).tolist() == slots.tolist()
        assert len(compress(slots)) <= 8_192
    pairs, slots, links = np.array([3, 3, 3, 9]), np.array([0, 4, 7, 4]), np.array([1, 6, 18, 2])
    total, counted = Counter(), Counter()
    for found, n_docs, weight, bitmaps in bitmap_rows(pairs, slots, links):
        for pair, n, bitmap in zip(found.tolist(), n_docs.tolist(), bitmaps):
            counted[pair] += n
            for slot in decompress(bitmap).tolist():
                total[pair, slot] += weight
    assert counted == {3: 3, 9: 1}
    assert total == dict(zip(zip(pairs.tolist(), slots.tolist()), links.tolist()))
