"""Statistics equal a plain count over the text."""

import os
import re
from collections import Counter

from petrostar.llm.tables import read_table
from petrostar.llm.text_statistics import STATISTICS, with_statistics


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered),
            len(re.findall("[A-Z]", text)), len(re.findall("[!?]", text)))


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x " * 30, "l1 w\nl1 w\n\n\nl1 w \n", "é日 \x0b\x0c#|<>!?𝒳",
             "a b c d e f g a b c d e f q r s t u v w x a b c d e", "\u00a0 a\u00a0b\x85", "A\r\nA\r\n"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, n_words STRING")
    got = {r.row.doc_id: tuple(r[s] for s in STATISTICS) for r in with_statistics(docs).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_whole_table(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    for r in with_statistics(docs).collect():
        assert tuple(r[s] for s in STATISTICS) == counted(r.row.text)
