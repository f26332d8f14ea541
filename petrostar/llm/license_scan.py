"""Find licence notices in texts by patience alignment.

A passage is aligned with a notice on the words that occur once in each: the
longest run of them in the same order gives anchors, and the gaps between
anchors are aligned in the same way.  The share of the notice that finds its
place is its coverage, so edited, rewrapped or partly cut notices are found.
The words that tell a licence from its relatives, such as its version, have to
be the notice's own whatever the coverage.

Only passages that hold enough of a notice's words are aligned.  The whole
text is searched, and a notice that occurs again is reported again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrostar.llm.license_templates import TEMPLATES
from petrostar.llm.tables import read_table

COVERAGE = 0.8
# One changed word can name another licence in notices shorter than this, so
# they have to be found whole.
SHORT_WORDS = 12
# A passage may be longer than the notice by this factor.
STRETCH = 1.25
_WORD = re.compile(r"\w+")
# The kind and version by which related licences differ, in words with single spaces.
_KIND = re.compile(r"\b(?:([la])(?:esser |ibrary |ffero )?)?(?:general public|gpl)\b|\bcc by((?: (?:nc|nd|sa))*)\b")
_VERSION = re.compile(r"\b(?:v|version|license|gpl|by|nc|nd|sa) ?(\d)\b")

MATCH_SCHEMA = "doc_id BIGINT, license STRING, coverage DOUBLE, first_word BIGINT, last_word BIGINT"


def longest_ascent(values: list[int]) -> list[int]:
    """Positions of a longest strictly ascending subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [value], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions in ``text`` and ``template`` that hold the same word,
    ascending in both."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        low, high, t_low, t_high = gaps.pop()
        once, t_once = (Counter(words) for words in (text[low:high], template[t_low:t_high]))
        at = {w: i for i, w in enumerate(template[t_low:t_high], t_low) if t_once[w] == 1 and once[w] == 1}
        shared = [(i, at[w]) for i, w in enumerate(text[low:high], low) if w in at]
        anchors = [shared[i] for i in longest_ascent([t for _, t in shared])]
        if anchors:
            found += anchors
            edges = [(low - 1, t_low - 1), *anchors, (high, t_high)]
            gaps += [(a + 1, b, s + 1, t) for (a, s), (b, t) in zip(edges, edges[1:]) if b - a > 1 and t - s > 1]
    return sorted(found)


def identity(words: list[str]) -> tuple | None:
    """What tells the first licence named in ``words`` from its relatives: its
    kind and version; None without a version."""
    text = " ".join(words)
    kind, version = _KIND.search(text), _VERSION.search(text)
    return version and (version[1], kind[1] or kind[2] or "" if kind else "")


class LicenseScanner:
    def __init__(self, templates: list[tuple[str, str]], coverage: float = COVERAGE):
        self.templates = [(name, _WORD.findall(text.lower())) for name, text in templates]
        self._row = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in self.templates for w in words))}
        # How often each word is in each template.
        self._uses = np.array([[t.count(w) for _, t in self.templates] for w in self._row])
        self._needs = np.array([len(t) * (coverage if len(t) >= SHORT_WORDS else 1) for _, t in self.templates])

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, first and last word of each notice in ``text``;
        where notices overlap, the one with most of its words there."""
        words = _WORD.findall(text.lower())
        present = [self._row[w] for w in self._row.keys() & words]
        possible = np.flatnonzero(self._uses[present].sum(axis=0) >= self._needs).tolist()
        if not possible:
            return []
        rows = np.fromiter((self._row.get(w, -1) for w in words), np.int64, len(words))
        some = np.flatnonzero(rows >= 0)
        found = []
        for i in possible:
            name, template = self.templates[i]
            found += [(-m[0] * len(template), (name, *m))
                      for m in self._find(words, some[self._uses[rows[some], i] > 0], template, self._needs[i])]
        kept: list[tuple[str, float, int, int]] = []
        for _, match in sorted(found):
            if all(match[2] > k[3] or match[3] < k[2] for k in kept):
                kept.append(match)
        return kept

    def _find(self, words: list[str], at: np.ndarray, template: list[str], need: float) -> Iterator[tuple[float, int, int]]:
        span = int(len(template) * STRETCH)
        dense = np.searchsorted(at, at + span) - np.arange(len(at)) >= need
        named, done = identity(template), -1
        for start in at[dense].tolist():
            if start <= done or words[start] not in template[:max(1, int(len(template) - need) + 1)]:
                continue
            pairs = align(words[start:start + span], template)
            if len(pairs) >= need:
                first = start + pairs[0][0]
                if named and identity(words[first:first + span]) != named:
                    continue
                done = start + pairs[-1][0]
                yield len(pairs) / len(template), first, done


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """One row per licence notice in ``docs(doc_id, text)``: ``doc_id``,
    ``license``, ``coverage`` and the positions of its first and last word.

    Texts are scanned one by one where they are read.  Null, empty and clean
    texts give no rows; null and repeated ids pass through; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, coverage)
        for batch in batches:
            rows = [(doc_id, *m) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)) if text
                    for m in scanner.scan(text)]
            columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, MATCH_SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
