"""Token ids of whole texts for vocabularies that drop white space.

Such a vocabulary never builds a token across a space, so a text's ids are
its words' ids in a row.  Words repeat far more often than texts do: each is
encoded once and remembered, which costs a fraction of encoding every text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from petrostar.llm.vocabulary import byte_symbols, read_model

_WORD_END = "</w>"
_SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")

# ASCII and Latin letters whose lower case is one letter again: text on which
# Unicode normalisation does nothing and every library agrees on the classes.
_LATIN = re.compile("(?:(?!<\\|)[!-~\u00c0-\u012f\u0131-\u024f])+")
# The vocabulary's units: contractions, letters, single digits, other signs.
_UNITS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_UNIT_END = b"\0"
_SEPARATOR = ord("\n")


class WordTokens:
    """Encodes texts exactly as ``tokenizers`` does with the vocabulary at
    ``path`` and ``add_special_tokens=False``.

    Texts are cut at spaces and newlines only; rarer white space stays inside
    a piece.  Latin pieces go through ``tiktoken`` with the same merges,
    which is ten times as fast; all others through ``tokenizers``.  At most
    ``capacity`` pieces are remembered between calls.
    """

    def __init__(self, path: str, capacity: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        self._known: dict[str, bytes] = {"": b""}
        vocab = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocab.values()) + 1, bool)
        for token, i in vocab.items():
            self.ends_sentence[i] = token.removesuffix(_WORD_END).endswith(_SENTENCE_ENDS)
        self._latin, self._ids = _latin_encoding(path)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > self.capacity:
            self._known = {"": b""}
        self._learn(set().union(*pieces).difference(self._known))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, p)), np.uint32) for p in pieces]

    def _learn(self, pieces: set[str]) -> None:
        latin = [p for p in pieces if _LATIN.fullmatch(p)]
        if latin:
            units = _UNITS.sub("\\g<0>\0", "\n".join(latin).lower())
            ranks = self._latin.encode_to_numpy(units)
            ends = np.append(np.flatnonzero(ranks == _SEPARATOR), len(ranks)) * self._ids.itemsize
            raw, start = self._ids[ranks].tobytes(), 0
            for piece, end in zip(latin, ends.tolist(), strict=True):
                self._known[piece] = raw[start:end]
                start = end + self._ids.itemsize
        others = list(pieces.difference(latin))
        for piece, encoding in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            self._known[piece] = np.array(encoding.ids, np.uint32).tobytes()


def _latin_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary's merges as byte ranks, with a zero byte for the end of
    a unit, and the vocabulary's id of each rank."""
    model, symbols = read_model(path), byte_symbols()

    def raw(token: str) -> bytes:
        word = token.removesuffix(_WORD_END)
        return bytes(map(symbols.__getitem__, word)) + _UNIT_END * (word != token)

    tokens = [bytes([b]) for b in range(256)] + [bytes([b]) + _UNIT_END for b in range(256)]
    tokens += [raw(a) + raw(b) for a, b in model["merges"]]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    ids = np.zeros(len(tokens), np.uint32)
    for token, i in model["vocab"].items():
        if all(c in symbols for c in token.removesuffix(_WORD_END)) and raw(token) in ranks:
            ids[ranks[raw(token)]] = i
    return tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={}), ids


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker, so tasks share the words it knows."""
    return WordTokens(path)
