"""The character map compiled into a SentencePiece model, with alignment.

The map is a list of rules "these characters become those".  At each place of
a text the longest rule that fits is applied; a character without a rule stays
as it is.  Every byte of the result remembers which bytes of the source it
comes from, so whatever is found in the result can be shown in the source.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

SPACE_SIGN = "▁"


@dataclass(frozen=True)
class Aligned:
    """A normalised text and, for each of its UTF-8 bytes, the source bytes
    ``starts[i]`` to ``ends[i]`` it comes from.  Both are None where byte ``i``
    comes from source byte ``i - shift``."""

    text: str
    shift: int = 0
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def spans(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The source spans of the non-empty spans ``begin`` to ``end``."""
        if self.starts is None:
            return np.maximum(begin - self.shift, 0), end - self.shift
        return self.starts[begin], self.ends[end - 1]


def compiled_rules(compiled: bytes) -> dict[str, str]:
    """All rules of a compiled map.

    The layout: the length of a double-array trie in bytes, the trie as 32-bit
    units, then the replacements, each ending in a zero byte.  A unit holds a
    label (low 8 bits and the sign bit), a flag for a value (bit 8) and the
    distance to its children (from bit 10, in steps of 256 if bit 9 is set).
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    trie = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size:]

    def children(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)

    labels = np.arange(1, 256)
    rules, places, prefixes = {}, children(trie[:1]), [b""]
    while len(places):
        at = np.minimum(places[:, None] ^ labels, len(trie) - 1)
        parent, label = np.nonzero(trie[at] & 0x800000FF == labels)
        units = trie[at[parent, label]]
        prefixes = [prefixes[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), label.tolist())]
        places = at[parent, label] ^ children(units)
        for i in np.flatnonzero(units & 0x100).tolist():
            start = int(trie[places[i]] & 0x7FFFFFFF)
            rules[prefixes[i].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return rules


class CharacterMap:
    """Normalises texts by ``rules``.

    ``single_spaces`` drops spaces at both ends and after another space;
    ``leading_space`` puts one before a text that is not empty.  The sign
    U+2581 stands for a space in such models and counts as one.
    """

    def __init__(self, rules: dict[str, str], *, leading_space: bool = True, single_spaces: bool = False):
        self.rules = {SPACE_SIGN: " "} | rules
        self.leading_space, self.single_spaces = leading_space, single_spaces
        self._longest = max(map(len, self.rules))
        alone = {key for key in self.rules if len(key) == 1}
        longer = [key for key in self.rules if len(key) > 1]
        spots = [_one_of(alone)]
        if longer:
            spots.append(f"{_one_of({k[0] for k in longer})}(?={_one_of({k[1] for k in longer})})")
        self._spots = re.compile("|".join(spots))

    def _hits(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and replacement of each rule applied, in characters."""
        hits, at = [], 0
        while spot := self._spots.search(text, at):
            start = at = spot.start()
            for end in range(min(start + self._longest, len(text)), start, -1):
                if text[start:end] in self.rules:
                    hits.append((start, end, self.rules[text[start:end]]))
                    at = end
                    break
            else:
                at += 1
        return hits

    def normalise(self, text: str) -> Aligned:
        lead = " " if self.leading_space and text else ""
        hits = self._hits(text)
        if not hits and not (self.single_spaces and re.search("^ |  | $", text)):
            return Aligned(lead + text, len(lead))
        parts, starts, ends = [], [], []
        done = source = 0
        for start, end, new in [*hits, (len(text), len(text), "")]:
            same, old, put = text[done:start].encode(), text[start:end].encode(), new.encode()
            own = np.arange(source, source + len(same), dtype=np.int64)
            source += len(same)
            parts += [same, put]
            starts += [own, np.full(len(put), source)]
            source += len(old)
            ends += [own + 1, np.full(len(put), source)]
            done = end
        out = np.frombuffer(b"".join(parts), np.uint8)
        first, last = np.concatenate(starts), np.concatenate(ends)
        if self.single_spaces:
            other = np.flatnonzero(out != ord(" "))
            keep = np.zeros(len(out), bool)
            if len(other):
                keep[other[0]:other[-1] + 1] = True
                keep[1:] &= (out[1:] != ord(" ")) | (out[:-1] != ord(" "))
            out, first, last = out[keep], first[keep], last[keep]
            lead = lead if len(out) else ""
        if lead:
            begin = first[:1] if len(first) else np.zeros(1, np.int64)
            first, last = np.concatenate([begin, first]), np.concatenate([begin, last])
        return Aligned(lead + out.tobytes().decode(), 0, first, last)


def _one_of(characters: set[str]) -> str:
    return "[" + "".join(map(re.escape, sorted(characters))) + "]"
