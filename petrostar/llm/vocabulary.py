"""Vocabulary files of byte-level BPE tokenizers."""

from __future__ import annotations

import json
import os


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, or in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in such files.

    Printable Latin-1 bytes stand for themselves; the others, in order, take
    the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_model(path: str) -> dict:
    """The BPE model of a ``tokenizers`` JSON file: ``vocab`` and ``merges``,
    each merge a pair of tokens."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return {"vocab": model["vocab"], "merges": merges}
