"""Format conversations for training, with a mask of what to learn.

A conversation is rendered as a whole and encoded once.  The tokenizer's
character offsets then tell which tokens lie in an assistant's text: both the
turns' spans and the tokens' spans ascend, so a binary search finds each
token's turn.

The template's markers, and any other control string, can occur in what
people write.  There they are broken up with an invisible character, so no
text can open or close a turn; ``ChatTemplate.restore`` undoes this exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

# Conversations longer than these are returned in several rows.
TURNS_PER_BLOCK = 10_000
CHARS_PER_PART = 1_000_000
_PARTS_PER_BLOCK = 1 << 24
_CONVERSATIONS_PER_CALL = 128

# Control strings of common chat formats, besides a template's own markers.
COMMON_CONTROLS = ("<|endoftext|>", "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>",
                   "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class ChatTemplate:
    """``turn_start role role_end text turn_end`` for each turn."""

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned_role: str = "assistant"
    controls: tuple[str, ...] = COMMON_CONTROLS
    breaker: str = "\u2060"

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def protect(self, text: str) -> str:
        """``text`` without any control string.

        Breakers already there are doubled.  A single breaker after the first
        character of a control string therefore has only this one meaning.
        """
        text = text.replace(self.breaker, self.breaker * 2)
        for control in dict.fromkeys(self.markers + self.controls):
            text = text.replace(control, control[0] + self.breaker + control[1:])
        return text

    def restore(self, text: str) -> str:
        return re.sub(f"{self.breaker}({self.breaker}?)", r"\1", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted text and the spans of the texts to learn."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head = self.turn_start + self.protect(role) + self.role_end
            body = self.protect(text)
            if role == self.learned_role and body:
                spans.append((at + len(head), at + len(head) + len(body)))
            parts += [head, body, self.turn_end]
            at += len(head) + len(body) + len(self.turn_end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a formatted text, as they were before formatting."""
        turns = formatted.split(self.turn_end)[:-1]
        halves = (turn.removeprefix(self.turn_start).split(self.role_end, 1) for turn in turns)
        return [(self.restore(role), self.restore(text)) for role, text in halves]


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given as ascending (start, end) rows, lie in a span."""
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    turn = np.searchsorted(starts, offsets[:, 0], side="right") - 1
    return (turn >= 0) & (offsets[:, 1] <= ends[turn])


@lru_cache(maxsize=2)
def chat_tokenizer(path: str, template: ChatTemplate) -> Tokenizer:
    """The vocabulary at ``path`` with one more token for each marker."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in template.markers])
    return tokenizer


FORMATTED_SCHEMA = "conv_id BIGINT, part BIGINT, text STRING, ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
_FORMATTED_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                              ("ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))])


def format_conversations(turns: DataFrame, vocabulary: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One formatted row per conversation of ``turns(conv_id, turn, role, text)``.

    Turns are taken in order of ``turn``, those without a number first, ties
    in order of role and text; a repeated row is a turn of its own.  A null
    role or text counts as empty; rows without ``conv_id`` form one
    conversation.  Other columns are ignored.  A conversation of more than
    ``TURNS_PER_BLOCK`` turns or ``CHARS_PER_PART`` characters becomes several
    rows, ordered by ``part``, each ending with a whole turn: no conversation
    has to fit into memory, and a very long one is shared between tasks.
    """

    def encode(rows: list[tuple]) -> pa.RecordBatch:
        tokenizer = chat_tokenizer(vocabulary, template)
        rendered = [template.render(said) for _, _, said in rows]
        encodings = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
        masks = [loss_mask(np.array(e.offsets).reshape(-1, 2), spans) for e, (_, spans) in zip(encodings, rendered)]
        columns = ([r[0] for r in rows], [r[1] for r in rows], [text for text, _ in rendered],
                   [e.ids for e in encodings], masks)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _FORMATTED_ARROW)], schema=_FORMATTED_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, key, part, said, chars, waiting = [], None, 0, [], 0, 0
        for batch in batches:
            for conv_id, block, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if said and (key != (conv_id, block) or chars >= CHARS_PER_PART):
                    done.append((key[0], key[1] * _PARTS_PER_BLOCK + part, said))
                    part, said, waiting, chars = part + 1, [], waiting + chars, 0
                    if len(done) >= _CONVERSATIONS_PER_CALL or waiting >= CHARS_PER_PART:
                        yield encode(done)
                        done, waiting = [], 0
                if key != (conv_id, block):
                    key, part = (conv_id, block), 0
                said.append((role, text))
                chars += len(role) + len(text)
        if said:
            done.append((key[0], key[1] * _PARTS_PER_BLOCK + part, said))
        if done:
            yield encode(done)

    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(0)).cast("bigint")
    ordered = (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), block.alias("block"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id", "block")
               .sortWithinPartitions("conv_id", "block", "turn", "role", "text"))
    return ordered.select("conv_id", "block", "role", "text").mapInArrow(run, FORMATTED_SCHEMA)


DIGEST_SCHEMA = ("conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
                 "formatted_chars BIGINT")


def formatted_digests(formatted: DataFrame, vocabulary: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Turns come from parsing the formatted text, the learned text from decoding
    the tokens under the mask.  Each conversation's parts are digested one
    after another, so memory does not grow with a conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary, template)
        names = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]
        key, total = object(), None

        def finished() -> list:
            return [] if total is None else [(key, total[0], total[1].hexdigest(), total[2], total[3].hexdigest(), total[4])]

        for batch in batches:
            out = []
            for conv_id, text, ids, mask in zip(*(c.to_pylist() for c in batch.columns)):
                if total is None or key != conv_id:
                    out += finished()
                    key, total = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = template.parse(text)
                learned = template.restore(
                    tokenizer.decode([i for i, m in zip(ids, mask) if m], skip_special_tokens=False))
                total[0] += len(turns)
                total[1].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                total[2] += len(learned)
                total[3].update(learned.encode())
                total[4] += len(text)
            yield _rows(out, names)
        yield _rows(finished(), names)

    def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .select("conv_id", "text", "ids", "loss_mask").mapInArrow(digest, DIGEST_SCHEMA))
