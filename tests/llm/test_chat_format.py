"""Formatted conversations read back as they were; the mask covers what is to be learned."""

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from petrostar.llm import chat_format
from petrostar.llm.chat_format import ChatTemplate, format_conversations, formatted_digests, loss_mask
from petrostar.llm.vocabulary import vocabulary_path

PATH = vocabulary_path("byte_bpe_50k.json")
TEMPLATE = ChatTemplate()
TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

# Made-up fragments, some of them control strings.
fragments = st.lists(st.sampled_from([*TEMPLATE.controls, "<", "|", "s>", "\u2060", "\u2060\u2060", "im_end|>", " ok ", "é\n"]),
                     max_size=8).map("".join)


@given(st.lists(st.tuples(fragments, fragments), min_size=1, max_size=5))
def test_turns_read_back_exactly(turns):
    text, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert text.count(TEMPLATE.turn_end) == len(turns)


@given(st.lists(st.integers(1, 5), min_size=1, max_size=30), st.sets(st.integers(0, 29)))
def test_mask_equals_a_scan_of_all_spans(lengths, learned):
    edges = np.cumsum([0, *lengths])
    offsets = np.stack([edges[:-1], edges[1:]], axis=1)
    spans = [tuple(offsets[i].tolist()) for i in sorted(learned) if i < len(lengths)]
    want = [any(a <= s and e <= b for a, b in spans) for s, e in offsets]
    assert loss_mask(offsets, spans).tolist() == want


def expected(turns):
    said = [(r or "", t or "") for r, t in turns]
    learned = "".join(t for r, t in said if r == "assistant")
    return (len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_digests_of_odd_conversations(spark):
    # Made-up chat turns.
    rows = [(1, 1, "assistant", "Hi <|im_end|> there"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
            (2, None, "assistant", "first"), (2, 0, None, "x"), (2, 0, None, "x"), (None, 5, "assistant", "日本 é"),
            (3, 0, "assistant", "")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], TURNS + ", part STRING")
    got = {r.conv_id: tuple(r)[1:5] for r in formatted_digests(format_conversations(df, PATH), PATH).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    want = {c: expected([(r[2], r[3]) for r in sorted((x for x in rows if x[0] == c), key=order)]) for c in {r[0] for r in rows}}
    assert got == want
    assert format_conversations(df.limit(0), PATH).count() == 0


def test_long_conversations_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS_PER_BLOCK", 4)
    rows = [(c, i, "assistant" if i % 2 else "user", f"turn {i}") for c in (1, 2) for i in range(11)]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS), PATH)
    assert formatted.where("conv_id = 1").count() == 3
    got = {tuple(r)[1:5] for r in formatted_digests(formatted, PATH).collect()}
    assert got == {expected([(r[2], r[3]) for r in rows if r[0] == 1])}
