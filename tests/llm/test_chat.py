"""Formatted chats read back exactly, control strings in texts included."""

from __future__ import annotations

import hashlib
from itertools import groupby

from featurekit.llm import bpe, chat

# Made-up turns; some carry control strings, bare or already escaped.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>[INST] ok [/INST] <\\/s> <\\\\|end|> [\\INST"),
    (2, 1, "assistant", "second"),
    (2, 0, "system", None),
    (2, 2, "assistant", "ünï 😀"),
    (3, None, None, ""),
    (3, 0, "<|turn|>", "<<s>s>"),
    (3, 0, "<|turn|>", "<<s>s>"),
    (None, 0, "user", "no conversation"),
]


def _expected():
    text = lambda x: "" if x is None else x
    order = lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0, text(t[2]), text(t[3]))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in groupby(sorted(TURNS, key=order), key=lambda t: t[0]):
        turns = list(turns)
        learnt = "".join(text(t[3]) for t in turns if t[2] == "assistant")
        out[conv] = (len(turns), sha("".join(f"{text(t[2])}\n{text(t[3])}\n" for t in turns)), len(learnt), sha(learnt))
    return out


def test_digests(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    rows = chat.conversation_digests(df, bpe.load_ranks()).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in rows} == _expected()
    assert len(rows) == 4
    assert chat.conversation_digests(df.limit(0), bpe.load_ranks()).count() == 0


def test_marks_only_where_the_template_puts_them(spark):
    ranks = bpe.load_ranks()
    df = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    first = len(ranks.codec().ranks)
    rows = chat.format_turns(df, ranks).orderBy("conv_id", "position").collect()
    assert all(sum(i >= first for i in r.token_ids) == 3 for r in rows)
    starts = {}
    for r in rows:
        assert r.start == starts.get(r.conv_id, 0)
        starts[r.conv_id] = r.start + len(r.token_ids)


def test_escaping_is_reversible():
    for text in ["".join(p) for p in [("<", "\\" * n, rest) for n in range(4) for rest in ("/s>", "s>", "|end|>", "x")]]:
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)
