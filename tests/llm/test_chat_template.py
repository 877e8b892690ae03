"""Formatted conversations: exact round trips and the template language. The turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from cardlake.llm.chat_template import TURNS, TemplateError, compile_template, format_conversations, parse, read_back
from cardlake.llm.queries import formatted_digests

ODD = ["", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\|", "ends with <", "|starts", "line\nbreak\\n", "🙂é\r\n", "<|im_end|>" * 3, " "]


def test_round_trip(spark):
    roles = ["user", "assistant", "sys\ntem\\n<|im_end|>", None]
    rows = [(c, t, roles[(c + t) % 4], ODD[(c * 3 + t) % len(ODD)], "x") for c in range(12) for t in range(c)] + [(None, 0, "user", None, "x"), (3, None, "assistant", "first", "x")]
    rows += [rows[0]] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in read_back(format_conversations(turns)).collect()}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv_id), key=key)
        assert [tuple(t) for t in got[conv_id]["turns"]] == [(r[2] or "", r[3] or "") for r in own]
        assert got[conv_id]["learned_text"] == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert len(got) == len({r[0] for r in rows}) and format_conversations(turns.limit(0)).count() == 0


def test_digests(spark):
    turns = spark.createDataFrame([(1, 0, "user", "é?"), (1, 1, "assistant", "<|im_end|>🙂")], "conv_id long, turn int, role string, text string")
    row = formatted_digests(turns).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(row)[:5] == (1, 2, sha("user\né?\nassistant\n<|im_end|>🙂\n"), 11, sha("<|im_end|>🙂"))


def test_template_language():
    render = compile_template("{% if 'a' == 'b' %}no{% elif not 'x' %}no{% else %}yes {% end %}{{ 'a' + ('b' | upper) }}{% for m in messages %}{% if m.x and m.x != 'q' %}[{{ m.x | trim }}]{% end %}{% generation %}{{ m.y }}{% end %}{% end %}")
    assert render([{"x": " 1 ", "y": "long"}, {"x": "q"}]) == ("yes aB[1]long", [(9, 13)])
    assert parse("{% if 'a' == 'a' %}x{% end %}{{ 'y' }}z") == [("text", "xyz")]
    assert len(parse(TURNS)[0][3]) == 4
    for bad in ("{% if x %}", "{{ x.y( }}", "{{ x | nothing }}", "{% import os %}", "{{ 'a' 'b' }}", "{% end %}", "{{ x.__class__() }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    assert compile_template("{{ messages.__class__ }}")([]) == ("", [])
