"""Repeated chunks: cuts that resist insertions, what is removed and what stays."""

from __future__ import annotations

import random

import numpy as np

from cardlake.llm.chunk_dedup import GEAR, Chunking, without_repeated_chunks

RNG = random.Random(6)


def prose(words):
    return " ".join("".join(RNG.choices("abcdefghijé", k=RNG.randint(2, 9))) for _ in range(words))


def test_gear_hash_and_cuts():
    chunking, data = Chunking(), np.frombuffer(prose(900).encode(), np.uint8)
    value, slow = 0, []
    for byte in data:
        value = (2 * value + int(GEAR[byte])) % 2**64
        slow.append(value)
    assert chunking.hashes(data).tolist() == slow
    ends = chunking.ends(data)
    moved = {e - 11 for e in chunking.ends(np.concatenate([data[:11], data]))}
    assert len(set(ends) & moved) > 0.9 * len(ends) and ends[-1] == len(data)
    assert all(0 < b - a <= 64 for a, b in zip([0, *ends], ends))
    assert len(ends) < len(data) / 20 and len(chunking.ends(np.full(5600, 97, np.uint8))) < 110
    assert all(len(bytes(data[a:b]).decode()) for a, b in zip([0, *ends], ends))


def test_every_passage_of_just_over_50_words_is_found(documents):
    passages = [prose(51 + i % 10) for i in range(300)]
    rows = [(i + 1000 * turn, " ".join([prose(40), passage, prose(30)])) for turn in (0, 1) for i, passage in enumerate(passages)]
    out = {r["doc_id"]: r for r in without_repeated_chunks(documents(rows)).collect()}
    for i, passage in enumerate(passages):
        assert out[i]["text"] == rows[i][1]
        removed = sum(s["stop"] - s["start"] for s in out[i + 1000]["removed_spans"])
        assert len(passage.encode()) - 2 * 64 - 16 <= removed <= len(passage.encode()) + 2


def test_repeated_passages_go_and_the_rest_stays(documents):
    passage, line = prose(80), "This short line is in many documents."
    rows = [(i, " ".join([prose(30), line, passage if i % 3 == 0 else prose(60), prose(20)])) for i in range(30)]
    odd = [(100, None), (101, ""), (102, "é" * 5000), (None, passage), (103, "x"), (3, rows[3][1])]
    out = without_repeated_chunks(documents(rows + odd).withColumnRenamed("source", "removed_spans")).collect()
    text = {r["doc_id"]: r["text"] for r in out}
    assert len(out) == 36 and text[None] == passage and text[100] is None and text[101] == "" and text[103] == "x"
    for i, before in rows:
        if i % 3:
            assert text[i] == before
        else:
            assert len(before) - len(text[i]) > 0.6 * len(passage) and text[i][:150] == before[:150] and text[i][-60:] == before[-60:]
    assert len({r["text"] for r in out if r["doc_id"] == 3}) == 1
    assert len(text[102]) < 5000 and without_repeated_chunks(documents([])).count() == 0


def test_frequent_chunks_stay_once(documents):
    line = prose(60)
    out = without_repeated_chunks(documents([(i, f"{i} {line}") for i in range(9000)])).where("size(removed_spans) = 0")
    assert [r["doc_id"] for r in out.collect()] == [0]
