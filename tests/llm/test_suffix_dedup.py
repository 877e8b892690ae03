"""Repeated passages against a look at every window."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np

from cardlake.llm import suffix_dedup
from cardlake.llm.suffix_dedup import merge, repeated_passages


def plain(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = b"\x01" * length
            seen.add(data[p : p + length])
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def corpus(rng):
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    shared = [" ".join(word() for _ in range(n)) for n in (12, 25, 60, 200)]
    line = "a common line of about sixty bytes that many documents have."
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 400, "ab" * 300, "x" * 100, shared[2], shared[2], shared[2][:-1]]
    for _ in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 5))]
        text = (line if rng.random() < 0.5 else "") + rng.choice(["", " ", "\x00"]).join(parts)
        if rng.random() < 0.3:
            cut = rng.randrange(len(text))
            text = text[:cut] + "#" + text[cut + 1 :]
        texts.append(text)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_same_as_every_window(spark, documents):
    rows = corpus(random.Random(2))
    for length in (100, 40):
        out = repeated_passages(documents(rows).repartition(5), length).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in out} == plain(rows, length)
        for r in out:
            assert all(0 <= a < b for a, b in r["spans"]) and all(a[1] < b[0] for a, b in zip(r["spans"], r["spans"][1:]))


def test_odd_rows(spark, documents):
    text = " ".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(4))
    docs = documents([(2, text), (2, text), (5, "before " + text), (None, text[50:])]).withColumnRenamed("source", "spans")
    out = sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in repeated_passages(docs).collect())
    assert out == sorted([("2", text[:50]), ("2", text[:50]), ("5", "before "), ("None", text[50:])])
    assert repeated_passages(documents([])).count() == 0


def test_merge_shares():
    rng = random.Random(4)
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    for runs in range(8):
        strings = [sorted(bytes(rng.choices(b"ab", k=20)) for _ in range(rng.randint(0, 30))) for _ in range(runs + 1)]
        order, lengths = merge([(s, [0, *(shared(a, b) for a, b in zip(s, s[1:]))]) for s in strings])
        got = [strings[r][i] for r, i in order]
        assert got == sorted(x for s in strings for x in s)
        assert lengths[1:] == [shared(a, b) for a, b in zip(got, got[1:])]


def test_places_need_little_memory():
    data = np.random.default_rng(3).integers(97, 123, 2_000_000).astype(np.uint8)
    tracemalloc.start()
    suffix_dedup.chosen_places(data, np.array([len(data)]), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(data)


def test_places_do_not_depend_on_blocks(monkeypatch):
    texts = [(text or "").encode() for _, text in corpus(random.Random(4))]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(text) for text in texts])
    whole = suffix_dedup.chosen_places(data, ends, 100)
    for block in (1, 7, 100, 1001):
        monkeypatch.setattr(suffix_dedup, "BLOCK", block)
        parts = suffix_dedup.chosen_places(data, ends, 100)
        assert all(np.array_equal(whole[name], parts[name]) for name in whole)
