"""Periodic runs against a look at every period; all words are made up for the test."""

from __future__ import annotations

import random

from cardlake.llm.periodic_runs import described, periodic_runs
from cardlake.llm.queries import run_digests


def plain(words, least):
    """Start, length and smallest period of every run, by comparing all words ``period`` apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def sequence(rng):
    words = rng.choices("abc"[: rng.choice([1, 2, 2, 3])], k=rng.randint(0, 60))
    if words and rng.random() < 0.5:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return list("ab" * rng.randint(0, 12) + "ba" * rng.randint(0, 12)) if rng.random() < 0.2 else words


def test_same_as_every_period():
    rng = random.Random(1)
    for least in [2, 4, 12] * 300:
        texts = [sequence(rng) for _ in range(rng.randint(0, 4))]
        for words, row in zip(texts, described([" ".join(w) for w in texts], least).to_pylist(), strict=True):
            runs = plain(words, least)
            assert [tuple(run.values()) for run in row["runs"]] == runs, words
            repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_rows(spark, documents):
    long = "one two three " * 70_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a\x0bb c " * 6), (4, "a\x0bb c " * 6), (None, "x " * 12 + "y"), (7, long)]
    docs = documents(rows).withColumnRenamed("source", "runs").withColumnRenamed("lang", "Collapsed")
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "n_chars", "n_words", "runs", "collapsed"]
    got = sorted((str(r["doc_id"]), r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect())
    twice = ("4", 12, [(0, 12, 2)], "a b c")
    assert got == [
        ("1", 0, [], ""), ("2", 0, [], ""), ("3", 0, [], ""), twice, twice, ("7", 210_000, [(0, 210_000, 3)], "one two three"), ("None", 13, [(0, 12, 1)], "x y"),
    ]
    assert periodic_runs(documents([])).count() == 0


def test_digests_of_a_run(spark, documents):
    rows = {r["doc_id"]: r for r in run_digests(documents([(1, "start " + "a b c " * 5 + "a"), (2, None)])).collect()}
    assert rows[1][1:6] == (1, 1, 16, 3, 5333) and rows[2][1:6] == (0, None, None, None, None)
    sha = lambda text: spark.sql("SELECT sha2(:text, 256)", args={"text": text}).first()[0]
    assert rows[1][6:] == (sha("1,16,3\n"), sha("start a b c")) and rows[2][6:] == (sha(""), sha(""))
