"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from cardlake.llm.common import perhaps_known
from cardlake.llm.near_duplicates import SetSketch, WordHashes, near_duplicates, one_of_each_group, shingle_set


def plain(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three four", "One two three four", "É one", "é one"]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([12, 60, 150]))]
        texts.append(" ".join(base))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy))
    texts += [" ".join(word() for _ in range(50)) for _ in range(30)] + [" ".join(["same"] * 30_000)] * 2
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_same_groups_as_all_pairs(spark, documents):
    rows = corpus()
    for size, similarity in ((4, 0.8), (5, 0.8)):
        out = near_duplicates(documents(rows), size, similarity, rounds=2)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out.collect()}
        assert found == plain(rows, size, round(100 * similarity))


def test_repeated_rows_null_ids_and_empty_tables(spark, documents):
    out = near_duplicates(documents([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "alone here"), (9, None)]))
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in out.collect()), key=str)
    assert got == sorted([(3, 3, True), (3, 3, True), (None, 3, False), (None, None, True), (9, 9, True)], key=str)
    assert near_duplicates(documents([])).count() == 0


def test_only_the_copied_text_of_an_id_is_dropped(documents):
    first, second, alone = "a b c d e f", "g h i j k l", "m n o p q r"
    rows = [(1, first), (2, first), (2, second), (3, second), (3, alone), (None, first)]
    out = one_of_each_group(documents(rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, out), key=str) == sorted([(1, first), (2, second), (3, alone), (None, first)], key=str)


def test_registers_merge_and_estimate():
    sketch, hashes = SetSketch(), WordHashes()
    a = shingle_set(" ".join(map(str, range(900))), 3, hashes)
    b = shingle_set(" ".join(map(str, range(100, 1000))), 3, hashes)
    ra, rb, both = sketch.of([a, b, np.union1d(a, b)])
    assert (np.maximum(ra, rb) == both).mean() > 0.99
    assert abs(sketch.likeliest(ra[None], rb[None], np.array([len(a)]), np.array([len(b)]))[0] - 0.8) < 0.1


def test_texts_that_are_like_no_other_stay_out_of_joins(monkeypatch, documents):
    """Only texts that may be near-duplicates are fetched again; the rest would be shuffled to be dropped."""
    joined = []

    def counted(rows, known, keys):
        kept = perhaps_known(rows, known, keys)
        joined.append(kept.count())
        return kept

    monkeypatch.setattr("cardlake.llm.near_duplicates.perhaps_known", counted)
    alone = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(300)]
    alike = [(i, " ".join(f"same{k}" for k in range(60)) + f" end{i}") for i in range(300, 304)]
    out = near_duplicates(documents(alone + alike))
    assert out.where("NOT kept").count() == 3
    assert len(joined) == 1 and 4 <= joined[0] < 10
