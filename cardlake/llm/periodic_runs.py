"""Periodic runs of words: stretches that repeat themselves, however long the repeated part is.

A dictionary of basic factors names every factor of 1, 2, 4, ... words, so that
equal factors have equal names. A run whose period q lies between a power of two
and its double starts with a factor of that power's length that occurs again q
words later. Occurrences that follow each other closely form arithmetic
progressions. All members of one but its first follow the same word, so only
pairs with a first member can begin a run; these are few, and they propose the
periods. Each proposal is extended by comparing names, from the longest factors
to single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, ragged, released, slices

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words the name of the factor at each position; -1 where it occurs only once.

    The last level has no repeated factor, or is as long as all words.
    """
    names, size = [], 1
    places, key = np.arange(len(words)), words.astype(np.int64)
    while True:
        _, name, count = np.unique(key, return_inverse=True, return_counts=True)
        repeated = count[name] > 1
        level = np.full(len(words), -1, np.int32)
        level[places[repeated]] = name[repeated]
        names.append(level)
        places = places[repeated]
        places = places[places + size < len(words)]
        places = places[level[places + size] >= 0]
        if not len(places):
            return names
        key = level[places].astype(np.int64) * len(words) + level[places + size]
        size *= 2


def common_length(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, for positions a < b."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        at = np.flatnonzero(b + length < len(names[0]))
        one, other = names[k][a[at] + length[at]], names[k][b[at] + length[at]]
        length[at] += ((one >= 0) & (one == other)).astype(np.int64) << k
    return length


def proposals(words: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions, ``size`` to ``2 * size - 1`` words apart, where a run can begin and first repeat."""
    places = np.flatnonzero(name >= 0)
    places = places[np.argsort(name[places], kind="stable")]
    far = 4 * len(words) + 1
    key = name[places].astype(np.int64) * far + places
    leads = np.ones(len(places), bool)
    leads[1:] = np.diff(key) > size // 2
    first, at = places[leads], key[leads]
    near, end = np.searchsorted(key, at + size), np.searchsorted(key, at + 2 * size)
    later = places[ragged(near, end - near)]
    start, back = np.searchsorted(key, at - 2 * size, side="right"), np.searchsorted(key, at - size, side="right")
    earlier = places[ragged(start, back - start)]
    a = np.concatenate([np.repeat(first, end - near), earlier])
    b = np.concatenate([later, np.repeat(first, back - start)])
    begins = (a == 0) | (words[a - 1] != words[b - 1])
    return a[begins], b[begins]


def find_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period."""
    names = basic_factors(words)
    found = [np.zeros((3, 0), np.int64)]
    for k, name in enumerate(names):
        a, b = proposals(words, name, 1 << k)
        length = b - a + common_length(names, a, b)
        runs = length >= np.maximum(least, 2 * (b - a))
        found.append(np.stack([a, length, b - a])[:, runs])
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)  # a multiple of the smallest period spans the same words
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def described(texts: list[str | None], least: int) -> pa.Array:
    """Runs of each text, and the text without their repetitions."""
    split = [(text or "").encode().split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    words, known = np.zeros(ends[-1], np.int64), 0
    for own, end in zip(split, ends[1:]):
        # Words of different texts never count as equal, so no run crosses from one to the next.
        number = {word: known + i for i, word in enumerate(dict.fromkeys(own))}
        words[end - len(own) : end] = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
        known += len(number)
    start, length, period = find_runs(words, least)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, start + period, 1)
    np.subtract.at(inside, start + length, 1)
    kept = (np.cumsum(inside) == 0).tolist()
    texts = [b" ".join([w for w, keep in zip(own, kept[end - len(own) : end]) if keep]).decode() for own, end in zip(split, ends[1:])]
    first = np.searchsorted(start, ends)
    begin = start - np.repeat(ends[:-1], np.diff(first))
    runs = pa.StructArray.from_arrays([pa.array(begin), pa.array(length), pa.array(period)], fields=list(RUN))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs), pa.array(texts, pa.string())],
        names=["n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame, least: int = 12, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``least`` words, and of at least two periods,
    whose words equal those a period further on, and which no neighbouring word
    extends. ``runs`` has the start, length and smallest period of each, in words
    counted from 0, by start and then period. ``collapsed`` is the text without
    the words that a run repeats: of each run only the first period stays, unless
    another run repeats that too. Its words are joined by single spaces.

    Words are what ASCII white space separates. A text that is null, empty or
    white space has no words, no runs and an empty ``collapsed``. Texts are
    searched on their own, so repeated rows get equal results. An empty table
    gives an empty one. Columns of ``docs`` with the names of the new ones are
    replaced; all others stay.
    """
    bounded_batches(docs.sparkSession)

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in released(columns):
            yield pa.concat_arrays([described(part.to_pylist(), least) for part in slices(column, 1_000_000)])

    added = ("n_words", "runs", "collapsed")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    found = docs.select(*kept, describe(F.col(f"`{text_col}`")).alias("__found"))
    return found.select(*[F.col(f"`{c}`") for c in found.columns[:-1]], *[F.col(f"__found.{c}").alias(c) for c in added])
