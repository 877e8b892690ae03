"""Language of a text, by interpolated Kneser-Ney models of characters.

There is one model per language. Their n-grams lie side by side in sorted
arrays of hashes, with one column of log chances for each language. The
language with the lowest cross-entropy per character wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, released, sample_per_label

ORDER = 4
DISCOUNT = 0.75
#: Characters that a language could have, for those never seen in it.
ALPHABET = 1000
FACTORS = np.random.default_rng(3).integers(1, 2**63, (ORDER + 1, ORDER), dtype=np.uint64) | np.uint64(1)
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.uint32)


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters and spaces of a text, after a space for each place before its start."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = letters()[codes]
    keep = np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)][: len(codes)]
    return np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes[keep]])


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """For each length k up to ``ORDER``, at index k, the hash of the k characters that end at each place."""
    wide, hashes = codes.astype(np.uint64), [np.zeros(len(codes), np.uint64)]
    for k in range(1, ORDER + 1):
        total = np.full(len(codes), k, np.uint64)
        for back in range(k):
            total[back:] += wide[: len(wide) - back] * FACTORS[k, back]
        hashes.append(total)
    return hashes


def model(codes: np.ndarray, counted: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: sorted n-grams with log chances, and sorted contexts with the log weight of shorter n-grams.

    ``counted`` marks the places whose characters are predicted.
    """
    hashes, places = grams(codes), np.flatnonzero(counted)
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for k in range(ORDER, 0, -1):  # the longest n-grams count by occurrence, shorter ones by what comes before
        gram, first, count = np.unique(hashes[k][places], return_index=True, return_counts=True)
        places = places[first]
        tables[k] = gram, places, count
    chance, out = {}, []
    for k in range(1, ORDER + 1):
        gram, at, count = tables[k]
        context, code = np.unique(hashes[k - 1][at - 1] if k > 1 else np.zeros(len(at), np.uint64), return_inverse=True)
        total, kinds = np.bincount(code, count), np.bincount(code)
        shorter = chance[k - 1][np.searchsorted(tables[k - 1][0], hashes[k - 1][at])] if k > 1 else 1 / ALPHABET
        weight = DISCOUNT * kinds / total
        chance[k] = (count - DISCOUNT) / total[code] + weight[code] * shorter
        out.append((gram, np.log(chance[k]), context, np.log(weight)))
    return out


def joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all languages, and a column of values for each; NaN where a language lacks one."""
    hashes = np.unique(np.concatenate([h for h, _ in parts]))
    values = np.full((len(hashes), len(parts)), np.nan)
    for column, (h, v) in enumerate(parts):
        values[np.searchsorted(hashes, h), column] = v
    return hashes, values


def found(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    hashes, values = table
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where((hashes[at] == wanted)[:, None], values[at], np.nan)


@dataclass
class Languages:
    """Models of all languages, the sharpness of scores and the cross-entropy beyond which a language is rejected."""

    names: list[str]
    chances: list[tuple[np.ndarray, np.ndarray]]
    weights: list[tuple[np.ndarray, np.ndarray]]
    sharpness: float = 10.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and which texts have a letter."""
        codes = [characters(text) for text in texts]
        sizes = np.array([len(c) - ORDER + 1 for c in codes])
        known = np.array([bool((c != 32).any()) for c in codes])
        flat = np.concatenate(codes)
        hashes = grams(flat)
        predicted = np.ones(len(flat), bool)
        starts = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
        predicted[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = False
        places = np.flatnonzero(predicted)
        _, first, code = np.unique(hashes[ORDER][places], return_index=True, return_inverse=True)
        first = places[first]
        score = np.full((len(first), len(self.names)), np.nan)
        reached = np.zeros_like(score)
        for k in range(ORDER, 0, -1):
            here = found(self.chances[k - 1], hashes[k][first])
            score = np.where(np.isnan(score), reached + here, score)
            context = found(self.weights[k - 1], hashes[k - 1][first - 1] if k > 1 else np.zeros(len(first), np.uint64))
            reached += np.nan_to_num(context)
        score = np.where(np.isnan(score), reached - np.log(ALPHABET), score)
        text = np.repeat(np.arange(len(texts)), sizes)
        sums = np.stack([np.bincount(text, score[code, column], len(texts)) for column in range(len(self.names))], axis=1)
        return -sums / np.maximum(sizes, 1)[:, None], known

    def predict(self, texts: list[str | None], reject: bool) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text."""
        if not self.names:
            return [(UNKNOWN, 0.0)] * len(texts)
        entropy, known = self.entropies(texts)
        best = entropy.argmin(axis=1)
        share = 1 / np.exp(-self.sharpness * (entropy - entropy.min(axis=1, keepdims=True))).sum(axis=1)
        if reject:
            known &= entropy.min(axis=1) <= self.limits[best]
        return [(self.names[b], float(s)) if k else (UNKNOWN, 0.0) for b, s, k in zip(best, share, known)]


def fit(texts: list[str], langs: list[str]) -> Languages:
    """Learn a model per language; every fifth text of each sets the sharpness and the limits instead, if there are ten."""
    names, tables, checks = sorted(set(langs)), [], []
    for name in names:
        own = [text for text, lang in zip(texts, langs) if lang == name]
        checks.append(own[::5] if len(own) >= 10 else own)
        codes = [characters(text) for i, text in enumerate(own) if len(own) < 10 or i % 5]
        counted = np.concatenate([np.arange(len(c)) >= ORDER - 1 for c in codes])
        if not counted.any():  # no text of this language has a character
            codes, counted = [np.full(ORDER, 32, np.uint32)], np.arange(ORDER) >= ORDER - 1
        tables.append(model(np.concatenate(codes), counted))
    languages = Languages(
        names, [joined([t[k][:2] for t in tables]) for k in range(ORDER)] if names else [], [joined([t[k][2:] for t in tables]) for k in range(ORDER)] if names else []
    )
    if names:
        entropy = [languages.entropies(own)[0] for own in checks]
        languages.limits = np.array([1.25 * np.quantile(e[:, i], 0.99) for i, e in enumerate(entropy)])
        right = np.concatenate([e[:, i] - e.T for i, e in enumerate(entropy)], axis=1)  # how much better the true language is, negated
        loss = {s: np.log(np.exp(np.clip(s * right, -50, 50)).sum(axis=0)).mean() for s in (0.5, 1, 2, 5, 10, 20, 50, 100)}
        languages.sharpness = min(loss, key=loss.get)
    return languages


def fit_on_documents(docs: DataFrame, most: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Fit on documents with a language: at most ``most`` of each, chosen by a hash of the id.

    ``most`` bounds what is sent to one machine. Rows with a null id, text or language are not used.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL")
    chosen = F.broadcast(sample_per_label(texts, "id", "lang", most)).withColumnRenamed("label", "lang")
    rows = texts.join(chosen, ["id", "lang"]).orderBy("lang", F.xxhash64("id"), "text").collect()
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def identify_language(docs: DataFrame, languages: Languages, text_col: str = "text", reject: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. With
    ``reject`` so are texts that no language explains about as well as its own
    texts. Columns with these names are replaced; all others stay.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang: string, score: double>")
    def named(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in released(columns):
            out = []
            for start in range(0, len(column), 500):
                out += [{"lang": lang, "score": score} for lang, score in shared.value.predict(column[start : start + 500].to_pylist(), reject)]
            yield pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(row, named(F.col(text_col)).alias("named"))
    return found.select(*kept, F.col("named.lang").alias("lang_pred"), F.col("named.score").alias("lang_score"))
