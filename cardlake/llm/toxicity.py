"""Toxic documents and spans, by a linear-chain conditional random field.

Labels mark whole documents. ``fit`` first labels tokens: in toxic documents,
those whose words or word beginnings are far more frequent than in clean ones.
The field then learns to tag tokens, and a document's score comes from the
tokens' marginal chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, released, sample_per_label

TOKEN = re.compile(r"\w+")
#: Tokens in a chain. Longer texts are several chains, so that they are tagged side by side.
CHAIN = 64
SLOTS = 2**18


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def traits(word: str) -> list[str]:
    """What the field sees of a token: the word and its beginnings."""
    return [f"={word}", *(f"^{word[:n]}" for n in range(3, 8) if len(word) > n)]


def slots(word: str) -> list[int]:
    return [xxhash.xxh3_64_intdigest(trait) % SLOTS for trait in traits(word)]


def chains(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token values of all texts as rows of ``CHAIN``: the rows, which cells are filled, and the text of each row."""
    rows = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), rows)
    first = np.cumsum(rows) - rows
    offset = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(first, sizes) * CHAIN + offset
    laid, filled = np.zeros(len(text) * CHAIN), np.zeros(len(text) * CHAIN, bool)
    laid[at], filled[at] = values, True
    return laid.reshape(-1, CHAIN), filled.reshape(-1, CHAIN), text


def marginals(toxic: np.ndarray, filled: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of chains: each token's chance to be toxic, and the expected count of each step.

    ``toxic`` is a token's evidence for the toxic tag (clean has 0); ``steps``
    holds the 2 x 2 scores from one tag to the next.
    """
    count, width = toxic.shape
    score = np.stack([np.zeros_like(toxic), toxic], axis=2)
    score = np.exp(score - score.max(axis=2, keepdims=True))
    step = np.exp(steps)
    ahead, behind = np.zeros((count, width, 2)), np.ones((count, width, 2))
    ahead[:, 0] = score[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        ahead[:, t] = (ahead[:, t - 1] @ step) * score[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        after = (score[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = np.where(filled[:, t + 1, None], after / after.sum(axis=1, keepdims=True), 1)
    both = ahead * behind
    chance = both[..., 1] / both.sum(axis=2)
    pairs = ahead[:, :-1, :, None] * step * (score * behind)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return np.where(filled, chance, 0), pairs[filled[:, 1:]].sum(axis=0)


def summary(chance: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text what its score is made of: expected toxic tokens, their share and the highest chance.

    The share is taken as if the text had 100 more tokens, so a few weak hints in a short text stay weak.
    """
    expected = np.bincount(text, chance.sum(axis=1), len(sizes))
    highest = np.zeros(len(sizes))
    np.maximum.at(highest, text, chance.max(axis=1) if len(chance) else np.zeros(0))
    return np.stack([np.log1p(expected), np.log1p(1000 * expected / (sizes + 100)), highest, np.ones(len(sizes))], axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps that are halved until the loss falls."""
    loss = lambda w: np.logaddexp(0, np.where(label == 1, -1, 1) * (x @ w)).sum() + ridge / 2 * (w @ w)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ weights)
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(bend, x.T @ (label - p) - ridge * weights)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step = step / 2
        weights = weights + step
    return weights


@dataclass(frozen=True)
class Tagger:
    """Weights of the field and of the document score."""

    weights: np.ndarray
    steps: np.ndarray
    document: np.ndarray

    def tag(self, texts: list[str | None], evidence: dict[str, float]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Score of each text, and each token's chance to be toxic. ``evidence`` remembers words."""
        split = [tokens(text) for text in texts]
        if len(evidence) > 500_000:
            evidence.clear()
        for word in {w for words in split for w in words} - evidence.keys():
            evidence[word] = float(self.weights[slots(word)].sum() + self.weights[-1])
        sizes = np.array([len(words) for words in split], np.int64)
        values = np.fromiter((evidence[w] for words in split for w in words), np.float64, int(sizes.sum()))
        laid, filled, text = chains(values, sizes)
        chance, _ = marginals(laid, filled, self.steps)
        each = chance[filled]
        return logistic(summary(chance, text, sizes) @ self.document), np.split(each, np.cumsum(sizes)[:-1])


def labelled_tokens(split: list[list[str]], toxic: np.ndarray, least: float = 6.0) -> list[np.ndarray]:
    """Tag of every token: toxic if its document is, and one of its traits is far more frequent there than elsewhere."""
    counts = [Counter(), Counter()]
    for words, label in zip(split, toxic):
        for word, n in Counter(words).items():
            for trait in traits(word):
                counts[label][trait] += n
    total = [sum(len(w) for w, t in zip(split, toxic) if t == label) for label in (0, 1)]
    share = total[1] / max(1, sum(total))
    telling = set()
    for trait, n in counts[1].items():
        expected = (n + counts[0][trait]) * share
        often = n * total[0] > 3 * (counts[0][trait] + 0.5) * total[1]
        if often and (n - expected) / np.sqrt(expected * (1 - share) + 0.1) > least:
            telling.add(trait)
    known: dict[str, bool] = {}
    hit = lambda word: known.setdefault(word, any(trait in telling for trait in traits(word)))
    return [np.array([bool(label) and hit(word) for word in words], bool) for words, label in zip(split, toxic)]


def fit(texts: list[str | None], toxic: list[int], passes: int = 20, rate: float = 0.3) -> Tagger:
    """Learn from whole texts and their labels (1 is toxic)."""
    split, label = [tokens(text) for text in texts], np.array(toxic, np.int64)
    weights, steps, document = np.zeros(SLOTS + 1), np.zeros((2, 2)), np.zeros(4)
    if not any(split) or label.min() == label.max():
        document[-1] = 4 if len(label) and label.min() == 1 else -4
        return Tagger(weights, steps, document)
    tags = np.concatenate(labelled_tokens(split, label)).astype(float)
    words, word = np.unique(np.concatenate([np.array(w, object) for w in split if w]), return_inverse=True)
    traits_ = [np.array(slots(w), np.int64) for w in words]
    flat, owner = np.concatenate(traits_), np.repeat(np.arange(len(words)), [len(t) for t in traits_])
    sizes = np.array([len(w) for w in split], np.int64)
    wanted, filled, text = chains(tags, sizes)
    follow = wanted[:, 1:][filled[:, 1:]], wanted[:, :-1][filled[:, 1:]]
    seen = np.array([[((1 - follow[1]) * (1 - follow[0])).sum(), ((1 - follow[1]) * follow[0]).sum()], [(follow[1] * (1 - follow[0])).sum(), (follow[1] * follow[0]).sum()]])
    squares, step_squares = np.full(SLOTS + 1, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(passes):  # full gradients: observed minus expected counts, with steps that shrink per weight
        values = (np.bincount(owner, weights[flat], len(words)) + weights[-1])[word]
        chance, expected = marginals(chains(values, sizes)[0], filled, steps)
        error = np.bincount(word, tags - chance[filled], len(words))
        slope = np.append(np.bincount(flat, error[owner], SLOTS), error.sum()) - 0.05 * weights
        squares += slope**2
        weights = weights + rate * slope / np.sqrt(squares)
        slope = seen - expected - 0.05 * steps
        step_squares += slope**2
        steps = steps + rate * slope / np.sqrt(step_squares)
    values = (np.bincount(owner, weights[flat], len(words)) + weights[-1])[word]
    chance, _ = marginals(chains(values, sizes)[0], filled, steps)
    known = summary(chance, text, sizes)
    document = fit_logistic(known, label)
    return Tagger(weights, steps, document)


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = 500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Tagger:
    """Fit on ``docs`` that ``labels`` marks 0 or 1: at most ``most`` of each, chosen by a hash of the id.

    ``most`` bounds what is sent to one machine. Null texts, null ids and other labels are not used.
    """
    labels = labels.where(F.col(label_col).isin(0, 1))
    clean, toxic = labels.agg(F.count(F.when(F.col(label_col) == 0, 1)), F.count(F.when(F.col(label_col) == 1, 1))).first()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    chosen = texts.join(F.broadcast(sample_per_label(labels, id_col, label_col, most)), "id").orderBy("id", "text", "label").collect()
    tagger = fit([row["text"] for row in chosen], [int(row["label"]) for row in chosen])
    if clean and toxic:  # the sample has other shares than the labels
        tagger.document[-1] += np.log(toxic / clean) - np.log(min(toxic, most) / min(clean, most))
    return tagger


def score_toxicity(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (start and stop in characters).

    A span is a token that is likelier toxic than not. Null and empty texts get
    the score of a text without tokens, and no spans. Columns with these names
    are replaced; all others stay.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("struct<toxicity: double, toxic_spans: array<struct<start: int, stop: int>>>")
    def tagged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence: dict[str, float] = {}
        for column in released(columns):
            out = []
            for start in range(0, len(column), 500):
                texts = column[start : start + 500].to_pylist()
                scores, chances = shared.value.tag(texts, evidence)
                for text, score, chance in zip(texts, scores, chances):
                    spans = []
                    if len(chance) and chance.max() > 0.5 and len(text.lower()) == len(text):
                        spans = [{"start": m.start(), "stop": m.end()} for m, p in zip(TOKEN.finditer(text.lower()), chance) if p > 0.5]
                    elif len(chance) and chance.max() > 0.5:  # lower case changed the length of this text
                        spans = _cased_spans(text, chance)
                    out.append({"toxicity": float(score), "toxic_spans": spans})
            yield pa.array(out, TAGGED)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    return docs.select(row, tagged(F.col(text_col)).alias("tagged")).select(*kept, "tagged.toxicity", "tagged.toxic_spans")


def _cased_spans(text: str, chance: np.ndarray) -> list[dict[str, int]]:
    """Spans in a text whose lower case is longer, character by character."""
    origin = [i for i, c in enumerate(text) for _ in c.lower()] + [len(text)]
    lower = "".join(c.lower() for c in text)
    found = list(TOKEN.finditer(lower))
    return [{"start": origin[m.start()], "stop": origin[m.end() - 1] + 1} for m, p in zip(found, chance) if p > 0.5]


TAGGED = pa.struct([("toxicity", pa.float64()), ("toxic_spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
