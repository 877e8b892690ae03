"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut into pieces by the vocabulary's split pattern. Pieces repeat
across documents, so each task encodes its distinct pieces only: an inverted
index from token pair to positions in all of them replays the merges in rank
order, and each merge touches only its neighbours. Documents are then put
together from the encoded pieces.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, ragged, released, slices

#: The pattern that the public rank files were built with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A position that an earlier merge swallowed, and the end of a piece.
GONE, END = -2, -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """The vocabulary's merges, replayed over many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.single = ranks, [ranks.get(bytes([b]), GONE) for b in range(256)]
        #: Every two tokens that make a third, and its rank.
        self.joined = {
            (ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }

    def encode(self, pieces: Iterable[bytes]) -> list[list[int]]:
        """Token ids of each piece. A piece that is itself a token stays whole."""
        out: list[list[int]] = []
        single = self.single
        token: list[int] = [END]
        begins: list[tuple[int, int]] = []
        for piece in pieces:
            whole = self.ranks.get(piece)
            out.append([] if whole is None else [whole])
            if whole is None:
                begins.append((len(out) - 1, len(token)))
                token += [single[b] for b in piece]
                token.append(END)
        after, before = [*range(1, len(token)), 0], [0, *range(len(token) - 1)]
        self._replay(token, before, after)
        for place, p in begins:
            ids = out[place]
            while token[p] != END:
                ids.append(token[p])
                p = after[p]
        return out

    def _replay(self, token: list[int], before: list[int], after: list[int]) -> None:
        joined, places = self.joined.get, defaultdict(list)
        for p, pair in enumerate(zip(token, token[1:])):
            if (rank := joined(pair)) is not None:
                places[rank].append(p)
        order = list(places)
        heapq.heapify(order)
        while order:
            rank = heapq.heappop(order)
            todo = places.pop(rank, None)
            if todo is None:
                continue
            todo.sort()
            for k, p in enumerate(todo):
                gone = after[p]
                if joined((token[p], token[gone])) != rank:
                    continue  # an earlier merge changed this pair
                left, right = before[p], after[gone]
                token[p], token[gone], after[p], before[right] = rank, GONE, right, p
                lower = False
                for at, pair in ((left, (token[left], rank)), (p, (rank, token[right]))):
                    if (new := joined(pair)) is not None:
                        if new not in places:
                            heapq.heappush(order, new)
                        places[new].append(at)
                        lower |= new < rank
                if lower and k + 1 < len(todo):  # a lower rank goes first, then the rest of this one
                    if rank not in places:
                        heapq.heappush(order, rank)
                    places[rank] += todo[k + 1 :]
                    break


class Encoder:
    """Encodes texts, keeping what it knows of pieces until there are ``most`` of them."""

    def __init__(self, merges: Merges, pattern: str, most: int = 500_000):
        self.merges, self.pieces, self.most = merges, regex.compile(pattern), most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, new: list[str]) -> None:
        encoded = self.merges.encode(piece.encode() for piece in new)
        self.known |= {piece: len(self.known) + i for i, piece in enumerate(new)}
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in encoded for i in ids), np.int32, int(sizes.sum()))])

    def __call__(self, texts: list[str | None]) -> pa.Array:
        """A list of token ids for each text; a null text counts as empty."""
        split = [self.pieces.findall(text or "") for text in texts]
        new = list({piece for pieces in split for piece in pieces} - self.known.keys())
        if len(self.known) + len(new) > self.most and self.known:
            self._forget()
            new = list({piece for pieces in split for piece in pieces})
        if new:
            self._learn(new)
        known = self.known
        places = np.fromiter((known[piece] for pieces in split for piece in pieces), np.int64, sum(map(len, split)))
        sizes = self.starts[places + 1] - self.starts[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum([len(pieces) for pieces in split])]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.ids[ragged(self.starts[places], sizes)]))


class Decoder:
    """Puts the bytes of tokens together."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes, self.table = np.array([len(t) for t in tokens], np.int64), np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of token ids; null for null."""
        out = []
        for row in lists:
            ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else None
            out.append(None if ids is None else self.table[ragged(self.starts[ids], self.sizes[ids])].tobytes() if len(ids) else b"")
        return pa.array(out, pa.binary())


def encoded_parts(texts: pa.Array, encoder: Encoder, decoder: Decoder | None, most: int = 500_000) -> Iterator[pa.Array]:
    """Structs of ``ids`` and, with a decoder, ``decoded`` bytes, for about ``most`` bytes of texts at a time.

    While a text is split into pieces it takes many times its size.
    """
    for part in slices(texts, most):
        ids = encoder(part.to_pylist())
        columns = {"ids": ids} | ({"decoded": decoder(ids)} if decoder else {})
        yield pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out_col: str = "token_ids", pattern: str = PATTERN, decoded_col: str | None = None
) -> DataFrame:
    """``docs`` with ``out_col``: the token ids of each whole text.

    ``decoded_col`` adds the bytes that these ids stand for, decoded by the same
    task. Strings of special tokens are ordinary text. A null or empty text has no
    tokens. Repeated rows get equal ids, and an empty table gives an empty one.
    Columns with the names of the new ones are replaced; all others stay.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>" if decoded_col else "struct<ids: array<int>>")
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(Merges(shared.value), pattern), Decoder(shared.value) if decoded_col else None
        for column in released(columns):
            yield from encoded_parts(column, encoder, decoder)

    found = docs.withColumn("__tokens", tokens(F.col(text_col)))
    new = {out_col: F.col("__tokens.ids")} | ({decoded_col: F.col("__tokens.decoded")} if decoded_col else {})
    return found.withColumns(new).drop("__tokens")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``out_col``: the bytes that each list of token ids stands for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text_bytes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(shared.value)
        for column in released(columns):
            yield decoder(column)

    return encoded.withColumn(out_col, text_bytes(F.col(ids_col)))
