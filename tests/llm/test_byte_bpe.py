"""Token ids against the public tokenizer library, and an exact round trip."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
import tiktoken

from cardlake.llm.byte_bpe import PATTERN, Decoder, Encoder, Merges, decode, encode, encoded_parts, read_ranks

TEXTS = [
    "Hello world, it's 2024!", "  two  spaces \n\n\tend  ", "", None, "<|endoftext|>", "naïve Straße ñandú 東京 🙂🙂", "a" * 3000, "ab" * 2000 + " ",
    "x" * 7 + "\x00\x7f" + "é" * 50, "don't we'll THEY'RE", "word " * 20_000,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_same_ids_as_the_library_and_round_trip(spark, documents, ranks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md")) as readme:
        pattern = re.search(r'PATTERN = r"""(.*)"""', readme.read())[1]
    library = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = documents([*enumerate(TEXTS), (None, "x"), (None, "x")]).withColumnRenamed("source", "decoded")
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 2
    assert encode(docs, ranks, decoded_col="decoded").select(*rows[0].__fields__).collect() == rows
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert encode(docs.limit(0), ranks).count() == 0


def test_a_large_batch_is_handed_on_in_parts():
    ranks = {bytes([b]): b for b in range(256)}
    texts = ["ab " * 100] * 10 + [None, ""]
    parts = list(encoded_parts(pa.array(texts), Encoder(Merges(ranks), PATTERN), Decoder(ranks), most=700))
    assert max(map(len, parts[:-1])) == 2
    assert [row["decoded"] for part in parts for row in part.to_pylist()] == [(t or "").encode() for t in texts]


def test_any_merge_order():
    """Made-up vocabularies in which a later merge can allow an earlier one."""
    rng = random.Random(3)
    for _ in range(300):
        ranks = {bytes([b]): i for i, b in enumerate(b"abc")}
        while len(ranks) < 14:
            ranks.setdefault(bytes(rng.choices(b"abc", k=rng.randint(2, 5))), len(ranks))
        ranks |= {bytes([b]): 100 + b for b in range(256) if b not in b"abc"}
        library = tiktoken.Encoding("made-up", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(20)]
        assert Encoder(Merges(ranks), r"\w+", most=15)(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]
