"""Removal of repeated passages by content-defined chunks.

A rolling gear hash cuts texts where their bytes say so, so a passage is cut
alike wherever it stands and whatever was inserted before it. Chunks are
compared by digest; a run of chunks that all occur earlier is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, released, stored
from cardlake.llm.suffix_dedup import merged_spans

GEAR = np.random.default_rng(21).integers(0, 2**64, 256, dtype=np.uint64)


#: Bytes that decide whether a text is cut after the last of them.
CONTEXT = 16


@dataclass(frozen=True)
class Chunking:
    """A text is cut where the hash of the last ``CONTEXT`` bytes is the smallest in some ``window`` places.

    Chunks have at most ``window`` bytes, about half of it on average. Texts that
    share a passage are cut alike in it, but for at most ``window + CONTEXT``
    bytes at its start and ``window`` at its end. So runs of 128 bytes are found
    in any passage of 270 bytes; 51 words rarely have fewer.
    """

    window: int = 64

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Gear hash after each byte: twice the last hash plus the byte's number, so bytes fade after 64 steps."""
        total, size = GEAR[data], 1
        while size < 64:
            shifted = total[:-size] << np.uint64(size) if len(total) > size else total[:0]
            total = np.concatenate([total[: len(total) - len(shifted)], total[len(total) - len(shifted) :] + shifted])
            size *= 2
        return total

    def ends(self, data: np.ndarray) -> list[int]:
        """Where the chunks of a text end; never inside a character."""
        if not len(data):
            return []
        # The low bits of a gear hash depend on as many bytes as there are bits.
        value = self.hashes(data) & np.uint64(2**CONTEXT - 1)
        value[:-1][(data[1:] & 0xC0) == 0x80] = 2**CONTEXT
        behind = np.uint64(2**40 - 1)
        least, size = value << np.uint64(40) | behind - np.arange(len(data), dtype=np.uint64), 1
        while size < self.window and len(least):
            step = min(size, self.window - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        places = np.unique((behind - (least & behind)).astype(np.int64))
        if (value[places[1:]] == value[places[:-1]]).any():
            places = self.thinned(places.tolist(), value[places].tolist())
        ends = [int(place) + 1 for place in places]
        return ends if ends and ends[-1] == len(data) else [*ends, len(data)]

    def thinned(self, places: list[int], values: list[int]) -> list[int]:
        """``places`` without those that only repeat the last one's hash, as in a row of equal characters."""
        kept = places[:1]
        last = values[0]
        for i in range(1, len(places)):
            needless = i + 1 < len(places) and values[i] == last >= values[i + 1] and places[i + 1] - kept[-1] <= self.window
            if not needless:
                kept.append(places[i])
                last = values[i]
        return kept


CHUNKS = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("high", pa.int64()), ("low", pa.int32())])
DIGEST = ["high", "low"]


def later_chunks(every: DataFrame) -> DataFrame:
    """Of ``every(id, text_hash, start, size, high, low)`` the chunks that also occur earlier.

    Chunks are sorted by digest, in one shuffle. Those that a sixteenth of the
    rows shows to be very frequent would fill a task each; they are few, so
    their first places are looked up where the rows are.
    """
    place = F.struct("id", "text_hash", "start")
    some = every.where(F.pmod(F.xxhash64("id", "start"), F.lit(16)) == 0)
    frequent = stored(some.groupBy(DIGEST).count().where("count >= 256").select(DIGEST), "frequent-chunks")
    firsts = every.join(frequent, DIGEST).groupBy(DIGEST).agg(F.min(place).alias("first"))
    firsts = stored(firsts, "first-places")
    turn = F.rank().over(Window.partitionBy(DIGEST).orderBy("id", "text_hash", "start"))
    rare = every.join(frequent, DIGEST, "left_anti").withColumn("turn", turn).where("turn > 1")
    others = every.join(firsts, DIGEST).where(~place.eqNullSafe(F.col("first")))
    columns = ["id", "text_hash", "start", "size"]
    return rare.select(columns).unionByName(others.select(columns))


def without_repeated_chunks(
    docs: DataFrame, least_run: int = 128, chunking: Chunking = Chunking(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` whose ``text_col`` lost repeated passages, with ``removed_spans`` (bytes of the old text).

    The first occurrence of a chunk stays: in the document with the smallest id,
    furthest left. A run of later occurrences is removed if it has at least
    ``least_run`` bytes, so common phrases and lines stay. Null and empty texts
    are unchanged. Rows that repeat id and text get the same result; rows with a
    null id come first. A column named ``removed_spans`` is replaced.
    """
    bounded_batches(docs.sparkSession)

    @F.arrow_udf("array<struct<start: int, size: int, high: bigint, low: int>>")
    def chunks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in released(columns):
            counts, starts, stops, digests = [0], [], [], []
            for text in column:
                data = (text.as_py() or "").encode()
                ends = chunking.ends(np.frombuffer(data, np.uint8))
                begins = [0, *ends[:-1]] if ends else []
                starts += begins
                stops += ends
                # With the bytes that decided the cut before it, even a chunk of one byte is told from others.
                digests += [hashlib.blake2b(data[max(0, a - CONTEXT) : b], digest_size=12).digest() for a, b in zip(begins, ends)]
                counts.append(len(stops))
            start, digest = np.array(starts, np.int32), np.frombuffer(b"".join(digests), [("high", "<i8"), ("low", "<i4")])
            parts = [start, np.array(stops, np.int32) - start, digest["high"].copy(), digest["low"].copy()]
            values = pa.StructArray.from_arrays([pa.array(part) for part in parts], fields=list(CHUNKS))
            yield pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)

    own = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")]
    every = docs.select(*own, F.explode(chunks(text_col)).alias("chunk")).select("id", "text_hash", "chunk.*")
    every = stored(every, "chunks")
    spans = later_chunks(every).groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "size")).alias("found"))

    @F.arrow_udf("struct<text: string, spans: array<struct<start: int, stop: int>>>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, founds in released(columns):
            out = []
            for text, found in zip(texts.to_pylist(), founds.to_pylist()):
                gone = merged_spans(np.array([(s["start"], s["start"] + s["size"]) for s in found or []], np.int64).reshape(-1, 2))
                gone = gone[gone[:, 1] - gone[:, 0] >= least_run]
                if len(gone):
                    data, edges = text.encode(), [0, *gone.ravel().tolist(), None]
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                out.append({"text": text, "spans": [{"start": int(a), "stop": int(b)} for a, b in gone]})
            yield pa.array(out, pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same = F.expr("d.id <=> s.id AND d.text_hash = s.text_hash")
    joined = docs.select(row, *own).alias("d").join(spans.alias("s"), same, "left").select("row", "found")
    joined = joined.withColumn("cut", cut(F.col(f"row.`{text_col}`"), "found"))
    kept = [F.col("cut.text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_spans"]
    return joined.select(*kept, F.col("cut.spans").alias("removed_spans"))
