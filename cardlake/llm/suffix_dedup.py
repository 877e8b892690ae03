"""Removal of long repeated passages, by a distributed merge sort of suffixes.

A passage of ``length`` bytes that also starts earlier in the corpus is
removed. Sorting the suffix at every byte would move many times the corpus, so
only suffixes at chosen places are sorted: in every window of ``length`` bytes
the place with the smallest hash of the next ``PREFIX`` bytes. Equal windows
choose the same place, whatever surrounds them.

1. Hashes of the chosen places tell which prefixes occur twice; all other
   suffixes differ from any other within ``PREFIX`` bytes and stay behind.
2. Each task sorts its remaining suffixes and sends them front-coded: the
   length shared with the one before, and the rest.
3. A loser tree merges the runs that arrive. It knows how much each head shares
   with the last suffix that left, so bytes known to be equal are not compared
   again. Shared lengths to the right (from the merge) and to the left then say
   exactly which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import bounded_batches, give_back_memory, packed, released, unpacked

#: Bytes whose hash chooses a place; a power of two, below the passage length.
PREFIX = 32
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LOW = np.uint64(0xFFFFFFFF)
STEP = 0xD6E8FEB86659FD93
#: Bytes of text that are scanned at a time (a longer text is scanned whole).
CHUNK = 2_000_000
#: Windows whose hashes are in memory at a time.
BLOCK = 100_000


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``PREFIX`` bytes from each place on."""
    hashes, size = BYTES[data], 1
    while size < PREFIX:
        hashes = hashes[:-size] * np.uint64(pow(STEP, size, 2**64)) + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9FB21C651E98DF25)
    return hashes ^ (hashes >> np.uint64(29))


def chosen_places(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Chosen places of the texts that end at ``ends``: ``place``, the first and last window start that chose it, ``hash`` and ``doc``.

    Hashes take many times the memory of their bytes, so ``BLOCK`` windows are looked at together.
    """
    count = len(data) - length + 1
    blocks = [places_of_block(data, ends, length, begin, min(begin + BLOCK, count)) for begin in range(0, count, BLOCK)]
    if not blocks:
        return {k: np.zeros(0, np.uint64 if k == "hash" else np.int64) for k in ("place", "first", "last", "hash", "doc")}
    found = {k: np.concatenate([block[k] for block in blocks]) for k in blocks[0]}
    # The last windows of a block and the first of the next may have chosen one place.
    new = np.r_[True, (found["place"][1:] != found["place"][:-1]) | (found["doc"][1:] != found["doc"][:-1])][: len(found["place"])]
    last = found["last"][np.r_[new[1:], True][: len(new)]]
    return {k: v[new] for k, v in found.items()} | {"last": last}


def places_of_block(data: np.ndarray, ends: np.ndarray, length: int, begin: int, end: int) -> dict[str, np.ndarray]:
    """What the windows that start from ``begin`` to before ``end`` chose."""
    width, count = length - PREFIX + 1, end - begin
    hashes = prefix_hashes(data[begin : end + length - 1])
    # Half of the hash, then the place, so that the leftmost of equal ones is chosen.
    least, size = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[width - size : width - size + count])
    place = (least & LOW).astype(np.int64) + begin
    start = np.arange(begin, end)
    doc = np.searchsorted(ends, start, side="right")
    inside = start + length <= ends[np.minimum(doc, len(ends) - 1)]
    start, place, doc = start[inside], place[inside], doc[inside]
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])]) if len(place) else np.zeros(0, np.int64)
    last = start[np.r_[new[1:], len(start)] - 1] if len(new) else new
    return {"place": place[new], "first": start[new], "last": last, "hash": hashes[place[new] - begin], "doc": doc[new]}


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Neighbouring texts as one row of bytes each time: first and last index, the bytes and where each text ends."""
    begin, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= CHUNK or i == len(texts) - 1:
            yield begin, i + 1, np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(t) for t in held])
            begin, held, size = i + 1, [], 0


def place_hashes(parts: int, length: int):
    """Per part of the hash range, the hashes of chosen places and the texts they are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            keys = batch.column(0).to_numpy()
            found = [(c["hash"], keys[begin + c["doc"]]) for begin, _, data, ends in chunks([t.encode() for t in batch.column(1).to_pylist()]) for c in [chosen_places(data, ends, length)]]
            if not found:
                continue
            hashes, owners = (np.concatenate(x) for x in zip(*found))
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p for p, _ in rows], pa.int32()),
                    pa.array([hashes[o].astype(np.uint32).tobytes() for _, o in rows], pa.binary()),
                    pa.array([owners[o].tobytes() for _, o in rows], pa.binary()),
                ],
                names=["part", "hashes", "owners"],
            )

    return run


def scattered(parts: int, keys: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
    """Values with their texts' keys as one row for each ``home``, a part that holds all values of its texts."""
    home = keys % parts
    order = np.argsort(home, kind="stable")
    homes, cuts = np.unique(home[order], return_index=True)
    columns = {name: np.split(values[order], cuts[1:]) for name, values in {"keys": keys, **more}.items()}
    return pd.DataFrame({"home": homes, **{name: [v.tobytes() for v in split[: len(homes)]] for name, split in columns.items()}})


def repeated_hashes(parts: int):
    """For one part of the hash range, the hashes that occur more than once, for the homes of their texts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        give_back_memory()
        hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint32)
        owners = np.frombuffer(b"".join(rows["owners"]), np.int64)
        _, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = count[code] > 1
        part = np.uint64(rows["part"].iat[0]) << np.uint64(32)
        return scattered(parts, owners[twice], hashes=hashes[twice].astype(np.uint64) | part)

    return run


def hashes_by_text(rows: pd.DataFrame) -> pd.DataFrame:
    """At one home, each text's repeated hashes."""
    owner, hashes = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (("keys", np.int64), ("hashes", np.uint64)))
    order = np.argsort(owner, kind="stable")
    keys, cuts = np.unique(owner[order], return_index=True)
    return pd.DataFrame({"key": keys, "hashes": [v.tobytes() for v in np.split(hashes[order], cuts[1:])[: len(keys)]]})


def spans_by_text(rows: pd.DataFrame) -> pd.DataFrame:
    """At one home, each text's spans to remove."""
    kinds = (("ids", np.int64), ("keys", np.int64), ("starts", np.int64), ("stops", np.int64))
    return pd.DataFrame(removed_rows(*(np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds)), columns=["id", "key", "spans"])


def shared_lengths(strings: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the row before."""
    same = np.zeros(len(strings), np.int64)
    if len(strings) > 1:
        differ = strings[1:] != strings[:-1]
        same[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    return same


def distinct_places(ids: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Indices from the earliest place to the last, one for each place."""
    order = np.lexsort([places, keys, ids])
    same = [x[order][1:] == x[order][:-1] for x in (ids, keys, places)]
    return order[np.r_[True, ~(same[0] & same[1] & same[2])][: len(order)]]


def sorted_runs(parts: int, length: int):
    """Sorted, front-coded suffixes per part, and the windows that already repeat within the run.

    A row holds what the windows at one place can see: bytes to the right, bytes
    to the left (nearest first) and which windows chose it. Equal rows of a run
    travel once, as the earliest.
    """
    left = length - PREFIX

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in released(batches):
            ids, keys, texts, wanted = (batch.column(i) for i in range(4))
            ids, keys = ids.to_numpy(), keys.to_numpy()
            for begin, end, data, ends in chunks(unpacked(texts)):
                c = chosen_places(data, ends, length)
                part = (c["hash"] >> np.uint64(32)) % np.uint64(parts)
                code = (part << np.uint64(32)) | (c["hash"] & LOW)
                repeated = np.frombuffer(b"".join(wanted[begin:end].to_pylist()), np.uint64)
                keep = np.isin(code, repeated)
                place, first, last, doc, part = (x[keep] for x in (c["place"], c["first"], c["last"], c["doc"], part.astype(np.int64)))
                if not len(place):
                    continue
                padded = np.concatenate([np.zeros(left, np.uint8), data, np.zeros(length, np.uint8)])
                most, least = place - first, place - last
                right = sliding_window_view(padded, length)[place + left]
                right[np.arange(length)[None] >= (length - least)[:, None]] = 0
                before = sliding_window_view(padded, left)[place][:, ::-1]
                before[np.arange(left)[None] >= most[:, None]] = 0
                rows = np.concatenate([right, before, least[:, None].astype(np.uint8), most[:, None].astype(np.uint8)], axis=1)
                id_, key, at = ids[begin + doc], keys[begin + doc], place - np.r_[0, ends][doc]
                order = distinct_places(id_, key, at)
                order = order[np.argsort(np.ascontiguousarray(rows[order]).view(f"V{rows.shape[1]}").ravel(), kind="stable")]
                order = order[np.argsort(part[order], kind="stable")]
                rows, part, id_, key, at, least, most = (x[order] for x in (rows, part, id_, key, at, least, most))
                same = shared_lengths(rows)
                copy = (same == rows.shape[1]) & np.r_[False, (part[1:] == part[:-1])]
                yield removed(id_[copy], key[copy], at[copy] - most[copy], at[copy] - least[copy] + length, parts)
                rows, part, id_, key, at = (x[~copy] for x in (rows, part, id_, key, at))
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                same = shared_lengths(rows)
                same[cuts] = 0
                tail = np.arange(rows.shape[1])[None] >= same[:, None]
                out = []
                for a, b in zip(cuts, [*cuts[1:], len(rows)]):
                    coded = [same[a:b].astype(np.uint8), rows[a:b][tail[a:b]], id_[a:b], key[a:b], at[a:b].astype(np.int32)]
                    out.append([int(part[a]), *(squeeze(x.tobytes()) for x in coded)])
                yield pa.RecordBatch.from_pylist([dict(zip(RUN.names, [*row, None])) for row in out], schema=RUN)

    return run


RUN = pa.schema(
    [("part", pa.int32()), *((n, pa.binary()) for n in ("shared", "tails", "ids", "keys", "places", "spans"))]
)
RUN_DDL = "part int, shared binary, tails binary, ids binary, keys binary, places binary, spans binary"


def removed_rows(ids: np.ndarray, keys: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Per text the spans to remove, as pairs of 32-bit numbers; neighbouring spans are one."""
    order = np.lexsort([start, keys, ids])
    ids, keys, start, stop = (x[order] for x in (ids, keys, start, stop))
    new = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]) if len(ids) else []
    out = []
    for a, b in zip(new, [*new[1:], len(ids)]):
        out.append((int(ids[a]), int(keys[a]), merged_spans(np.stack([start[a:b], stop[a:b]], axis=1)).astype(np.int32).tobytes()))
    return out


def removed(ids: np.ndarray, keys: np.ndarray, start: np.ndarray, stop: np.ndarray, parts: int) -> pa.RecordBatch:
    """The same as rows that travel with the runs, to any part."""
    return pa.RecordBatch.from_pylist([{"part": k % parts, "ids": pack("q", i), "keys": pack("q", k), "spans": s} for i, k, s in removed_rows(ids, keys, start, stop)], schema=RUN)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted spans without overlaps; spans that touch become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    new = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]]) if len(spans) else np.zeros(0, np.int64)
    return np.stack([spans[new, 0], reach[np.r_[new[1:], len(spans)] - 1] if len(new) else new], axis=1)


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Sorted runs as one: ``(run, index)`` in order, and the bytes each string shares with the one before.

    ``runs`` holds the strings and how much each shares with its predecessor. A
    node of the tree keeps the loser and what it shares with the winner. Of two
    heads the one that shares more with the last winner is smaller; only equal
    lengths need a comparison, and it starts behind them.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    head: list[bytes | None] = [strings[0] if strings else None for strings, _ in runs] + [None] * (leaves - len(runs))
    at = [0] * leaves

    def play(a: int, shared_a: int, b: int, shared_b: int) -> tuple[int, int, int, int]:
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, shared_b, a, shared_a) if x is None else (a, shared_a, b, shared_b)
        if shared_a != shared_b:
            return (a, shared_a, b, shared_b) if shared_a > shared_b else (b, shared_b, a, shared_a)
        size, start = len(x), shared_a
        while start < size and x[start : start + 16] == y[start : start + 16]:
            start += 16
        while start < size and x[start] == y[start]:
            start += 1
        start = min(start, size)
        return (a, shared_a, b, start) if start == size or x[start] < y[start] else (b, shared_b, a, start)

    loser = [(0, 0)] * leaves
    level = [(i, 0) for i in range(leaves)]
    width = leaves
    while width > 1:
        width //= 2
        winners = []
        for i in range(width):
            (a, ha), (b, hb) = level[2 * i], level[2 * i + 1]
            a, ha, b, hb = play(a, ha, b, hb)
            loser[width + i] = (b, hb)
            winners.append((a, ha))
        level = winners
    winner, shared = level[0]
    order, lengths = [], []
    while head[winner] is not None:
        order.append((winner, at[winner]))
        lengths.append(shared)
        strings, known = runs[winner]
        at[winner] += 1
        more = at[winner] < len(strings)
        head[winner] = strings[at[winner]] if more else None
        shared = known[at[winner]] if more else 0
        node = (winner + leaves) // 2
        while node:
            other, other_shared = loser[node]
            winner, shared, other, other_shared = play(winner, shared, other, other_shared)
            loser[node] = (other, other_shared)
            node //= 2
    return order, lengths


def decoded_run(shared: bytes, tails: bytes, size: int) -> tuple[list[bytes], list[int]]:
    """The strings of a front-coded run."""
    strings, last, start = [], b"", 0
    for same in shared:
        last = last[:same] + tails[start : start + size - same]
        start += size - same
        strings.append(last)
    return strings, list(shared)


def repeated_windows(parts: int, length: int):
    """For one part, the spans of all windows that also start earlier, for the homes of their texts."""
    left = length - PREFIX
    size = length + left + 2

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        give_back_memory()
        known = rows[rows["spans"].notna()]
        sizes = known["spans"].map(len).to_numpy(np.int64) // 8
        spans = np.frombuffer(b"".join(known["spans"]), np.int32).reshape(-1, 2).astype(np.int64)
        in_runs = [*(np.repeat(np.frombuffer(b"".join(known[name]), np.int64), sizes) for name in ("ids", "keys")), spans[:, 0], spans[:, 1]]
        rows = rows.loc[rows["spans"].isna(), ["shared", "tails", "ids", "keys", "places"]].map(zstandard.ZstdDecompressor().decompress)
        if rows.empty:
            return scattered(parts, in_runs[1], ids=in_runs[0], starts=in_runs[2], stops=in_runs[3])
        runs = [decoded_run(shared, tails, size) for shared, tails in zip(rows["shared"], rows["tails"])]
        order, right = merge(runs)
        begins = np.cumsum([0, *(len(strings) for strings, _ in runs)])
        source = np.array([begins[r] + i for r, i in order], np.int64)
        ids, keys, places = (
            np.frombuffer(b"".join(rows[name]), kind)[source] for name, kind in (("ids", np.int64), ("keys", np.int64), ("places", np.int32))
        )
        right = np.array(right, np.int64)
        # Suffixes that share their prefix with neither neighbour have no equal window.
        near = right >= PREFIX
        near |= np.r_[near[1:], False]
        strings = np.frombuffer(b"".join(runs[r][0][i] for (r, i), n in zip(order, near) if n), np.uint8).reshape(-1, size)
        ids, keys, places, right = ids[near], keys[near], places[near].astype(np.int64), right[near]
        before = np.ascontiguousarray(strings[:, length : length + left])
        by_left = np.argsort(before.view(f"V{left}").ravel(), kind="stable") if len(before) else np.zeros(0, np.int64)
        shared_left = shared_lengths(before[by_left])
        least, most = strings[:, -2].astype(np.int64), strings[:, -1].astype(np.int64)
        earliest = distinct_places(ids, keys, places)
        again = np.zeros((len(ids), left + 2), bool)
        to_left = np.zeros(len(ids), np.int64)
        for back in range(left + 1):
            who = earliest[(least[earliest] <= back) & (back <= most[earliest])]
            if len(who) < 2:
                continue
            to_left[by_left] = np.cumsum(shared_left < back)
            window = (np.cumsum(right < length - back) * (len(ids) + 1) + to_left)[who]
            sorted_ = np.argsort(window, kind="stable")
            same = np.r_[False, window[sorted_][1:] == window[sorted_][:-1]]
            again[who[sorted_[same]], back + 1] = True
        edges = np.diff(np.concatenate([again, np.zeros((len(ids), 1), bool)], axis=1).astype(np.int8), axis=1)
        item, nearest = np.nonzero(edges == 1)
        _, farthest = np.nonzero(edges == -1)
        found = ids[item], keys[item], places[item] - farthest + 1, places[item] - nearest + length
        ids, keys, starts, stops = (np.concatenate(pair) for pair in zip(in_runs, found))
        return scattered(parts, keys, ids=ids, starts=starts, stops=stops)

    return run


def repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` (start and stop in UTF-8 bytes) of repeated passages and the bytes ``kept``.

    A byte is in a span if it is covered by ``length`` bytes that also start
    earlier: in a document with a smaller id, or further left in the same one.
    Null and short texts have no spans; a null text keeps no bytes. Rows with a
    null id come before all others. Rows that repeat id and text are one
    document and get the same result; of different texts under one id either
    may count as the earlier. ``length`` is 33 to 142.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [F.coalesce(F.col(id_col), F.lit(-(2**63))).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text")]
    texts = docs.select(*own).where(F.octet_length("text") >= length)
    hashes = texts.select("key", "text").mapInArrow(place_hashes(parts, length), "part int, hashes binary, owners binary")
    repeated = hashes.groupBy("part").applyInPandas(repeated_hashes(parts), "home long, keys binary, hashes binary")
    repeated = repeated.groupBy("home").applyInPandas(hashes_by_text, "key long, hashes binary")
    moved = texts.select("id", "key", packed("text").alias("text")).join(repeated, "key").select("id", "key", "text", "hashes")
    found = moved.mapInArrow(sorted_runs(parts, length), RUN_DDL).groupBy("part")
    found = found.applyInPandas(repeated_windows(parts, length), "home long, keys binary, ids binary, starts binary, stops binary")
    spans = found.groupBy("home").applyInPandas(spans_by_text, "id long, key long, spans binary").withColumnRenamed("spans", "found")

    @F.arrow_udf("struct<text: string, spans: array<struct<start: int, stop: int>>, kept: binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, found_ in released(columns):
            out = []
            for data, pieces in zip(unpacked(text), found_):
                text_ = None if data is None else data.decode()
                data = data or b""
                gone = merged_spans(np.frombuffer(pieces.as_py() or b"", np.int32).reshape(-1, 2))
                edges = [0, *gone.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"text": text_, "spans": [{"start": a, "stop": b} for a, b in gone.tolist()], "kept": kept})
            yield pa.array(out, CUT)

    # The text itself comes back from its packed form after the join.
    others = [c for c in docs.columns if c not in (text_col, "spans", "kept")]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row")
    joined = docs.select(row, *own[:2], packed(text_col).alias("packed")).join(spans, ["id", "key"], "left").withColumn("cut", cut("packed", "found"))
    by_name = {c: F.col(f"row.`{c}`") for c in others} | {text_col: F.col("cut.text").alias(text_col)}
    return joined.select(*[by_name[c] for c in docs.columns if c in by_name], "cut.spans", "cut.kept")


def without_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` whose ``text_col`` lost its repeated passages; a character goes only if all its bytes do."""

    @F.arrow_udf("string")
    def remaining(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in released(columns):
            out = []
            for text, gone in zip(texts.to_pylist(), spans.to_pylist()):
                if gone:
                    data, edges = text.encode(), [0]
                    for span in gone:
                        start, stop = span["start"], span["stop"]
                        while start < stop and data[start] & 0xC0 == 0x80:
                            start += 1
                        while stop > start and stop < len(data) and data[stop] & 0xC0 == 0x80:
                            stop -= 1
                        edges += [start, stop]
                    edges.append(len(data))
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                out.append(text)
            yield pa.array(out, pa.string())

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = repeated_passages(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row), length, "id", "text")
    found = found.withColumn("remaining", remaining("text", "spans"))
    return found.select(*[F.col("remaining").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


CUT = pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())])
