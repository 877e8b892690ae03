"""Groups of near-duplicate documents, by SetSketch registers.

A document is its set of word shingles. A register keeps the smallest of the
exponentially distributed values that the set's elements draw for it, cut to a
step of a geometric scale; equal registers are about as frequent as the sets
are similar. Documents that share a band of registers are candidates. The
registers of a pair then give the likeliest similarity, and pairs that come
near the threshold are compared on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import TemporaryTables, bounded_batches, perhaps_known, released, stored
from cardlake.operators.graph import connected_components

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word that was asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words.

    Words are what white space separates, A-Z in lower case. Fewer words are
    one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(word))
    run = np.full(len(word) - size + 1, size, np.uint64)
    for k in range(size):
        run = run * GOLDEN + word[k : k + len(run)]
    return np.unique(mixed(run))


@dataclass(frozen=True)
class SetSketch:
    """``registers`` values on a scale of ``base``, banded ``rows`` at a time.

    The smallest of a set's values is at most ``reach`` divided by its size;
    a register that got none by then is cut to 0.
    """

    registers: int = 256
    base: float = 1.001
    rows: int = 6
    reach: float = 8.0

    def of(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of registers for each set; sets merge by the larger register."""
        sizes = np.array([len(s) for s in sets], np.int64)
        least = np.full(len(sets) * self.registers, np.inf)
        seed = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(sets)), sizes)
        limit, reached, drawn, block = (self.reach / np.maximum(sizes, 1))[owner], np.zeros(len(seed)), 0, 4
        while len(seed):
            # Each element draws a Poisson process of values; each value falls on a random register.
            steps = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * GOLDEN
            random = mixed(seed[:, None] + steps[None])
            values = -np.log((random >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / self.registers
            values = np.cumsum(values, axis=1) + reached[:, None]
            element, step = np.nonzero(values <= limit[:, None])
            register = (random[element, step] & np.uint64(0x7FF)).astype(np.int64) % self.registers
            np.minimum.at(least, owner[element] * self.registers + register, values[element, step])
            reached, drawn, block = values[:, -1], drawn + block, min(2 * block, 256)
            live = reached <= limit
            seed, owner, limit, reached = seed[live], owner[live], limit[live], reached[live]
        scale = np.floor(1 - np.log(least / self.reach) / math.log(self.base))
        return np.where(np.isinf(least), 0, np.clip(scale, 0, 65535)).astype(np.uint16).reshape(len(sets), self.registers)

    def likeliest(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """For each pair of rows of registers the similarity under which they are likeliest."""
        share = (size_a / (size_a + size_b))[:, None]
        above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
        similar = np.linspace(0, 1, 201)[:-1] * (np.minimum(size_a, size_b) / np.maximum(size_a, size_b))[:, None]
        differ = lambda x: -np.log1p(-x * (self.base - 1) / self.base) / math.log(self.base)
        more, less = differ(share - (1 - share) * similar), differ(1 - share - share * similar)
        tiny = 1e-12
        chance = above * np.log(more + tiny) + below * np.log(less + tiny)
        chance += (self.registers - above - below) * np.log(np.maximum(1 - more - less, tiny))
        return np.take_along_axis(similar, np.argmax(chance, axis=1)[:, None], axis=1)[:, 0]


def sketched(docs: DataFrame, size: int, sketch: SetSketch) -> DataFrame:
    """``(id, text_hash, n, node, registers)`` for ``docs(id, text)``; ``node`` names the set, so copies share it."""

    @F.arrow_udf("struct<n: bigint, node: binary, registers: binary>")
    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for column in released(columns):
            out = []
            for start in range(0, len(column), 250):
                sets = [shingle_set(text, size, hashes) for text in column[start : start + 250].to_pylist()]
                names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                out += [
                    {"n": len(s), "node": name, "registers": row.tobytes()} for s, name, row in zip(sets, names, sketch.of(sets), strict=True)
                ]
            yield pa.array(out, pa.struct({"n": pa.int64(), "node": pa.binary(), "registers": pa.binary()}))

    return docs.select("id", F.xxhash64("text").alias("text_hash"), describe("text").alias("s")).select("id", "text_hash", "s.*")


def band_members(rows: DataFrame, sketch: SetSketch, keep: TemporaryTables) -> DataFrame:
    """``(band, node)`` for every band of registers that two or more different sets share."""
    width = 2 * sketch.rows
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("registers").alias("registers"))
    bands = f"transform(sequence(0, {sketch.registers // sketch.rows - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width})))"
    every = nodes.select("node", F.explode(F.expr(bands)).alias("band"))
    shared = keep(every.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1").select("band"), "shared-bands")
    return keep(every.join(shared, "band"), "band-members")


def shingle_sets(docs: DataFrame, rows: DataFrame, nodes: DataFrame, size: int, keep: TemporaryTables) -> DataFrame:
    """``(node, n, registers, shingles)``, stored, for ``nodes``, cut again from one text of each."""

    @F.arrow_udf("binary")
    def shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for column in released(columns):
            yield pa.array([shingle_set(text, size, hashes).tobytes() for text in column.to_pylist()], pa.binary())

    one = rows.join(nodes, "node", "left_semi").groupBy("node").agg(F.min(F.struct("id", "text_hash", "n", "registers")).alias("one"))
    one = keep(one.select("node", "one.*"), "compared-sets")
    texts = perhaps_known(docs.withColumn("text_hash", F.xxhash64("text")), one, ["id", "text_hash"])
    chosen = texts.alias("d").join(one.alias("o"), F.expr("d.text_hash = o.text_hash AND d.id <=> o.id"))
    chosen = chosen.select("node", "n", "registers", "text").dropDuplicates(["node"])  # texts are smaller than their sets
    return keep(chosen.select("node", "n", "registers", shingles("text").alias("shingles")), "distinct-sets")


def linked(pairs: DataFrame, sets: DataFrame, similarity: float, sketch: SetSketch, keep: TemporaryTables) -> DataFrame:
    """Of ``pairs(src, dst)`` those whose full sets are as similar as asked.

    Sizes and registers rule out most pairs; full sets move for the others only.
    """
    spread = 6 * math.sqrt(similarity * (1 - similarity) / sketch.registers)
    percent = round(100 * similarity)

    @F.arrow_udf("boolean")
    def close(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in released(columns):
            out = [np.zeros(0, bool)]
            for start in range(0, len(batch[0]), 2000):
                na, ra, nb, rb = (column.slice(start, 2000) for column in batch)
                a, b = (np.frombuffer(b"".join(r.to_pylist()), np.uint16).reshape(-1, sketch.registers) for r in (ra, rb))
                out.append(sketch.likeliest(a, b, na.to_numpy(), nb.to_numpy()) >= similarity - spread)
            yield pa.array(np.concatenate(out))

    @F.arrow_udf("boolean")
    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in released(columns):
            out = []
            for a, b in zip(one, other):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(out, pa.bool_())

    side = lambda end, *columns: sets.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])
    sized = pairs.join(side("src", "n", "registers"), "src").join(side("dst", "n", "registers"), "dst")
    sized = sized.where(f"100 * least(src_n, dst_n) >= {percent} * greatest(src_n, dst_n)")
    near = keep(sized.where(close("src_n", "src_registers", "dst_n", "dst_registers")).select("src", "dst"), "near-pairs")
    both = near.join(side("src", "shingles"), "src").join(side("dst", "shingles"), "dst")
    return both.where(similar("src_shingles", "dst_shingles")).select("src", "dst")


def rare_shingles(sets: DataFrame, percent: int, keep: TemporaryTables, buckets: int = 1 << 20) -> DataFrame:
    """``(node, n, shingle, rest)``: the rarest shingles of each set, and how many it has from there on.

    Every set orders its shingles by how common they are; sets that are alike
    share one among these first few. The order must be the same for all sets
    but need not be exact, so shingles are counted in a fixed number of
    ``buckets`` and the counts fit every task.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in released(batches):
            for one in batch.column(0):
                np.add.at(counts, (np.frombuffer(one.as_buffer(), np.uint64) % np.uint64(buckets)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    totals = sets.select("shingles").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(buckets, np.float32)
    common[totals["bucket"].to_numpy()] = totals["n"].to_numpy()

    @F.arrow_udf("array<bigint>")
    def rarest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in released(columns):
            out = []
            for one in column:
                shingles = np.frombuffer(one.as_buffer(), np.uint64)
                order = np.lexsort((shingles, common[(shingles % np.uint64(buckets)).astype(np.int64)]))
                out.append(shingles[order[: len(order) - -(-percent * len(order) // 100) + 1]].view(np.int64))
            yield pa.array(out, pa.list_(pa.int64()))

    first = sets.select("node", "n", F.posexplode(rarest("shingles")).alias("place", "shingle"))
    return keep(first.select("node", "n", "shingle", (F.col("n") - F.col("place")).alias("rest")), "rare-shingles")


def rare_shingle_pairs(rare: DataFrame, labels: DataFrame, percent: int, every: bool) -> DataFrame:
    """``(src, dst)`` for sets of different components that share a rare shingle and can be as similar as asked.

    What two sets have from the first shared shingle on bounds what they can have
    in common. Unless ``every`` such pair is asked for, each component sends one
    set per shingle: the one with most shingles from there on, which is the most
    like the others.
    """
    first = rare.join(labels, "node")
    shorter = first.where(f"{100 + percent} * rest >= {2 * percent} * n")
    enough = f"{100 + percent} * least(src_rest, dst_rest) >= {percent} * (src_n + dst_n)"
    if not every:
        sent = lambda rows, end: rows.groupBy("shingle", F.col("component").alias(f"{end}_component")).agg(F.max(F.struct("rest", "node", "n")).alias(end)).select(
            "shingle", f"{end}_component", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in ("node", "n", "rest")]
        )
        pairs = sent(shorter, "src").join(sent(first, "dst"), "shingle").where("src_component != dst_component").where(enough)
        return pairs.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")).distinct()
    # Components are matched before their sets, so that sets of one component never meet.
    parts = lambda rows, end: rows.groupBy("shingle", F.col("component").alias(f"{end}_component")).agg(
        F.min("n").alias(f"{end}_n"), F.max("rest").alias(f"{end}_rest")
    )
    meeting = parts(shorter, "src").join(parts(first, "dst"), "shingle").where("src_component != dst_component").where(enough)
    side = lambda rows, end: rows.select("shingle", *[F.col(c).alias(f"{end}_{c}") for c in ("component", "node", "n", "rest")])
    met = meeting.select("shingle", "src_component", "dst_component").join(side(shorter, "src"), ["shingle", "src_component"])
    pairs = met.join(side(first, "dst"), ["shingle", "dst_component"]).where("src_n <= dst_n").where(enough)
    return pairs.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")).distinct()


def lowered(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after each node took the smallest label among itself and what it is linked with."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    near = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("near"))
    return labels.join(near, "node", "left").select("node", F.least("component", "near").alias("component"))


def grouped_by(links: DataFrame, own: DataFrame, keep: TemporaryTables) -> DataFrame:
    """``own(node, component)`` with the component that ``links`` give each node, or its own."""
    found = connected_components(links).withColumnRenamed("component", "found")
    return keep(own.join(found, "node", "left").select("node", F.coalesce("found", "component").alias("component")), "components")


def near_duplicates(
    docs: DataFrame,
    size: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch: SetSketch | None = None,
    rounds: int = 2,
    text_hashes: bool = False,
) -> DataFrame:
    """One row per document: ``(<id_col>, n_shingles, component_id, kept)``.

    ``text_hashes`` adds ``text_hash``, the text's xxhash64, which tells texts with one id apart.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``similarity``. ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document. Texts
    that are null, empty or white space have no shingles and are linked with
    nothing. Repeated rows are kept; rows with a null id take the group's
    smallest id, or null. Other columns are not read.

    Copies share one set and are compared once. In each of ``rounds`` rounds a
    set is compared with a few others: every band draws one of its sets anew,
    and a set takes the first drawn in its bands, or the first eight after the
    first round, when few sets are left. So the cost of a large group grows with
    its size, not its square. Sets that still share a band with another group
    are then compared wherever their rarest shingles allow a link: first one set
    of each group, then all of those still apart.
    """
    bounded_batches(docs.sparkSession)
    sketch = sketch or SetSketch()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, keep = stored(sketched(docs, size, sketch), "sketches"), TemporaryTables(docs.sparkSession)
    members = band_members(rows, sketch, keep)
    sets = shingle_sets(docs, rows, members.select("node").distinct(), size, keep)

    own = keep(members.select("node", F.col("node").alias("component")).distinct(), "components")
    labels, links = own, None
    for turn in range(rounds):
        placed = keep(members.join(labels, "node"), "placed-members")
        order = F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), F.col("node").alias("dst"), F.col("component").alias("there"))
        chosen = placed.groupBy("band").agg(F.min(order).alias("chosen"))
        drawn = placed.join(chosen, "band").where("component != chosen.there").groupBy(F.col("node").alias("src")).agg(F.sort_array(F.collect_set("chosen")).alias("all"))
        pairs = drawn.select("src", F.explode(F.slice("all", 1, 8 if turn else 1)).alias("one")).select("src", "one.dst")
        new = keep(linked(keep(pairs, "pairs"), sets, similarity, sketch, keep), "links")
        links = new if links is None else links.unionByName(new)
        if new.isEmpty():
            break
        # Links lead to few sets, so two steps bring a group's smallest label nearly everywhere.
        labels = keep(lowered(lowered(labels, new), new), "components")

    labels = grouped_by(links, own, keep)
    placed = members.join(labels, "node")
    mixed_bands = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = keep(placed.join(mixed_bands, "band", "left_semi").select("node").distinct(), "sets-apart")
    percent = round(100 * similarity)
    rare = rare_shingles(sets.join(apart, "node", "left_semi"), percent, keep)
    for every in (False, True):
        pairs = keep(rare_shingle_pairs(rare, labels, percent, every), "pairs")
        new = keep(linked(pairs, sets, similarity, sketch, keep), "links")
        if not new.isEmpty():
            links = links.unionByName(new)
            labels = grouped_by(links, own, keep)

    first = rows.groupBy("node").agg(F.min("id").alias("first"))
    grouped = first.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("node", "component_id"), "named-groups")
    keep.delete()
    alone = F.col("n") == 0
    component = F.when(alone, F.col("id")).otherwise(F.col("component_id"))
    return rows.join(named, "node").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        *(["text_hash"] if text_hashes else []),
    )


def one_of_each_group(docs: DataFrame, size: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group, and their own columns.

    Documents that are like no other stay, as do those without words. Of different
    texts with one id only the copies go; rows with a null id stay.
    """
    found = near_duplicates(docs, size, similarity, id_col, text_col, text_hashes=True)
    copies = found.where("NOT kept").select(F.col(id_col).alias("id"), "text_hash").distinct()
    same = (F.col(f"d.`{id_col}`") == F.col("c.id")) & (F.xxhash64(F.col(f"d.`{text_col}`")) == F.col("c.text_hash"))
    return docs.alias("d").join(stored(copies, "dropped-copies").alias("c"), same, "left_anti").select(*[f"`{c}`" for c in docs.columns])
