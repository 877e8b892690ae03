"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words. Their
hashes form a set that travels with the plan to every task, so documents are
scanned where they lie: only documents with a hit are joined with the
benchmark, where the words themselves confirm it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import lower_ascii, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A benchmark with more distinct windows than this is matched by a join instead of a set in every task.
MAX_SET = 200_000


def words(text: Column) -> Column:
    """Normalised words of a text; a null text has none."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``(item_id, size, words, gram)``: each window of an item, its word count, its words and their hash.

    An item with fewer words than ``window`` is one window; an item without words has none.
    """
    return (
        items.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("w"))
        .where(F.size("w") > 0)
        .withColumn("size", F.least(F.size("w"), F.lit(window)))
        .select("item_id", "size", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> slice(w, i, size))")).alias("w"))
        .select("item_id", "size", F.array_join("w", " ").alias("words"))
        .distinct()
        .withColumn("gram", F.xxhash64("words"))
    )


def _starts(size: int) -> str:
    return f"if(size(w) >= {size}, sequence(0, size(w) - {size}), array())"


def _gram(size: int) -> str:
    return f"xxhash64(concat_ws(' ', {', '.join(f'w[i + {k}]' for k in range(size))}))"


def scan_documents(docs: DataFrame, windows: DataFrame, text_col: str = "text", max_set: int = MAX_SET) -> DataFrame:
    """``docs`` with ``text_key``, ``n_words`` and ``hits``: an array of ``(start, size, words)`` whose hash is a window's."""
    scanned = docs.withColumns({"w": words(F.col(text_col)), "text_key": F.sha2(F.col(text_col), 256)})
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    hit = "struct(i AS start, {0} AS size, array_join(slice(w, i + 1, {0}), ' ') AS words)"
    nothing = "cast(array() AS array<struct<start: int, size: int, words: string>>)"
    grams = windows.select("size", "gram").distinct()
    if grams.count() <= max_set:
        by_size: dict[int, list[str]] = {size: [] for size in sizes}
        for row in grams.collect():
            by_size[row["size"]].append(f"{row['gram']}L" if row["gram"] > -(2**63) else "(-9223372036854775807L - 1L)")
        found = [
            f"transform(filter({_starts(size)}, i -> {_gram(size)} IN ({', '.join(by_size[size])})), i -> {hit.format(size)})"
            for size in sizes
        ]
        hits = F.expr(f"concat({', '.join([nothing, *found])})")
        return scanned.withColumns({"n_words": F.size("w").cast("long"), "hits": hits}).drop("w")
    every = [f"transform({_starts(size)}, i -> struct({size} AS size, i AS start, {_gram(size)} AS gram))" for size in sizes]
    places = (
        scanned.select("text_key", F.explode(F.expr(f"concat({', '.join(every)})")).alias("g"))
        .select("text_key", "g.*")
        .join(grams, ["size", "gram"], "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "size")).alias("places"))
    )
    listed = "transform(places, p -> struct(p.start AS start, p.size AS size, array_join(slice(w, p.start + 1, p.size), ' ') AS words))"
    return (
        scanned.join(places, "text_key", "left")
        .withColumns({"n_words": F.size("w").cast("long"), "hits": F.coalesce(F.expr(listed), F.expr(nothing))})
        .drop("w", "places")
    )


def confirmed(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Per text with a true hit: ``text_key``, ``positions`` of its hit words (from 0) and the sorted ``item_ids``."""
    return (
        scanned.where(F.size("hits") > 0)
        .select("text_key", "hits")
        .dropDuplicates(["text_key"])
        .select("text_key", F.explode("hits").alias("hit"))
        .select("text_key", "hit.*")
        .join(windows, ["size", "words"])
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "size")).alias("places"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .select(
            "text_key",
            F.expr("array_distinct(flatten(transform(places, p -> sequence(p.start, p.start + p.size - 1))))").alias("positions"),
            "item_ids",
        )
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", max_set: int = MAX_SET
) -> DataFrame:
    """One row per document: ``(<id_col>, n_words, positions, item_ids)``.

    ``positions`` are the document's words (from 0) inside an occurrence of a
    benchmark window, ``item_ids`` the items (as text, sorted) with such a
    window; both are empty for clean, empty and null texts. Repeated rows and
    null ids are kept; an empty benchmark finds nothing. Other columns are not
    read.
    """
    windows = stored(benchmark_windows(items, window), "benchmark-windows")
    scanned = scan_documents(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), windows, max_set=max_set)
    scanned = stored(scanned.drop("text"), "scanned-documents")
    found = confirmed(scanned, windows)
    hit = scanned.where(F.size("hits") > 0).join(found, "text_key", "left")
    clean = scanned.where(F.size("hits") == 0).withColumns(
        {"positions": F.array().cast("array<int>"), "item_ids": F.array().cast("array<string>")}
    )
    columns = [
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("positions", F.array().cast("array<int>")).alias("positions"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    ]
    return hit.select(*columns).unionByName(clean.select(*columns))


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", spans_only: bool = False, max_set: int = MAX_SET
) -> DataFrame:
    """``docs`` without benchmark passages, with its own columns.

    Documents with a benchmark window are removed, or with ``spans_only`` lose
    just the words inside such windows and keep everything else, punctuation
    included. Rows with a null or empty text stay.
    """
    windows = stored(benchmark_windows(items, window), "benchmark-windows")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    # Stored before the filter on hits, which Spark would else push below the word split and run it once per word.
    scanned = stored(scan_documents(keyed, windows, max_set=max_set).select("text_key", "hits"), "scanned-documents")
    found = stored(confirmed(scanned, windows), "contaminated-texts")
    keyed = keyed.withColumn("text_key", F.sha2("text", 256))
    if not spans_only:
        return keyed.join(found, "text_key", "left_anti").select("row.*")
    between = F.split("text", CASED_WORD, -1)
    cut = F.expr(
        """concat_ws('', transform(gaps, (gap, i) -> concat(gap,
            if(i < size(cased) AND NOT array_contains(positions, i), cased[i], ''))))"""
    )
    return (
        keyed.join(found.select("text_key", "positions"), "text_key", "left")
        .withColumns({"gaps": between, "cased": F.regexp_extract_all("text", F.lit(CASED_WORD), F.lit(0))})
        .withColumn("row", F.col("row").withField(f"`{text_col}`", F.when(F.col("positions").isNull(), F.col("text")).otherwise(cut)))
        .select("row.*")
    )
