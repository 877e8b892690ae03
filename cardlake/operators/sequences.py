"""Ordered per-key sequences that stay parallel when one key is huge.

A plain ``Window.partitionBy(card_id)`` sends all of a card's rows to one
task; a card with a third of all transactions would make that task a third
of the job. These helpers split each key's sequence into chunks that are
contiguous in the sort order (a day, when the order starts with the date or
time), work inside each (key, chunk) window, and stitch chunks together with
a second window over one row per chunk, whose size is bounded by the
calendar rather than by traffic.

Where every key has few rows by itself (a card on one day, or a card's sessions
instead of its transactions), ``chunk=None`` puts them in one window: that takes
a single exchange and no join. ``key`` may then be several columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame, key: str | Sequence[str], chunk: str | None, order: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive running sums of ``sums`` per ``key`` in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key (for example
    the date when ``order`` starts with the date). Keys and chunks must be
    non-NULL.
    """
    if chunk is None:
        so_far = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.sum(e).over(so_far).alias(n) for n, e in sums.items()])
    inside = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", *[F.sum(e).over(inside).alias(f"__local_{n}") for n, e in sums.items()])
    per_chunk = df.groupBy(key, chunk).agg(*[F.sum(e).alias(f"__chunk_{n}") for n, e in sums.items()])
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(key, chunk, *[F.sum(f"__chunk_{n}").over(earlier).alias(f"__prior_{n}") for n in sums])
    joined = local.join(prior, [key, chunk])
    totals = []
    for n in sums:
        local_sum = F.col(f"__local_{n}")
        prior_sum = F.coalesce(F.col(f"__prior_{n}"), F.lit(0).cast(joined.schema[f"__local_{n}"].dataType))
        totals.append((prior_sum + local_sum).alias(n))
    return joined.select(*df.columns, *totals)


def previous_in_sequence(
    df: DataFrame, key: str | Sequence[str], chunk: str | None, order: Sequence[str], carry: Sequence[str], prefix: str = "previous_"
) -> DataFrame:
    """Add ``<prefix><col>`` for each ``carry`` column: its value on the key's previous row in ``order``.

    The first row of a key gets NULLs. The same chunking rule as
    ``running_totals`` applies.
    """
    if chunk is None:
        before = Window.partitionBy(key).orderBy(*order)
        return df.select("*", *[F.lag(c).over(before).alias(f"{prefix}{c}") for c in carry])
    inside = Window.partitionBy(key, chunk).orderBy(*order)
    local = df.select(
        "*",
        F.row_number().over(inside).alias("__pos"),
        *[F.lag(c).over(inside).alias(f"__lag_{c}") for c in carry],
    )
    last_of_chunk = df.groupBy(key, chunk).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last"),
    )
    chunks = Window.partitionBy(key).orderBy(chunk)
    stitched = last_of_chunk.select(key, chunk, F.lag("__last").over(chunks).alias("__prev_last"))
    joined = local.join(stitched, [key, chunk])
    prev = [
        F.when(F.col("__pos") == 1, F.col("__prev_last")[c]).otherwise(F.col(f"__lag_{c}")).alias(f"{prefix}{c}")
        for c in carry
    ]
    return joined.select(*df.columns, *prev)
