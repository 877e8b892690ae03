"""Deterministic deduplication: one surviving row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest_row_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last ordering over ``columns`` in order: "the smallest row"."""
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    Planned as ``row_number() = 1``, which Spark executes with a group limit
    on both sides of the single exchange on ``keys``: each map task forwards
    at most one row per key, so even a key repeated a billion times shuffles
    only one row per task. The survivor does not depend on partitioning as
    long as ``order`` is total over the columns that differ.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")
