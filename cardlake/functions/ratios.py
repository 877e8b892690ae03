"""Ratios and means computed as doubles, NULL instead of a division error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def mean_of(total: Column | str, count: Column | str) -> Column:
    """A mean carried as sum and count, so partial aggregates never average averages."""
    return safe_ratio(total, count)
