"""Parquet sinks for the processed and curated layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as unpartitioned Parquet.

    The default mode fails when the target exists, so a rerun never silently
    replaces a published table; pass ``mode="overwrite"`` to replace it.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str, mode: str = "error") -> None:
    """Write ``df`` partitioned by ``partition_by``.

    In overwrite mode only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); other partitions of the table stay. Rows
    are clustered by the partition value first so each task writes few files,
    and a value with much data is written by several tasks.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    (
        df.hint("rebalance", F.col(partition_by))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
