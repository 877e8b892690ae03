"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import string
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.session import scratch_dir

T = TypeVar("T")


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bounded_batches(spark: SparkSession, most: int = 8_000_000) -> None:
    """Let Python functions get about ``most`` bytes of rows at a time, unless the session sets a limit itself.

    Spark's default of 64 MB is held several times over, on both sides of every Python worker.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, str(most))


def give_back_memory() -> None:
    """Return freed memory to the system; Spark keeps Python workers alive, and each would hold on to its largest batch."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def released(batches: Iterable[T]) -> Iterator[T]:
    """The same batches, giving back after each what it took."""
    for batch in batches:
        yield batch
        del batch
        give_back_memory()


def slices(column: pa.Array, most: int) -> Iterator[pa.Array]:
    """Pieces of a column of texts with about ``most`` bytes or one row each."""
    start, held = 0, 0
    for i in range(len(column)):
        size = column[i].as_buffer().size if column[i].is_valid else 0
        if held and held + size > most:
            yield column.slice(start, i - start)
            start, held = i, 0
        held += size
    yield column.slice(start)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... for each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def stored(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later uses read the files instead of computing the rows again, and a lost
    executor costs only the tasks it was running.
    """
    path = path or scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TemporaryTables:
    """Stores tables as ``stored`` does, and deletes them when the work that needs them is done."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __call__(self, df: DataFrame, purpose: str) -> DataFrame:
        self.paths.append(scratch_dir(self.spark, purpose))
        return stored(df, purpose, self.paths[-1])

    def delete(self) -> None:
        """Delete what this object wrote; DataFrames that still read it fail from now on."""
        for name in self.paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.paths = []


def perhaps_known(rows: DataFrame, known: DataFrame, keys: list[str], cells: int = 1 << 25) -> DataFrame:
    """``rows`` whose ``keys`` may be among those of ``known``: all that are, and few others.

    Keep the rest out of a join that would shuffle large rows only to drop them.
    Each known key marks one of ``cells`` bits by its hash, so every task gets
    4 MB at most, however many keys there are.
    """
    cell = F.pmod(F.xxhash64(*keys), F.lit(cells)) + 1
    bits = known.select(cell.alias("__cell")).groupBy(F.bitmap_bucket_number("__cell").alias("__bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("__cell")).alias("__bits"))
    placed = rows.withColumns({"__bucket": F.bitmap_bucket_number(cell), "__bit": F.bitmap_bit_position(cell)})
    marked = "getbit(CAST(conv(hex(substring(__bits, CAST(__bit div 8 AS int) + 1, 1)), 16, 10) AS int), CAST(__bit % 8 AS int)) = 1"
    return placed.join(F.broadcast(bits), "__bucket").where(marked).select(*[f"`{c}`" for c in rows.columns])


def sample_per_label(labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """``(id, label)`` of at most ``most`` rows of each label, chosen by a hash of the id.

    Only ids and labels are shuffled, and few enough rows remain to broadcast
    them when the texts are fetched.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    return rows.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= most).drop("turn")


def packed(text: str | Column) -> Column:
    """A text column compressed row by row, for texts that a join must move; about two thirds of what Spark's shuffle makes of them."""

    @F.arrow_udf("binary")
    def pack(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for column in released(columns):
            yield pa.array([None if t is None else squeeze(t.encode()) for t in column.to_pylist()], pa.binary())

    return pack(text)


def unpacked(values: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of texts that ``packed`` compressed."""
    stretch = zstandard.ZstdDecompressor().decompress
    return [None if v is None else stretch(v) for v in values.to_pylist()]
