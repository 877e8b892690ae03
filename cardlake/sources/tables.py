"""Raw tables bound to declared schemas by column name."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schemas import RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    Declared columns come first, in declared order, each converted with
    ``try_cast`` so a value that does not convert becomes NULL instead of
    failing the job; a value that converts is unchanged (text is neither
    trimmed nor re-cased). Undeclared columns pass through unchanged after
    them. A declared column missing from ``df`` raises ``MissingColumnError``.
    Matching ignores case, as Spark's analyzer does.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"input lacks declared column(s): {', '.join(missing)}")
    current = dict(df.dtypes)
    declared = []
    for f in schema.fields:
        source = present[f.name.lower()]
        column = F.col(f"`{source}`")
        if current[source] != f.dataType.simpleString():
            column = column.try_cast(f.dataType)
        declared.append(column.alias(f.name))
    declared_names = {f.name.lower() for f in schema.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared_names]
    return df.select(*declared, *extras)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, bound to ``schema`` by name when one is given."""
    df = spark.read.parquet(path)
    return enforce_schema(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Source:
    """Where a job reads its tables, and how it publishes its own.

    ``kind`` is ``raw`` (``<folder>/<table>.parquet``), ``csv``
    (``<folder>/<table>.csv``, a file or a folder of files) or ``processed`` (the
    tables that a layered run wrote under ``<folder>/processed``). ``as_of`` is
    the day that card expiry and recency are measured against, by default
    today. Tables are published under ``out_dir``, by default a fresh folder of
    the shared checkpoint storage, with save mode ``mode``.
    """

    folder: str
    kind: str = "raw"
    as_of: dt.date | str | None = None
    out_dir: str | None = None
    mode: str = "error"

    @classmethod
    def of(cls, source: Source | str) -> Source:
        """A folder name means raw Parquet tables."""
        return source if isinstance(source, cls) else cls(source)


@dataclass
class RawTables:
    """The raw tables of one delivery folder (``<folder>/<table>.parquet``, or ``.csv``).

    Each table is read with its declared schema. Reads are lazy, so a job
    that touches two columns scans two columns. Empty text in CSV is NULL.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = f"{self.folder.rstrip('/')}/{name}.{self.file_format}"
            if self.file_format == "csv":
                from cardlake.sources.csv import read_csv_raw

                df = read_csv_raw(self.spark, path, RAW_SCHEMAS[name])
                text = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c, kind in df.dtypes if kind == "string"}
                self._cache[name] = df.withColumns(text)
            else:
                self._cache[name] = read_table(self.spark, path, RAW_SCHEMAS.get(name))
        return self._cache[name]

    @property
    def transactions(self) -> DataFrame:
        return self.table("card_txns")

    @property
    def users(self) -> DataFrame:
        return self.table("card_holders")

    @property
    def cards(self) -> DataFrame:
        return self.table("payment_cards")

    @property
    def mcc_codes(self) -> DataFrame:
        return self.table("mcc_codes")
