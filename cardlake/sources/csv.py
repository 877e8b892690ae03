"""CSV files as upstream systems deliver them.

Files have a header row, ``,`` separators and ``"`` as both quote and escape
(a doubled quote inside a quoted field), and quoted fields may hold commas
and line breaks. Columns are bound by header name, never by position, and
then converted to the declared types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlake.sources.tables import enforce_schema

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
}


def files_by_header(spark: SparkSession, path: str | list[str], at_once: int = 16) -> list[list[str]]:
    """The files under ``path``, grouped by their first line.

    Only the start of each file is read: a task stops at the first line. Files
    without any line are left out. ``at_once`` files are looked at side by side.
    """
    files = sorted(unquote(file) for file in spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(at_once) as threads:
        headers = threads.map(lambda file: spark.read.text(file).first(), files)
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, headers):
        if header is not None:
            groups.setdefault(header["value"], []).append(file)
    return [groups[header] for header in sorted(groups)]


def read_csv_raw(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    multiline: bool = True,
) -> DataFrame:
    """Read raw CSV files with every column as text, then bind ``schema`` by name.

    Each file's columns are bound by its own header, so files may order them
    differently and may have columns that others lack (null there). Reading text
    first avoids two traps of passing the schema to the reader: it binds by
    position, and a malformed value would null the whole row. Here a bad value
    becomes NULL in its own column only and every data line stays a row.
    ``multiline`` allows quoted line breaks; it makes each file a single split,
    so callers with files known to have none can turn it off for more
    parallelism.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).option("inferSchema", "false")
    parts = [enforce_schema(reader.csv(files), schema) for files in files_by_header(spark, path)]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str, mode: str = "error", rows_per_file: int = 500_000) -> None:
    """Write ``df`` as headered CSV with every text field quoted and nulls as empty fields.

    A task reads a file with quoted line breaks whole, so no file gets more than
    ``rows_per_file`` rows, however many rows a task writes.
    """
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", str(rows_per_file))
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
