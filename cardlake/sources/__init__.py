"""Sources and sinks: raw tables with declared schemas, CSV files and Parquet layers."""

from cardlake.sources.csv import read_csv_raw, write_csv
from cardlake.sources.sinks import write_parquet, write_partitioned
from cardlake.sources.tables import RawTables, enforce_schema, read_table

__all__ = [
    "RawTables",
    "enforce_schema",
    "read_csv_raw",
    "read_table",
    "write_csv",
    "write_parquet",
    "write_partitioned",
]
