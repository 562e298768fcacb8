"""Sources and sinks: raw Parquet exports, CSV files and JDBC databases."""

from tradewind.sources.files import csv_scan, csv_sink
from tradewind.sources.jdbc import jdbc_append
from tradewind.sources.raw import RAW_COLUMNS, RAW_KEYS, optional_raw, read_raw, table_path

__all__ = [
    "RAW_COLUMNS",
    "RAW_KEYS",
    "csv_scan",
    "csv_sink",
    "jdbc_append",
    "optional_raw",
    "read_raw",
    "table_path",
]
