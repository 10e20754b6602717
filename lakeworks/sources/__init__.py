"""Readers with declared schemas, file sinks and table publishing."""

from lakeworks.sources.sinks import (
    conform,
    csv_table,
    external_table,
    publish,
    publish_partition,
    read_evolving,
    read_json_documents,
    read_json_lines,
    read_raw_csv,
    stage_json,
    write_csv,
)
from lakeworks.sources.tables import TABLE_SCHEMAS, read_table

__all__ = [
    "TABLE_SCHEMAS",
    "conform",
    "csv_table",
    "external_table",
    "publish",
    "publish_partition",
    "read_evolving",
    "read_json_documents",
    "read_json_lines",
    "read_raw_csv",
    "read_table",
    "stage_json",
    "write_csv",
]
