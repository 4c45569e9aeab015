"""Batch readers, stream readers and stream sinks."""

from ferrite.sources.files import (
    read_csv_inferred,
    read_csv_schema,
    read_json,
    read_key_value,
    read_lines,
    read_table,
)
from ferrite.sources.streams import stream_files, stream_lines

__all__ = [
    "read_csv_inferred",
    "read_csv_schema",
    "read_json",
    "read_key_value",
    "read_lines",
    "read_table",
    "stream_files",
    "stream_lines",
]
