"""Readers for input tables, text log folders and streams."""

from eventlens.sources.lines import read_lines, stream_lines
from eventlens.sources.tables import (
    ACCESS_LINES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    KEYED_VALUES,
    NAMED_VALUES,
    WORD_LINES,
    read_records,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "ACCESS_LINES",
    "BEHAVIOR_EVENTS",
    "BEHAVIOR_LINES",
    "KEYED_VALUES",
    "NAMED_VALUES",
    "WORD_LINES",
    "read_lines",
    "read_records",
    "read_table",
    "stream_lines",
    "stream_table",
    "table_path",
]
