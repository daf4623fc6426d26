"""Column expressions shared by the operators. All of them are native Spark expressions."""

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.text import (
    ascii_case_equals,
    split_keep_inner,
    strict_long,
    trim_control,
)
from eventlens.functions.timefmt import epoch_millis, window_end_text

__all__ = [
    "ascii_case_equals",
    "bitmap_offset",
    "epoch_millis",
    "split_keep_inner",
    "strict_long",
    "trim_control",
    "window_end_text",
]
