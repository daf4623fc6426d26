"""Rendering of window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_end_text(end: Column | str) -> Column:
    """A timestamp as text in the style ``2026-03-02 01:00:00.0`` (session time zone).

    Window bounds are whole seconds, so the fraction is always a single zero. Years past
    9999 are written without the sign that the ``yyyy`` pattern adds to them.
    """
    return F.regexp_replace(F.date_format(_col(end), "yyyy-MM-dd HH:mm:ss.S"), r"^\+", "")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch."""
    return F.unix_millis(_col(ts))
