"""Writers: text lines, typed tables with a quarantine, replay-safe upsert logs and
fixed-size batch delivery that carries an incomplete remainder to the next run."""

from eventlens.sinks.batches import deliver_batches, read_pending
from eventlens.sinks.parsed import malformed_lines, typed_rows, write_parsed
from eventlens.sinks.text import render_behavior_lines, write_text_lines
from eventlens.sinks.upsert import UpsertLog

__all__ = [
    "UpsertLog",
    "deliver_batches",
    "malformed_lines",
    "read_pending",
    "render_behavior_lines",
    "typed_rows",
    "write_parsed",
    "write_text_lines",
]
