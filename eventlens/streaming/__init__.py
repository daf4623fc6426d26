"""Structured Streaming forms of the jobs.

Windowed counts and distinct counts use Spark's own stateful aggregation with event-time
watermarks (append mode, chained aggregations for distinct counts). Results that depend on the
order of rows (running totals, blocks, batches, lateness) are worked out per micro-batch by the
table operators, with what earlier batches came to in small versioned tables
(:mod:`eventlens.streaming.ordered`). Tables of latest values per key are kept with
``foreachBatch`` into a replay-safe :class:`eventlens.sinks.upsert.UpsertLog`.
"""
