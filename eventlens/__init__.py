"""eventlens: event and clickstream analytics on Spark DataFrames and Structured Streaming.

The package turns raw behaviour logs and web access logs into typed tables and computes
per-window page rankings, exact and bitmap-based unique visitors, ordered per-key running
values and fixed-size delivery batches, on tables and on streams.

Layout:
  functions/  column expressions (log field splitting, strict number parsing, the visitor
              bitmap hash, window end rendering)
  sources/    readers for tables, text folders and streams
  operators/  DataFrame -> DataFrame building blocks (parsing, filters, windows,
              distinct counts, ranking, ordered running values, lateness)
  sinks/      writers: text lines, quarantine tables, replay-safe upsert logs, batch delivery
  streaming/  Structured Streaming jobs, including the stateful per-key processors
  plans/      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
