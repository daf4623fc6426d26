"""Streaming jobs. Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint folders, starts the query and returns it. ``trigger`` is passed to
``DataStreamWriter.trigger`` (default: process what is available, then stop).

Restarting a job with the same checkpoint folder resumes where it stopped: file sinks and
per-batch folders written by ``foreachBatch`` are idempotent per batch id, and keyed state
lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.text import ascii_case_equals
from eventlens.functions.timefmt import epoch_millis, window_end_text
from eventlens.operators.parse import malformed_behavior_lines, parse_behavior_log
from eventlens.operators.ranking import top_n_sliding
from eventlens.operators.windows import duration_seconds, pane_length, run_counts, sliding_runs
from eventlens.sinks.parsed import write_parsed
from eventlens.sinks.upsert import UpsertLog
from eventlens.sources.lines import number_lines
from eventlens.sources.tables import check_files
from eventlens.streaming.ordered import FILE

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_TRIGGER = {"availableNow": True}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB, which spills to disk instead of holding all keys on the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _file_sink(df: DataFrame, out: str, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return _start(df.writeStream.format("parquet").option("path", out).outputMode(mode), checkpoint, trigger)


def _per_batch_folders(out: str):
    """foreachBatch writer: batch ``b`` overwrites ``out/batch=b`` only, so replays are safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def read_batch_folders(spark: SparkSession, out: str, schema) -> DataFrame:
    """Everything written by a per-batch-folder sink (without the batch column)."""
    try:
        return spark.read.parquet(out).drop("batch")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


COMPACT_EVERY = 100


def _upsert(log: UpsertLog, compact_every: int = COMPACT_EVERY):
    """foreachBatch writer into ``log``, compacting it every ``compact_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(batch.sparkSession, batch_id)

    return write


def _views_after_watermark(df: DataFrame, predicate: Column, ts: str = "ts") -> DataFrame:
    """Filter above the watermark: every row with a time still advances it.

    The predicate mentions the event-time column, so Catalyst does not push it below the
    watermark node.
    """
    return df.where(F.when(F.col(ts).isNotNull(), predicate))


# ---- tables of latest values per key ----------------------------------------------------

def start_keyed_sum(df: DataFrame, log: UpsertLog, checkpoint: str, trigger: dict | None = None,
                    compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Per-key totals and counted rows, updated after each micro-batch."""
    kept = df.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    totals = kept.groupBy("key").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows"))
    return _start(totals.writeStream.outputMode("update").foreachBatch(_upsert(log, compact_every)), checkpoint,
                  trigger)


def start_word_count(tokens: DataFrame, log: UpsertLog, checkpoint: str, trigger: dict | None = None,
                     compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Running word counts, updated after each micro-batch."""
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(_upsert(log, compact_every)), checkpoint,
                  trigger)


def start_live_visitors(
    views: DataFrame, log: UpsertLog, checkpoint: str, size: str = "1 hour", delay: str = "10 seconds",
    bits: int = 28, seed: int = 77, trigger: dict | None = None,
) -> StreamingQuery:
    """Live distinct bitmap offsets per window, upserted after each micro-batch.

    ``views`` are page views with ``ts`` and ``user_id``, watermarked already or not: the
    watermark is set here. (window, offset) pairs are deduplicated in state, evicted once
    the watermark passes the window, and counted per window in update mode.
    """
    marked = views.withWatermark("ts", delay)
    pairs = marked.select(F.window("ts", size).alias("window"), bitmap_offset("user_id", bits, seed).alias("offset"))
    counts = pairs.dropDuplicates(["window", "offset"]).groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
    table = counts.select(window_end_text(F.col("window.end")).alias("window_end"), "uv")
    return _start(table.writeStream.outputMode("update").foreachBatch(_upsert(log)), checkpoint, trigger)


# ---- windowed aggregations in append mode -------------------------------------------------

def windowed_count_stream(events: DataFrame, size: str = "1 hour", delay: str = "10 seconds") -> DataFrame:
    """Rows per (window, category) once the watermark closes the window."""
    marked = events.withWatermark("ts", delay)
    kept = _views_after_watermark(marked, F.col("category_id").isNotNull())
    counts = kept.groupBy(F.window("ts", size).alias("window"), "category_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(epoch_millis(F.col("window.end")).alias("window_end_ms"), "category_id", "cnt")


def distinct_per_window_stream(
    events: DataFrame, value: Column, predicate: Column, size: str = "1 hour", delay: str = "10 seconds",
) -> DataFrame:
    """Distinct ``value`` per window of the rows passing ``predicate``, once the window closes.

    Streams reject distinct aggregates, so (window, value) pairs are aggregated first and
    counted per window in a second, chained aggregation.
    """
    marked = events.withWatermark("ts", delay)
    kept = _views_after_watermark(marked, predicate)
    pairs = kept.groupBy(F.window("ts", size).alias("window"), value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    per_window = pairs.groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
    return per_window.select(window_end_text(F.col("window.end")).alias("window_end"), "uv")


def page_view_predicate(behavior: str = "P") -> Column:
    return ascii_case_equals("behavior", behavior) & F.col("user_id").isNotNull()


def windowed_distinct_stream(events: DataFrame, behavior: str = "P", size: str = "1 hour",
                             delay: str = "10 seconds") -> DataFrame:
    return distinct_per_window_stream(events, F.col("user_id"), page_view_predicate(behavior), size, delay)


def bitmap_distinct_stream(events: DataFrame, behavior: str = "P", size: str = "1 hour", delay: str = "10 seconds",
                           bits: int = 28, seed: int = 77, chunks: bool = False) -> DataFrame:
    """Distinct bitmap offsets per window, once the window closes.

    The state has a row for each offset seen or, with ``chunks``, a bitmap of 4 KB for each 32,768
    offsets of which one was seen. Chunks bound a window's state at ``2 ** bits / 8`` bytes however many
    visitors it has, and are smaller from some 40 visitors a chunk on.
    """
    if not chunks:
        return distinct_per_window_stream(
            events, bitmap_offset("user_id", bits, seed), page_view_predicate(behavior), size, delay
        )
    kept = _views_after_watermark(events.withWatermark("ts", delay), page_view_predicate(behavior))
    position = bitmap_offset("user_id", bits, seed) + 1
    bitmaps = kept.groupBy(F.window("ts", size).alias("window"), F.bitmap_bucket_number(position).alias("_chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("_bitmap")
    )
    per_window = bitmaps.groupBy("window").agg(F.sum(F.bitmap_count("_bitmap")).alias("uv"))
    return per_window.select(window_end_text(F.col("window.end")).alias("window_end"), "uv")


def exact_and_bitmap_stream(events: DataFrame, behavior: str = "P", size: str = "1 hour", delay: str = "10 seconds",
                            bits: int = 6, seed: int = 77) -> DataFrame:
    """Distinct users and distinct bitmap offsets per window, over the same admitted page views.

    Users are counted per (window, user), then per (window, offset), then per window.
    """
    kept = _views_after_watermark(events.withWatermark("ts", delay), page_view_predicate(behavior))
    users = kept.groupBy(F.window("ts", size).alias("window"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = users.groupBy("window", bitmap_offset("user_id", bits, seed).alias("offset")).agg(
        F.count(F.lit(1)).alias("_users")
    )
    per_window = offsets.groupBy("window").agg(F.sum("_users").alias("exact_uv"), F.count(F.lit(1)).alias("uv"))
    return per_window.select(window_end_text(F.col("window.end")).alias("window_end"), "exact_uv", "uv")


def start_append(df: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append closed windows (or any append-mode result) to Parquet files at ``out``."""
    return _file_sink(df, out, checkpoint, trigger)


# ---- typed records ------------------------------------------------------------------------

def start_records(
    records: DataFrame, declared: StructType, out: str, checkpoint: str,
    required: tuple[str, ...] = ("user_id", "ts"), trigger: dict | None = None,
) -> StreamingQuery:
    """Records to ``out``, those that lack a ``required`` field set aside under ``record=invalid``.

    ``records`` have the file of each row (``with_file``). The files of a micro-batch are held to the
    ``declared`` schema before it is written; later micro-batches and restarts do not look at them again.
    """
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()

    def write(batch: DataFrame, batch_id: int) -> None:
        check_files(batch.select(F.col(FILE).alias("file")).distinct(), declared)
        judged = batch.drop(FILE).withColumn("record", F.when(complete, "valid").otherwise("invalid"))
        judged.write.mode("overwrite").partitionBy("record").parquet(f"{out}/batch={batch_id}")

    return _start(records.writeStream.foreachBatch(write), checkpoint, trigger)


def unique_stream(records: DataFrame, key: str = "seq") -> DataFrame:
    """Each record once, however late it is delivered again: the keys seen stay in the state."""
    return records.dropDuplicates([key])


# ---- parsing with quarantine --------------------------------------------------------------

def start_parse(
    lines: DataFrame, kind: str, out: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Typed rows and malformed lines to the table at ``out`` (see :mod:`eventlens.sinks.parsed`).

    They are written under the batch id, overwriting only that batch, so a replayed batch
    leaves exactly one copy of every line.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parsed(batch, kind, f"{out}/batch={batch_id}")

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def start_quarantine(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Malformed behaviour-log lines (line_id, file_name, line) appended to ``out``."""
    return _file_sink(malformed_behavior_lines(lines), out, checkpoint, trigger)


def behavior_rows(lines: DataFrame) -> DataFrame:
    """Typed behaviour rows of the well-formed lines of a stream."""
    return parse_behavior_log(lines)


# ---- text folders -------------------------------------------------------------------------

def start_lines(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Number the lines of each arriving file and append them under ``out/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        number_lines(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _start(raw.writeStream.foreachBatch(write), checkpoint, trigger)


# ---- sliding windows ----------------------------------------------------------------------

def sliding_counts_stream(
    requests: DataFrame, key: str = "url", size: str = "10 minutes", slide: str = "5 seconds", delay: str = "10 seconds"
) -> DataFrame:
    """What sliding windows are made of, for :func:`start_top_n` and :func:`start_sliding_counts`: rows per
    (pane, key) once the watermark closes the pane (``gcd(size, slide)`` long). The state so has one row
    for a pane's key, not one for each of the windows that hold it.

    Each request also leaves a ``clock`` row in the last pane that the watermark closes when it has
    seen the request. The latest of them tells up to where windows are complete."""
    pane_s = pane_length(size, slide)
    closed = F.col("ts") - F.make_dt_interval(secs=F.lit(duration_seconds(delay) + pane_s))
    nothing = F.lit(None).cast(requests.schema[key].dataType)
    kinds = F.array(
        F.struct("ts", F.col(key).alias("key"), F.lit(False).alias("clock")),
        F.struct(closed.alias("ts"), nothing.alias("key"), F.lit(True).alias("clock")),
    )
    rows = requests.select(F.explode(kinds).alias("_row")).select("_row.ts", F.col("_row.key").alias(key), "_row.clock")
    panes = rows.withWatermark("ts", delay).groupBy(F.window("ts", f"{pane_s} seconds").alias("_pane"), key, "clock")
    return panes.agg(F.count(F.lit(1)).alias("pane_cnt")).select(F.col("_pane.start").alias("pane"), key, "clock", "pane_cnt")


def _start_windows(
    panes: DataFrame, size: str, slide: str, make: Callable[[DataFrame], DataFrame], out: str, checkpoint: str, trigger: dict | None,
) -> StreamingQuery:
    """``make(panes)``, which has a ``window_end_ms``, for the windows that each micro-batch completes, to ``out``.

    ``out/_panes`` keeps, for each micro-batch, its panes and those earlier ones that windows still need."""
    size_s, pane_s = duration_seconds(size), pane_length(size, slide)

    def complete_to(kept: DataFrame) -> int | None:
        """The end, in epoch seconds, of the last pane that is known to be closed."""
        return kept.where("clock").agg(F.max(F.unix_seconds("pane")) + pane_s).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, at, before = batch.sparkSession, F.unix_seconds("pane"), None
        if batch_id:
            earlier = spark.read.schema(batch.schema).parquet(f"{out}/_panes/batch={batch_id - 1}")
            before = complete_to(earlier)
            if before is not None:
                earlier = earlier.where(F.when(F.col("clock"), at + pane_s == before).otherwise(at > before - size_s))
            batch = batch.unionByName(earlier)
        batch.write.mode("overwrite").parquet(f"{out}/_panes/batch={batch_id}")
        kept = spark.read.schema(batch.schema).parquet(f"{out}/_panes/batch={batch_id}")
        upto = complete_to(kept)
        if upto is None or upto == before:
            return
        ready = F.col("window_end_ms") <= upto * 1000
        if before is not None:
            ready &= F.col("window_end_ms") > before * 1000
        make(kept.where("NOT clock")).where(ready).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _start(panes.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def start_sliding_counts(
    panes: DataFrame, key: str, out: str, checkpoint: str, trigger: dict | None = None,
    size: str = "10 minutes", slide: str = "5 seconds",
) -> StreamingQuery:
    """The ``views`` of each key in each closed window, to ``out``: window_end_ms, key, views.

    ``panes`` come from :func:`sliding_counts_stream` with the same ``size`` and ``slide``."""

    def counts(closed: DataFrame) -> DataFrame:
        found = run_counts(sliding_runs(closed, [key], size, slide, "views"), [key], size, slide, "views")
        return found.select(epoch_millis("window_end").alias("window_end_ms"), key, "views")

    return _start_windows(panes, size, slide, counts, out, checkpoint, trigger)


def start_top_n(
    panes: DataFrame, key: str, n: int, out: str, checkpoint: str, trigger: dict | None = None,
    size: str = "10 minutes", slide: str = "5 seconds",
) -> StreamingQuery:
    """The ``n`` largest ``views`` of each closed window, to ``out``: window_end_ms, rnk, key, views.

    ``panes`` come from :func:`sliding_counts_stream` with the same ``size`` and ``slide``. The windows that
    a micro-batch completes are ranked like a table, and no list of a window's keys is ever built."""

    def top(closed: DataFrame) -> DataFrame:
        return top_n_sliding(sliding_runs(closed, [key], size, slide, "views"), key, "views", n, size, slide)

    return _start_windows(panes, size, slide, top, out, checkpoint, trigger)


# ---- text output --------------------------------------------------------------------------

def start_text_lines(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Render behaviour records as readable lines and append them as UTF-8 text files."""
    from eventlens.sinks.text import render_behavior_lines

    lines = render_behavior_lines(records).select(F.col("line").alias("value"))
    return _start(lines.writeStream.format("text").option("path", out).outputMode("append"), checkpoint, trigger)
