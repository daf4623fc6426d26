"""Streaming jobs over a folder of input tables.

Each function streams one table of ``folder`` (the Parquet files that are or arrive at its
path), runs the job until it has caught up, and returns the job's output table. A run uses
a fresh checkpoint and output folder under the session's shared folder; the ``start_*``
functions of :mod:`eventlens.streaming.jobs` take explicit folders for long-running use
and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from eventlens.functions.text import ascii_case_equals
from eventlens.operators import parse
from eventlens.plans import behavior as _behavior
from eventlens.plans import keyed as _keyed
from eventlens.plans import logs as _logs
from eventlens.plans import visitors as _visitors
from eventlens.plans import words as _words
from eventlens.session import run_dir, use_utc
from eventlens.sinks.parsed import typed_rows
from eventlens.sinks.upsert import UpsertLog
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import carts, jobs, ordered


def _pattern(folder: str, name: str) -> str:
    """The table, whether it is one Parquet file or a folder of part files. A stream's source must be a
    folder or a pattern, so the name's last letter is a pattern."""
    return f"{folder}/{name}.parque[t]"


def _stream(spark: SparkSession, folder: str, name: str, max_files: int = 1000) -> DataFrame:
    """Stream of the table ``name`` of ``folder``; a micro-batch takes at most ``max_files`` of its files."""
    use_utc(spark)
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files).parquet(_pattern(folder, name))


def _run(query) -> None:
    query.awaitTermination()


def _append_job(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    base = run_dir(spark, job)
    _run(jobs.start_append(df, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(df.schema).parquet(f"{base}/out")


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over streaming word lines, kept in a replay-safe table."""
    base = run_dir(spark, "word_count_stream")
    log = UpsertLog(f"{base}/counts", ["word"], "word STRING, cnt BIGINT")
    tokens = parse.tokenize(_stream(spark, folder, "word_lines"))
    _run(jobs.start_word_count(tokens, log, f"{base}/checkpoint"))
    return log.read(spark)


def keyed_sum_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key totals over streaming keyed records, kept in a replay-safe table."""
    base = run_dir(spark, "keyed_sum_stream")
    log = UpsertLog(f"{base}/totals", ["key"], "key BIGINT, total BIGINT, rows BIGINT")
    _run(jobs.start_keyed_sum(_stream(spark, folder, "keyed_values"), log, f"{base}/checkpoint"))
    return log.read(spark).select("key", "total", "rows")


def _in_order(spark: SparkSession, folder: str, name: str, make_step: Callable[[str, str], ordered.Step], max_files: int = 1000) -> str:
    """Stream a table in the order of ``seq`` through ``make_step(out, state)``; returns the run's folder."""
    base = run_dir(spark, f"{name}_in_order")
    starts = ordered.file_starts(spark.read.schema(SCHEMAS[name]).parquet(_pattern(folder, name)), "seq")
    records = ordered.with_file(_stream(spark, folder, name, max_files))
    step = make_step(f"{base}/out", f"{base}/state")
    _run(ordered.start_in_order(records, "seq", starts, step, f"{base}/state", f"{base}/checkpoint"))
    return base


def running_sum_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Every keyed record with its key's running total."""
    base = _in_order(spark, folder, "keyed_values", ordered.running_totals, max_files)
    return jobs.read_batch_folders(spark, f"{base}/out", "seq LONG, key LONG, value LONG, running_total LONG")


def _averages(spark: SparkSession, folder: str, n: int, max_files: int) -> DataFrame:
    def counted(out: str, state: str) -> ordered.Step:
        step = ordered.blocks("key", n, ["value"], "seq", out, state)
        return lambda ready, number: step(ready.where("value IS NOT NULL"), number)

    base = _in_order(spark, folder, "keyed_values", counted, max_files)
    blocks = ordered.full_blocks(spark, f"{base}/out", "key LONG, block_no LONG, items ARRAY<STRUCT<seq: LONG, value: LONG>>")
    total = F.aggregate("items.value", F.lit(0).cast("long"), lambda sum, value: sum + value)
    return blocks.select("key", "block_no", (total.cast("double") / n).alias("avg_value"))


def keyed_average_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Averages of every three consecutive values per key as records stream in."""
    return _averages(spark, folder, 3, max_files)


def count_window_avg_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Averages of every fifty consecutive values per key as records stream in."""
    return _averages(spark, folder, 50, max_files)


def _batches(spark: SparkSession, folder: str, n: int, max_files: int) -> DataFrame:
    step = lambda out, state: ordered.blocks("lane", n, ["name", "value"], "seq", out, state)
    base = _in_order(spark, folder, "named_values", step, max_files)
    schema = "lane INT, block_no LONG, items ARRAY<STRUCT<seq: LONG, name: STRING, value: INT>>"
    return ordered.full_blocks(spark, f"{base}/out", schema).withColumnRenamed("block_no", "batch_no")


def fixed_size_batches_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Per lane, batches of one hundred named records as they stream in."""
    return _batches(spark, folder, 100, max_files)


def batched_delivery_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Per lane, batches of two named records as they stream in."""
    return _batches(spark, folder, 2, max_files)


def late_events_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Every behaviour record with its hour and whether it came after that hour was closed by a
    10-second watermark; late records go to a table of their own."""
    step = lambda out, state: ordered.late_rows(f"{out}/in_time", f"{out}/late", state)
    base = _in_order(spark, folder, "behavior_events", step, max_files)
    schema = StructType([*SCHEMAS["behavior_events"], StructField("window_end", TimestampType()), StructField("late", BooleanType())])
    parts = [jobs.read_batch_folders(spark, f"{base}/out/{part}", schema) for part in ("in_time", "late")]
    return parts[0].unionByName(parts[1])


def running_distinct_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Every page view that is not late, with its hour's running count of distinct bitmap positions."""
    view = ascii_case_equals("behavior", "P") & F.col("user_id").isNotNull()
    step = lambda out, state: ordered.running_distinct(view, out, state)
    base = _in_order(spark, folder, "behavior_events", step, max_files)
    return jobs.read_batch_folders(spark, f"{base}/out", "seq LONG, window_end STRING, uv LONG")


def abandoned_carts_stream(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Cart steps that the visitor did not follow with a purchase within an hour."""
    base = run_dir(spark, "abandoned_carts_stream")
    _run(carts.start_abandoned_carts(_stream(spark, folder, "behavior_events", max_files), f"{base}/out", f"{base}/checkpoint"))
    return carts.abandoned_carts(spark, f"{base}/out")


def windowed_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category and UTC hour, appended when the 10-second watermark closes the hour."""
    return _append_job(spark, jobs.windowed_count_stream(_stream(spark, folder, "behavior_events")),
                       "windowed_count_stream")


def windowed_distinct_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct page-viewing users per UTC hour, appended when the hour closes."""
    return _append_job(spark, jobs.windowed_distinct_stream(_stream(spark, folder, "behavior_events")),
                       "windowed_distinct_stream")


def bitmap_distinct_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bitmap offsets of page-viewing users per UTC hour, appended when it closes."""
    return _append_job(spark, jobs.bitmap_distinct_stream(_stream(spark, folder, "behavior_events"), chunks=True),
                       "bitmap_distinct_stream")


def uv_bitmap_small_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly visitors by a 6-bit bitmap beside the exact count: what frequent collisions cost."""
    return _append_job(spark, jobs.exact_and_bitmap_stream(_stream(spark, folder, "behavior_events"), bits=6),
                       "uv_bitmap_small_stream")


def unique_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every behaviour record once, however often it is delivered."""
    jobs.use_rocksdb_state(spark)
    return _append_job(spark, jobs.unique_stream(_stream(spark, folder, "behavior_events")), "unique_events_stream")


def read_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour records as they arrive; those without user_id or ts are set aside."""
    out, schema = run_dir(spark, "read_records_stream"), SCHEMAS["behavior_events"]
    events = ordered.with_file(_stream(spark, folder, "behavior_events"))
    _run(jobs.start_records(events, schema, f"{out}/records", f"{out}/checkpoint"))
    records = jobs.read_batch_folders(spark, f"{out}/records", StructType([*schema.fields, StructField("record", StringType())]))
    return records.where("record = 'valid'").select(schema.names)


def hourly_unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct visitors from streaming behaviour-log lines; malformed lines quarantined."""
    base = run_dir(spark, "hourly_unique_visitors_stream")
    lines = _stream(spark, folder, "behavior_lines")
    quarantine = jobs.start_quarantine(lines, f"{base}/quarantine", f"{base}/checkpoint_quarantine")
    rows = jobs.behavior_rows(lines)
    predicate = ascii_case_equals("behavior", "P")
    visitors = jobs.distinct_per_window_stream(rows, F.col("user_id"), predicate)
    _run(jobs.start_append(visitors, f"{base}/out", f"{base}/checkpoint"))
    _run(quarantine)
    return spark.read.schema(visitors.schema).parquet(f"{base}/out")


def live_unique_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A replay-safe table of live hourly bitmap visitor counts from streaming log lines."""
    base = run_dir(spark, "live_unique_visitors_stream")
    lines = _stream(spark, folder, "behavior_lines")
    views = jobs.behavior_rows(lines).where(ascii_case_equals("behavior", "P"))
    log = UpsertLog(f"{base}/window_counts", ["window_end"], "window_end STRING, uv BIGINT")
    _run(jobs.start_live_visitors(views, log, f"{base}/checkpoint"))
    return log.read(spark).select("window_end", "uv")


def _parse_stream(spark: SparkSession, folder: str, table: str, kind: str, job: str) -> DataFrame:
    base = run_dir(spark, job)
    _run(jobs.start_parse(_stream(spark, folder, table), kind, f"{base}/lines", f"{base}/checkpoint"))
    return typed_rows(spark, f"{base}/lines", kind)


def parse_behavior_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour records from streaming lines, malformed lines quarantined, exactly once."""
    return _parse_stream(spark, folder, "behavior_lines", "behavior", "parse_behavior_log_stream")


def parse_access_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests from streaming access-log lines, malformed lines quarantined, exactly once."""
    return _parse_stream(spark, folder, "access_lines", "access", "parse_access_log_stream")


# SQL stating the expected final tables (DuckDB) of the streams whose result is exact: they
# equal the table forms of the same jobs.
WORD_COUNT_STREAM_SQL = _words.WORD_COUNT_SQL
KEYED_SUM_STREAM_SQL = _keyed.KEYED_SUM_SQL
RUNNING_SUM_STREAM_SQL = _keyed.RUNNING_SUM_SQL
KEYED_AVERAGE_STREAM_SQL = _keyed.KEYED_AVERAGE_SQL
COUNT_WINDOW_AVG_STREAM_SQL = _keyed.COUNT_WINDOW_AVG_SQL
FIXED_SIZE_BATCHES_STREAM_SQL = _keyed.FIXED_SIZE_BATCHES_SQL
PARSE_BEHAVIOR_LOG_STREAM_SQL = _logs.PARSE_BEHAVIOR_LOG_SQL
PARSE_ACCESS_LOG_STREAM_SQL = _logs.PARSE_ACCESS_LOG_SQL
READ_RECORDS_STREAM_SQL = _behavior.READ_RECORDS_SQL
UNIQUE_EVENTS_STREAM_SQL = "SELECT DISTINCT ON (seq) * FROM behavior_events"
ABANDONED_CARTS_STREAM_SQL = """
WITH r AS (SELECT * FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT DISTINCT seq, user_id, product_id, ts FROM r AS c
WHERE behavior IN ('C', 'c') AND ts + INTERVAL 1 HOUR <= (SELECT max(ts) FROM behavior_events) AND NOT EXISTS (
  SELECT 1 FROM r AS b WHERE b.behavior IN ('B', 'b') AND b.user_id = c.user_id AND b.ts > c.ts AND b.ts <= c.ts + INTERVAL 1 HOUR)"""
# Records with a time as the table form judges them, and all others.
LATE_EVENTS_STREAM_SQL = f"""WITH {_behavior.JUDGED_ROWS_SQL}
SELECT seq, user_id, product_id, category_id, behavior, ts, session_id, window_end, late FROM judged
UNION ALL SELECT *, NULL, NULL FROM behavior_events WHERE ts IS NULL"""
# The running counts of the table form, over records that are not late.
RUNNING_DISTINCT_STREAM_SQL = _visitors.RUNNING_DISTINCT_SQL.replace(
    "FROM behavior_events WHERE", "FROM judged WHERE NOT late AND", 1
).replace("WITH ", f"WITH {_behavior.JUDGED_ROWS_SQL}, ", 1)

# Per lane, batches of two in seq order; an incomplete last batch is held back.
BATCHED_DELIVERY_STREAM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY lane ORDER BY seq) AS i FROM named_values)
SELECT lane, CAST((i - 1) // 2 AS BIGINT) AS batch_no,
       list({'seq': seq, 'name': name, 'value': value} ORDER BY seq) AS items
FROM r GROUP BY ALL HAVING count(*) = 2"""


def hot_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Top three urls per 10-minute window sliding by 5 seconds from streaming access-log lines."""
    base = run_dir(spark, "hot_pages_stream")
    requests = parse.parse_access_log(_stream(spark, folder, "access_lines"))
    jobs.use_rocksdb_state(spark)
    panes = jobs.sliding_counts_stream(requests, "url", "10 minutes", "5 seconds", "10 seconds")
    _run(jobs.start_top_n(panes, "url", 3, f"{base}/out", f"{base}/checkpoint"))
    return jobs.read_batch_folders(spark, f"{base}/out", "window_end_ms LONG, rnk INT, url STRING, views LONG")
