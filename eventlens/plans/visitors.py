"""Unique-visitor jobs: exact, bitmap-based, running, rolled up and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset as offset_of
from eventlens.functions.timefmt import window_end_text
from eventlens.operators import distinct, filters
from eventlens.operators.parse import parse_behavior_log
from eventlens.operators.windows import window_end
from eventlens.session import run_dir, shared_dir, use_utc
from eventlens.sinks.parsed import typed_rows, write_parsed
from eventlens.sinks.upsert import UpsertLog
from eventlens.sources.tables import read_table


def _page_views(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    events = read_table(spark, folder, "behavior_events")
    return filters.page_views(events, "P", required=("user_id", "ts"))


def hourly_visitors(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct user_id per tumbling window: window_end (text), uv."""
    timed = views.select(window_end("ts", size).alias("window_end"), "user_id")
    counts = distinct.distinct_per_window(timed, "window_end", "user_id", "uv")
    return counts.select(window_end_text("window_end").alias("window_end"), "uv")


def hourly_bitmap_visitors(views: DataFrame, size: str = "1 hour", bits: int = 28, seed: int = 77) -> DataFrame:
    """Distinct bitmap offsets per tumbling window: window_end (text), uv."""
    timed = views.select(window_end("ts", size).alias("window_end"), offset_of("user_id", bits, seed).alias("offset"))
    counts = distinct.distinct_per_window(timed, "window_end", "offset", "uv")
    return counts.select(window_end_text("window_end").alias("window_end"), "uv")


def windowed_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC hour."""
    return hourly_visitors(_page_views(spark, folder))


def daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC day."""
    views = _page_views(spark, folder).select(F.to_date("ts").alias("day"), "user_id")
    return distinct.distinct_per_window(views, "day", "user_id", "uv")


def uv_by_category_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per product category and UTC hour."""
    views = _page_views(spark, folder).where(F.col("category_id").isNotNull())
    return views.groupBy(window_end("ts").alias("window_end"), "category_id").agg(
        F.count_distinct("user_id").alias("uv")
    )


def bitmap_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Bitmap position of every distinct visitor id (28 bits, seed 77)."""
    use_utc(spark)
    users = read_table(spark, folder, "behavior_events").where(F.col("user_id").isNotNull())
    return users.select("user_id").distinct().select("user_id", offset_of("user_id").alias("offset"))


def bitmap_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bitmap positions of page-viewing users per UTC hour."""
    return hourly_bitmap_visitors(_page_views(spark, folder))


def running_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """For every page view in seq order, its hour's running count of distinct positions."""
    views = _page_views(spark, folder).select(
        "seq", window_end("ts").alias("window_end"), offset_of("user_id").alias("offset")
    )
    running = distinct.running_distinct(views, "window_end", "offset", "seq", "uv")
    return running.select("seq", window_end_text("window_end").alias("window_end"), "uv")


def uv_bitmap_undercount(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: exact visitors, bitmap visitors and the loss from hash collisions.

    The (hour, visitor) pairs are deduplicated first, so the hash runs once per pair.
    """
    pairs = _page_views(spark, folder).select(window_end("ts").alias("window_end"), "user_id").distinct()
    per_hour = pairs.withColumn("offset", offset_of("user_id")).groupBy("window_end").agg(
        F.count(F.lit(1)).alias("exact_uv"),
        F.count_distinct("offset").alias("bitmap_uv"),
    )
    return per_hour.withColumn("lost", F.col("exact_uv") - F.col("bitmap_uv"))


def write_hourly_bitmaps(views: DataFrame, path: str, bits: int = 28, seed: int = 77) -> None:
    """Store per UTC hour the set of visitor offsets as bitmap chunks."""
    hours = views.select(
        F.window("ts", "1 hour").start.alias("hour_start"),
        offset_of("user_id", bits, seed).alias("offset"),
    )
    distinct.bitmap_chunks(hours, "hour_start", "offset").write.mode("overwrite").parquet(path)


def daily_from_hourly_bitmaps(spark: SparkSession, path: str) -> DataFrame:
    """Distinct offsets per UTC day, merged from the stored hourly bitmaps."""
    chunks = spark.read.parquet(path).withColumn("day", F.to_date("hour_start"))
    return distinct.bitmap_counts(chunks, "day", "uv")


def bitmap_rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bitmap visitor counts, derived only from a stored table of hourly bitmaps."""
    path = f"{run_dir(spark, 'bitmap_rollup_daily')}/hourly_bitmaps"
    write_hourly_bitmaps(_page_views(spark, folder), path)
    return daily_from_hourly_bitmaps(spark, path)


def approx_hourly_visitors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of page-viewing users per UTC hour (about 1% standard error)."""
    views = _page_views(spark, folder).select(window_end("ts").alias("window_end"), "user_id")
    counts = views.groupBy("window_end").agg(F.approx_count_distinct("user_id", rsd).alias("uv_estimate"))
    return counts.select(window_end_text("window_end").alias("window_end"), "uv_estimate")


def upsert_counts(spark: SparkSession, log: UpsertLog, counts: DataFrame, version: int) -> None:
    """Merge per-window counts into ``log``: a stored count only ever grows."""
    stored = log.read(spark)
    merged = counts
    if stored is not None:
        merged = (
            counts.alias("n")
            .join(stored.alias("s"), on="window_end", how="left")
            .select("window_end", F.greatest(F.col("n.uv"), F.coalesce(F.col("s.uv"), F.lit(0))).alias("uv"))
        )
    log.write(merged, version)


def upsert_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The table of latest bitmap visitor counts per UTC hour after all page views."""
    path = f"{run_dir(spark, 'upsert_window_counts')}/window_counts"
    log = UpsertLog(path, ["window_end"], "window_end STRING, uv BIGINT")
    upsert_counts(spark, log, hourly_bitmap_visitors(_page_views(spark, folder)), 0)
    return log.read(spark)


def unique_visitors(
    spark: SparkSession, lines: DataFrame, out: str, behavior: str = "P", size: str = "1 hour",
    delay: str = "10 seconds",
) -> DataFrame:
    """Exact hourly visitors from raw behaviour-log lines; writes the quarantine and table.

    On a table every row counts; ``delay`` is the disorder tolerance of the stream form.
    """
    write_parsed(lines, "behavior", f"{out}/lines")
    views = filters.filter_behavior(typed_rows(spark, f"{out}/lines", "behavior"), behavior)
    hourly_visitors(views, size).write.mode("overwrite").parquet(f"{out}/hourly_visitors")
    return spark.read.parquet(f"{out}/hourly_visitors")


def hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC hour from raw behaviour-log lines."""
    use_utc(spark)
    lines = read_table(spark, folder, "behavior_lines")
    return unique_visitors(spark, lines, run_dir(spark, "hourly_unique_visitors"))


def live_visitors(
    spark: SparkSession, lines: DataFrame, out: str, behavior: str = "P", size: str = "1 hour",
    bits: int = 28, seed: int = 77,
) -> DataFrame:
    """Running bitmap visitor count per page view in line order, plus the latest-count table.

    The parsed page views are checkpointed once (to the shared checkpoint folder): the
    running count reads them four times, and parsing is the costly part.
    """
    views = filters.filter_behavior(parse_behavior_log(lines), behavior).select(
        "line_id",
        window_end("ts", size).alias("window_end"),
        offset_of("user_id", bits, seed).alias("offset"),
    )
    shared_dir(spark)
    views = views.checkpoint()
    running = distinct.running_distinct(views, "window_end", "offset", "line_id", "uv").select(
        "line_id", window_end_text("window_end").alias("window_end"), "uv"
    )
    running.write.mode("overwrite").parquet(f"{out}/running")
    result = spark.read.parquet(f"{out}/running")
    log = UpsertLog(f"{out}/window_counts", ["window_end"], "window_end STRING, uv BIGINT")
    upsert_counts(spark, log, result.groupBy("window_end").agg(F.max("uv").alias("uv")), 0)
    return result


def live_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """For every page view in line order, its hour's running bitmap visitor count."""
    use_utc(spark)
    lines = read_table(spark, folder, "behavior_lines")
    return live_visitors(spark, lines, run_dir(spark, "live_unique_visitors"))


# SQL stating the expected result (DuckDB, input tables registered as views under their names).
# Page views with a user and a time.
PAGE_VIEWS_SQL = "behavior IN ('P', 'p') AND user_id IS NOT NULL AND ts IS NOT NULL"

# Bitmap offset of user_id: h = (78 * h + code) mod 2^28 over its decimal text, from 0.
OFFSET_SQL = (
    "list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
    "lambda ch: ascii(ch)::BIGINT)), lambda h, c: (h * 78 + c) % 268435456)"
)

# UTC hour end as text, e.g. '2026-03-02 01:00:00.0'.
HOUR_END_TEXT_SQL = (
    "strftime(make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000), '%Y-%m-%d %H:%M:%S') || '.0'"
)

WINDOWED_DISTINCT_SQL = f"""
SELECT {HOUR_END_TEXT_SQL} AS window_end, count(DISTINCT user_id) AS uv
FROM behavior_events WHERE {PAGE_VIEWS_SQL} GROUP BY 1"""

DAILY_UNIQUE_VISITORS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, count(DISTINCT user_id) AS uv
FROM behavior_events WHERE {PAGE_VIEWS_SQL} GROUP BY 1"""

UV_BY_CATEGORY_HOURLY_SQL = f"""
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, category_id, count(DISTINCT user_id) AS uv
FROM behavior_events WHERE {PAGE_VIEWS_SQL} AND category_id IS NOT NULL GROUP BY ALL"""

BITMAP_OFFSET_SQL = f"""
SELECT user_id, {OFFSET_SQL} AS "offset" FROM (SELECT DISTINCT user_id FROM behavior_events WHERE user_id IS NOT NULL)"""

BITMAP_DISTINCT_SQL = f"""
SELECT {HOUR_END_TEXT_SQL} AS window_end, count(DISTINCT {OFFSET_SQL}) AS uv
FROM behavior_events WHERE {PAGE_VIEWS_SQL} GROUP BY 1"""

UPSERT_WINDOW_COUNTS_SQL = BITMAP_DISTINCT_SQL

RUNNING_DISTINCT_SQL = f"""
WITH pv AS (
  SELECT seq, {HOUR_END_TEXT_SQL} AS window_end, {OFFSET_SQL} AS "offset" FROM behavior_events WHERE {PAGE_VIEWS_SQL}),
firsts AS (SELECT window_end, "offset", min(seq) AS first_seq FROM pv GROUP BY ALL),
news AS (SELECT window_end, first_seq, count(*) AS n FROM firsts GROUP BY ALL),
steps AS (SELECT window_end, first_seq, sum(n) OVER (PARTITION BY window_end ORDER BY first_seq) AS uv FROM news)
SELECT pv.seq, pv.window_end, CAST(steps.uv AS BIGINT) AS uv
FROM pv ASOF JOIN steps ON pv.window_end = steps.window_end AND pv.seq >= steps.first_seq"""

UV_BITMAP_UNDERCOUNT_SQL = f"""
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end,
       count(DISTINCT user_id) AS exact_uv, count(DISTINCT {OFFSET_SQL}) AS bitmap_uv,
       count(DISTINCT user_id) - count(DISTINCT {OFFSET_SQL}) AS lost
FROM behavior_events WHERE {PAGE_VIEWS_SQL} GROUP BY 1"""

BITMAP_ROLLUP_DAILY_SQL = f"""
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, count(DISTINCT {OFFSET_SQL}) AS uv
FROM behavior_events WHERE {PAGE_VIEWS_SQL} GROUP BY 1"""


def _lines_sql(body: str) -> str:
    from eventlens.plans.logs import BEHAVIOR_LINES_CHECKED_SQL

    return f"WITH {BEHAVIOR_LINES_CHECKED_SQL},\n{body}"


HOURLY_UNIQUE_VISITORS_SQL = _lines_sql(f"""
pv AS (SELECT * FROM parsed_behavior WHERE behavior IN ('P', 'p'))
SELECT {HOUR_END_TEXT_SQL} AS window_end, count(DISTINCT user_id) AS uv FROM pv GROUP BY 1""")

LIVE_UNIQUE_VISITORS_SQL = _lines_sql(f"""
pv AS (
  SELECT line_id, {HOUR_END_TEXT_SQL} AS window_end, {OFFSET_SQL} AS "offset"
  FROM parsed_behavior WHERE behavior IN ('P', 'p')),
firsts AS (SELECT window_end, "offset", min(line_id) AS first_id FROM pv GROUP BY ALL),
steps AS (
  SELECT window_end, first_id, count(*) OVER (PARTITION BY window_end ORDER BY first_id) AS uv FROM firsts)
SELECT pv.line_id, pv.window_end, CAST(steps.uv AS BIGINT) AS uv
FROM pv ASOF JOIN steps ON pv.window_end = steps.window_end AND pv.line_id >= steps.first_id""")
