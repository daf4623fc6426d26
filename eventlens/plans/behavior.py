"""Jobs over typed behaviour records (``behavior_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefmt import epoch_millis
from eventlens.operators import filters, lateness, ranking, windows
from eventlens.session import run_dir, use_utc
from eventlens.sinks.text import render_behavior_lines, write_text_lines
from eventlens.sources.tables import read_records as read_declared
from eventlens.sources.tables import read_table, table_path


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "behavior_events")


def filter_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view records ('P' ignoring ASCII case), unchanged, copies included."""
    return filters.filter_behavior(_events(spark, folder), "P")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records under the declared schema; rows lacking user_id or ts go to a quarantine."""
    use_utc(spark)
    valid, invalid = read_declared(spark, table_path(folder, "behavior_events"))
    invalid.write.mode("overwrite").parquet(f"{run_dir(spark, 'read_records')}/quarantine")
    return valid


def write_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every record rendered as one text line, written as text files and returned."""
    lines = render_behavior_lines(_events(spark, folder))
    write_text_lines(lines, f"{run_dir(spark, 'write_lines')}/text")
    return lines


def windowed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per product category and UTC hour, any behaviour."""
    ev = _events(spark, folder).where(F.col("ts").isNotNull() & F.col("category_id").isNotNull())
    counts = windows.tumbling_counts(ev, "ts", ["category_id"], "1 hour", "cnt")
    return counts.select(epoch_millis("window_end").alias("window_end_ms"), "category_id", "cnt")


def _category_views(spark: SparkSession, folder: str) -> DataFrame:
    return filters.page_views(_events(spark, folder), "P", required=("ts", "category_id"))


def rank_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every category ranked by page views within its UTC hour."""
    counts = windows.tumbling_counts(_category_views(spark, folder), "ts", ["category_id"], "1 hour", "views")
    views = counts.select(epoch_millis("window_end").alias("window_end_ms"), "category_id", "views")
    return ranking.rank_in_window(views, "window_end_ms", "category_id", "views").select(
        "window_end_ms", "category_id", "views", "rnk"
    )


def top_n_per_window(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten most viewed products of each UTC hour."""
    views = filters.page_views(_events(spark, folder), "P", required=("ts", "product_id"))
    counts = windows.tumbling_counts(views, "ts", ["product_id"], "1 hour", "views")
    counts = counts.select(epoch_millis("window_end").alias("window_end_ms"), "product_id", "views")
    top = ranking.top_n_per_window(counts, "window_end_ms", "product_id", "views", n)
    return top.select("window_end_ms", "rnk", "product_id", "views")


def hot_categories_sliding(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top five categories by page views over one-hour windows sliding every five minutes."""
    size, slide = "1 hour", "5 minutes"
    panes = windows.pane_counts(_category_views(spark, folder), "ts", ["category_id"], size, slide)
    runs = windows.sliding_runs(panes, ["category_id"], size, slide, "views")
    return ranking.top_n_sliding(runs, "category_id", "views", n, size, slide)


def drop_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records not late under a 10-second watermark over arrival order, with window_end."""
    return lateness.drop_late_rows(_events(spark, folder), "ts", "seq", "1 hour", "10 seconds")


def late_rows_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: rows and late rows under a 10-second watermark."""
    return lateness.late_rows_per_window(_events(spark, folder), "ts", "seq", "1 hour", "10 seconds")


# SQL stating the expected result (DuckDB, input tables registered as views under their names).
# Page views: behaviour 'P' ignoring ASCII case, compared whole.
PAGE_VIEW_SQL = "behavior IN ('P', 'p')"

FILTER_BEHAVIOR_SQL = f"SELECT * FROM behavior_events WHERE {PAGE_VIEW_SQL}"

READ_RECORDS_SQL = "SELECT * FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL"

WRITE_LINES_SQL = """
SELECT seq, 'UserBehavior{userId=' || coalesce(CAST(user_id AS VARCHAR), 'null')
  || ', productId=' || coalesce(CAST(product_id AS VARCHAR), 'null')
  || ', categoryId=' || coalesce(CAST(category_id AS VARCHAR), 'null')
  || ', behavior=''' || coalesce(behavior, 'null')
  || ''', timeStamp=' || coalesce(CAST(epoch_us(ts) // 1000000 AS VARCHAR), 'null')
  || ', sessionId=''' || coalesce(session_id, 'null') || '''}' AS line
FROM behavior_events"""

WINDOWED_COUNT_SQL = """
SELECT (epoch_us(ts) // 3600000000 + 1) * 3600000 AS window_end_ms, category_id, count(*) AS cnt
FROM behavior_events WHERE ts IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""

RANK_IN_WINDOW_SQL = f"""
WITH c AS (
  SELECT (epoch_us(ts) // 3600000000 + 1) * 3600000 AS window_end_ms, category_id, count(*) AS views
  FROM behavior_events WHERE {PAGE_VIEW_SQL} AND ts IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
SELECT window_end_ms, category_id, views,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, category_id) AS INTEGER) AS rnk
FROM c"""

TOP_N_PER_WINDOW_SQL = f"""
WITH c AS (
  SELECT (epoch_us(ts) // 3600000000 + 1) * 3600000 AS window_end_ms, product_id, count(*) AS views
  FROM behavior_events WHERE {PAGE_VIEW_SQL} AND ts IS NOT NULL GROUP BY ALL)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, product_id) AS INTEGER) AS rnk,
       product_id, views
FROM c QUALIFY rnk <= 10"""

# Twelve one-hour windows, sliding by five minutes, hold every row.
HOT_CATEGORIES_SLIDING_SQL = f"""
WITH c AS (
  SELECT (epoch_us(ts) // 300000000 + 1 + i) * 300000 AS window_end_ms, category_id, count(*) AS views
  FROM behavior_events, range(12) AS r(i)
  WHERE {PAGE_VIEW_SQL} AND ts IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, category_id) AS INTEGER) AS rnk,
       category_id, views
FROM c QUALIFY rnk <= 5"""

# Per row: its hour end and the watermark (largest ts of strictly earlier seq, minus 10 s).
JUDGED_ROWS_SQL = """
timed AS (SELECT * FROM behavior_events WHERE ts IS NOT NULL),
per_seq AS (SELECT seq, max(ts) AS mts FROM timed GROUP BY seq),
prior AS (
  SELECT seq, max(mts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM per_seq),
judged AS (
  SELECT t.*, to_timestamp((epoch_us(t.ts) // 3600000000 + 1) * 3600) AS window_end,
         coalesce((epoch_us(t.ts) // 3600000000 + 1) * 3600000000 <= epoch_us(p.seen) - 10000000, false) AS late
  FROM timed t JOIN prior p USING (seq))"""

DROP_LATE_ROWS_SQL = f"""WITH {JUDGED_ROWS_SQL}
SELECT seq, user_id, product_id, category_id, behavior, ts, session_id, window_end FROM judged WHERE NOT late"""

LATE_ROWS_PER_WINDOW_SQL = f"""WITH {JUDGED_ROWS_SQL}
SELECT window_end, count(*) AS total_rows, count(*) FILTER (WHERE late) AS late_rows FROM judged GROUP BY window_end"""
