"""What visitors do over time: sessions, busiest hours, purchase funnels, retention, and their ways through pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import ascii_case_equals
from eventlens.operators import filters
from eventlens.operators.sessions import number_sessions, pane
from eventlens.operators.windows import duration_seconds
from eventlens.plans.logs import ACCESS_LINES_CHECKED_SQL, parse_with_quarantine
from eventlens.plans.visitors import PAGE_VIEWS_SQL
from eventlens.session import run_dir, use_utc
from eventlens.sources.tables import read_table


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "behavior_events").where("user_id IS NOT NULL AND ts IS NOT NULL")


def visitor_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Each visitor's records grouped into sessions that end after ``gap`` without activity."""
    panes = _visits(spark, folder).groupBy("user_id", pane("ts", gap).alias("pane")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(ascii_case_equals("behavior", "P")).alias("page_views"),
    )
    numbered = number_sessions(panes, "user_id", "session_start", "session_end", gap)
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
    ).drop("session_no")


def daily_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: visitors who viewed, those who then filled the cart, those who then bought.

    A visitor's day is reduced to its first view, last cart step and last purchase. Only
    whether some cart step lies between view and purchase needs the cart rows once more.
    """
    steps = _visits(spark, folder).select("user_id", "ts", F.to_date("ts").alias("day"), "behavior")
    in_cart = ascii_case_equals("behavior", "C")
    days = steps.groupBy("day", "user_id").agg(
        F.min(F.when(ascii_case_equals("behavior", "P"), F.col("ts"))).alias("viewed"),
        F.max(F.when(in_cart, F.col("ts"))).alias("carted"),
        F.max(F.when(ascii_case_equals("behavior", "B"), F.col("ts"))).alias("bought"),
    ).where("viewed IS NOT NULL")
    buyers = (
        steps.where(in_cart).select("day", "user_id", "ts")
        .join(days.where("carted > viewed AND bought > viewed"), ["day", "user_id"])
        .where("viewed < ts AND ts < bought")
        .select("day", "user_id").distinct()
    )
    per_step = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") > F.col("viewed")).alias("carted")
    )
    bought = buyers.groupBy("day").agg(F.count(F.lit(1)).alias("bought"))
    return per_step.join(bought, "day", "left").select(
        "day", "viewers", "carted", F.coalesce("bought", F.lit(0).cast("bigint")).alias("bought")
    )


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For the visitors first seen on each UTC day, how many view a page on each later day."""
    days = filters.page_views(_visits(spark, folder)).select("user_id", F.to_date("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = days.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_no")
    ).agg(F.count(F.lit(1)).alias("visitors"))
    # everyone of a cohort is there on its first day
    size = F.max(F.when(F.col("day_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_no", size.alias("cohort_size"), "visitors")


def landing_exit(requests: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per url: requests, and visits that begin there, end there or consist of one request for it."""
    place = F.struct("ts", "line_id")
    panes = requests.groupBy("ip", pane("ts", gap).alias("pane")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.min_by("url", place).alias("entry"), F.max_by("url", place).alias("exit"),
    )
    visits = number_sessions(panes, "ip", "first", "last", gap).groupBy("ip", "session_no").agg(
        F.min_by("entry", "first").alias("entry"), F.max_by("exit", "last").alias("exit"), F.sum("n").alias("n")
    )
    columns = ("views", "entries", "exits", "bounces")
    parts = (
        requests.groupBy("url").agg(F.count(F.lit(1)).alias("views")),
        visits.groupBy(F.col("entry").alias("url")).agg(
            F.count(F.lit(1)).alias("entries"), F.count_if(F.col("n") == 1).alias("bounces")
        ),
        visits.groupBy(F.col("exit").alias("url")).agg(F.count(F.lit(1)).alias("exits")),
    )
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part, allowMissingColumns=True)
    return counts.groupBy("url").agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in columns])


def landing_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Where visits begin and end, from raw access-log lines; malformed lines are quarantined."""
    use_utc(spark)
    lines = read_table(spark, folder, "access_lines")
    return landing_exit(parse_with_quarantine(lines, "access", run_dir(spark, "landing_exit_pages")))


def next_steps(requests: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per pair of urls: how often a visit goes from one to the other, and its share of all steps from there.

    Steps inside a slot of time as long as the ``gap`` are found among its requests; those from one
    slot to the next only need each slot's first and last request.
    """
    rows = requests.select("ip", "ts", "line_id", "url", pane("ts", gap).alias("pane"))
    inside = Window.partitionBy("ip", "pane").orderBy("ts", "line_id")
    near = rows.select("url", F.lead("url").over(inside).alias("next_url"))
    request = F.struct("ts", "line_id", "url")
    panes = rows.groupBy("ip", "pane").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    following = F.lead("first").over(Window.partitionBy("ip").orderBy("pane"))
    pause = F.unix_micros(F.col("following.ts")) - F.unix_micros(F.col("last.ts"))
    across = panes.withColumn("following", following).where(pause <= duration_seconds(gap) * 1_000_000)
    steps = near.where("next_url IS NOT NULL").unionByName(across.select("last.url", F.col("following.url").alias("next_url")))
    counts = steps.groupBy("url", "next_url").agg(F.count(F.lit(1)).alias("steps"))
    totals = counts.groupBy("url").agg(F.sum("steps").alias("_all"))
    return counts.join(totals, "url").select("url", "next_url", "steps", (F.col("steps") / F.col("_all")).alias("share"))


def next_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which urls visitors open after each url, from raw access-log lines; malformed lines are quarantined."""
    use_utc(spark)
    lines = read_table(spark, folder, "access_lines")
    return next_steps(parse_with_quarantine(lines, "access", run_dir(spark, "next_pages")))


def converting_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per url: logged-in visitors who requested it, and those who bought something later that UTC day.

    A visitor's first request for a url and last purchase of the day decide, so both logs are
    reduced to these before they meet.
    """
    visits = _visits(spark, folder)
    lines = read_table(spark, folder, "access_lines")
    requests = parse_with_quarantine(lines, "access", run_dir(spark, "converting_pages")).where("user_id NOT IN ('-', '')")
    firsts = requests.groupBy("url", F.col("user_id").alias("visitor"), F.to_date("ts").alias("day")).agg(F.min("ts").alias("requested"))
    bought = visits.where(ascii_case_equals("behavior", "B")).groupBy(
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("visitor"), F.to_date("ts").alias("day")
    ).agg(F.max("ts").alias("bought"))
    later = F.coalesce(F.col("bought") > F.col("requested"), F.lit(False))
    visitors = firsts.join(bought, ["visitor", "day"], "left").groupBy("url", "visitor").agg(F.max(later).alias("buyer"))
    return visitors.groupBy("url").agg(F.count(F.lit(1)).alias("visitors"), F.count_if("buyer").alias("buyers"))


def visitor_peaks(spark: SparkSession, folder: str, span: str = "1 hour") -> DataFrame:
    """Per visitor: records, the most of them in any one ``span``, and when the first such span starts.

    Records are counted per moment first. A span reaches from its slot of time into the next at
    most, so each slot is judged by itself with the moments of the next one beside it, and even a
    crawler's records are spread over many tasks.
    """
    length = duration_seconds(span) * 1_000_000
    moments = _visits(spark, folder).select("seq", "user_id", F.unix_micros("ts").alias("at")).distinct()
    moments = moments.groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / length)
    seen = moments.select("user_id", "at", "n", own.alias("own"), F.explode(F.array(own, own - 1)).alias("slot"))
    ahead = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(0, length - 1)
    spans = seen.withColumn("inside", F.sum("n").over(ahead)).where("own = slot")
    peaks = spans.groupBy("user_id").agg(F.sum("n").alias("events"), F.max(F.struct("inside", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.select(
        "user_id", "events", F.col("peak.inside").alias("peak_events"), F.timestamp_micros(-F.col("peak.before")).alias("peak_start")
    )


# SQL stating the expected result (DuckDB, input tables registered as views under their names).
VISITOR_SESSIONS_SQL = """
WITH r AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS starts
  FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts) AS no FROM r)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior IN ('P', 'p')) AS page_views
FROM s GROUP BY user_id, no"""

DAILY_PURCHASE_FUNNEL_SQL = """
WITH r AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, user_id, ts, behavior
  FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT day, user_id, min(ts) AS t FROM r WHERE behavior IN ('P', 'p') GROUP BY ALL),
c AS (SELECT day, user_id, min(r.ts) AS t FROM r JOIN v USING (day, user_id)
      WHERE behavior IN ('C', 'c') AND r.ts > v.t GROUP BY ALL),
b AS (SELECT day, user_id, min(r.ts) AS t FROM r JOIN c USING (day, user_id)
      WHERE behavior IN ('B', 'b') AND r.ts > c.t GROUP BY ALL)
SELECT day, count(*) AS viewers, count(c.t) AS carted, count(b.t) AS bought
FROM v LEFT JOIN c USING (day, user_id) LEFT JOIN b USING (day, user_id) GROUP BY day"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day
  FROM behavior_events WHERE {PAGE_VIEWS_SQL}),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS day_no, cohort_size, count(*) AS visitors
FROM d JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY ALL"""

LANDING_EXIT_PAGES_SQL = f"""WITH {ACCESS_LINES_CHECKED_SQL},
r AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS first_one,
         coalesce(lead(ts) OVER w - ts > INTERVAL 30 MINUTE, true) AS last_one
  FROM parsed_access WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id))
SELECT url, count(*) AS views, count(*) FILTER (WHERE first_one) AS entries, count(*) FILTER (WHERE last_one) AS exits,
       count(*) FILTER (WHERE first_one AND last_one) AS bounces
FROM r GROUP BY url"""

NEXT_PAGES_SQL = f"""WITH {ACCESS_LINES_CHECKED_SQL},
r AS (
  SELECT url, lead(url) OVER w AS next_url, lead(ts) OVER w - ts <= INTERVAL 30 MINUTE AS same_visit
  FROM parsed_access WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id)),
c AS (SELECT url, next_url, count(*) AS steps FROM r WHERE same_visit GROUP BY ALL)
SELECT *, steps / sum(steps) OVER (PARTITION BY url) AS share FROM c"""

CONVERTING_PAGES_SQL = f"""WITH {ACCESS_LINES_CHECKED_SQL},
b AS (SELECT 'u' || user_id AS visitor, ts FROM behavior_events WHERE behavior IN ('B', 'b') AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT url, count(DISTINCT user_id) AS visitors, count(DISTINCT user_id) FILTER (WHERE EXISTS (
  SELECT 1 FROM b WHERE b.visitor = a.user_id AND b.ts > a.ts AND epoch_us(b.ts) // 86400000000 = epoch_us(a.ts) // 86400000000)) AS buyers
FROM parsed_access AS a WHERE user_id NOT IN ('-', '') GROUP BY url"""

VISITOR_PEAKS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, ts FROM behavior_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n FROM r),
m AS (SELECT *, max(n) OVER (PARTITION BY user_id) AS most FROM c)
SELECT user_id, count(*) AS events, max(n) AS peak_events, min(ts) FILTER (WHERE n = most) AS peak_start FROM m GROUP BY user_id"""
