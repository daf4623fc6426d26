"""Queries whose result is bounded rather than exact: the approximate visitor estimate
and the watermarked stream aggregations."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from eventlens.functions import bitmap_offset
from eventlens.functions.timefmt import epoch_millis, window_end_text
from eventlens.operators import filters, lateness, parse
from eventlens.plans import behavior, streams, visitors


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_visitors_within_stated_error(spark, scale):
    folder = data_dir(scale)
    exact = {r.window_end: r.uv for r in visitors.windowed_distinct(spark, folder).collect()}
    approx = {r.window_end: r.uv_estimate for r in visitors.approx_hourly_visitors(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for w, uv in exact.items():
        assert abs(approx[w] - uv) <= 0.05 * uv + 2, w


def _lower_and_upper(spark, folder):
    events = spark.read.parquet(f"{folder}/behavior_events.parquet")
    kept = lateness.drop_late_rows(events)
    views = filters.page_views(kept, "P")
    lower = {r.w: r.uv for r in views.groupBy(F.date_format("window_end", "yyyy-MM-dd HH:mm:ss.S").alias("w"))
             .agg(F.count_distinct("user_id").alias("uv")).collect()}
    upper = {r.window_end: r.uv for r in visitors.windowed_distinct(spark, folder).collect()}
    return lower, upper


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_distinct_between_bounds(spark, scale):
    folder = data_dir(scale)
    lower, upper = _lower_and_upper(spark, folder)
    got = {r.window_end: r.uv for r in streams.windowed_distinct_stream(spark, folder).collect()}
    assert got
    for w, uv in got.items():
        assert lower.get(w, 0) <= uv <= upper[w]
    # only the windows that end after the final watermark may be missing
    last = max(upper)
    assert set(upper) - set(got) <= {last}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_small_bitmap_stream_between_bounds(spark, scale):
    folder = data_dir(scale)
    lower, upper = _lower_and_upper(spark, folder)
    got = {r.window_end: r for r in streams.uv_bitmap_small_stream(spark, folder).collect()}
    assert got and set(upper) - set(got) <= {max(upper)}
    for w, r in got.items():
        assert lower.get(w, 0) <= r.exact_uv <= upper[w]
        assert 1 <= r.uv <= min(r.exact_uv, 64)


def _per_window(views, value):
    """Distinct values per window end of page views that have one."""
    counts = views.groupBy(window_end_text("window_end").alias("w")).agg(F.count_distinct(value).alias("n"))
    return {r.w: r.n for r in counts.collect()}


def _line_views_in_time(spark, folder):
    lines = parse.parse_behavior_log(spark.read.parquet(f"{folder}/behavior_lines.parquet"))
    return filters.filter_behavior(lateness.drop_late_rows(lines, order="line_id"), "P")


def _assert_between(got, lower, upper):
    """A window may only be missing if it ends last or has no row in time."""
    assert got and all(lower.get(k, 0) <= n <= upper[k] for k, n in got.items())
    assert set(lower) - set(got) <= {max(lower)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_counts_between_bounds(spark, scale):
    folder = data_dir(scale)
    kept = lateness.drop_late_rows(spark.read.parquet(f"{folder}/behavior_events.parquet"))
    upper = {(r.window_end_ms, r.category_id): r.cnt for r in behavior.windowed_count(spark, folder).collect()}
    got = {(r.window_end_ms, r.category_id): r.cnt for r in streams.windowed_count_stream(spark, folder).collect()}
    lower = kept.where("category_id IS NOT NULL").groupBy(epoch_millis("window_end").alias("w"), "category_id").count()
    lower = {(r.w, r.category_id): r["count"] for r in lower.collect()}
    assert got and all(lower.get(k, 0) <= cnt <= upper[k] for k, cnt in got.items())
    assert {w for w, _ in set(lower) - set(got)} <= {max(w for w, _ in lower)}

    upper = {r.window_end: r.uv for r in visitors.bitmap_distinct(spark, folder).collect()}
    got = {r.window_end: r.uv for r in streams.bitmap_distinct_stream(spark, folder).collect()}
    _assert_between(got, _per_window(filters.page_views(kept, "P"), bitmap_offset("user_id")), upper)


def test_line_streams_between_bounds(spark):
    folder = data_dir("sf0.001")
    views = _line_views_in_time(spark, folder)
    upper = {r.window_end: r.uv for r in visitors.hourly_unique_visitors(spark, folder).collect()}
    live = {r.window_end: r.uv for r in streams.live_unique_visitors_stream(spark, folder).collect()}
    lower = _per_window(views, bitmap_offset("user_id"))
    assert set(lower) <= set(live) and all(lower.get(w, 0) <= uv <= upper[w] for w, uv in live.items())
    got = {r.window_end: r.uv for r in streams.hourly_unique_visitors_stream(spark, folder).collect()}
    assert got and all(max(1, least) <= got[w] <= upper[w] for w, least in _per_window(views, "user_id").items() if w in got)
    assert len(upper) - len(got) <= 1
