"""Laws that tie queries together, checked on the small and odd tables."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from eventlens.operators import ordered
from eventlens.plans import keyed, visitors, words


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_bitmap_counts_never_exceed_exact_and_running_ends_at_total(spark, folder):
    exact = {r.window_end: r.uv for r in visitors.windowed_distinct(spark, folder).collect()}
    bitmap = {r.window_end: r.uv for r in visitors.bitmap_distinct(spark, folder).collect()}
    assert bitmap.keys() == exact.keys() and all(bitmap[w] <= exact[w] for w in exact)
    last = visitors.running_distinct(spark, folder).groupBy("window_end").agg(F.max("uv").alias("uv"))
    assert {r.window_end: r.uv for r in last.collect()} == bitmap
    daily = {r.day: r.uv for r in visitors.bitmap_rollup_daily(spark, folder).collect()}
    daily_exact = {r.day: r.uv for r in visitors.daily_unique_visitors(spark, folder).collect()}
    assert all(daily[d] <= daily_exact[d] for d in daily_exact)


def test_last_running_total_is_the_key_total(spark, folder):
    last = keyed.running_sum(spark, folder).groupBy("key").agg(F.max_by("running_total", "seq").alias("t"))
    totals = {r.key: r.total for r in keyed.keyed_sum(spark, folder).collect()}
    ends = {r.key: r.t for r in last.collect()}
    assert ends == totals


def test_running_word_counts_end_at_word_counts(spark, folder):
    last = words.word_count_running(spark, folder).groupBy("word").agg(F.max("cnt").alias("cnt"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, words.word_count(spark, folder).collect()))


def test_results_do_not_depend_on_partitioning(spark, folder):
    records = spark.read.parquet(f"{folder}/keyed_values.parquet")
    a = ordered.count_blocks(records, n=3)
    b = ordered.count_blocks(records.repartition(13, "seq"), n=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
