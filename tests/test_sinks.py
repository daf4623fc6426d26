"""Sinks: batch delivery across runs, the upsert log and text output. Rows are made up."""

import os

from eventlens.operators import ordered
from eventlens.sinks.batches import deliver_batches
from eventlens.sinks.text import render_behavior_lines, write_text_lines
from eventlens.sinks.upsert import UpsertLog
from eventlens.sources.tables import NAMED_VALUES


def _items(rows):
    return sorted((r.lane, r.batch_no, [tuple(i) for i in r["items"]]) for r in rows)


def test_remainders_carry_over_to_the_next_run(spark, scratch):
    rows = [(i, i % 2, f"n{i}", None if i % 5 == 0 else i) for i in range(1, 24)]
    first, second = rows[:9], rows[9:]
    out, state = f"{scratch}/batches", f"{scratch}/state"
    run0 = deliver_batches(spark, spark.createDataFrame(first, NAMED_VALUES), 3, out, state, 0, lane="lane")
    run1 = deliver_batches(spark, spark.createDataFrame(second, NAMED_VALUES), 3, out, state, 1, lane="lane")
    first_run, second_run = _items(run0.collect()), _items(run1.collect())
    delivered = first_run + second_run
    once = ordered.fixed_size_batches(spark.createDataFrame(rows, NAMED_VALUES), 3, lane="lane")
    assert sorted(delivered) == _items(once.collect())
    # a repeated run gives the same batches and leaves the same remainder
    again = deliver_batches(spark, spark.createDataFrame(second, NAMED_VALUES), 3, out, state, 1, lane="lane")
    assert _items(again.collect()) == second_run


def test_serial_delivery_without_lanes(spark, scratch):
    rows = [(i, 0, f"n{i}", i) for i in range(1, 8)]
    out, state = f"{scratch}/b", f"{scratch}/s"
    run0 = deliver_batches(spark, spark.createDataFrame(rows[:3], NAMED_VALUES), 2, out, state, 0)
    run1 = deliver_batches(spark, spark.createDataFrame(rows[3:], NAMED_VALUES), 2, out, state, 1)
    got = sorted((r.batch_no, [i.seq for i in r["items"]]) for r in run0.collect() + run1.collect())
    assert got == [(0, [1, 2]), (1, [3, 4]), (2, [5, 6])]


def test_upsert_log_keeps_latest_and_compacts(spark, scratch):
    log = UpsertLog(f"{scratch}/log", ["k"])
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    log.write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    log.write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 5), ("b", 1)]
    log.compact(spark, 1)
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 5), ("b", 1)]
    log.write(spark.createDataFrame([("b", 7)], "k string, v long"), 2)
    # a replay of version 1 after the snapshot changes nothing
    log.write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 5), ("b", 7)]
    log.compact(spark, 2)
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 5), ("b", 7)]
    versions = spark.read.parquet(f"{scratch}/log").where(f"version >= {log._base(spark)}")
    assert versions.count() == 2


def test_rendered_lines_are_written_as_text(spark, scratch):
    rows = [(1, 1, 10, 100, "P", None, "s1"), (2, None, 10, None, None, None, None)]
    df = spark.createDataFrame(rows, "seq long, user_id long, product_id long, category_id long, "
                                     "behavior string, ts timestamp, session_id string")
    lines = render_behavior_lines(df)
    write_text_lines(lines, f"{scratch}/text")
    text = []
    for name in sorted(os.listdir(f"{scratch}/text")):
        if name.startswith("part-"):
            with open(f"{scratch}/text/{name}", encoding="utf-8") as fh:
                text += fh.read().splitlines()
    assert sorted(text) == sorted([
        "UserBehavior{userId=1, productId=10, categoryId=100, behavior='P', timeStamp=null, sessionId='s1'}",
        "UserBehavior{userId=null, productId=10, categoryId=null, behavior='null', timeStamp=null, "
        "sessionId='null'}",
    ])
