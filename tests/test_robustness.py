"""Part files, replays, odd windows and odd lines."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventlens.functions.text import split_keep_inner
from eventlens.operators.parse import parse_access_lines, parse_behavior_lines, tokenize
from eventlens.operators.windows import sliding_counts
from eventlens.plans import keyed, streams, visitors
from eventlens.sinks.batches import deliver_batches
from eventlens.sinks.upsert import UpsertLog
from eventlens.sources.lines import read_lines

rows = lambda df: sorted(map(tuple, df.collect()), key=str)


def in_parts(spark, scratch, name):
    spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_all_part_files(spark, scratch):
    folder = in_parts(spark, scratch, "keyed_values")
    assert rows(streams.keyed_sum_stream(spark, folder)) == rows(keyed.keyed_sum(spark, folder))
    folder = in_parts(spark, scratch, "access_lines")
    single = streams.parse_access_log_stream(spark, data_dir("sf0.001"))
    assert rows(streams.parse_access_log_stream(spark, folder)) == rows(single)


@pytest.mark.parametrize("marked", [True, False])
def test_replaying_a_compacted_version(spark, scratch, marked):
    log = UpsertLog(f"{scratch}/log", ["k"], "k BIGINT, v BIGINT")
    for version in (0, 1):
        log.write(spark.range(version, 5).select(F.col("id").alias("k"), F.lit(version).cast("long").alias("v")), version)
    expected = rows(log.read(spark))
    compacting = log if marked else type("Stopped", (UpsertLog,), {"_base": lambda self, spark: 0})(log.path, ["k"], log.schema)
    for _ in range(3):
        log.write(spark.range(1, 5).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("v")), 1)
        compacting.compact(spark, 1)
        assert rows(log.read(spark)) == expected


@pytest.mark.parametrize("size,slide", [("1 hour", "7 minutes"), ("1 hour", "50 minutes"), ("10 minutes", "5 seconds")])
def test_sliding_windows_across_midnight(spark, size, slide):
    times = [f"2026-03-0{d} {h}:{m}:07" for d in (2, 3) for h in ("00", "12", "23") for m in ("01", "31", "59")]
    events = spark.createDataFrame([(t, "x") for t in times], "t string, url string").select(F.to_timestamp("t").alias("ts"), "url")
    expected = events.groupBy(F.window("ts", size, slide).end.alias("window_end"), "url").count()
    assert rows(sliding_counts(events, "ts", ["url"], size, slide)) == rows(expected)


def test_odd_lines_do_not_stop_a_parser(spark):
    parsed = lambda parser, line: parser(spark.createDataFrame([(1, line)], "line_id long, line string")).first()
    assert parsed(parse_behavior_lines, "1,2,3,P,1511658000,\r").ok
    assert not parsed(parse_behavior_lines, "1,2,3,P,9223372036854,s").ok
    assert not parsed(parse_access_lines, "1.1.1.1 u - 02/03/2026:10:00:00\x85 +0000 GET /a").ok
    assert tokenize(spark.createDataFrame([(1, "a,,\r")], "seq long, line string")).count() == 3


def test_spaces_at_the_end_of_a_line(spark):
    fields = {
        "a b  ": ["a", "b"], "a  b": ["a", "", "b"], " a": ["", "a"], "a \t": ["a", "\t"], "a\t ": ["a\t"], "a\n": ["a\n"],
        "a\0 ": ["a\0"], "a\u00a0 ": ["a\u00a0"], "   ": [], "": [""], None: None,
    }
    lines = spark.createDataFrame([(line,) for line in fields], "line string")
    found = lines.select("line", split_keep_inner("line", " ").alias("fields"))
    assert {r.line: r.fields for r in found.collect()} == fields
    # no pattern is searched for at each space
    assert "regexp_replace" not in found._jdf.queryExecution().toString()


def test_line_files_with_odd_names(spark, scratch):
    os.makedirs(f"{scratch}/ä b+c/d")
    for name in ("a b.log", "d/é%20+.log"):
        with open(f"{scratch}/ä b+c/{name}", "wb") as out:
            out.write(b"x\r\r\ny\n")
    assert rows(read_lines(spark, f"{scratch}/ä b+c")) == [(n, i, t) for n in ("a b.log", "d/é%20+.log") for i, t in ((1, "x\r"), (2, "y"))]


def test_a_held_remainder_survives_a_skipped_run(spark, scratch):
    records = lambda *seqs: spark.createDataFrame([(s, f"n{s}", s) for s in seqs], "seq long, name string, value int")
    deliver_batches(spark, records(1, 2, 3), 2, f"{scratch}/out", f"{scratch}/state", 0)
    found = deliver_batches(spark, records(4), 2, f"{scratch}/out", f"{scratch}/state", 2).collect()
    assert [(r.batch_no, [i.seq for i in r["items"]]) for r in found] == [(1, [3, 4])]
