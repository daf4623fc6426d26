"""Small inputs with known results, including the odd cases of each format."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions import bitmap_offset
from eventlens.operators import distinct, filters, lateness, ordered, parse, ranking, windows
from eventlens.plans.visitors import hourly_bitmap_visitors, hourly_visitors
from eventlens.sources.tables import BEHAVIOR_EVENTS, KEYED_VALUES, NAMED_VALUES


def _utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_keyed_average_of_three(spark):
    rows = [(1, 1, 3), (2, 1, 7), (3, 2, 4), (4, 1, 5), (5, 2, 2), (6, 2, 6), (7, 1, 100)]
    df = spark.createDataFrame(rows, KEYED_VALUES)
    got = sorted(tuple(r) for r in ordered.count_blocks(df, n=3).collect())
    assert got == [(1, 0, 5.0), (2, 0, 4.0)]


def test_keyed_average_skips_nulls_and_counts_copies(spark):
    rows = [(1, 1, 3), (1, 1, 3), (2, None, 9), (3, 1, None), (4, 1, 6)]
    df = spark.createDataFrame(rows, KEYED_VALUES)
    assert [tuple(r) for r in ordered.count_blocks(df, n=3).collect()] == [(1, 0, 4.0)]


def test_batches_of_two_and_three(spark):
    # Made up for the test: seven readings, out of order, with one name that comes three times.
    rows = [(40, 0, "pump", 12), (10, 0, "valve", -1), (70, 0, "pump", 90), (20, 0, "fan", 0), (60, 0, "belt", 31),
            (30, 0, "pump", 55), (50, 0, "lamp", 8)]
    df = spark.createDataFrame(rows, NAMED_VALUES)
    two = ordered.fixed_size_batches(df, 2).orderBy("batch_no").collect()
    assert [(r.batch_no, [i.seq for i in r["items"]]) for r in two] == [(0, [10, 20]), (1, [30, 40]), (2, [50, 60])]
    three = ordered.fixed_size_batches(df, 3).orderBy("batch_no").collect()
    assert [[i.name for i in r["items"]] for r in three] == [["valve", "fan", "pump"], ["pump", "lamp", "belt"]]


BEHAVIOR_LINES = [
    (1, "f", "1,10,100,P,1511658000,s1"),
    (2, "f", "2, 11 ,100, p ,1511658010,s2"),
    (3, "f", "1,12,100,P,1511658020,s1"),
    (4, "f", "3,10,100,B,1511658030,s3"),
    (5, "f", "4,10,100,P,1511661599,s4,x"),
    (6, "f", "104502,10,100,P,1511661600,s5"),
    (7, "f", "4250050,10,100,P,1511661605,s6"),
    (8, "f", "5,10,100,P,1511661598,s7"),
    # malformed: empty, five fields, non-numeric id, empty last field, id past 64 bits
    (9, "f", ""),
    (10, "f", "1,10,100,P,1511658000"),
    (11, "f", "u1,10,100,P,1511658000,s1"),
    (12, "f", "1,10,100,P,1511658000,"),
    (13, "f", "9223372036854775808,10,100,P,1511658000,s1"),
    (14, "f", "﻿1,10,100,P,1511658000,s1"),
    (15, "f", "\t+7 ,10,100,P,1511658000,s1\r"),
]


def test_behavior_log_parsing(spark):
    lines = spark.createDataFrame(BEHAVIOR_LINES, "line_id long, file_name string, line string")
    typed = {r.line_id: r for r in parse.parse_behavior_log(lines).collect()}
    assert sorted(typed) == [1, 2, 3, 4, 5, 6, 7, 8, 15]
    assert typed[2].product_id == 11 and typed[2].behavior == "p"
    assert typed[5].session_id == "s4"
    assert typed[15].user_id == 7 and typed[15].session_id == "s1"
    bad = sorted(r.line_id for r in parse.malformed_behavior_lines(lines).collect())
    assert bad == [9, 10, 11, 12, 13, 14]


def test_hourly_visitors_exact_and_bitmap(spark):
    lines = spark.createDataFrame(BEHAVIOR_LINES[:8], "line_id long, file_name string, line string")
    views = filters.filter_behavior(parse.parse_behavior_log(lines), "P")
    exact = {r.window_end: r.uv for r in hourly_visitors(views).collect()}
    bitmap = {r.window_end: r.uv for r in hourly_bitmap_visitors(views).collect()}
    assert exact == {"2017-11-26 02:00:00.0": 4, "2017-11-26 03:00:00.0": 2}
    assert bitmap == {"2017-11-26 02:00:00.0": 4, "2017-11-26 03:00:00.0": 1}


def test_live_running_bitmap_count(spark):
    lines = spark.createDataFrame(BEHAVIOR_LINES[:8], "line_id long, file_name string, line string")
    views = filters.filter_behavior(parse.parse_behavior_log(lines), "P").select(
        "line_id", F.window("ts", "1 hour").end.alias("w"), bitmap_offset("user_id").alias("o")
    )
    got = {r.line_id: r.uv for r in distinct.running_distinct(views, "w", "o", "line_id").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 5: 3, 6: 1, 7: 1, 8: 4}


def test_bitmap_offset_vectors(spark):
    ids = [0, 12, -1, 543462, 104502, 4250050, 9223372036854775807, -9223372036854775808]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = {r.user_id: r.o for r in df.select("user_id", bitmap_offset("user_id").alias("o")).collect()}

    def fold(i):
        h = 0
        for ch in str(i):
            h = (78 * h + ord(ch)) % (1 << 28)
        return h

    assert got[0] == 48 and got[12] == 3872 and got[-1] == 3559 and got[543462] == 82289086
    assert got[104502] == got[4250050] == 197171622
    assert got[9223372036854775807] == 86019295
    assert all(got[i] == fold(i) for i in ids)
    small = df.select("user_id", bitmap_offset("user_id", bits=6).alias("o")).collect()
    assert all(r.o == fold(r.user_id) % 64 for r in small)


ACCESS = [
    "192.0.2.1 - - 17/05/2015:10:05:00 +0000 GET /a",
    "192.0.2.2 - - 17/05/2015:10:05:01 +0000 GET /b",
    "192.0.2.3 - - 17/05/2015:10:05:04 +0000 POST /b",
    "192.0.2.1 - - 17/05/2015:10:05:05 +0000 GET /c",
    "192.0.2.2 - - 17/05/2015:10:05:07 +0000 GET /d",
    "192.0.2.3 - - 17/05/2015:10:05:09 +0000 GET /c",
]


def test_access_log_rules(spark):
    rows = [
        (1, "ip u - 2/3/2026:9:5:7 +0000 get /x extra fields"),
        (2, "ip u - 32/3/2026:09:05:07 +0000 GET /x"),
        (3, "ip u - 02/03/2026:24:05:07 +0000 GET /x"),
        (4, "ip u - 02/Mar/2026:09:05:07 +0000 GET /x"),
        (5, "ip u - 02/03/2026:09:05:07.5 +0000 GET /x"),
        (6, "ip u  - 02/03/2026:09:05:07 +0000 GET /x"),
        (7, "ip u - 02/03/2026:09:05:07 +0800"),
        (8, ""),
        (9, "ip u - 29/02/2026:09:05:07 +0000 GET /x"),
        (10, "ip u - 02/03/2026:09:05:60 +0000 GET /x"),
        (11, "ip u - 02/03/2026:09:05:07 +0000 GET /x   "),
    ]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    typed = {r.line_id: r for r in parse.parse_access_log(lines).collect()}
    assert sorted(typed) == [1, 11]
    assert typed[1].method == "get" and typed[1].url == "/x"
    assert typed[1].ts == dt.datetime(2026, 3, 2, 9, 5, 7)


def test_tokens(spark):
    rows = [(1, "a,b,a"), (2, "a,,b,,"), (3, ",a"), (4, "a, A"), (5, ",,"), (6, ""), (7, None)]
    df = spark.createDataFrame(rows, "seq long, line string")
    got = {}
    for r in parse.tokenize(df).collect():
        got.setdefault(r.seq, []).append((r.pos, r.word))
    assert {k: [w for _, w in sorted(v)] for k, v in got.items()} == {
        1: ["a", "b", "a"], 2: ["a", "", "b"], 3: ["", "a"], 4: ["a", " A"], 6: [""],
    }


def test_filter_behavior_ascii_case_only(spark):
    values = ["P", "p", " P", "P ", "pv", "Ｐ", "", None, "c\t"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, behavior string")
    kept = sorted(r.behavior for r in filters.filter_behavior(df, "P").collect())
    assert kept == ["P", "p"]
    long_value = spark.createDataFrame([("Favourite",), ("fAVOURITE",), ("favourites",)], "behavior string")
    assert filters.filter_behavior(long_value, "FAVOURITE").count() == 2


def test_late_rows(spark):
    rows = [(1, 100), (2, 200), (3, 3000), (4, 3001), (5, 150), (6, 3700), (7, 3701), (8, 160), (8, 160)]
    df = spark.createDataFrame(
        [(s, 1, 1, 1, "P", dt.datetime.fromtimestamp(t, dt.timezone.utc), "s") for s, t in rows], BEHAVIOR_EVENTS
    )
    judged = {r.seq: r.late for r in lateness.judge_lateness(df, bucket_width=2).collect()}
    assert judged == {1: False, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: True}
    per_window = {r.window_end: (r.total_rows, r.late_rows) for r in lateness.late_rows_per_window(df).collect()}
    assert per_window[dt.datetime(1970, 1, 1, 1, 0)] == (7, 2)


def test_sliding_counts_equal_window_counts(spark):
    base = 1_700_000_000
    rows = [(i, dt.datetime.fromtimestamp(base + (i * 37) % 2000, dt.timezone.utc), f"k{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, k string")
    panes = windows.sliding_counts(df, "ts", ["k"], "10 minutes", "15 seconds")
    direct = df.groupBy(F.window("ts", "10 minutes", "15 seconds").end.alias("window_end"), "k").count()
    assert sorted(map(tuple, panes.collect())) == sorted(map(tuple, direct.collect()))


def test_rank_ties_break_by_key(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 2), (1, "c", 1), (2, "z", 1)], "w long, k string, v long")
    got = sorted(tuple(r) for r in ranking.top_n_per_window(df, "w", "k", "v", 2).collect())
    assert got == [(1, "a", 2, 1), (1, "b", 2, 2), (2, "z", 1, 1)]


def test_event_time_from_epoch_fields(spark):
    df = spark.createDataFrame([(1511658000, 1511658000123)], "s long, ms long")
    out = windows.with_event_time(windows.with_event_time(df, "s"), "ms", "millis", "ts_ms").collect()[0]
    assert out.ts == dt.datetime(2017, 11, 26, 1, 0, 0)
    assert out.ts_ms == dt.datetime(2017, 11, 26, 1, 0, 0, 123000)
    visitors = filters.project_visitors(
        spark.createDataFrame([(1, 5, dt.datetime(2020, 1, 1), "x")], "seq long, user_id long, ts timestamp, b string")
    )
    assert visitors.columns == ["seq", "ts", "user_id"]


def test_sliding_counts_across_span_edges(spark):
    # made-up times: dense bursts near hour boundaries and lone events far apart
    base = 1_700_000_000 - 1_700_000_000 % 3600
    times = [base + 3600 * h + d for h in range(3) for d in (-700, -590, -30, -5, 0, 4, 299, 601)]
    times += [base + 20_000 + 1000 * i for i in range(5)]
    rows = [(i, dt.datetime.fromtimestamp(t, dt.timezone.utc), f"k{i % 2}") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, k string")
    panes = windows.sliding_counts(df, "ts", ["k"], "10 minutes", "15 seconds", span="1 hour")
    direct = df.groupBy(F.window("ts", "10 minutes", "15 seconds").end.alias("window_end"), "k").count()
    assert sorted(map(tuple, panes.collect())) == sorted(map(tuple, direct.collect()))
