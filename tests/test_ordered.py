"""The bucketed prefix computations equal a brute-force computation, also when groups span
many buckets (tiny bucket widths) and keys are heavily skewed. Inputs are made up."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import ordered

rows_strategy = st.lists(
    st.tuples(st.integers(0, 60), st.sampled_from([1, 1, 1, 2, 3]), st.integers(-50, 50)),
    min_size=1,
    max_size=80,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 8, 1000]))
def test_running_sums_match_brute_force(spark, rows, width):
    # distinct seq per row so that order is total
    rows = [(i * 2 + s % 2, k, v) for i, (s, k, v) in enumerate(rows)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    got = ordered.running_sums(df, ["key"], ["seq"], {"t": F.col("value"), "n": F.lit(1).cast("bigint")},
                               bucket_width=width)
    got = sorted((r.seq, r.t, r.n) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["seq", "key", "value"]).sort_values("seq")
    pdf["t"] = pdf.groupby("key")["value"].cumsum()
    pdf["n"] = pdf.groupby("key").cumcount() + 1
    assert got == sorted(zip(pdf.seq, pdf.t, pdf.n))


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.integers(0, 1000), min_size=1, max_size=60), width=st.sampled_from([1, 4, 100]))
def test_prior_max_matches_brute_force(spark, values, width):
    rows = [(i // 2, v) for i, v in enumerate(values)]  # pairs share a seq, like copies
    df = spark.createDataFrame(rows, "seq long, v long")
    got = sorted((r.seq, r.v, r.m) for r in ordered.prior_max(df, "seq", "v", "m", bucket_width=width).collect())
    want = []
    for s, v in rows:
        earlier = [x for t, x in rows if t < s]
        want.append((s, v, max(earlier) if earlier else None))
    assert got == sorted(want, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))


def test_global_batches_across_buckets(spark):
    rows = [(i * 3, 0, f"n{i}", i) for i in range(25)]
    df = spark.createDataFrame(rows, "seq long, lane int, name string, value int")
    plain = ordered.fixed_size_batches(df, 4)
    assert plain.count() == 6
    ranked = ordered.ranks(df, [], ["seq"], "r", bucket_width=5).orderBy("seq").collect()
    assert [r.r for r in ranked] == list(range(1, 26))


def test_count_blocks_with_hot_key(spark):
    rows = [(i, 7 if i % 3 else i % 5, i % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    got = {(r.key, r.block_no): r.avg_value for r in ordered.count_blocks(df, n=4).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "key", "value"]).sort_values("seq")
    pdf["b"] = pdf.groupby("key").cumcount() // 4
    agg = pdf.groupby(["key", "b"])["value"].agg(["sum", "count"])
    want = {(k, b): s / 4 for (k, b), (s, c) in agg.iterrows() if c == 4}
    assert got == want
