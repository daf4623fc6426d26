"""Sliding windows: their counts and rankings, and that a row for each window is made only where it is needed."""

import contextlib
import datetime as dt
import io
import random
import re

import pytest

from eventlens.operators.ranking import top_n_per_window
from eventlens.operators.windows import sliding_counts


def requests(spark, n=1500, urls=40):
    """Made-up requests within an hour around midnight; few urls have most of them."""
    rand, start = random.Random(5), dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(seconds=rand.randrange(3600)), f"/{int(urls * rand.random() ** 3)}") for _ in range(n)]
    return spark.createDataFrame(rows, "ts timestamp, url string")


def plan(df) -> tuple[str, str]:
    """The physical plan above and below the last step that makes a row for each window."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    spread = list(re.finditer(r"Generate explode\(.*sequence", text.getvalue()))[-1]
    return text.getvalue()[:spread.start()], text.getvalue()[spread.end():]


def test_counts_are_spread_over_windows_last(spark):
    above, _ = plan(sliding_counts(requests(spark), "ts", ["url"], "10 minutes", "5 seconds"))
    assert not re.search("Aggregate|Sort|Exchange", above)
