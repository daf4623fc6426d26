"""Lines of text files and their numbers."""

import contextlib
import io

from eventlens.sources import read_lines


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    texts = {"a.log": 500, "b.log": 3, "c.log": 90}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.writelines(f"{name} {i}\n" for i in range(1, lines + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # several splits for a file
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        found = read_lines(spark, scratch)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            found.explain()
        assert found.rdd.getNumPartitions() > 5
        got = sorted((r.file_name, r.line_no, r.line) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted((name, i, f"{name} {i}") for name, lines in texts.items() for i in range(1, lines + 1))
    # only the splits' counts are shuffled or sorted, never the lines
    lines, counts = plan.getvalue().split("BroadcastExchange", 1)
    assert "Exchange" not in lines and "Sort" not in lines and "Exchange" in counts
