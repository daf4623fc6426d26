"""Physical plans: no Python in table jobs, filters and column pruning reach the scan, and
ordered operators never gather the rows of a key (or of the table) into one partition."""

from conftest import data_dir

from eventlens.operators import ordered
from eventlens.plans import behavior, keyed, visitors, words
from eventlens.sinks.parsed import judged_lines
from eventlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = _plan(behavior.filter_behavior(spark, folder))
    assert "PushedFilters: [In(behavior, [P,p])]" in plan
    plan = _plan(visitors.windowed_distinct(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,behavior:string,ts:timestamp>" in plan


def test_keyed_order_work_has_no_single_partition(spark):
    folder = data_dir("sf0.001")
    for job in (keyed.running_sum, keyed.count_window_avg, words.word_count_running):
        assert "SinglePartition" not in _plan(job(spark, folder)), job.__name__


def test_global_order_gathers_only_bucket_rows(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(1000).selectExpr("id as seq", "id % 7 as v")
        lines = _plan(ordered.prior_max(df, "seq", "v", "m")).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathers
    for i in gathers:
        # what is gathered is the per-bucket aggregate, never the rows themselves
        assert "HashAggregate" in lines[i + 1], lines[i: i + 3]


def test_log_lines_are_parsed_once_for_both_outputs(spark):
    lines = read_table(spark, data_dir("sf0.001"), "behavior_lines")
    plan = _plan(judged_lines(lines, "behavior"))
    assert plan.count("FileScan") == 1 and plan.count("split(") == 1
