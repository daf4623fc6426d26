from eventlens.llm import tables
from eventlens.llm.tables import components, possibly_in


def test_finished_components_take_no_further_step(spark, monkeypatch):
    steps, stored = [], tables.stored
    monkeypatch.setattr(tables, "stored", lambda df, step: steps.append(step) or stored(df, step))
    links = [(i, i % 7) for i in range(7, 300)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: i % 7 for i in range(300)}
    assert steps == ["links", "components"]


def test_rows_that_a_join_would_drop(spark):
    rows = spark.range(100000).selectExpr("id", "id AS n").union(spark.sql("SELECT NULL, 1L"))
    ids = spark.range(0, 100000, 10)
    left = possibly_in(rows, ids, "id", 10000)
    assert left.columns == ["id", "n"]
    assert left.join(ids, "id").count() == 10000
    assert left.count() < 10000 + 0.05 * 90000
    assert possibly_in(rows, ids.limit(0), "id", 0).count() == 0
