"""Connected components on small graphs worked out by hand."""

from casebook.llm import components


def test_chain_and_pair_reach_their_smallest_nodes(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(9)] + [(20, 21), (21, 20), (30, 30)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(links).collect()}
    assert found == {(i, 0) for i in range(1, 10)} | {(21, 20)}


def test_rounds_shuffle_their_nodes(spark, capsys):
    edges = spark.range(1, 50).selectExpr("id AS node", "id - 1 AS root")
    for rewired in (components._large_star(edges), components._small_star(edges)):
        rewired.collect()
        rewired.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
