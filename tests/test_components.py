from tidemark.operators import components


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101), (7, 7), (None, 3), (100, 102)]
    got = {r.node: r.component for r in components.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}
