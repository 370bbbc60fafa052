"""Connected components of link tables."""

from meterbill.llm import components


def _components(spark, links):
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: r.component for r in found}


def test_chains_rings_and_stars(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    ring = [(1, 9), (9, 5), (5, 7), (7, 1)]
    star = [(50, n) for n in range(40, 60)]
    want = {n: 100 for n in range(101, 141)} | {n: 1 for n in (5, 7, 9)} | {n: 40 for n in range(41, 60)}
    assert _components(spark, chain + ring + star + [(3, 3), (None, 4)]) == want
    assert _components(spark, []) == {}


def test_links_to_the_smallest_need_no_further_step(spark, monkeypatch):
    monkeypatch.setattr(components, "_to_minimum", None)
    assert _components(spark, [(2, 1), (3, 1), (8, 7), (2, 1)]) == {2: 1, 3: 1, 8: 7}
