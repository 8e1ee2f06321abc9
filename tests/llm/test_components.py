"""Groups of linked nodes."""

from __future__ import annotations

from telmart.llm.near_dup import components, fewer_links


def test_a_large_group_needs_few_links(spark):
    dense = [(1000 + a, b) for a in range(300) for b in range(20) if (a + b) % 3]
    links = spark.createDataFrame([*dense, (5000, 5001), (5002, 5001), (5003, 5002)], "a long, b long")
    assert fewer_links(links).count() < 400
    found = dict(map(tuple, components(links).collect()))
    assert found == {**{n: 0 for n in (*range(20), *range(1000, 1300))}, **{n: 5000 for n in range(5000, 5004)}}
