"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from tarmac.llm.components import smallest_reachable


def test_every_node_finds_the_smallest_it_reaches(spark):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(1000, 1040)]
    star = [(2000 + i, 2500) for i in range(100)]
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + path + star + [(7, 7), (1001, 1000), (1001, 1000)]
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        both = group[a] | group[b]
        for n in both:
            group[n] = both
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((n, min(g)) for n, g in group.items() if min(g) != n)


def test_no_links_give_no_components(spark):
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).isEmpty()
