"""Connected components against a brute-force search."""

import random

from kahu.operators.components import connected_components


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 300)] + [(2000 - i, 2001 - i) for i in range(40)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)]
    group = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 5), (9000, 9000)], "x bigint, y bigint")).collect()
    assert len(found) == len(group) and {r.node: r.component for r in found} == group


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0
