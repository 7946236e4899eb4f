"""Connected components, compared with a plain search, and the work that they take."""

import random

from strata.llm.graph import components


def plain(edges):
    found = {}
    for a, b in edges:
        if a != b:
            found.setdefault(a, set()).add(b)
            found.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(found):
        ahead = [start] if start not in least else []
        while ahead:
            node = ahead.pop()
            if node not in least:
                least[node] = start
                ahead += found[node]
    return {node: first for node, first in least.items() if node != first}


def test_long_paths_stars_and_random_graphs(spark):
    draw = random.Random(5)
    path = draw.sample(range(-500, 500), 400)
    edges = list(zip(path, path[1:])) + [(2000, n) for n in range(1000, 1900)] + [(5, 5)]
    edges += [(draw.randrange(3000, 4000), draw.randrange(3000, 4000)) for _ in range(600)] + [(2**62, -(2**62)), (2**62, 7000)] * 2
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows}) and {r.node: r.component for r in rows} == plain(edges)
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()


def test_few_jobs_join_a_long_path(spark):
    path = random.Random(6).sample(range(3000), 3000)
    edges = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
    spark.sparkContext.setJobGroup("components", "components of a path")
    try:
        assert components(edges).where("component <> 0").isEmpty()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components")) < 100
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
