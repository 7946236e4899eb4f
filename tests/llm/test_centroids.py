"""Clusters of made-up vectors against plain k-means on whole numbers."""

import hashlib
import math
import random
from itertools import product

import numpy as np
import pytest

from strata.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, k, rounds, size):
    """k-means over Python's whole numbers, one vector at a time."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [max(-centroids.LIMIT, min(centroids.LIMIT, math.floor(64 * x))) for x in v]) for i, v in kept]
    digest = lambda i: "~" if i is None else hashlib.sha256(f"1:{i}".encode()).hexdigest()
    points = [v for _, v in sorted(kept, key=lambda row: (digest(row[0]), row[1]))[:k]]
    for turn in range(rounds + 1):
        found = []
        for _, v in kept:
            squares = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in points]
            found.append((squares.index(min(squares)), min(squares)))
        if turn < rounds:
            for c in range(len(points)):
                own = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == c]
                points[c] = [sum(x) // len(own) for x in zip(*own)] if own else points[c]
    return sorted((-1 if i is None else i, *x) for (i, _), x in zip(kept, found)), points


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(13)
    found = [(i, [draw.choice([-1, 0, 1]) + draw.gauss(0, 0.1) for _ in range(4)]) for i in range(900)]
    found += [(i, [0.5, -0.5, 0.25, 0.0]) for i in range(900, 1400)] + found[:2]
    found += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0]), (2004, [math.nan] + [0.0] * 3), (2005, [math.inf] * 4)]
    return found + [(2006, [1e300, 0.0, 0.0, 0.0]), (2007, [0.0] * 4), (None, [1.0] * 4), (None, [1.0] * 4)]


@pytest.mark.parametrize("k, rounds", [(5, 3), (40, 2), (1, 0)])
def test_clusters_equal_plain_k_means(spark, rows, k, rounds):
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(6)
    found = centroids.cluster(vectors, k=k, rounds=rounds, size=4)
    members, points = plain(rows, k, rounds, 4)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in found.members().collect()) == members
    assert found.centroids.tolist() == points
    assert found.inertia == [sum(d for _, c, d in members if c == i) for i in range(len(points))]


def test_fewer_vectors_than_clusters_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.0, 1.0], None), (2, [5.0, 1.0], None), (3, None, None)], SCHEMA)
    found = centroids.cluster(vectors, k=4, size=2)
    assert sorted((r.vec_id, r.distance) for r in found.members().collect()) == [(1, 0), (2, 0)]
    assert centroids.cluster(vectors.where("vec_id = 3"), size=2) is None


def test_boxes_leave_out_most_centroids_of_distinct_groups(spark):
    draw = np.random.default_rng(5)
    middles = draw.normal(0, 1, (16, 32))
    points = middles[draw.integers(0, 16, 20000)] + draw.normal(0, 0.05, (20000, 32))
    vectors = spark.createDataFrame([(i, v, None) for i, v in enumerate(points.tolist())], SCHEMA)
    assert centroids.cluster(vectors, size=32).compared < 0.5


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [bytes(key) for key in centroids.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
