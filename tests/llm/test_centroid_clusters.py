"""Centroid clustering against a plain version, on small vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from kitchenledger.llm import centroid_clusters
from kitchenledger.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list, clusters: int, rounds: int, scale: int) -> list:
    """The same rules with Python's own integers, one vector at a time."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign() -> list:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(whole, found) if cluster == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, cluster in found if cluster == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), digest[n]) for (i, _), (d, n) in zip(whole, found))


def test_clusters_equal_the_plain_version(spark):
    chooser = random.Random(5)
    centers = [[chooser.uniform(-2, 2) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + chooser.gauss(0, 0.3) for x in centers[i % 5]]) for i in range(700)]
    rows += [(i, [0.5] * 8) for i in range(700, 1000)]  # many equal vectors
    rows += [(1000, [3e6, -4e7, *[0.0] * 6]), (1001, [1e7] * 8)]  # too large for exact doubles
    odd = [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [None, *[1.0] * 7]), (2004, [float("nan")] * 8), (2005, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[3], *odd]], SCHEMA)
    for clusters, rounds in ((6, 3), (4, 0)):
        found = cluster_vectors(table, clusters, rounds, scale=16, components=8).collect()
        assert sorted(map(tuple, found)) == plain_clusters([*rows, rows[3]], clusters, rounds, 16)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 5.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(table, components=2).collect())) == plain_clusters(rows, 16, 3, 64)
    assert cluster_vectors(table.limit(0), components=2).collect() == []


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    values = np.random.default_rng(1)
    centroids = values.integers(-50, 50, (7, 4))
    points = values.integers(-3, 4, (40, 30, 4)) + values.integers(-50, 50, (40, 1, 4))
    able = centroid_clusters.candidates(points.min(axis=1), points.max(axis=1), centroids)
    nearest = ((points[:, :, None] - centroids) ** 2).sum(axis=3).argmin(axis=2)
    assert all(able[box, c] for box in range(40) for c in nearest[box])
    assert able.mean() < 0.6


def test_the_curve_visits_neighbours():
    # along a curve through a 4 x 4 grid, each cell lies next to the one before
    grid = np.array([(x, y) for x in range(4) for y in range(4)])
    scaled = np.array([-2.0, -0.1, 0.1, 2.0])[grid]
    order = np.argsort([int.from_bytes(p) for p in centroid_clusters.curve_places(scaled)], kind="stable")
    assert len(set(centroid_clusters.curve_places(scaled))) > 8
    assert np.abs(np.diff(grid[order], axis=0)).sum(axis=1).mean() < 2.5
