"""Bit-plane clusters against the same rounds in plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from originlens.llm.plane_clusters import cluster_vectors


def _plain(rows, clusters=8, rounds=10):
    """Every vector's cluster, distance, inertias and centroid digest, without planes."""
    usable = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    centroids = [v for _, v in sorted(usable, key=lambda r: digest(f"3:{r[0]}"))[:clusters]]

    def place():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in usable]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        placed = place()
        for k in range(len(centroids)):
            own = [v for (_, v), (c, _) in zip(usable, placed) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    placed = place()
    total = sum(d for _, d in placed)
    of = [sum(d for c, d in placed if c == k) for k in range(len(centroids))]
    sha = [digest(",".join(map(str, c))) for c in centroids]
    return sorted((i, c, d, of[c], total, sha[c]) for (i, _), (c, d) in zip(usable, placed))


def _vectors(count, spread=1.0):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(6)]
    return [(i, [x + rng.gauss(0, 0.1) * spread for x in rng.choice(centres)]) for i in range(count)]


def _result(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    return sorted(map(tuple, cluster_vectors(df).collect()))


def test_equals_plain_rounds(spark):
    rows = _vectors(300)
    assert _result(spark, rows) == _plain(rows)


def test_unusable_vectors_are_left_out(spark):
    rows = _vectors(40)
    odd = [(100, None), (101, []), (102, [0.5] * 63), (103, [0.5] * 63 + [None]), (104, [float("nan")] * 64)]
    odd += [(105, [float("inf")] + [0.0] * 63), (106, [0.0] * 64), (107, [0.0] * 64)]
    assert _result(spark, rows + odd) == _plain(rows + odd)


def test_large_components_stay_exact(spark):
    rows = _vectors(30) + [(50, [3e5] * 64), (51, [-7.5e5] + [0.1] * 63), (52, [131071.9995] * 64), (53, [-131072.0] * 64)]
    assert _result(spark, rows) == _plain(rows)


def test_distances_beyond_long_are_null(spark):
    rows = _vectors(30) + [(50, [1e30] * 64), (51, [-1e30] * 64), (52, [1e25] + [0.0] * 63)]
    limit = 1 << 63
    want = [tuple(None if isinstance(v, int) and v >= limit else v for v in row) for row in _plain(rows)]
    got = _result(spark, rows)
    assert [r[:3] + r[5:] for r in got] == [r[:3] + r[5:] for r in want]
    assert {r[4] for r in got} == {r[4] for r in want}


@pytest.mark.parametrize("count", [0, 1, 5])
def test_fewer_vectors_than_clusters(spark, count):
    rows = _vectors(count)
    assert _result(spark, rows) == _plain(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = _vectors(20)
    got = _result(spark, rows * 2)
    assert len(got) == 40
    df = spark.createDataFrame(rows + [(None, [0.0] * 64)], "vec_id long, embedding array<double>")
    assert cluster_vectors(df).count() == 21
