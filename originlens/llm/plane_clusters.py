"""K-means over vectors stored as bit planes, in exact integer arithmetic.

Each component becomes an integer in two's complement. Bit ``i`` of all 64
components is one 64-bit word, a plane, so the dot product of two vectors is a
weighted sum of the number of bits that their planes share. Rows keep only as
many planes as their largest component needs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.llm.components import saved

LENGTH = 64
SCALE = 1024
# Planes are stored in steps of this many, so that a batch has few widths.
STEP = 4
# Sums over planes stay below 2**62 up to this width; wider ones use Python's integers.
NARROW = 28

Planes = np.ndarray  # rows x planes, one 64-bit word each


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
) -> DataFrame:
    """One row per usable vector: id, ``cluster``, squared ``distance`` and what describes its cluster.

    Usable vectors have 64 components, none null or non-finite; others are left
    out. A component x counts as floor(1024 * x). The first centroids are the
    vectors whose ids have the smallest SHA-256 with ``seed`` (null ids last);
    with fewer vectors than ``clusters`` there are fewer centroids. Ties go to
    the smaller cluster number, an empty cluster keeps its centroid, repeated
    rows count each. ``inertia`` sums distances over all vectors,
    ``cluster_inertia`` over a cluster; a value beyond 64 bits is null.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = saved(rows.mapInArrow(_packed, "id long, planes binary"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(key.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = [_values(np.frombuffer(row["planes"], "<u8")[None])[0] for row in first]
    for _ in range(rounds):
        centroids = _moved(rows, centroids)

    placed = rows.mapInArrow(partial(_placed, centroids=centroids), "id long, cluster int, distance long")
    sums = placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"), F.count_if(F.col("distance").isNull()).alias("wide")
    )
    inertia: list[int | None] = [0] * len(centroids)
    for row in sums.collect():
        inertia[row["cluster"]] = None if row["wide"] else int(row["sum"])
    total = None if None in inertia else sum(inertia)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return placed.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        of_cluster([_long(s) for s in inertia], "long").alias("cluster_inertia"),
        F.lit(_long(total)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def _long(value: int | None) -> int | None:
    return value if value is not None and value < 1 << 63 else None


def _moved(rows: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its vectors, rounded down.

    Tasks count the set bits of every plane and component; only these counts,
    one row per cluster and plane, reach the driver.
    """
    schema = "cluster int, plane int, members long, bits array<long>"
    counted = rows.mapInArrow(partial(_counted, centroids=centroids), schema)
    bits = F.array(*[F.sum(F.get("bits", F.lit(i))) for i in range(LENGTH)])
    sums = [[0] * LENGTH for _ in centroids]
    members = [0] * len(centroids)
    for row in counted.groupBy("cluster", "plane").agg(F.sum("members").alias("members"), bits.alias("bits")).collect():
        members[row["cluster"]] += row["members"]
        sums[row["cluster"]] = [s + (b << row["plane"]) for s, b in zip(sums[row["cluster"]], row["bits"])]
    return [[s // n for s in total] if n else old for total, n, old in zip(sums, members, centroids)]


def _weights(width: int) -> list[int]:
    """Value of a bit in each plane; the last one is the sign."""
    return [*(1 << i for i in range(width - 1)), -(1 << (width - 1))]


def _width(largest: int) -> int:
    """Planes for integers from -``largest`` - 1 to ``largest``."""
    return -(-(largest.bit_length() + 1) // STEP) * STEP


def _planes(values: np.ndarray, width: int) -> Planes:
    words = [np.packbits(((values >> i) & 1).astype(np.uint8), axis=1).view("<u8") for i in range(width)]
    return np.concatenate(words, axis=1)


def _bits(planes: Planes) -> np.ndarray:
    """Rows x planes x components."""
    return np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1).reshape(*planes.shape, LENGTH)


def _values(planes: Planes) -> list[list[int]]:
    weights = _weights(planes.shape[1])
    return [[sum(w for w, b in zip(weights, bits) if b) for bits in row.T] for row in _bits(planes)]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("v")), LENGTH), False))
        vectors = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, LENGTH)
        usable = np.isfinite(vectors).all(axis=1)  # nulls came as NaN
        vectors, ids = vectors[usable], batch.column("id").filter(pa.array(usable))
        planes = np.empty(len(vectors), object)
        small = (np.abs(vectors) < (1 << (NARROW - 1)) // SCALE).all(axis=1)
        values = np.floor(vectors[small] * SCALE).astype(np.int64)
        largest = np.maximum(values, ~values).max(axis=1, initial=0)
        widths = np.array([_width(1 << i >> 1) for i in range(NARROW)])[np.frexp(largest.astype(float))[1]]
        for width in np.unique(widths):
            at = np.flatnonzero(small)[widths == width]
            planes[at] = [row.tobytes() for row in _planes(values[widths == width], int(width))]
        for i in np.flatnonzero(~small):
            exact = np.array([int(x) * SCALE if abs(x) > 1 << 53 else math.floor(x * SCALE) for x in vectors[i].tolist()], object)
            planes[i] = _planes(exact[None], _width(max(max(exact), ~min(exact)))).tobytes()
        yield pa.record_batch([ids, pa.array(planes, pa.binary())], ["id", "planes"])


def _dots(a: Planes, b: Planes) -> np.ndarray:
    """Dot product of each row of ``a`` with the same row of ``b``, or with the only one there."""
    kind = np.int64 if max(a.shape[1], b.shape[1]) <= NARROW else object
    total = np.zeros(len(a), kind)
    for i, x in enumerate(_weights(a.shape[1])):
        for j, y in enumerate(_weights(b.shape[1])):
            total += np.bitwise_count(a[:, i] & b[:, j]).astype(kind) * (x * y)
    return total


def _nearest(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple]:
    """Ids, planes, cluster numbers and distances without the vectors' own squares, for rows of one width each."""
    packed = [_planes(np.array([c], object), _width(max(max(c), ~min(c)))) for c in centroids]
    squares = [sum(x * x for x in c) for c in centroids]
    for batch in batches:
        widths = pc.binary_length(batch.column("planes")).to_numpy() // 8
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            planes = np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(-1, width)
            far = np.stack([s - 2 * _dots(planes, c) for s, c in zip(squares, packed)], axis=1)
            cluster = far.argmin(axis=1)
            yield part.column("id"), planes, cluster, far[np.arange(len(far)), cluster]


def _counted(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[pa.RecordBatch]:
    members: dict[tuple[int, int], int] = {}
    bits: dict[tuple[int, int], np.ndarray] = {}
    for _, planes, cluster, _ in _nearest(batches, centroids):
        for k in np.unique(cluster).tolist():
            own = _bits(planes[cluster == k])
            counts = own.sum(axis=0, dtype=np.int64)
            counts[-1] *= -1  # the sign plane
            for i, count in enumerate(counts):
                members[k, i] = members.get((k, i), 0) + (len(own) if i == 0 else 0)
                bits[k, i] = bits.get((k, i), 0) + count
    keys = sorted(bits)
    yield pa.record_batch(
        [
            pa.array([k for k, _ in keys], pa.int32()),
            pa.array([i for _, i in keys], pa.int32()),
            pa.array([members[key] for key in keys], pa.int64()),
            pa.array([bits[key] for key in keys], pa.list_(pa.int64())),
        ],
        ["cluster", "plane", "members", "bits"],
    )


def _placed(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[pa.RecordBatch]:
    for ids, planes, cluster, far in _nearest(batches, centroids):
        distances = [_long(d) for d in (far + _dots(planes, planes)).tolist()]
        yield pa.record_batch(
            [ids, pa.array(cluster, pa.int32()), pa.array(distances, pa.int64())], ["id", "cluster", "distance"]
        )
