"""Near-duplicate vectors: sign hashes propose pairs, exact cosines decide.

A hash is the side of several random hyperplanes on which a vector lies.
Vectors that share it in one of several tables are compared in double
precision; linked vectors form components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.llm.components import connected_components, in_blocks, saved, with_group_minimum

# Probability with which a pair at the wanted cosine shares a hash in one of the tables.
RECALL = 0.992
# Hashes have at least so many planes, and more where a bucket of unlike vectors would hold more rows than this.
LEAST_BITS, MOST_BITS, BUCKET = 16, 30, 16
# Vectors of one hash that are compared in one step; more are compared block by block.
BLOCK = 1024
# Rows of small buckets that one task takes together.
TASK_ROWS = 20_000


def linked_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    recall: float = RECALL,
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``cosine``. A vector that is
    null, zero or holds null or non-finite components links with nothing, and
    neither do vectors of different lengths. Equal vectors are compared with
    others once. A component is named by its smallest id, which is kept.

    A pair at exactly ``cosine`` is found with probability ``recall``, a closer
    one more surely. An id may repeat. Rows with a vector that a smaller id has
    follow that id. Of an id's other vectors one, the first in the order of
    their bytes, is compared with others and speaks for all of them.
    """
    numbers = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        numbers, lambda x: x != 0
    )
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, numbers).alias("vector"))
    rows = rows.mapInArrow(_packed, "id long, vector binary")
    rows = saved(with_group_minimum(rows, F.col("vector"), "id", "first", "copies"))

    firsts = (
        rows.filter("id = first and vector is not null")
        .groupBy("id")
        .agg(F.min(F.struct("vector", "copies")).alias("least"))
        .select("id", "least.copies", "least.vector")
    )
    count = rows.filter("id = first and vector is not null").count()
    bits, tables = hash_sizes(count, cosine, recall)
    hashes = partial(_hashed, bits=bits, tables=tables)
    hashed = saved(firsts.mapInArrow(hashes, "id long, copies long, vector binary, hashes array<int>"))
    # Ids alone are sorted into buckets; a vector goes once to each task that compares it.
    places = hashed.select("id", F.posexplode("hashes").alias("table", "hash"))
    buckets = places.groupBy("table", "hash").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    tasks = max(1, count * tables // TASK_ROWS)
    dealt = in_blocks(places.join(buckets, ["table", "hash"]), ["table", "hash"], "size", BLOCK, tasks)
    dealt = dealt.groupBy("id", "task").agg(F.collect_list(F.struct("table", "hash", "pair", "across", "block")).alias("places"))
    compared = dealt.join(hashed, "id")

    def compare(task: pa.Table) -> pa.Table:
        return _links(task, cosine)

    links = saved(compared.groupBy("task").applyInArrow(compare, "id long, near long, links long"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "_id")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    found = counts.join(components, counts["_id"] == components["id"], "left").select("_id", "links", "component")
    follows = (rows["first"] == found["_id"]) & rows["vector"].isNotNull()
    return rows.join(found, follows, "left").select(
        F.col("id").alias(id_col),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
        (F.col("id") == F.coalesce("component", "first")).alias("kept"),
    )


def hash_sizes(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Planes of a hash and number of tables for so many vectors.

    Planes grow with the logarithm of the rows, so buckets of unlike vectors
    stay small. Tables make up for what more planes would miss.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(max(rows, 1) / BUCKET))))
    shared = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log1p(-shared)) if shared < 1 else 1


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, in single precision where that loses nothing."""
    for batch in batches:
        out = []
        for vector in batch.column("vector"):
            wide = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else None
            if wide is not None:
                with np.errstate(over="ignore"):
                    narrow = wide.astype("<f4")
                wide = b"f" + narrow.tobytes() if (narrow == wide).all() else b"d" + wide.tobytes()
            out.append(wide)
        yield pa.record_batch([batch.column("id"), pa.array(out, pa.binary())], ["id", "vector"])


def _directions(vectors: list[bytes]) -> np.ndarray:
    """Packed vectors of one length as unit vectors in double precision."""
    wide = np.array([np.frombuffer(v, "<f4" if v[:1] == b"f" else "<f8", offset=1).astype(float) for v in vectors])
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _length(vector: bytes) -> int:
    return (len(vector) - 1) // (4 if vector[:1] == b"f" else 8)


@lru_cache(maxsize=8)
def _planes(length: int, count: int) -> np.ndarray:
    return np.random.default_rng([length, count]).standard_normal((length, count))


def _hashed(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    weights = 1 << np.arange(bits)
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        lengths = np.array([_length(v) for v in vectors], int)
        hashes = np.zeros((len(vectors), tables), np.int32)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            sides = _directions([vectors[i] for i in at]) @ _planes(int(length), bits * tables) > 0
            hashes[at] = sides.reshape(len(at), tables, bits) @ weights
        bounds = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables)
        lists = pa.ListArray.from_arrays(bounds, pa.array(hashes.ravel()))
        yield pa.record_batch([*batch.columns, lists], ["id", "copies", "vector", "hashes"])


def _links(task: pa.Table, cosine: float) -> pa.Table:
    """For each vector with links: how many rows it links with, and the smallest id it is connected with here.

    A pair counts only in the first table where both share a hash.
    """
    places = task["places"].combine_chunks()
    row = np.repeat(np.arange(len(task)), places.value_lengths().to_numpy())
    table, hash_, pair, across, block = (c.to_numpy(zero_copy_only=False) for c in places.flatten().flatten())
    order = np.lexsort((task["id"].to_numpy()[row], pair, hash_, table))
    row, table, hash_, pair, across, block = (c[order] for c in (row, table, hash_, pair, across, block))
    ids, copies = task["id"].to_numpy(), task["copies"].to_numpy()
    vectors = task["vector"].to_pylist()
    hashes = task["hashes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    lengths = np.array([_length(v) for v in vectors])
    opens = np.flatnonzero(
        np.concatenate(([True], (table[1:] != table[:-1]) | (hash_[1:] != hash_[:-1]) | (pair[1:] != pair[:-1])))
    )
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in zip(opens, [*opens[1:], len(row)]):
        for length in np.unique(lengths[row[a:b]]):
            place = a + np.flatnonzero(lengths[row[a:b]] == length)
            at = row[place]
            unit = _directions([vectors[i] for i in at])
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            if across[a]:
                near &= block[place][:, None] != block[place]
            i, j = np.nonzero(near)
            if not len(i):
                continue
            new = (hashes[at[i]] == hashes[at[j]]).argmax(axis=1) == table[a]
            counts = np.bincount(i[new], copies[at[j[new]]], minlength=len(at)).astype(np.int64)
            lowest = _lowest_connected(len(at), i, j)
            linked = np.unique(i)
            out.append((ids[at[linked]], ids[at[lowest[linked]]], counts[linked]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("id", "near", "links"), map(pa.array, columns))))


def _lowest_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first row that each of ``n`` rows can reach by the links ``i``-``j``, given in both directions."""
    lowest = np.arange(n)
    while True:
        least = lowest.copy()
        np.minimum.at(least, i, lowest[j])
        least = least[least]
        if (least == lowest).all():
            return lowest
        lowest = least
