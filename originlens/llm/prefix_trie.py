"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their sequences of turns and cut into ranges. Each
range is one task: a padded matrix of turn ids, sorted by columns, where the
first changed column against the row above tells at which depths a node
starts; sums over the rows between two starts describe the node. Nodes that
reach over the edge of a range are summed up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from originlens.llm.components import saved

# Turns of one range, and columns of a matrix; longer conversations take several matrices.
RANGE_TURNS = 1 << 19
COLUMNS = 16
# Bytes of a turn's digest.
DIGEST = 16
# Ids that a row carries of those that end at a node which lies in several ranges.
PIECE = 500
# Rows of shared nodes up to which they are sent to every task.
BROADCAST_ROWS = 200_000

NUMBERS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
ARROW = pa.schema(
    [
        ("range", pa.int32()),
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("piece", pa.int32()),
        *[(c, pa.int64()) for c in ["conv_id", "depth", "parent_conv_id", *NUMBERS]],
        ("ends", pa.string()),
    ]
)


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct opening of ``conversations`` (conv_id, turns: list of role and text).

    The root is the opening without turns. ``conv_id`` is the smallest one that
    starts with the node's turns, ``n_convs`` their number; ``n_leaves`` counts
    childless nodes below or at the node; ``saved_tokens`` is the text, in code
    points, that storing each turn below or at the node once saves;
    ``ends_sha256`` digests the ids of conversations that end there.

    A null role or text counts as empty, null turns as none. Rows with the same
    id count each; rows without an id are left out. No conversations, no nodes.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    rows = saved(
        conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("id"),
            F.unhex(F.array_join(F.transform(turns, _digest), "")).alias("path"),
            F.transform(turns, lambda t: F.length(F.coalesce(t["text"], F.lit("")))).alias("lengths"),
        )
    )
    size = rows.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    # The id spreads equal conversations over ranges.
    ranges = saved(rows.repartitionByRange(size // range_turns + 1, "path", "id"))
    ranges = ranges.withColumn("range", F.spark_partition_id())
    edges = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.repartition(1).sortWithinPartitions("range").mapInArrow(_overlaps, "range int, before int, after int")
    overlaps = {row["range"]: (row["before"], row["after"]) for row in edges.collect()}

    nodes = saved(ranges.mapInArrow(partial(_nodes, overlaps=overlaps), from_arrow_schema(ARROW)))
    shared = saved(_summed(nodes.filter("key is not null")))
    parents = nodes.filter("key is not null").select("range", F.col("key").alias("parent_key")).distinct()
    parents = parents.join(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")), "parent_key")
    if shared.count() * 2 <= BROADCAST_ROWS:
        parents = F.broadcast(parents)
    found = nodes.filter("key is null").withColumnRenamed("ends", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", *NUMBERS, "ends_sha256"]
    below = found.filter("parent_key is not null").select("range", "parent_key", *columns)
    below = below.unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(below.columns))
    below = below.join(parents, ["range", "parent_key"], "left").withColumn("parent_conv_id", F.col("_parent"))
    return found.filter("parent_key is null").select(columns).unionByName(below.select(columns))


def _digest(turn: Column) -> Column:
    """The first bytes, in hexadecimal, of a digest of role and text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(named, 256), 1, 2 * DIGEST)


def _summed(parts: DataFrame) -> DataFrame:
    """Nodes that lie in several ranges, from their parts.

    The ids that end at a node are digested in order by one task, which holds
    one batch of them at a time.
    """
    sums = parts.groupBy("key").agg(
        F.min("range").alias("range"),
        F.max("parent_key").alias("parent_key"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in NUMBERS],
    )
    pieces = parts.filter("ends is not null").select("key", "range", "piece", "ends")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "range", "piece")
    digests = pieces.mapInArrow(_digested, "key binary, ends_sha256 string")
    empty = hashlib.sha256().hexdigest()
    return sums.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(empty)))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each key; rows come sorted."""
    key, digest = None, None
    for batch in batches:
        done = []
        for new, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if new == key:
                digest.update(b"," + ends.encode())
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = new, hashlib.sha256(ends.encode())
        yield _digest_rows(done)
    if key is not None:
        yield _digest_rows([(key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.record_batch(columns, ["key", "ends_sha256"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each range shares with the one before and the one after; -1 where there is none."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    common = [_common(a["last"], b["first"]) for a, b in zip(rows, rows[1:])]
    columns = [[r["range"] for r in rows], [-1, *common][: len(rows)], [*common, -1][-len(rows) :] if rows else []]
    yield pa.record_batch([pa.array(c, pa.int32()) for c in columns], ["range", "before", "after"])


def _common(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differ[0] if len(differ) else size) // DIGEST


class _Rows:
    """The conversations of a range in the order of their turns, then ids."""

    def __init__(self, table: pa.Table):
        ids = table["id"].to_numpy()
        paths = table["path"].combine_chunks()
        bounds = np.append(0, np.cumsum(pc.binary_length(paths).to_numpy(), dtype=np.int64)) // DIGEST
        self.turn_ids = _numbered(b"".join(paths.to_pylist()))
        counts, starts = np.diff(bounds), bounds[:-1]
        order = np.argsort(ids, kind="stable")
        # Later columns first: each sort keeps the order of the one before among equals.
        for low in reversed(range(0, int(counts.max()), COLUMNS)):
            longer = counts[order] > low
            rows = order[longer]
            matrix = self._matrix(starts[rows], counts[rows], low)
            order = np.concatenate((order[~longer], rows[np.lexsort(matrix.T[::-1])]))
        self.ids, self.counts, self.starts = ids[order], counts[order], starts[order]
        self.first, self.last = paths[int(order[0])].as_py(), paths[int(order[-1])].as_py()
        # Text up to each turn, all conversations in a row.
        self.text = np.append(0, np.cumsum(table["lengths"].combine_chunks().flatten().to_numpy(), dtype=np.int64))

    def _matrix(self, starts: np.ndarray, counts: np.ndarray, low: int) -> np.ndarray:
        """Turn ids in the columns from ``low`` on, 0 behind the last turn."""
        column = np.arange(low, low + COLUMNS)
        inside = column < counts[:, None]
        return np.where(inside, self.turn_ids[np.where(inside, starts[:, None] + column, 0)], 0)

    def shared(self, before: int) -> np.ndarray:
        """Turns that each row shares with the row above, ``before`` for the first row."""
        shared = np.zeros(len(self.ids), np.int64)
        shared[0] = before
        least = np.minimum(self.counts[1:], self.counts[:-1])
        rows, low = np.flatnonzero(least > 0) + 1, 0
        while len(rows):
            here = self._matrix(self.starts[rows], self.counts[rows], low)
            above = self._matrix(self.starts[rows - 1], self.counts[rows - 1], low)
            changed = np.logical_or.accumulate(here != above, axis=1)
            low += COLUMNS
            shared[rows] = np.minimum(low - changed.sum(axis=1), least[rows - 1])
            rows = rows[~changed[:, -1] & (least[rows - 1] > low)]
        return shared


def _numbered(digests: bytes) -> np.ndarray:
    """Numbers from 1 for distinct digests, in the order of their bytes."""
    high, low = np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, 2).T
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    numbers = np.zeros(max(len(order), 1), np.int64)
    numbers[order] = np.cumsum(new)
    return numbers


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each opening of ``path`` up to ``depth`` turns."""
    digest, keys = hashlib.sha256(), []
    for i in range(depth + 1):
        keys.append(digest.digest())
        digest.update(path[i * DIGEST : (i + 1) * DIGEST])
    return keys


def _nodes(batches: Iterator[pa.RecordBatch], overlaps: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range, depth by depth; those that also lie in a neighbouring range have a ``key``."""
    table = pa.Table.from_batches(found) if (found := list(batches)) else None
    if table is None or not table.num_rows:
        return
    name = table["range"][0].as_py()
    before, after = overlaps[name]
    rows = _Rows(table)
    ids, counts, shared = rows.ids, rows.counts, rows.shared(before)
    leaf = np.append(shared[1:], after) < counts
    repeated = rows.text[rows.starts + np.maximum(shared, 0)]
    first_keys, last_keys = _keys(rows.first, before), _keys(rows.last, after)

    # First rows, keys and smallest ids of the nodes one turn higher.
    above = np.zeros(1, np.int64), [None], np.zeros(1, np.int64)
    active = np.arange(len(ids))
    for depth in range(int(counts.max()) + 1):
        active = active[counts[active] >= depth]
        starts = np.flatnonzero(shared[active] < depth)
        if not len(starts) or starts[0]:
            starts = np.append(0, starts)  # this node began in the range before, or is the root
        own = ids[active]
        rest = np.maximum(repeated[active] - rows.text[rows.starts[active] + max(depth - 1, 0)], 0)
        child = (shared[active] <= depth) & (counts[active] > depth)
        values = [np.ones(len(active), np.int64), child, leaf[active], rest, counts[active] == depth]
        *sums, ends = (np.add.reduceat(v.astype(np.int64), starts) for v in values)
        conv = np.minimum.reduceat(own, starts)
        keys: list[bytes | None] = [None] * len(starts)
        if depth <= before:
            keys[0] = first_keys[depth]
        if depth <= after:
            keys[-1] = last_keys[depth]
        parent = np.searchsorted(above[0], active[starts], side="right") - 1
        parent_keys = [above[1][i] for i in parent.tolist()]
        unknown = np.array([k is not None for k in parent_keys]) | (depth == 0)

        # Those that end at a node come first among its rows, sorted by id.
        ending = [own[a : a + n].tolist() for a, n in zip(starts.tolist(), ends.tolist())]
        digests = [None if k else hashlib.sha256(_joined(e)).hexdigest() for k, e in zip(keys, ending)]
        yield _batch(
            len(starts),
            range=[name] * len(starts),
            key=keys,
            parent_key=parent_keys,
            conv_id=conv,
            depth=[depth] * len(starts),
            parent_conv_id=pa.array(above[2][parent], mask=unknown),
            ends=digests,
            **dict(zip(NUMBERS, sums)),
        )
        for key, some in {k: e for k, e in zip(keys, ending) if k}.items():
            pieces = [_joined(some[i : i + PIECE]).decode() for i in range(0, len(some), PIECE)]
            count = len(pieces)
            yield _batch(count, range=[name] * count, key=[key] * count, piece=list(range(count)), ends=pieces)
        above = active[starts], keys, conv


def _joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _batch(count: int, **columns: object) -> pa.RecordBatch:
    """Rows with the given columns; all others are null."""
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in ARROW]
    return pa.record_batch(arrays, ARROW)
