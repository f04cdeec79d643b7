"""Documents that share most of their word sequences (Jaccard similarity of shingle sets).

Shingles are hashed into a fixed number of groups, and the counts by group are
a document's point. Two sets share at most the sum of the smaller counts, so an
R-tree of points rules out most pairs without looking at the sets:

1. Each document names the few shingles of which any similar document must
   have one. Documents that name the same shingle are neighbours.
2. Trees over the neighbours' points tell which of them may be similar. What is
   connected that way forms an area.
3. Within an area, the pairs that its tree leaves are compared by whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from originlens.llm.batches import slices, text_bytes
from originlens.llm.components import connected_components, in_blocks, saved, with_group_minimum
from originlens.llm.hashing import Words, mixed, sequence_hashes

# Shingles that come last in every document's order; any choice gives the same result.
FREQUENT = 1 << 18
# The documents that name a shingle of at least so many are counted in parts.
HEAVY, PARTS = 10_000, 32
WINDOW = 1 << 22  # shingles that are counted at a time
GROUP_BITS = 6
# Larger sets need more groups to tell them apart.
FINE_BITS, FINE_FROM = 10, 750
FANOUT = 16
# Documents with one key or of one area that are compared in one step; more are compared block by block.
BLOCK = 2048
# Shingles of one area that are compared in one step.
AREA_SHINGLES = 1 << 21
# There is a task for so many documents.
TASK_DOCS = 2000


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets of distinct ``words``-word sequences
    have a Jaccard similarity of at least ``percent`` hundredths. Words are
    split at ASCII white space and A-Z count as a-z. A shorter text has one
    sequence, all its words. A null text or one without words has none and
    links with nothing. A row without an id is counted but never linked.

    An id may repeat. Rows with a set that a smaller id has follow that id. Of
    an id's other sets the one with the smallest digest is compared with other
    documents, and its component goes for all of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(partial(_sizes, words=words), "id long, n long, digest binary, point binary")
    digest = F.when(F.expr("n > 0 and id is not null"), F.col("digest"))
    sets = saved(with_group_minimum(sets, digest, "id", "first", "copies").drop("copies"))
    # Copies of a set follow their first document; only that one is compared.
    firsts = (
        sets.filter("n > 0 and id = first")
        .groupBy("id")
        .agg(F.min(F.struct("digest", "n", "point")).alias("set"), F.sum("n").alias("shingles"))
        .select("id", "set.*", "shingles")
    )

    named = texts.filter("id is not null")
    frequent, counts = _frequent(named, words)
    first_keys = partial(_keys, words=words, percent=percent, frequent=frequent, heavy=np.sort(frequent[counts >= HEAVY]))
    shared = _neighbours(named.mapInArrow(first_keys, "key long, part int, holders long, id long, more array<long>"))
    tasks = sets.count() // TASK_DOCS + 1

    def may_link(task: pa.Table) -> pa.Table:
        return _may_link(task, percent)

    def link(task: pa.Table) -> pa.Table:
        return _link(task, percent)

    near = in_blocks(shared.join(firsts.select("id", "n", "point"), "id"), ["holders"], "size", BLOCK, tasks)
    areas = connected_components(near.groupBy("task").applyInArrow(may_link, "a long, b long")).withColumnRenamed("component", "area")
    areas = areas.join(firsts.select("id", "digest", "shingles"), "id")
    sizes = areas.groupBy("area").agg(F.sum("shingles").alias("size"))
    members = named.join(areas.drop("shingles").join(sizes, "area").hint("shuffle_hash"), "id")
    points = members.mapInArrow(partial(_points, words=words), "id long, area long, size long, shingles binary")
    linked = connected_components(
        in_blocks(points, ["area"], "size", AREA_SHINGLES, tasks).groupBy("task").applyInArrow(link, "a long, b long")
    )
    follows = (sets["first"] == F.col("_id")) & (sets["n"] > 0)
    return sets.join(linked.withColumnRenamed("id", "_id"), follows, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def _neighbours(keys: DataFrame) -> DataFrame:
    """Groups of documents that name the same key: ``id``, the group's ``size`` and ``holders``, a hash of its ids.

    Similar documents share many keys; those of the same holders count once.
    Any number of documents may name a heavy key. Those are counted in parts,
    whose sums, one row for each such key, go back to all tasks.
    """
    part = Window.partitionBy("key", "part")
    sums = {
        "size": F.sum(1 + F.coalesce(F.size("more"), F.lit(0))),
        # Halves, so that a sum has room for all rows. Unlike differences, sums tell repeated rows apart.
        "low": F.sum(F.col("holders").bitwiseAND(F.lit(0xFFFFFFFF))),
        "high": F.sum(F.shiftrightunsigned("holders", 32)),
    }
    ids = F.concat(F.array("id"), F.coalesce("more", F.array().cast("array<long>")))
    counted = keys.select("key", "part", ids.alias("ids"), *[total.over(part).alias(name) for name, total in sums.items()])
    counted = counted.filter("size > 1 or part >= 0").select(
        F.expr("if(part >= 0, key, null)").alias("key"), "part", *sums, F.explode("ids").alias("id")
    )
    counted = saved(counted.distinct())
    heavy = counted.filter("part >= 0")
    totals = heavy.select("key", "part", *sums).distinct().groupBy("key").agg(*[F.sum(c).alias(c) for c in sums])
    whole = heavy.select("key", "id").join(F.broadcast(totals), "key").filter("size > 1")
    group = [F.xxhash64("low", "high").alias("holders"), "size", "id"]
    return counted.filter("part < 0").select(group).union(whole.select(group).distinct())


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches, "text"):
        found = Words(*text_bytes(batch.column("text")))
        yield batch, sequence_hashes(found.hashes(), found.of_text, words)


def _group_counts(shingles: np.ndarray, bits: int = GROUP_BITS) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def _point(shingles: np.ndarray) -> bytes:
    """Counts by group, one byte each; 255 stands for that many or more."""
    bits = FINE_BITS if len(shingles) >= FINE_FROM else GROUP_BITS
    return np.minimum(_group_counts(shingles, bits), 255).astype(np.uint8).tobytes()


def _sizes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches, words):
        columns = {
            "id": batch.column("id"),
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([_digest(s) for s in sets], pa.binary()),
            "point": pa.array([_point(s) for s in sets], pa.binary()),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def _frequent(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents hold, rarer ones first, and their counts over all documents.

    A shingle counts where documents that are read one after another share it.
    The list has about ``FREQUENT`` entries at any size of the input, so it may
    travel with the tasks. A table of how many shingles have about the same
    count tells where it ends, and only what belongs to it leaves the tasks.
    """
    counts = texts.mapInArrow(partial(_shared, words=words), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = saved(counts.withColumn("level", F.floor(F.log("n") * 64).cast("int")))
    levels = counts.groupBy("level").count().orderBy(F.desc("level")).toPandas()
    above = levels["count"].cumsum() - levels["count"]
    levels = levels[above < FREQUENT]
    if levels.empty:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Of the last level as many as there is room for; keys are hashes, so any range of remainders does.
    last, size = int(levels["level"].iloc[-1]), int(levels["count"].iloc[-1])
    share = -(-1024 * (FREQUENT - int(above[levels.index[-1]])) // size)
    listed = (F.col("level") > last) | ((F.col("level") == last) & (F.pmod("key", F.lit(1024)) < share))
    rows = counts.filter(listed).select("key", "n").toPandas().sort_values(["n", "key"])
    return rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)


def _shared(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
        held.clear()
        often = counts > 1
        return pa.record_batch([pa.array(keys[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["key", "n"])

    for _, sets in _sets(batches, words):
        held += sets
        if sum(map(len, held)) > WINDOW:
            yield counted()
    yield counted()


def _keys(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, frequent: np.ndarray, heavy: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Each document's first shingles in an order common to all: rare ones by hash, then frequent ones.

    Similar sets share at least ``percent`` hundredths of each, so they meet
    among the first ones left when one less than that many are taken away.
    Documents of one slice that name the same shingle share a row. ``part`` is
    negative but for ``heavy`` shingles, whose rows it deals.
    """
    order = np.argsort(frequent)
    known = frequent[order]
    for batch, sets in _sets(batches, words):
        ids = batch.column("id").to_numpy()
        chosen = []
        for s in sets:
            count = len(s) + (-len(s) * percent // 100) + 1 if len(s) else 0
            if len(known) and count:
                at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                common = known[at] == s
                s = np.concatenate((s[~common], s[common][np.argsort(order[at[common]])]))
            chosen.append(s[:count])
        keys = np.concatenate(chosen)
        owners = np.repeat(ids, [len(c) for c in chosen])
        by = np.lexsort((owners, keys))
        keys, owners = keys[by], owners[by]
        if len(keys):
            new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])))
            keys, owners = keys[new], owners[new]
        opens = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
        counts = np.diff(np.append(opens, len(keys)))
        later = np.ones(len(keys), bool)
        later[opens] = False
        bounds = np.concatenate(([0], np.cumsum(counts - 1))).astype(np.int32)
        more = pa.ListArray.from_arrays(pa.array(bounds), pa.array(owners[later]), mask=pa.array(counts == 1))
        holders = np.bitwise_xor.reduceat(mixed(owners.view(np.uint64)), opens) if len(keys) else np.zeros(0, np.uint64)
        part = np.full(len(opens), -1, np.int32)
        dealt = np.isin(keys[opens], heavy)
        part[dealt] = holders[dealt] % np.uint64(PARTS)
        columns = {
            "key": pa.array(keys[opens].view(np.int64)),
            "part": pa.array(part),
            "holders": pa.array(holders.view(np.int64)),
            "id": pa.array(owners[opens]),
            "more": more,
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def _points(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The sets that stand for their ids."""
    for batch, sets in _sets(batches, words):
        packed = [s.tobytes() if _digest(s) == digest else None for s, digest in zip(sets, batch.column("digest").to_pylist())]
        kept = [batch.column(c) for c in ("id", "area", "size")]
        rows = pa.record_batch([*kept, pa.array(packed, pa.binary())], ["id", "area", "size", "shingles"])
        yield rows.filter(rows.column("shingles").is_valid())


class CountTree:
    """An R-tree of one inner level over points: counts of a set's shingles by group.

    Points are ordered by size and their largest groups and packed into boxes.
    A box is known by its largest counts and its smallest set.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.points, self.sizes = points, sizes
        self.order = np.lexsort((points.argmax(axis=1), self.sizes))
        cuts = np.arange(0, len(points), FANOUT)
        self.boxes = np.maximum.reduceat(points[self.order], cuts)
        self.least = self.sizes[self.order][cuts]

    def _may(self, points: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
        """Whether the sum of the smaller counts would do for the similarity."""
        shared = np.minimum(points, self.points[i]).sum(axis=1)
        return shared * (100 + self.percent) >= self.percent * (sizes + self.sizes[i])

    def candidates(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """The points among those ``wanted`` that may be similar to point ``i``."""
        places = np.flatnonzero(self._may(self.boxes, self.least, i))[:, None] * FANOUT + np.arange(FANOUT)
        at = self.order[places[places < len(self.order)]]
        at = at[wanted[at]]
        return at[self._may(self.points[at], self.sizes[at], i)]


def _connected(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``near(i, wanted)`` finds; what is connected already is not looked for again."""
    wanted = np.ones(n, bool)
    for first in range(n):
        if wanted[first]:
            wanted[first] = False
            reached = [first]
            while reached and wanted.any():
                i = reached.pop()
                found = near(i, wanted)
                wanted[found] = False
                reached += found.tolist()
                yield from ((first, j) for j in found.tolist())


def _groups(task: pa.Table, group: str) -> tuple[pa.Table, np.ndarray]:
    """The task's rows in order of their groups and blocks, and where each of these begins, with the end."""
    task = task.sort_by([(c, "ascending") for c in (group, "pair", "id")])
    key, pair = task[group].to_numpy(), task["pair"].to_numpy()
    opens = np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1
    return task, np.concatenate(([0], opens, [len(key)]))


def _pairs(found: list[np.ndarray]) -> pa.Table:
    pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _may_link(task: pa.Table, percent: int) -> pa.Table:
    """Links between documents that share a key and may be similar by their points.

    Large sets are compared by fine groups and others by coarse ones. Sets
    whose size lies near the limit take part in both, so no pair is left out.
    """
    task, bounds = _groups(task, "holders")
    ids, first, which = np.unique(task["id"].to_numpy(), return_index=True, return_inverse=True)
    sizes = task["n"].to_numpy()[first]
    packed = task["point"].take(first).to_pylist()
    coarse = np.zeros((len(ids), 1 << GROUP_BITS), np.int32)
    fine = np.flatnonzero(sizes >= FINE_FROM)
    row = np.zeros(len(ids), int)
    row[fine] = np.arange(len(fine))
    large = _counts([packed[i] for i in fine], FINE_BITS)
    coarse[fine] = large.reshape(len(fine), 1 << GROUP_BITS, 1 << (FINE_BITS - GROUP_BITS)).sum(axis=2)
    others = np.flatnonzero(sizes < FINE_FROM)
    coarse[others] = _counts([packed[i] for i in others], GROUP_BITS)
    every = np.arange(len(ids))
    out, seen = [], set()
    for start, stop in zip(bounds[:-1], bounds[1:]):
        members = which[start:stop]
        by_size = (
            (members[sizes[members] * percent < FINE_FROM * 100], coarse, every),
            (members[sizes[members] >= FINE_FROM], large, row),
        )
        for part, points, at in by_size:
            if len(part) > 1 and (points is large, part.tobytes()) not in seen:
                seen.add((points is large, part.tobytes()))
                tree = CountTree(points[at[part]], sizes[part], percent)
                links = list(_connected(len(part), tree.candidates))
                out.append(ids[part[np.array(links, int).reshape(-1, 2)]])
    return _pairs(out)


def _counts(packed: list[bytes], bits: int) -> np.ndarray:
    counts = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 1 << bits).astype(np.int32)
    counts[counts == 255] = 1 << 20
    return counts


def _link(task: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of each area."""
    task, bounds = _groups(task, "area")
    ids, packed = task["id"].to_numpy(), task["shingles"].to_pylist()
    out = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        sets = [np.frombuffer(s, np.uint64) for s in packed[start:stop]]
        sizes = np.array([len(s) for s in sets])
        # A shingle that one document has alone is in no overlap, so points need not count it.
        _, which, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.split(holders[which] > 1, np.cumsum(sizes)[:-1])
        sets = [s[c] for s, c in zip(sets, common)]
        tree = CountTree(np.array([_group_counts(s) for s in sets]), sizes, percent)

        def similar(i: int, wanted: np.ndarray) -> np.ndarray:
            near = tree.candidates(i, wanted)
            shared = np.array([_overlap(sets[i], sets[j]) for j in near], int)
            return near[shared * (100 + percent) >= percent * (sizes[i] + sizes[near])]

        out.append(ids[start + np.array(list(_connected(len(sets), similar)), int).reshape(-1, 2)])
    return _pairs(out)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if not len(small):
        return 0
    return int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
