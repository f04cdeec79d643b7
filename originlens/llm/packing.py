"""Packing of tokenised documents into sequences of fixed length, as vector bin packing.

A sequence has limits on tokens, on segments (pieces of examples) and on
tokens that bear loss. The next piece is the one whose needs point most
nearly where room is left: the largest dot product of both.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.llm.batches import slices
from originlens.llm.byte_bpe import PATTERN, read_ranks

PIECES = "id long, start long, ids binary, tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class Example:
    """The part of an example that is still to be placed; ``loss[i]`` counts loss-bearing ids before id ``i``."""

    key: object
    ids: np.ndarray
    loss: np.ndarray
    start: int = 0

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids) - self.start, 1, int(self.loss[-1] - self.loss[self.start])


@dataclass(frozen=True)
class Piece:
    """Ids ``start`` to ``stop`` of an example, at ``offset`` in sequence ``sequence``."""

    example: Example
    start: int
    stop: int
    sequence: int
    offset: int


class Packer:
    """Places examples as they come; keeps back only what doesn't fill a sequence yet."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Example] = []
        self.sequence = 0

    def add(self, examples: list[Example]) -> Iterator[Piece]:
        """Pieces of the sequences that can be filled now."""
        self.waiting += [e for e in examples if len(e.ids)]
        yield from self._pack(self.limits.tokens)

    def finish(self) -> Iterator[Piece]:
        """Pieces of all that is left; only the last sequences may have room."""
        yield from self._pack(1)

    def _pack(self, least: int) -> Iterator[Piece]:
        needs = np.array([e.needs() for e in self.waiting], float).reshape(-1, 3)
        total = needs[:, 0].sum()
        while total >= least:
            room, offset = self.full.copy(), 0
            while room[0] >= 1 and room[1] >= 1:
                k = self._next(needs, room)
                if k is None:
                    break
                example = self.waiting[k]
                stop = self._cut(example, room)
                if stop == example.start:
                    break
                yield Piece(example, example.start, stop, self.sequence, offset)
                taken = stop - example.start
                room -= (taken, 1, example.loss[stop] - example.loss[example.start])
                offset += taken
                total -= taken
                example.start = stop
                needs[k] = example.needs() if stop < len(example.ids) else 0
            self.sequence += 1
        self.waiting = [e for e in self.waiting if e.start < len(e.ids)]

    def _next(self, needs: np.ndarray, room: np.ndarray) -> int | None:
        """The example that fits best whole, or else the one with the most left, to be cut."""
        score = (needs / self.full) @ (room / self.full)
        whole = (needs <= room).all(axis=1) & (needs[:, 0] > 0)
        k = int(np.argmax(np.where(whole, score, -1)) if whole.any() else np.argmax(needs[:, 0]))
        return k if needs[k, 0] else None

    @staticmethod
    def _cut(example: Example, room: np.ndarray) -> int:
        """Where to end a piece so that it stays within the room for tokens and loss."""
        stop = min(len(example.ids), example.start + int(room[0]))
        bearing = np.searchsorted(example.loss, example.loss[example.start] + int(room[2]), side="right") - 1
        return max(min(stop, int(bearing)), example.start)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    limits: Limits = Limits(),
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    A document's ids are those of its whole text (null: empty) by the byte-pair
    ranks in ``ranks_path``, without special tokens, then ``separator``, which
    bears no loss. Columns: the document's id, ``start`` (ids of the document
    before the piece), ``ids`` (little-endian 32-bit numbers), ``tokens`` (ids
    of the document), ``sequence_id`` and ``offset`` (ids before the piece in
    its sequence). Each task packs what it reads, so no text is shuffled and at
    most the last sequences of a task have room left.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = texts.mapInArrow(partial(_packed, ranks_path=ranks_path, limits=limits, separator=separator), PIECES)
    return packed.withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _tokenizer(ranks_path: str) -> tiktoken.Encoding:
    ranks = read_ranks(ranks_path)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _packed(
    batches: Iterator[pa.RecordBatch], ranks_path: str, limits: Limits, separator: int
) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = _tokenizer(ranks_path), Packer(limits)
    first = TaskContext.get().partitionId() << 40
    for batch in slices(batches, "text"):
        examples = []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array(array("I", [*tokenizer.encode_ordinary(text or ""), separator]), "<u4")
            loss = np.arange(len(ids) + 1, dtype=np.int32)
            loss[-1] -= 1
            examples.append(Example(key, ids, loss))
        yield _piece_batch(packer.add(examples), first)
    yield _piece_batch(packer.finish(), first)


def _piece_batch(pieces: Iterator[Piece], first: int) -> pa.RecordBatch:
    rows = [
        (p.example.key, p.start, p.example.ids[p.start : p.stop].tobytes(), len(p.example.ids), first + p.sequence, p.offset)
        for p in pieces
    ]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [()] * len(types)
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)
