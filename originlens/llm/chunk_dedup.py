"""Exact copies of documents, found by comparing lists of chunk identifiers.

Texts are cut where their content says so, so equal texts give equal chunks.
A chunk's content is moved once, to verify that its identifier stands for no
other content; documents are then compared by their short identifier lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.llm.batches import slices
from originlens.llm.components import with_group_minimum

SHORTEST, LONGEST = 512, 16384
# A cut falls where the top bits of a hash of eight bytes are zero: one place in 2,048.
_CUT_BITS = 11
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifier_bytes: int = 8
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are the same after each run of ASCII white space
    becomes one space; null counts as empty. The smallest id of equal texts
    stays. Rows that repeat an id share its result; a row without an id stays
    out of the choice of ``keep_id`` unless its whole group has none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lists = texts.mapInArrow(partial(_lists, size=identifier_bytes), "id long, sha256 string, chunks array<binary>")
    contents = texts.select("text").mapInArrow(partial(_contents, size=identifier_bytes), "chunk binary, content binary")

    # Identifiers that stand for several contents; the texts that hold one are told apart by their digests.
    unsafe = contents.distinct().groupBy("chunk").count().filter("count > 1").select("chunk")
    doubtful = (
        lists.select("sha256", F.explode("chunks").alias("chunk"))
        .join(unsafe, "chunk", "left_semi")
        .select(F.col("sha256").alias("_doubtful"))
        .distinct()
    )
    lists = lists.join(doubtful, lists["sha256"] == doubtful["_doubtful"], "left")
    same = F.struct(F.array_join(F.transform("chunks", F.hex), ""), F.coalesce("_doubtful", F.lit("")))
    return with_group_minimum(lists, same, "id", "keep_id", "group_size").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes of a text with each run of ASCII white space as one space."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return b" " if raw else b""
    return b" " * raw[:1].isspace() + b" ".join(words) + b" " * raw[-1:].isspace()


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` at places that depend on the bytes before them, within the length limits."""
    if len(data) <= SHORTEST:
        return [data]
    windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    places = np.flatnonzero((windows * _FACTOR) >> np.uint64(64 - _CUT_BITS) == 0) + 8
    out, start = [], 0
    while len(data) - start > SHORTEST:
        k = np.searchsorted(places, start + SHORTEST)
        end = min(int(places[k]) if k < len(places) else len(data), start + LONGEST, len(data))
        out.append(data[start:end])
        start = end
    return out + [data[start:]] * (start < len(data))


def _identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _lists(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = [normalised(t) for t in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [
                batch.column("id"),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                pa.array([[_identifier(c, size) for c in chunks(t)] for t in texts], pa.list_(pa.binary())),
            ],
            ["id", "sha256", "chunks"],
        )


def _contents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = list({c for t in batch.column("text").to_pylist() for c in chunks(normalised(t))})
        yield pa.record_batch(
            [pa.array([_identifier(c, size) for c in found], pa.binary()), pa.array(found, pa.binary())],
            ["chunk", "content"],
        )
