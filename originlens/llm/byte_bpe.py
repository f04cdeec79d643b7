"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a byte string has one valid encoding, and it is known by its
last token: the one that stays apart from the last token of the prefix before
it. With these last tokens stored, bytes can be appended without encoding
anew, and an edit changes the tokens near it only.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from originlens.llm.batches import slices

# The split pattern that belongs to the rank files; matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A match never goes on from other characters to white space, so texts may be cut there.
_WHITE = r"\t-\r \x85\xa0  -     　"
_STRETCHES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
# Encoded stretches that a task remembers.
REMEMBERED = 1_000_000
ENCODED = "doc_id long, ids array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # What tokens end with: the token's id, or -1 where only longer tokens end so.
        self.endings = {token[k:]: -1 for token in ranks for k in range(len(token))} | ranks
        self.apart = Apart(self)

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        return cls(read_ranks(path))

    @cached_property
    def column(self) -> pa.Array:
        """The token of each id."""
        return pa.array([self.tokens.get(rank) for rank in range(max(self.tokens) + 1)], pa.binary())

    def merged(self, data: bytes) -> list[int]:
        """Encode bytes by merging the neighbours of least rank, as long as there are any."""
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks)
        while len(parts) > 1:
            order = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            least = min(order)
            if least == none:
                break
            k = order.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, each match of the split pattern encoded by itself."""
        out: list[int] = []
        for piece in _SPLIT.findall(text):
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is None:
                out += ids_of(self, data, last_tokens(self, data, []))
            else:
                out.append(whole)
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_SPLIT = regex.compile(PATTERN)


class Apart(dict):
    """Whether two tokens side by side stay as they are when their bytes are merged; by left id << 32 | right id."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, key: int) -> bool:
        sides = [key >> 32, key & 0xFFFFFFFF]
        self[key] = known = self.pairs.merged(self.pairs.decode(sides)) == sides
        return known


def last_tokens(pairs: BytePairs, data: bytes, last: list[int], stop: int | None = None) -> list[int]:
    """Go on with ``last``, the last token of each prefix of ``data``, up to the prefix of ``stop`` bytes."""
    endings, apart = pairs.endings, pairs.apart
    for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
        start = end - 1
        while True:
            token = endings[data[start:end]]
            if token >= 0 and (start == 0 or apart[last[start - 1] << 32 | token]):
                break
            start -= 1
        last.append(token)
    return last


def ids_of(pairs: BytePairs, data: bytes, last: list[int]) -> list[int]:
    """The encoding of ``data``, read backwards from the last tokens of its prefixes."""
    out, end = [], len(data)
    while end:
        out.append(last[end - 1])
        end -= len(pairs.tokens[out[-1]])
    return out[::-1]


class Prefixes:
    """A byte string that can grow and change, with the last token of each of its prefixes."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs = pairs
        self.data = data
        self.last = last_tokens(pairs, data, [])

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored stays valid."""
        self.data += data
        last_tokens(self.pairs, self.data, self.last)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were encoded anew.

        A last token depends on as many earlier ones as the longest token has
        bytes. Once that many after the edit agree with the old ones, so do all
        that follow.
        """
        old, shift, edited = self.last, len(data) - (stop - start), start + len(data)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            last_tokens(self.pairs, self.data, self.last, end)
            same = same + 1 if end > edited and self.last[-1] == old[end - shift - 1] else 0
            if same >= self.pairs.longest:
                self.last += old[end - shift :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        return ids_of(self.pairs, self.data, self.last)


def encode_sorted(pairs: BytePairs, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
    """Each word with its ids, in order, so that a word goes on from the prefix it shares with the one before."""
    last: list[int] = []
    before = b""
    for word in sorted(words):
        same = 0
        for a, b in zip(before, word):
            if a != b:
                break
            same += 1
        del last[same:]
        yield word, ids_of(pairs, word, last_tokens(pairs, word, last))
        before = word


class Remembered(dict):
    """Ids of stretches of text as packed 32-bit numbers; new ones are encoded together."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def ids(self, texts: list[str]) -> list[bytes]:
        parts = [stretches(text) for text in texts]
        if len(self) >= REMEMBERED:
            self.clear()
        matches = {new: _SPLIT.findall(new) for new in set().union(*parts).difference(self)}
        words = {match.encode() for found in matches.values() for match in found}
        encoded = {word: array("i", ids).tobytes() for word, ids in encode_sorted(self.pairs, words)}
        for new, found in matches.items():
            self[new] = b"".join([encoded[match.encode()] for match in found])
        return [b"".join(map(self.__getitem__, part)) for part in parts]


def stretches(text: str) -> list[str]:
    """Cut a text before white space, where no match of the split pattern goes on."""
    return _STRETCHES.findall(text)


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[BytePairs, Remembered]:
    pairs = BytePairs.from_file(path)
    return pairs, Remembered(pairs)


def encode_documents(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """One row per document: ``doc_id`` and the ``ids`` of its whole text; null counts as empty.

    ``ranks_path`` is a rank file that every executor can open. With
    ``decode`` there is a column ``decoded`` too, the bytes that the ids stand for.
    """
    if not decode:
        return docs.select("doc_id", "text").mapInArrow(partial(_encoded, ranks_path=ranks_path), ENCODED)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, ranks_path), ranks_path)

    return docs.select("doc_id", "text").mapInArrow(both, f"{ENCODED}, decoded binary")


def _encoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    _, remembered = _loaded(ranks_path)
    for batch in slices(batches, "text"):
        packed = remembered.ids([text or "" for text in batch.column("text").to_pylist()])
        yield pa.record_batch([batch.column("doc_id"), list_column(packed)], ["doc_id", "ids"])


def list_column(packed: list[bytes]) -> pa.ListArray:
    """Lists of packed 32-bit numbers as an Arrow column."""
    bounds = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the bytes (``decoded``) that the ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, ranks_path=ranks_path), f"{ENCODED}, decoded binary")


def _decoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    pairs, _ = _loaded(ranks_path)
    for batch in batches:
        column = batch.column("ids")
        tokens = pairs.column.take(column.flatten())
        if tokens.null_count:
            raise KeyError("an id without a token")
        # The tokens lie side by side in one buffer: a text is what lies between its first and its last.
        ends = np.cumsum(pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False))
        _, bounds, data = tokens.buffers()
        bounds = np.frombuffer(bounds, np.int32) if len(tokens) else np.zeros(1, np.int32)
        bounds = np.ascontiguousarray(bounds[np.concatenate([[0], ends]).astype(np.int64)])
        texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])
        yield pa.record_batch([*batch.columns, texts], ["doc_id", "ids", "decoded"])
