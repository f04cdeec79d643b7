"""Hashes of words and word sequences, computed for a whole batch of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes have 64 bits and depend on
the word's bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

import hashlib

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# The value of each byte in a hash: lower case, and never zero, so that length counts.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[0x41:0x5B] += 32

_SEGMENT = 1 << 17
_LONG = 1 << 13  # longer words are hashed one by one
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.full(_SEGMENT + _LONG + 1, _BASE, np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)
_INVERSE = np.full(len(_POWERS), pow(_BASE, -1, 1 << 64), np.uint64)
_INVERSE[0] = 1
_INVERSE = np.multiply.accumulate(_INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a batch of texts: their byte spans, and the first word of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        inside = ~_SPACE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        first = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[first] = inside[first]  # a text's first byte never continues a word
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        self.data = data
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.of_text = np.searchsorted(self.starts, bounds)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hash of each word, or of the given part of each word."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        out = np.zeros(len(starts), np.uint64)
        cuts = np.searchsorted(starts, np.arange(0, len(self.data) + _SEGMENT, _SEGMENT))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a == b:
                continue
            low = k * _SEGMENT
            values = _VALUE[self.data[low : low + _SEGMENT + _LONG]]
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _POWERS[: len(values)], out=sums[1:])
            s = starts[a:b] - low
            e = np.minimum(ends[a:b] - low, len(values))
            out[a:b] = (sums[e] - sums[s]) * _INVERSE[s]
        for i in np.flatnonzero(ends - starts > _LONG):
            word = self.data[starts[i] : ends[i]].tobytes().lower()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mixed(out)


def sequence_hashes(words: np.ndarray, of_text: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text the distinct hashes of its sequences of ``length`` words, in ascending order.

    A text with fewer words has one sequence, all of them; one without words has none.
    """
    weights = [np.uint64(pow(_BASE, length - 1 - j, 1 << 64)) for j in range(length)]
    full = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for j, weight in enumerate(weights):
        full += words[j : j + len(full)] * weight
    full = mixed(full)
    out = []
    for a, b in zip(of_text[:-1], of_text[1:]):
        if b - a >= length:
            found = np.sort(full[a : b - length + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            short = sum(int(w) * int(p) for w, p in zip(words[a:b], weights)) + int(b - a)
            out.append(mixed(np.array([short % (1 << 64)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
