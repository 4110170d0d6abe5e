"""Vectorised scans over the UTF-8 bytes of many texts at once.

Spark hands tasks Arrow batches, whose string column is one byte buffer plus offsets. The
functions here find words and lines in that buffer and hash them with numpy, so no step
runs once per word in Python. A word is a maximal run of bytes other than the six ASCII
white-space characters, whatever the language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are scanned in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20

#: Texts of fewer bytes than this never share a hash because of a regular pattern.
LONG_SPAN = 512

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def blocks(batches, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for consecutive rows; a NULL text has no bytes."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            begin, end = offsets[first], offsets[last]
            yield batch.slice(first, last - first), data[begin:end], offsets[first : last + 1] - begin
            first = last


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of True; no run crosses a row's border."""
    edge = np.zeros(len(solid) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, rows_of(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word."""
    return runs(~WHITE_SPACE[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (before the line feed) and row of each line; an empty text has one empty line."""
    feeds = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], feeds + 1])
    rows = np.concatenate([np.arange(len(offsets) - 1), rows_of(feeds, offsets)])
    ends = np.concatenate([feeds, offsets[1:]])
    end_rows = np.concatenate([rows_of(feeds, offsets), np.arange(len(offsets) - 1)])
    order = np.lexsort((starts, rows))
    return starts[order], ends[np.lexsort((ends, end_rows))], rows[order]


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a one-to-one mapping)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


class Hasher:
    """Hashes any byte spans of a block in constant time each, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverses
        if len(_powers) < len(data) + 1:
            size = max(len(data) + 1, BLOCK_BYTES + 1)
            _powers = np.full(size, _ODD)
            _inverses = np.full(size, np.uint64(pow(int(_ODD), -1, 2**64)))
            _powers[0] = _inverses[0] = 1
            np.multiply.accumulate(_powers, out=_powers)
            np.multiply.accumulate(_inverses, out=_inverses)
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * _powers[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))

    def whole(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like `spans`, for words or lines, which don't overlap.

        Sums of powers may agree for long texts of a regular pattern, so those get a digest.
        """
        hashes = self.spans(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_SPAN):
            digest = hashlib.blake2b(self.data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes

    def every(self, length: int) -> np.ndarray:
        """The hash of `spans` for every span of this length, by its start."""
        with np.errstate(over="ignore"):
            hashes = self.sums[length:] - self.sums[:-length]
            hashes *= _inverses[: len(hashes)]
            hashes += np.uint64(length)
            return mix(hashes)


def shingles(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every run of `n` words within one row."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            total = (total + hashes[k : k + count]) * _ODD
    first = np.flatnonzero(rows[:count] == rows[n - 1 : n - 1 + count])
    return mix(total[first]), first


def per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row the mask marks."""
    sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of keys equal to an earlier key of the same row, and of keys with any equal key there."""
    with np.errstate(over="ignore"):
        keys = mix(keys + rows.astype(np.uint64) * _ODD)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared
