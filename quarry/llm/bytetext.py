"""Vectorised reading of the UTF-8 bytes of a column of texts.

Arrow keeps the texts of a batch as one run of bytes plus offsets.  The
functions here find words and hash spans of that run with numpy, for many
documents at once.  Words are maximal runs of bytes other than white space
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit values: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def blocks(texts: pa.Array, block_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, bytes, bounds); text i of a run is
    ``bytes[bounds[i]:bounds[i + 1]]``.  A run holds about `block_bytes`, or a
    single longer text.  A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        bounds = offsets[row:end + 1]
        yield row, data[bounds[0]:bounds[-1]], bounds - bounds[0]
        row = end


class SpanHashes:
    """Hashes of any spans of `data` from one pass of running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(SpanHashes.powers) <= n:
            for name, base in (("powers", ODD), ("inverses", ODD_INVERSE)):
                steps = np.full(max(n + 1, 1 << 18), base)
                steps[0] = 1
                setattr(SpanHashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * SpanHashes.powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * SpanHashes.inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every span of `length` bytes, by start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * SpanHashes.inverses[:n])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the spans of all words, and for each text the
    number of words before it (one entry more than texts)."""
    inside = IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def text_of_items(first: np.ndarray) -> np.ndarray:
    """For each item, the number of its text; `first` as from :func:`words`."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def word_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions of the first word) of every window of `size` words
    that lies in one text."""
    n = max(0, len(hashes) - size + 1)
    owner = text_of_items(first)
    whole = np.flatnonzero(owner[:n] == owner[size - 1:]) if n else np.zeros(0, np.int64)
    out = np.zeros(len(whole), np.uint64)
    for k in range(size):
        out = (out + hashes[whole + k]) * ODD
        out ^= out >> np.uint64(29)
    return mixed(out), whole
