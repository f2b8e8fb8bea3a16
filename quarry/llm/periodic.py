"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which words `period` apart are equal and that no
neighbouring word extends.  It ends in a square, two equal halves of `period`
words, whose next word breaks the pattern.  Such squares show in an enhanced
suffix array: both halves start suffixes that share exactly `period` words, so
they lie in different children of an LCP interval of that depth.  For every
interval only the suffixes of the smaller child look up the rank of the suffix
`depth` words before and behind them.  Squares are then rotated to the left as
far as the words allow, which merges all squares of a run into one.

Only words that lie in a repeated window of their text can belong to a run of
the lengths looked for, so only those enter the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm import bytetext

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Every word of a run lies in a window of so many words that the run holds twice.
WINDOW = 5
LOOKUPS = 1 << 22


class SuffixRanks:
    """Suffix array of `symbols`, whose last one occurs nowhere else.

    ``by_length[k]`` numbers the stretches of ``2**k`` symbols by their order;
    in its last entry all are different, which makes it the rank of each suffix.
    """

    def __init__(self, symbols: np.ndarray):
        self.by_length = [np.unique(symbols, return_inverse=True)[1]]
        step, n = 1, len(symbols)
        while self.by_length[-1].max() + 1 < n:
            ranks = self.by_length[-1]
            pair = ranks * (n + 1)
            pair[:n - step] += ranks[step:] + 1
            self.by_length.append(np.unique(pair, return_inverse=True)[1])
            step *= 2
        self.rank = self.by_length[-1]
        self.order = np.empty(n, np.int64)
        self.order[self.rank] = np.arange(n)

    def common_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from `a` and `b` on are equal."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.by_length) - 1)):
            same += (self.by_length[k][a + same] == self.by_length[k][b + same]) << k
        return same

    def common_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before `a` and `b`, of which a is the smaller, are equal."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.by_length) - 1)):
            left, right = a - same - (1 << k), b - same - (1 << k)
            ranks = self.by_length[k]
            same += ((left >= 0) & (ranks[np.maximum(left, 0)] == ranks[right])) << k
        return same


def _children(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, where the two parts that
    it divides begin and end.  `depth` holds the common length at each border,
    and 0 at both ends."""
    begin, end = [0] * len(depth), [0] * len(depth)
    waiting: list[int] = []
    depths = depth.tolist()
    for border, d in enumerate(depths):
        while waiting and depths[waiting[-1]] > d:
            end[waiting.pop()] = border
        begin[border] = waiting[-1] if waiting else 0
        waiting.append(border)
    return np.array(begin), np.array(end)


def _squares(suffixes: SuffixRanks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of all squares that the next symbol ends, in parts."""
    order, rank, n = suffixes.order, suffixes.rank, len(suffixes.order)
    depth = np.zeros(n + 1, np.int64)
    depth[1:n] = suffixes.common_ahead(order[:-1], order[1:])
    begin, end = _children(depth)
    border = np.flatnonzero(depth)
    left_is_smaller = border - begin[border] <= end[border] - border
    small = np.where(left_is_smaller, begin[border], border)
    size = np.where(left_is_smaller, border - begin[border], end[border] - border)
    other = np.where(left_is_smaller, border, begin[border])
    other_end = np.where(left_is_smaller, end[border], border)
    lookups, at = np.cumsum(size), 0
    while at < len(border):
        until = max(at + 1, int(np.searchsorted(lookups, lookups[at] + LOOKUPS)))
        part = np.repeat(np.arange(at, until), size[at:until])
        inside = np.arange(len(part)) - np.repeat(np.cumsum(size[at:until]) - size[at:until], size[at:until])
        suffix, d = order[small[part] + inside], depth[border[part]]
        for start, half in ((suffix, suffix + d), (suffix - d, suffix - d)):
            real = np.flatnonzero((half >= 0) & (half < n))
            found = rank[half[real]]
            real = real[(found >= other[part[real]]) & (found < other_end[part[real]])]
            yield start[real], d[real]
        at = until


def _runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period."""
    suffixes, found = SuffixRanks(symbols), []
    for start, period in _squares(suffixes):
        length = 2 * period + suffixes.common_behind(start, start + period)
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start + 2 * period - length, length, period])[:, long])
    start, length, period = np.concatenate([*found, np.zeros((3, 0), np.int64)], 1)
    # A run also has squares of several periods; the smallest period is its own.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    own = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[own], length[own], period[own]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def word_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, period) of all runs in many texts, whose words have
    the given `hashes`; text i begins with word ``first[i]``."""
    none = (np.zeros(0, np.int64),) * 3
    owner = bytetext.text_of_items(first)
    hashes = hashes ^ bytetext.mixed(owner.astype(np.uint64) + np.uint64(1))
    windows, places = bytetext.word_windows(hashes, first, WINDOW)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    repeated = places[order[np.append(same, False) | np.append(False, same)]] if len(order) else places
    if not len(repeated):
        return none
    steps = np.bincount(repeated, minlength=len(hashes) + WINDOW) - np.bincount(repeated + WINDOW, minlength=len(hashes) + WINDOW)
    word = np.flatnonzero(np.cumsum(steps)[:len(hashes)])
    stretch = np.cumsum((np.diff(word, prepend=word[0]) > 1) | (np.diff(owner[word], prepend=owner[word[0]]) > 0))
    # Every stretch is followed by a symbol of its own, so that none reaches into the next.
    place = np.arange(len(word)) + stretch
    kinds, symbol = np.unique(hashes[word], return_inverse=True)
    symbols = np.full(place[-1] + 2, -1)
    symbols[place] = symbol
    gaps = np.flatnonzero(symbols < 0)
    symbols[gaps] = len(kinds) + np.arange(len(gaps))
    start, length, period = _runs(symbols)
    return word[np.searchsorted(place, start)], length, period


def _kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each text its `kept` words, joined by single spaces."""
    words = np.flatnonzero(kept)
    bounds = np.searchsorted(words, first)
    size = ends[words] - starts[words] + 1
    size[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
    out = np.concatenate([[0], np.cumsum(size)])
    body = np.append(data, np.uint8(32))[np.repeat(starts[words] - out[:-1], size) + np.arange(out[-1])]
    spaces = out[1:] - 1
    body[spaces[size > ends[words] - starts[words]]] = 32
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(out[bounds]), pa.py_buffer(body)).cast(pa.string())


def collapse_runs(text: str | Column) -> Column:
    """The runs of a text and the text without their repeats, as a struct
    (runs: array of (start, length, period), collapsed).

    Runs have six words and four periods at least; `start` counts words from 0,
    and runs are sorted by start and period.  `collapsed` keeps all words that
    no run holds behind its first period, joined by single spaces.  Words are
    runs of characters other than ASCII white space.  A null or empty text has no
    runs and collapses to an empty one.
    """

    def collapse(texts: pa.Array) -> pa.Array:
        counts, runs, bodies = [], [], []
        for _, data, bounds in bytetext.blocks(texts, 1 << 20):
            starts, ends, first = bytetext.words(data, bounds)
            start, length, period = word_runs(bytetext.SpanHashes(data).of(starts, ends), first)
            dropped = np.bincount(start + period, minlength=len(starts) + 1) - np.bincount(start + length, minlength=len(starts) + 1)
            bodies.append(_kept_text(data, starts, ends, first, np.cumsum(dropped)[:-1] == 0))
            text = np.searchsorted(first, start, "right") - 1
            counts.append(np.bincount(text, minlength=len(first) - 1))
            runs.append(np.stack([start - first[text], length, period]))
        fields = np.concatenate([*runs, np.zeros((3, 0), np.int64)], 1)
        items = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate([*counts, []]))]), pa.int32()), items)
        return pa.StructArray.from_arrays([lists, pa.concat_arrays([*bodies, pa.array([], pa.string())])], ["runs", "collapsed"])

    kind = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
    return F.arrow_udf(collapse, kind).asNondeterministic()(text)


def strongest_run(runs: str | Column) -> Column:
    """The run that repeats most often (start, length, period), the first of
    equals; null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), best["length"].alias("length"),
                                             best["period"].alias("period")))
