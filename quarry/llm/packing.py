"""Packing tokenized documents into fixed-size training sequences.

Documents are cut only where they exceed a sequence.  How the pieces share
sequences depends on nothing but how many pieces there are of each length, a
table of at most one row per possible length.  From it the driver plans
patterns such as "2,900 + 1,000 + 196 tokens, 58 times": a pattern is opened by
the longest piece left, filled with the longest that fit, and closed by one,
two or three pieces that fill its gap exactly, as long as enough of them are
available; what has no exact complement is placed by best fit.  Every piece
then looks up its place by its length and its number among pieces of that
length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import numbered, unused
from quarry.session import materialize, read_table

LATIN = re.compile("[!-~À-ÖØ-öø-įı-ž]+")
PRETOKENS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+")
SHOWN_AS_THEMSELVES = {*range(33, 127), *range(161, 173), *range(174, 256)}
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 13, 32]] = True
#: Letters and signs that never share a token when they meet.  Apostrophes open
#: endings such as 's, and angle brackets and bars enclose special tokens.
IS_LETTER, IS_SIGN = np.zeros((2, 256), bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
IS_SIGN[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = True
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(sorted({*range(256)} - SHOWN_AS_THEMSELVES))}


class WordTokenizer:
    """Token ids of texts by a lower-casing byte-level BPE tokenizer that drops
    white space, with the ids of words seen before kept at hand.

    Words of Latin letters, digits and ASCII signs go straight to the merges of
    the tokenizer, all others through the whole of it.  The memory is a cache: at
    about `words` entries it starts anew and keeps those that are still in use.
    It changes no result.
    """

    def __init__(self, definition: str, words: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.words = Tokenizer.from_str(definition), words
        self.merges = Tokenizer.from_str(definition)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Add `words`, of which none is known yet."""
        split = {}
        for w in words:
            if w.isascii() and w.isalpha():
                split[w] = [w.lower()]
            elif "<|" in w or not LATIN.fullmatch(w):
                self.known[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                parts = PRETOKENS.findall(w.lower())
                split[w] = parts if w.isascii() else [
                    p.encode().decode("latin-1").translate(BYTE_LETTERS) for p in parts]
        new = list({p for parts in split.values() for p in parts}.difference(self.parts))
        tokens = self.merges.encode(" ".join(new), add_special_tokens=False)
        ids = np.array(tokens.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(np.array(tokens.word_ids), np.arange(len(new)), "right")).tolist()
        self.parts.update((p, ids[a:b]) for p, a, b in zip(new, [0, *ends], ends))
        known = self.parts.__getitem__
        for w, parts in split.items():
            self.known[w] = known(parts[0]) if len(parts) == 1 else b"".join(map(known, parts))

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the UTF-8 texts ``data[bounds[i]:bounds[i + 1]]`` one
        after the other, and where each text's ids start and end."""
        inside, letter, sign = ~IS_SPACE[data], IS_LETTER[data], IS_SIGN[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
        first = bounds[:-1][np.diff(bounds) > 0]
        opens[first] = inside[first]
        places = np.flatnonzero(opens)
        body = data[inside]
        offsets = np.append(np.flatnonzero(opens[inside]), len(body))
        words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(body))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.words:
            self.known, self.earlier = {}, self.known
            self.parts.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn([w for w in new if w not in self.earlier])
        found = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        at = np.repeat(starts[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), "<u4")[at], ends[np.searchsorted(places, bounds)]


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(text: str | Column, definition: str, capacity: int, end_id: int, with_ids: bool = False) -> Column:
    """Array of the pieces of a text: its token ids and `end_id`, cut every
    `capacity` tokens, as structs (piece, start, length, ids_crc32[, ids]).

    `definition` is the JSON text of a tokenizer.  A null text is empty: one
    piece that holds only `end_id`.
    """
    key = zlib.crc32(definition.encode())

    def cut(texts: pa.Array) -> pa.Array:
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition)
        counts, rows = [], []
        for _, data, bounds in bytetext.blocks(texts, 1 << 22):
            ids, ends = _tokenizers[key].ids(data, bounds)
            for first, last in zip(ends[:-1].tolist(), ends[1:].tolist()):
                whole = np.append(ids[first:last], np.uint32(end_id))
                counts.append(-(-len(whole) // capacity))
                for k in range(counts[-1]):
                    part = whole[k * capacity:(k + 1) * capacity]
                    rows.append((k, k * capacity, len(part), zlib.crc32(part), part if with_ids else None))
        piece, start, length, crc, ids = zip(*rows) if rows else ([],) * 5
        arrays = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
        names = ["piece", "start", "length", "ids_crc32"]
        if with_ids:
            flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(np.cumsum([0, *length]).astype(np.int32), flat))
            names.append("ids")
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()),
                                        pa.StructArray.from_arrays(arrays, names))

    fields = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return F.arrow_udf(cut, f"array<struct<{fields}>>").asNondeterministic()(text)


def _complement(gap: int, left: np.ndarray, used: Counter) -> list[int] | None:
    """One, two or three available lengths that add up to `gap`, long ones first."""
    free = left[:gap + 1].copy()
    for length, n in used.items():
        if length <= gap:
            free[length] -= n
    there = free > 0
    if there[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        both = there[1:total] & there[total - 1:0:-1]
        if total % 2 == 0 and free[total // 2] < 2:
            both[total // 2 - 1] = False
        found = np.flatnonzero(both)
        return [int(found[-1]) + 1, total - int(found[-1]) - 1] if len(found) else None

    if two := pair(gap):
        return two
    for first in np.flatnonzero(there)[::-1]:
        first = int(first)
        if 3 * first < gap:
            break
        there[first] = free[first] > 1
        free[first] -= 1
        two = pair(gap - first) if gap - first > 1 else None
        free[first] += 1
        there[first] = True
        if two:
            return [first, *two]
    return None


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths, times) of sequences that hold `counts` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] += n
    patterns = []
    while left.any():
        lengths = [int(np.flatnonzero(left)[-1])]
        used, gap = Counter(lengths), capacity - lengths[0]
        while gap:
            if more := _complement(gap, left, used):
                lengths += more
                used.update(more)
                break
            fitting = left[:gap + 1].copy()
            for length, n in used.items():
                if length <= gap:
                    fitting[length] -= n
            fitting = np.flatnonzero(fitting > 0)
            if not len(fitting):
                break
            lengths.append(int(fitting[-1]))
            used[lengths[-1]] += 1
            gap -= lengths[-1]
        times = int(min(left[length] // n for length, n in used.items()))
        for length, n in used.items():
            left[length] -= n * times
        patterns.append((lengths, times))
    return patterns


def pack(pieces: DataFrame, capacity: int, order: list[str], length: str = "length") -> DataFrame:
    """`pieces` with sequence_id and offset: pieces in as few sequences of
    `capacity` tokens as the plan finds, side by side without gaps.

    Every length must lie between 1 and `capacity`.  `order` names columns that
    tell pieces apart; equal rows are placed one by one in any order.  `pieces`
    is read twice, so it should be a stored table.  No pieces give no rows.
    """
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}
    taken: Counter = Counter()
    slots, sequence = [], 0
    for lengths, times in plan_patterns(counts, capacity):
        at = 0
        for n in lengths:
            slots.append((n, taken[n], sequence, at))
            taken[n] += times
            at += n
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    lengths, firsts = slots[:, 0], slots[:, 1]
    begin = np.searchsorted(lengths, np.arange(capacity + 2))

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            rows = length == n
            at[rows] = begin[n] + np.searchsorted(firsts[begin[n]:begin[n + 1]], number[rows], "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(slots[at, 2] + number - firsts[at]), pa.array(slots[at, 3])], ["sequence_id", "offset"])

    number, spot = unused(pieces, "number"), unused(pieces, "spot")
    udf = F.arrow_udf(place, "struct<sequence_id: long, offset: long>").asNondeterministic()
    return (numbered(pieces, [length], order, number).withColumn(spot, udf(length, F.col(number).cast("long")))
            .select(*pieces.columns, f"{spot}.sequence_id", f"{spot}.offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """All `docs` (doc_id, text) tokenized and packed: one row per piece.

    A null text is packed as an empty one, a null doc_id is kept, and repeated
    rows are packed each.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    pieces = docs.select("doc_id", F.explode(token_pieces("text", definition, capacity, end_id)).alias("p"))
    return pack(materialize(pieces.select("doc_id", "p.*"), "pieces"), capacity, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens, by the tokenizer in TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), file)
