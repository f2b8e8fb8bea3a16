"""SentencePiece BPE encoding and decoding by suffix-array matching.

The distinct words of a batch are laid end to end and their suffixes sorted.  A
binary search in that order finds all occurrences of each vocabulary piece at
once.  The occurrences are edges from their first to their last character;
sorted by position, they are relaxed: in every word, the edge with the best
score that spans exactly two neighbouring tokens joins them, until none is left.
This gives the ids that the model's own merge order gives.  Characters that no
piece covers become their UTF-8 bytes.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.session import read_table

SPACE = "▁"


class PieceCoder:
    """Encoder and decoder for a BPE model with byte fallback and no text normalization.

    Ids of words seen before are kept in a cache of about `words` entries.
    """

    def __init__(self, model: bytes, words: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        self.words, self.known = words, {}
        all_ids = range(sp.vocab_size())
        names = [sp.id_to_piece(i) for i in all_ids]
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in all_ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.bytes_of = [b"" if sp.is_control(i) else names[i].encode() for i in all_ids]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.longest = max(len(names[i]) for i in plain)
        self.code = np.zeros(0x110000, np.int32)
        letters = sorted({c for i in plain for c in names[i]})
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(len(letters) + 1, -1, np.int64)
        for i in plain:
            if len(names[i]) == 1:
                self.single[self.code[ord(names[i])]] = i
        joined = [i for i in plain if len(names[i]) > 1]
        self.piece = np.array(joined)
        self.length = np.array([len(names[i]) for i in joined])
        self.rank = np.argsort(np.argsort([-sp.get_score(i) for i in joined], kind="stable"))
        digits = [self._digits(self.code[[ord(c) for c in names[i]]]).tobytes() for i in joined]
        self.low, self.high = (np.array([d.ljust(2 * self.longest, end) for d in digits]) for end in (b"\0", b"\xff"))

    @staticmethod
    def _digits(codes: np.ndarray) -> np.ndarray:
        """Two non-zero bytes a character, in the order of the codes."""
        return np.stack([1 + codes // 250, 1 + codes % 250], -1).astype(np.uint8)

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece number) of all occurrences of pieces, by start."""
        wide = self._digits(np.append(codes, np.zeros(self.longest, np.int32))).ravel()
        suffixes = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(wide, 2 * self.longest)[:2 * len(codes):2])
        suffixes = suffixes.view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        first, last = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, "right")
        count = last - first
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        by_place = np.argsort(start, kind="stable")
        return start[by_place], piece[by_place]

    def _learn(self, words: list[str]) -> None:
        text = "\0".join(words) + "\0"
        codes = self.code[np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begin = np.cumsum(sizes) - sizes
        start, piece = self._edges(codes)
        word = np.searchsorted(begin, start, "right") - 1
        end, rank = start + self.length[piece], self.rank[piece]
        token = self.single[codes]
        until = np.append(np.arange(1, len(codes) + 1), len(codes) + 1)
        until[len(codes)] = len(codes)
        while len(start):
            joins = np.flatnonzero(until[until[start]] == end)
            if not len(joins):
                break
            best = joins[np.lexsort((rank[joins], word[joins]))]
            best = best[np.append(True, word[best][1:] != word[best][:-1])]
            middle = until[start[best]]
            until[start[best]] = end[best]
            token[start[best]] = self.piece[piece[best]]
            until[middle] = -1
            left = (until[start] > 0) & (until[start] < end) & (until[np.minimum(end, len(codes))] > 0)
            start, end, piece, rank, word = start[left], end[left], piece[left], rank[left], word[left]
        kept = until[:len(codes)] > 0
        kept[begin + sizes - 1] = False
        places = np.flatnonzero(kept)
        ids, bounds = token[places], np.searchsorted(places, np.append(begin, len(codes)))
        odd = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(ids < 0)])[bounds]))
        flat = ids.astype("<u4").tobytes()
        self.known.update((w, flat[4 * a:4 * b]) for w, a, b in zip(words, bounds[:-1].tolist(), bounds[1:].tolist()))
        for w in odd.tolist():
            out: list[int] = []
            for place, i in zip(places[bounds[w]:bounds[w + 1]].tolist(), ids[bounds[w]:bounds[w + 1]].tolist()):
                out += [i] if i >= 0 else [self.byte_ids[b] for b in text[place].encode()]
            self.known[words[w]] = np.array(out, "<u4").tobytes()

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """For each UTF-8 text ``data[bounds[i]:bounds[i + 1]]`` its ids as
        little-endian unsigned 32-bit integers."""
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 32)
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        blank = data == 32
        opens = blank.copy()
        opens[1:] &= ~blank[:-1]
        opens[bounds[:-1][filled]] = True
        offsets = np.append(np.flatnonzero(opens), len(data))
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.words:
            self.known.clear()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        found = [self.known[w] for w in distinct]
        codes = coded.indices.to_numpy().tolist()
        cuts = np.searchsorted(offsets[:-1], bounds).tolist()
        return [b"".join([found[c] for c in codes[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of `ids`; bytes that form no character become U+FFFD."""
        parts = map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(parts).decode(errors="replace").replace(SPACE, " ")[1:]


_coders: dict[int, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    key = zlib.crc32(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def encoded(text: str | Column, model: bytes) -> Column:
    """The token ids (array of int) of a whole text; a null text has none."""

    def encode(texts: pa.Array) -> pa.Array:
        ids = [i for _, data, bounds in bytetext.blocks(texts, 1 << 22) for i in _coder(model).encode(data, bounds)]
        sizes = np.cumsum([0, *(len(i) // 4 for i in ids)])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decoded(ids: str | Column, model: bytes) -> Column:
    """The text of an array of token ids; null ids count as none."""

    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([_coder(model).decode(np.array(i.as_py() or [], "<u4").tobytes()) for i in lists], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids, ids_crc32, same_text) of every row of `docs`.

    `same_text` says whether decoding gives the text back; only a text that
    holds the sign U+2581 itself, which stands for a space, does not.  A null
    text counts as empty.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def code(texts: pa.Array) -> pa.Array:
        coder, rows = _coder(model), []
        for row, data, bounds in bytetext.blocks(texts, 1 << 22):
            for at, ids in enumerate(coder.encode(data, bounds), row):
                rows.append((ids, zlib.crc32(ids), coder.decode(ids) == (texts[at].as_py() or "")))
        ids, crc, same = zip(*rows) if rows else ((), (), ())
        sizes = np.cumsum([0, *(len(i) // 4 for i in ids)])
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(crc, pa.int64()), pa.array(same, pa.bool_())],
                                          ["ids", "ids_crc32", "same_text"])

    udf = F.arrow_udf(code, "struct<ids: array<int>, ids_crc32: long, same_text: boolean>").asNondeterministic()
    return docs.select("doc_id", udf("text").alias("c")).select(
        "doc_id", F.size("c.ids").cast("long").alias("n_tokens"), "c.ids", "c.ids_crc32", "c.same_text")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, by the model in TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents"), file)
