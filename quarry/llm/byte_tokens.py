"""Byte-level BPE encoding and decoding.

A text is first split into pieces by a pattern, then the bytes of each piece are
joined by the ranks of a vocabulary.  Long texts are split in parallel: they are
cut anywhere into chunks that overlap, each chunk is split and encoded on its
own, and neighbours are stitched where their pieces start to end at the same
places.  From there on both agree, since the pattern only looks ahead.  Decoding
puts the bytes of all tokens together.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.session import read_table

#: The split pattern that belongs to the vocabulary file byte_bpe_50k.tiktoken.
WORDS_NUMBERS_SIGNS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that the pattern may look at behind the end of a piece.
LOOKAHEAD = 2
LONG_PIECE = 64


class ByteCoder:
    """Encoder and decoder for a file of base64 tokens and their ranks.

    Ids of short words and pieces seen before are kept in caches of about
    `words` entries.
    """

    def __init__(self, ranks: bytes, pattern: str, words: int = 100_000):
        self.pattern, self.words = regex.compile(pattern), words
        self.rank = {base64.b64decode(token): int(n) for token, n in map(bytes.split, ranks.splitlines())}
        self.bytes_of = dict(zip(self.rank.values(), self.rank))
        self.none = max(self.bytes_of) + 1
        self.single = np.array([self.rank[bytes([b])] for b in range(256)])
        joins = sorted((self.rank[t[:k]] * self.none + self.rank[t[k:]], n) for t, n in self.rank.items()
                       for k in range(1, len(t)) if t[:k] in self.rank and t[k:] in self.rank)
        self.pairs, self.joined_id = np.array([*joins, (1 << 62, self.none)]).T.copy()
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _pair_ids(self, token: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The token that those at `at` and behind form together, `none` if there is none."""
        after = np.minimum(at + 1, len(token) - 1)
        pair = token[at] * self.none + token[after]
        found = np.searchsorted(self.pairs, pair)
        real = (self.pairs[found] == pair) & (owner[at] == owner[after]) & (after > at)
        return np.where(real, self.joined_id[found], self.none)

    def _join(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of `pieces`, side by side: in each, the neighbours that form the
        token of least rank are joined, leftmost first, until no two form one."""
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        pair = self._pair_ids(token, owner, np.arange(len(token)))
        done = []
        while len(token):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(pair, first), np.diff(first, append=len(owner)))
            ready = least == self.none
            done.append((owner[ready], token[ready]))
            token, owner, pair, least = (x[~ready] for x in (token, owner, pair, least))
            at = np.flatnonzero(pair == least)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            token[at] = pair[at]
            kept = np.ones(len(token), bool)
            kept[at + 1] = False
            token, owner, pair = token[kept], owner[kept], pair[kept]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            pair[changed] = self._pair_ids(token, owner, changed)
        owner, token = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ids = token[order].astype("<u4").tobytes()
        ends = (4 * np.searchsorted(owner[order], np.arange(len(pieces) + 1))).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _join_long(self, piece: bytes) -> bytes:
        """The same for one piece of any length, in little more than linear time."""
        rank = self.rank.get
        end = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        queue = [(n, at, at + 2) for at in range(len(piece) - 1) if (n := rank(piece[at:at + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, at, until = heapq.heappop(queue)
            middle = end[at]
            if not middle or middle == len(piece) or end[middle] != until:
                continue
            end[at], end[middle] = until, 0
            if until < len(piece):
                before[until] = at
                if (n := rank(piece[at:end[until]])) is not None:
                    heapq.heappush(queue, (n, at, end[until]))
            if (left := before[at]) >= 0 and (n := rank(piece[left:until])) is not None:
                heapq.heappush(queue, (n, left, until))
        return np.array([self.rank[piece[at:until]] for at, until in enumerate(end) if until], "<u4").tobytes()

    def encoded_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) > self.words:
            known.clear()
        short = []
        for new in set(pieces).difference(known):
            body = new.encode()
            if (whole := self.rank.get(body)) is not None:
                known[new] = whole.to_bytes(4, "little")
            elif len(body) > LONG_PIECE:
                known[new] = self._join_long(body)
            else:
                short.append((new, body))
        if short:
            names, bodies = zip(*short)
            known.update(zip(names, self._join(list(bodies))))
        return list(map(known.__getitem__, pieces))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The ids of each UTF-8 text ``data[bounds[i]:bounds[i + 1]]``.

        The texts are cut before white space that follows a word, where a piece
        always ends, and each different word is encoded once.
        """
        offsets = np.append(word_starts(data, bounds), len(data))
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.known_words
        if len(known) > self.words:
            known.clear()
        if new := [w for w in distinct if w not in known]:
            pieces = list(map(self.pattern.findall, new))
            ids = iter(self.encoded_pieces([p for word in pieces for p in word]))
            known.update((w, b"".join(islice(ids, len(p)))) for w, p in zip(new, pieces))
        found = list(map(known.__getitem__, distinct))
        codes = coded.indices.to_numpy().tolist()
        cuts = np.searchsorted(offsets[:-1], bounds).tolist()
        return [b"".join([found[c] for c in codes[a:b]]) for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts start, and where ASCII white space follows something that is
    surely none.  Characters that share their first bytes with wide white space
    count as possible white space."""
    white = ~bytetext.IS_WORD[data]
    wide = np.zeros(len(data), bool)
    wide[1:] = data[:-1] == 0xC2
    wide[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & np.isin(data[1:-1], (0x80, 0x81, 0x9A))
    starts = white.copy()
    starts[1:] &= ~(white | wide)[:-1]
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(starts)


_coders: dict[int, ByteCoder] = {}


def _coder(ranks: bytes, pattern: str) -> ByteCoder:
    key = zlib.crc32(ranks + pattern.encode())
    if key not in _coders:
        _coders[key] = ByteCoder(ranks, pattern)
    return _coders[key]


def _id_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


CODED = "struct<ids: array<int>, bytes: binary>"


def _with_bytes(coder: ByteCoder, rows: list[bytes]) -> pa.Array:
    """Ids beside the bytes that they decode to."""
    decoded = pa.array([coder.decode(np.frombuffer(ids, "<u4")) for ids in rows], pa.binary())
    return pa.StructArray.from_arrays([_id_lists(rows), decoded], ["ids", "bytes"])


def encoded(text: str | Column, ranks: bytes, pattern: str = WORDS_NUMBERS_SIGNS) -> Column:
    """The token ids of a text and the bytes that they decode to, as a struct
    (ids, bytes); a null text has none."""

    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks, pattern)
        return _with_bytes(coder, [i for _, data, bounds in bytetext.blocks(texts, 1 << 20) for i in coder.encode(data, bounds)])

    return F.arrow_udf(encode, CODED).asNondeterministic()(text)


def decoded(ids: str | Column, ranks: bytes, pattern: str = WORDS_NUMBERS_SIGNS) -> Column:
    """The bytes (binary) that an array of token ids stands for; null ids have none."""

    def decode(lists: pa.Array) -> pa.Array:
        coder = _coder(ranks, pattern)
        return pa.array([coder.decode(i.values.to_numpy()) if i.is_valid else b"" for i in lists], pa.binary())

    return F.arrow_udf(decode, "binary").asNondeterministic()(ids)


def _chunks(size: int, overlap: int):
    """Rows with a text to one row for each chunk of `size` characters, which
    also holds the first `overlap` characters of the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch["text"][row].as_py()
                for number, at in enumerate(range(0, len(text), size)):
                    yield pa.record_batch(
                        [batch["doc_id"][row:row + 1], batch["digest"][row:row + 1], batch["copies"][row:row + 1],
                         pa.array([number], pa.int32()), pa.array([at + size >= len(text)]),
                         pa.array([text[at:at + size + overlap]])],
                        ["doc_id", "digest", "copies", "number", "last", "body"])

    return cut


def _split_chunk(coder: ByteCoder, body: str, last: bool) -> tuple[list[int], list[int], bytes]:
    """(where each piece ends, ids up to there, all ids) of a chunk.  A piece
    whose end the rest of the text could move is left out."""
    pieces = coder.pattern.findall(body)
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    if not last:
        ends = ends[:np.searchsorted(ends, len(body) - LOOKAHEAD, "right")]
    ids = coder.encoded_pieces(pieces[:len(ends)])
    return ends.tolist(), np.cumsum([len(i) // 4 for i in ids], dtype=np.int64).tolist(), b"".join(ids)


def stitched(coder: ByteCoder, chunks: list[dict], size: int) -> bytes:
    """The ids of a text from those of its chunks.

    `at` is always the end of a piece of the whole text.  If it is one of the
    chunk too, the rest of the chunk holds; otherwise single pieces are read
    from the text until it is.
    """
    text, at, out = "".join(c["body"][:size] for c in chunks), 0, []
    for number, chunk in enumerate(chunks):
        ends = number * size + np.array([0, *chunk["ends"]])
        while at < ends[-1]:
            same = int(np.searchsorted(ends, at))
            if ends[same] == at:
                out.append(np.array(chunk["ids"][[0, *chunk["counts"]][same]:], "<u4").tobytes())
                at = int(ends[-1])
            else:
                piece = coder.pattern.match(text, at).group()
                out += coder.encoded_pieces([piece])
                at += len(piece)
    return b"".join(out)


def encode_long_texts(docs: DataFrame, ranks: bytes, pattern: str, size: int, overlap: int) -> DataFrame:
    """(doc_id, ids, bytes) of texts whose chunks are encoded by different tasks.

    Equal rows are encoded once and then repeated."""

    def split(bodies: pa.Array, last: pa.Array) -> pa.Array:
        coder = _coder(ranks, pattern)
        rows = [_split_chunk(coder, b.as_py(), z.as_py()) for b, z in zip(bodies, last)]
        ends, counts, ids = zip(*rows) if rows else ((), (), ())
        whole = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(ends, whole), pa.array(counts, whole), _id_lists(list(ids))],
                                          ["ends", "counts", "ids"])

    def stitch(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks, pattern)
        return _with_bytes(coder, [stitched(coder, chunks.as_py(), size) for chunks in texts])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chunk = F.arrow_udf(split, "struct<ends: array<int>, counts: array<int>, ids: array<int>>").asNondeterministic()
    whole = F.arrow_udf(stitch, CODED).asNondeterministic()
    texts = docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    chunks = (texts.withColumn("digest", F.sha2("text", 256))
              .mapInArrow(_chunks(size, overlap),
                          f"doc_id {kind}, digest string, copies long, number int, last boolean, body string")
              .repartition("digest", "number").withColumn("c", chunk("body", "last")))
    return (chunks.groupBy("doc_id", "digest", "copies")
            .agg(F.sort_array(F.collect_list(F.struct("number", "body", "c.ends", "c.counts", "c.ids"))).alias("chunks"))
            .select("doc_id", whole("chunks").alias("c"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "c.*"))


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = WORDS_NUMBERS_SIGNS, size: int = 1 << 16,
                     overlap: int = 256) -> DataFrame:
    """(doc_id, ids, bytes): the token ids of every row of `docs` and the bytes
    that they decode to.

    Texts of up to `size` characters are encoded where they are read; longer
    ones are cut into chunks of that size and spread over the tasks.  A null
    text has no ids, a null doc_id is kept, repeated rows each give a row, and
    other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    short = docs.where(~is_long).select("doc_id", encoded("text", ranks, pattern).alias("c")).select("doc_id", "c.*")
    return short.unionByName(encode_long_texts(docs.where(is_long), ranks, pattern, size, overlap))


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every document, and of the bytes that they decode
    to, by the vocabulary in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    coded = encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
