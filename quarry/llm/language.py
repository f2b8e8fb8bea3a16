"""Language identification by cross-parsing.

For each language a suffix automaton is built from a bounded sample of labelled
text; it recognises every substring of that sample.  A document is parsed
against each automaton: a phrase is the longest run of its text that the
sample contains, and the next phrase starts where it ends.  Text in the
sample's language parses into few long phrases, so the language with the fewest
phrases per character, weighed by the size of its sample, wins.  A few more
labelled texts show how many phrases are usual in each language; text that needs
far more than its best language usually does is in none of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import unused
from quarry.session import read_table

PIECE = 512
SPACE = 0
# Every text is judged as if it had this many more bytes of ordinary text.
ORDINARY = 100


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Automata of several languages in one table of (state, symbol) steps.

    A step holds twice the next row of the table, plus 1 if a phrase ended.
    `usual` holds the phrases per byte of ordinary text in each language, taken from
    `others`, texts that are not in the samples; it is infinite without such texts.
    """

    def __init__(self, samples: dict[str, bytes], others: dict[str, list[bytes]] | None = None):
        self.languages = sorted(samples)
        seen = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
        letters = [b for b in seen if b >= 128 or chr(b).isalpha()]
        self.symbol = np.full(256, len(letters) + 1, np.int32)
        self.symbol[:128] = [len(letters) + 1 if chr(b).isalpha() else SPACE for b in range(128)]
        self.symbol[letters] = np.arange(1, len(letters) + 1)
        width = len(letters) + 2
        tables, self.roots, self.weights, base = [], [], [], 0
        for name in self.languages:
            symbols = self._symbols(np.frombuffer(samples[name], np.uint8))
            moves = _suffix_automaton(symbols.tolist())
            root = moves[0]
            restart = np.array([2 * (base + root.get(c, 0) * width) + 1 for c in range(width)], np.int64)
            table = np.tile(restart, (len(moves), 1))
            for state, row in enumerate(moves):
                if row:
                    table[state, list(row)] = [2 * (base + s * width) for s in row.values()]
            tables.append(table.ravel())
            self.roots.append(base)
            self.weights.append(np.log2(max(2, len(symbols))))
            base += table.size
        self.steps = np.concatenate([*tables, np.zeros(0)]).astype(np.int32)
        self.usual = np.full(len(self.languages), np.inf)
        for i, name in enumerate(self.languages):
            texts = [t for t in (others or {}).get(name, []) if t]
            if texts:
                bounds = np.cumsum([0, *map(len, texts)])
                found = self.phrases(np.frombuffer(b"".join(texts), np.uint8), bounds)[:, i]
                self.usual[i] = np.median(found / np.diff(bounds))

    def _symbols(self, data: np.ndarray) -> np.ndarray:
        """Symbols with every run of non-letters made a single space."""
        symbols = self.symbol[data]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != SPACE) | (symbols[:-1] != SPACE)
        return symbols[keep]

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        symbols = self.symbol[data]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != SPACE) | (symbols[:-1] != SPACE)
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        symbols = np.append(symbols[keep], np.zeros(PIECE, np.int32))
        pieces = -(-np.diff(bounds) // PIECE)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[owner] + nth * PIECE
        sizes = np.minimum(bounds[owner + 1] - starts, PIECE)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        running = np.searchsorted(-sizes, -np.arange(PIECE), "left")
        at = np.repeat(np.array(self.roots, np.int32)[:, None], len(starts), 1)
        counts = np.ones(at.shape, np.int32)
        for step in range(PIECE):
            n = running[step]
            if not n:
                break
            moved = self.steps[at[:, :n] + symbols[starts[:n] + step]]
            counts[:, :n] += moved & 1
            at[:, :n] = moved >> 1
        return np.stack([np.bincount(owner[order], c, len(pieces)) for c in counts], 1)


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                  sample_texts: int = 40, sample_chars: int = 1_000, other_texts: int = 20) -> CrossParser:
    """A parser for every non-null value of `language` in `docs`.

    Each language learns from at most `sample_texts` texts, chosen by a hash of the
    key, and from at most `sample_chars` characters of each, which lie anywhere in
    the text; `other_texts` more show what is usual.  Repeated rows may be chosen
    more than once.  Languages whose texts are all null or empty are not learned.
    """
    pick = Window.partitionBy("language").orderBy(F.xxhash64("k"), "body")
    start = F.pmod(F.xxhash64("k", F.lit(1)), F.greatest(F.length("body") - sample_chars, F.lit(0)) + 1) + 1
    rows = (docs.select(F.col(language).alias("language"), F.col(key).alias("k"), F.col(text).alias("body"))
            .where(F.col("language").isNotNull() & (F.length("body") > 0))
            .withColumn("body", F.substring("body", start.cast("int"), F.lit(sample_chars)))
            .withColumn("n", F.row_number().over(pick)).where(F.col("n") <= sample_texts + other_texts)
            .select("language", "n", F.lower("body").alias("body")).collect())
    samples: dict[str, bytes] = {}
    others: dict[str, list[bytes]] = {}
    for r in sorted(rows):
        if r["n"] <= sample_texts:
            samples[r["language"]] = samples.get(r["language"], b"") + b" " + r["body"].encode()
        else:
            others.setdefault(r["language"], []).append(r["body"].encode())
    return CrossParser(samples, others)


def predicted_language(text: str | Column, parser: CrossParser) -> Column:
    """Struct (lang, score, strangeness) for a whole text.

    A text that is null or has no letter is `und` with score 0, as is every
    text if no language was learned.  The score is 1 minus the ratio of the best
    cost to the next one, 1 with a single language; ties go to the first in
    alphabetical order.  The strangeness is the number of phrases compared with
    ordinary text in that language, which is about 1; a short text stays near it.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(parser)
    names = pa.array([*parser.languages, "und"])

    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        parser = shared.value
        if not parser.languages:
            best, score, strange = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
        else:
            counts, sizes = [np.zeros((0, len(names) - 1))], [np.zeros(0)]
            for _, data, bounds in bytetext.blocks(texts, 1 << 21):
                counts.append(parser.phrases(data, bounds))
                sizes.append(np.diff(bounds))
            counts, sizes = np.concatenate(counts), np.concatenate(sizes)
            costs = counts * parser.weights
            best = costs.argmin(1)
            expected = parser.usual[best] * (sizes + ORDINARY)
            strange = counts[np.arange(len(best)), best] / expected + ORDINARY / (sizes + ORDINARY)
            first, second = (np.sort(costs, 1)[:, :2].T if len(names) > 2 else (costs[:, 0], np.full(len(costs), np.inf)))
            score = 1 - first / np.maximum(second, 1e-9)
        some = lettered.to_numpy(zero_copy_only=False).astype(bool)
        return pa.StructArray.from_arrays([names.take(pa.array(np.where(some, best, len(names) - 1))), pa.array(
            np.where(some, np.clip(score, 0, 1), 0.0)), pa.array(strange)], ["lang", "score", "strangeness"])

    body = F.col(text) if isinstance(text, str) else text
    lettered = F.coalesce(body.rlike(r"\p{L}"), F.lit(False))
    return F.arrow_udf(predict, "struct<lang: string, score: double, strangeness: double>").asNondeterministic()(F.lower(body), lettered)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_known_language(docs: DataFrame, strangest: float = 2.0) -> DataFrame:
    """The rows of `docs`, with their columns, that are text in a learned language.

    Dropped are null texts, texts without a letter, and those that need more than
    `strangest` times the phrases that are usual in their best language: text in
    other languages, or in none.  Repeated rows are judged alike."""
    name = unused(docs, "language_guess")
    guess = F.col(name)
    known = (guess["lang"] != "und") & (guess["strangeness"] <= strangest)
    return docs.withColumn(name, predicted_language("text", fit_languages(docs))).where(known).select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by key;
    `held_out` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    guess = predicted_language("text", fit_languages(docs.where(~_held_out())))
    return (docs.select("doc_id", _held_out().alias("held_out"), guess.alias("guess"))
            .select("doc_id", "held_out", F.col("guess")["lang"].alias("lang_pred"), F.col("guess")["score"].alias("score")))
