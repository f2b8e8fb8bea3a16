"""Full-text matching and ranking over a text column.

A *hit table* has one row per matching document and a ``score``.  A query is
a literal text, scored within each row, or a table of query tokens
``(qid, slot, term, n_slots)``, joined with the documents on the term.

Corpus statistics (document count ``N``, mean length ``avgdl`` and document
frequencies) always cover the whole input table before any filter, so scores
do not depend on partitioning or on later filters.

BM25 (Robertson & Zaragoza, 2009), k1 = 1.2, b = 0.75::

    idf(t)  = ln(1 + (N - df + 0.5) / (df + 0.5))
    sat(f)  = f * (k1 + 1) / (f + k1 * (1 - b + b * dl / avgdl))
    match   = sum over query slots of idf(t) * sat(tf)
    phrase  = (sum over query slots of idf(t)) * sat(phrase_freq)

Phrase proximity: slot i of the query holds its i-th token; an occurrence at
position p has shift p - i.  For each occurrence shift ``hi`` take, per slot,
the greatest shift <= hi; with every slot present ``lo`` is their least.  Each
distinct lo counts once with its smallest hi (minimal windows), and
``phrase_freq`` sums 1 / (1 + hi - lo) over windows with hi - lo <= slop.
This is computed by one ordered fold per (query, document) over the
occurrences of query terms only, never by pairing occurrences.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import auto_edits, literal_tokens, tokens
from quarry.operators.blocks import BLOCK_POSTINGS, Block, Places, best, over_blocks
from quarry.session import materialize

K1 = 1.2
B = 0.75


# ---------------------------------------------------------------- tokens ---

def doc_tokens(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, toks): the analysed token array of every document."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")).select(
        "id", tokens("_text").alias("toks"))


def token_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, pos, term): one row per token occurrence, positions from 0."""
    return (doc_tokens(docs, id_col, text_col)
            .select("id", F.posexplode("toks").alias("pos", "term")))


def term_frequencies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf, dl): one row per document and distinct term, written
    once as Parquet to the shared folder.

    Tokens are exploded and counted per (document, term); a document's tokens
    all sit in one input partition, so the map-side combine already reduces
    them to distinct pairs before the shuffle."""
    dt = doc_tokens(docs, id_col, text_col)
    tf = (dt.select("id", F.size("toks").alias("dl"), F.explode("toks").alias("term"))
          .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl")))
    return materialize(tf, "term-frequencies")


def stats_from_frequencies(tf: DataFrame) -> DataFrame:
    """One row: n_docs and avg_len from rows with the id and length (dl) of their document."""
    per_doc = tf.groupBy("id").agg(F.first("dl").alias("dl"))
    return per_doc.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avg_len"))


def term_stats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term, df, tf_total, n_docs, avg_len) over the whole corpus, from one
    analysis of the text.  Per-term sums are combined map-side, so a term in
    every document does not funnel into one task."""
    tf = term_frequencies(docs, id_col, text_col)
    per_term = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf_total"))
    # The statistics side is a global aggregate: exactly one row.
    return per_term.join(F.broadcast(stats_from_frequencies(tf)), how="inner", on=F.lit(True)) \
        .select("term", "df", "tf_total", "n_docs", "avg_len")


def idf(n_docs: Column, df: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def saturation(f: Column, dl: Column, avg_len: Column, k1: float = K1, b: float = B) -> Column:
    return f * F.lit(k1 + 1) / (f + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * dl / avg_len))


# --------------------------------------------------------------- queries ---

def query_table(queries: DataFrame, qid_col: str, text_col: str) -> DataFrame:
    """Query-token table of a DataFrame of queries (token-less queries drop out)."""
    q = queries.select(F.col(qid_col).alias("qid"), tokens(text_col).alias("qt"))
    return q.select("qid", F.posexplode("qt").alias("slot", "term"),
                    F.size("qt").cast("int").alias("n_slots"))


# --------------------------------------------------------------- ranking ---

class LiteralQuery:
    """One query text, scored row by row.

    A row is a struct (dl, places): the length of the document and the places
    (pos, t) of the query's terms in it, t being the number of the term.  The
    statistics are a struct (n_docs, avg_len, df), with one df for each term.
    """

    def __init__(self, spark: SparkSession, text: str | None):
        toks = literal_tokens(spark, text)
        self.terms = list(dict.fromkeys(toks))
        self.slots = [self.terms.index(t) for t in toks]

    def row(self, toks: Column) -> Column:
        wanted = F.array(*map(F.lit, self.terms)).cast("array<string>")
        numbered = F.transform(toks, lambda t, pos: F.struct(
            pos.alias("pos"), (F.array_position(wanted, t) - 1).cast("int").alias("t")))
        return F.struct(F.size(toks).alias("dl"), F.filter(numbered, lambda x: x["t"] >= 0).alias("places"))

    def statistics(self, row: Column) -> Column:
        """Aggregate of the rows of all documents, matching or not."""
        held = [F.count_if(F.array_contains(row["places"]["t"], t)) for t in range(len(self.terms))]
        return F.struct(F.count_if(row["dl"] > 0).alias("n_docs"), F.avg(F.when(row["dl"] > 0, row["dl"])).alias("avg_len"),
                        F.array(*held).cast("array<long>").alias("df"))

    def held(self, row: Column) -> Column:
        """How many of the query's terms a document holds."""
        return F.size(F.array_distinct(row["places"]["t"]))

    def phrase(self, row: Column, slop: int) -> Column:
        """struct (freq, least) of the windows with every token within `slop`
        moves; `least` is null if there is none."""
        if len(self.slots) < 2:
            n = F.size(row["places"])
            return F.struct(n.cast("double").alias("freq"), F.when(n > 0, 0).alias("least"))
        slots = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(t).alias("t")) for j, t in enumerate(self.slots)])
        shifts = F.transform(row["places"], lambda x: F.transform(
            F.filter(slots, lambda s: s["t"] == x["t"]), lambda s: F.struct((x["pos"] - s["j"]).alias("s"), s["j"].alias("j"))))
        folded = _phrase_fold(F.array_sort(F.flatten(shifts)), F.lit(len(self.slots)), slop)
        return F.when(self.held(row) == len(self.terms), folded)

    def scores(self, row: Column, stats: Column, slop: int | None = None, k1: float = K1, b: float = B) -> Column:
        """struct (match, phrase_freq, least_slop, score, dl, avg_len, sum_idf)."""
        slots = F.array(*map(F.lit, self.slots)).cast("array<int>")
        weight = F.transform(slots, lambda t: F.struct(
            idf(stats["n_docs"], F.get(stats["df"], t)).alias("idf"),
            F.size(F.filter(row["places"], lambda x: x["t"] == t)).alias("tf")))
        zero = F.lit(0.0)
        match = F.aggregate(weight, zero, lambda sum_, w: sum_ + w["idf"] * saturation(w["tf"], row["dl"], stats["avg_len"], k1, b))
        sum_idf = F.aggregate(weight, zero, lambda sum_, w: sum_ + w["idf"])
        found = F.lit(None).cast("struct<freq: double, least: int>") if slop is None else self.phrase(row, slop)
        freq = F.when(found["least"].isNotNull(), found["freq"])
        bonus = F.coalesce(sum_idf * saturation(freq, row["dl"], stats["avg_len"], k1, b), zero)
        return F.struct(match.alias("match"), freq.alias("phrase_freq"), found["least"].cast("int").alias("least_slop"),
                        (match + bonus).alias("score"), row["dl"].alias("dl"), stats["avg_len"].alias("avg_len"),
                        sum_idf.alias("sum_idf"))


def search(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, query: str, *,
           slop: int | None = None) -> DataFrame:
    """Hit table (id, match, phrase_freq, least_slop, score, dl, avg_len,
    sum_idf) of one literal query.  A token-less query matches nothing.

    Every document is analysed once and scored within its row; only the corpus
    statistics, one row, are aggregated.  What the row needs for that, its length
    and the places of the query's terms, is written once and read by both."""
    q = LiteralQuery(spark, query)
    rows = materialize(doc_tokens(docs, id_col, text_col).where(F.size("toks") > 0).select("id", q.row(F.col("toks")).alias("row")),
                       "query-places")
    row, stats = F.col("row"), rows.agg(q.statistics(F.col("row")).alias("stats"))
    # The statistics side is a global aggregate: exactly one row.
    hits = rows.where(F.size("row.places") > 0).join(F.broadcast(stats), how="inner", on=F.lit(True))
    return hits.select("id", q.scores(row, F.col("stats"), slop).alias("s")).select("id", "s.*")


def phrase_hits(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, query: str,
                slop: int) -> DataFrame:
    """(id, phrase_freq, least_slop) of documents holding the query tokens
    within `slop` moves; no relevance statistics are needed."""
    q = LiteralQuery(spark, query)
    rows = doc_tokens(docs, id_col, text_col).select("id", q.row(F.col("toks")).alias("row"))
    found = rows.where(F.size("row.places") > 0).select("id", q.phrase(F.col("row"), slop).alias("p"))
    return found.where(F.col("p.least").isNotNull()).select(
        "id", F.col("p.freq").alias("phrase_freq"), F.col("p.least").cast("int").alias("least_slop"))


def rank(docs: DataFrame, id_col: str, text_col: str, qtok: DataFrame, *, slop: int | None = None,
         k1: float = K1, b: float = B) -> DataFrame:
    """Score documents against every query of `qtok`.

    Returns (qid, id, match, phrase_freq, least_slop, score, every_slot) with one
    row per (query, document) holding at least one query token; `every_slot`
    tells whether it holds all.  With `slop` the
    sloppy-phrase score is added; without it ``score == match``.

    Only terms that some query holds leave the text.  They are written once,
    with their positions gathered for each document; lengths come from the same
    scan.
    """
    places, stats = _query_places(docs, id_col, text_col, qtok)
    return rank_places(places, stats, qtok, slop=slop, k1=k1, b=b)


def _query_places(docs: DataFrame, id_col: str, text_col: str, qtok: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (term, id, dl, positions) rows of all query terms, and the corpus statistics."""
    lengths = doc_tokens(docs, id_col, text_col).select(F.size("toks").alias("dl")).where("dl > 0")
    stats = lengths.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avg_len"))
    held = doc_tokens(docs, id_col, text_col).select("id", F.size("toks").alias("dl"), F.posexplode("toks").alias("pos", "term"))
    wanted = held.join(qtok.select("term").distinct(), "term", "left_semi")
    places = materialize(wanted.groupBy("term", "id", "dl").agg(F.collect_list("pos").alias("positions")), "query-places")
    return places, stats


def rank_best(docs: DataFrame, id_col: str, text_col: str, qtok: DataFrame, k: int, *, slop: int,
              block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """(qid, id, score) of :func:`rank` for the documents that can be among the `k` best
    of a query, ties by id: the `k` best of each block of documents."""
    def answer(postings: pa.Table, queries: pa.Table) -> pa.Table:
        block, rows, docs, scores = Block(postings), [], [], []
        norm = np.zeros(len(block.ids))
        norm[block.doc] = postings["norm"].to_numpy()[block.order]
        sum_idf = queries["sum_idf"].to_numpy()
        for row, match, held, freq in _block_matches(block, postings, queries, slop):
            if freq is not None:
                match += sum_idf[row] * freq * (K1 + 1) / (freq + norm)
            found = best(match, np.flatnonzero(held), k)
            rows.append(np.full(len(found), row))
            docs.append(found)
            scores.append(match[found])
        rows, docs, scores = (np.concatenate([np.empty(0, t), *x]) for t, x in ((np.int64, rows), (np.int64, docs), (float, scores)))
        return pa.table({"query": queries["query"].take(pa.array(rows)), "id": block.ids.take(pa.array(docs)), "score": scores})

    kind = docs.schema[id_col].dataType.simpleString()
    return _over_query_blocks(docs, id_col, text_col, qtok, answer, f"query long, id {kind}, score double", block_postings)


def count_hits(docs: DataFrame, id_col: str, text_col: str, qtok: DataFrame, *, slop: int,
               block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """(qid, any_hits, all_hits, near_hits): how many documents of :func:`rank` hold a token
    of the query, every token, and every token within `slop` moves.  Queries without a
    hit drop out."""
    def answer(postings: pa.Table, queries: pa.Table) -> pa.Table:
        block, slots = Block(postings), queries["words"].combine_chunks().value_lengths().to_numpy()
        found = [(row, np.count_nonzero(held), np.count_nonzero(held == slots[row]), 0 if freq is None else np.count_nonzero(freq))
                 for row, _, held, freq in _block_matches(block, postings, queries, slop)]
        rows, *counts = np.array(found, np.int64).reshape(-1, 4).T
        return pa.table([queries["query"].take(pa.array(rows)), *map(pa.array, counts)], ["query", *names])

    names = ["any_hits", "all_hits", "near_hits"]
    counts = _over_query_blocks(docs, id_col, text_col, qtok, answer, "query long, any_hits long, all_hits long, near_hits long", block_postings)
    return counts.groupBy("qid").agg(*[F.sum(n).alias(n) for n in names])


def _block_matches(block: Block, postings: pa.Table, queries: pa.Table, slop: int):
    """(row, match, held, phrase_freq) of each query with a hit in the block, the last
    three for every document; phrase_freq is None if no document holds every slot."""
    slots = queries["words"].combine_chunks().value_lengths().to_numpy()
    places = Places(block, postings, int(slots.max(initial=0)))
    for row, words, spans in block.spans(queries):
        match, held = block.scores(spans)
        every = held == slots[row]
        yield row, match, held, places.phrase_freq(words, every, slop) if len(words) == slots[row] and every.any() else None


def _over_query_blocks(docs: DataFrame, id_col: str, text_col: str, qtok: DataFrame, answer, schema: str,
                       block_postings: int) -> DataFrame:
    """`answer` for the distinct queries of `qtok` over blocks of documents, with the qid
    of every query in place of `query`."""
    places, stats = _query_places(docs, id_col, text_col, qtok)
    # Written once, so that the numbers of the words stay.
    words = materialize(places.groupBy("term").agg(F.count(F.lit(1)).alias("df")).join(F.broadcast(stats), how="inner", on=F.lit(True))
                        .select("term", F.monotonically_increasing_id().alias("word"), idf(F.col("n_docs"), F.col("df")).alias("idf"), "avg_len"),
                        "query-words")
    tf = F.size("positions")
    postings = places.join(words, "term").select(
        "id", "word", "positions", (F.col("idf") * saturation(tf, F.col("dl"), F.col("avg_len"))).alias("part"),
        (F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avg_len"))).alias("norm"))
    slots = qtok.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("slot", "term"))).alias("slots"))
    slots = slots.select("qid", F.col("slots.term").alias("terms"), F.xxhash64("slots.term").alias("query"))
    # A word that no document holds has the number -1.
    queries = (slots.select("query", "terms").distinct().select("query", F.posexplode("terms").alias("slot", "term"))
               .join(words, "term", "left").groupBy("query")
               .agg(F.sort_array(F.collect_list(F.struct("slot", F.coalesce("word", F.lit(-1)).alias("word")))).alias("slots"),
                    F.coalesce(F.sum("idf"), F.lit(0.0)).alias("sum_idf"))
               .select("query", F.col("slots.word").alias("words"), "sum_idf"))
    found = over_blocks(postings, queries, answer, schema, block_postings)
    return slots.select("qid", "query").join(found, "query").drop("query")


def rank_places(places: DataFrame, stats: DataFrame, qtok: DataFrame, *, slop: int | None = None,
                k1: float = K1, b: float = B) -> DataFrame:
    """The ranking of :func:`rank` from (term, id, positions, dl) rows and one
    row of statistics (n_docs, avg_len).

    Equal queries are scored once.  BM25 is summed over one row for each query
    slot and document; positions are joined again only for documents that hold
    every slot of a query of two or more tokens.
    """
    slots = qtok.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("slot", "term"))).alias("slots"))
    slots = slots.select("qid", F.col("slots.term").alias("terms"))
    texts = slots.select("terms").distinct()
    dfs = places.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = (dfs.join(F.broadcast(stats), how="inner", on=F.lit(True))
               .select("term", idf(F.col("n_docs"), F.col("df")).alias("idf"), "avg_len"))
    words = texts.select("terms", F.posexplode("terms").alias("slot", "term")).join(weights, "term", "left")
    # Written once, so that the statistics behind the weights are computed once.
    words = materialize(words.select(F.xxhash64("terms").alias("query"), "slot", "term", "idf", "avg_len",
                                     F.size("terms").alias("n_slots")), "query-weights")
    sum_idf = words.groupBy("query").agg(F.sum("idf").alias("sum_idf"))
    hits = places.select("term", "id", "dl", F.size("positions").alias("tf")).join(words.where("idf is not null"), "term")
    match = hits.groupBy("query", "id").agg(
        F.sum(F.col("idf") * saturation(F.col("tf"), F.col("dl"), F.col("avg_len"), k1, b)).alias("match"),
        F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("held"), F.first("n_slots").alias("n_slots"),
        F.first("dl").alias("dl"), F.first("avg_len").alias("avg_len"))
    if slop is None:
        out = match.select("query", "id", "match", F.lit(None).cast("double").alias("phrase_freq"),
                           F.lit(None).cast("int").alias("least_slop"), F.col("match").alias("score"),
                           F.expr("held = n_slots").alias("every_slot"))
    else:
        match = materialize(match, "query-matches")
        # A phrase window needs every slot.  With one slot every occurrence is a
        # window of width 0, so the phrase frequency is the term frequency.
        every = match.where("held = n_slots and n_slots > 1").select("query", "id")
        shifts = (every.join(words.select("query", "slot", "term", "n_slots"), "query").join(places, ["term", "id"])
                  .select("query", "id", "slot", "n_slots", F.explode("positions").alias("pos"))
                  .select("query", "id", "slot", "n_slots", (F.col("pos") - F.col("slot")).alias("shift")))
        single = F.expr("held = n_slots and n_slots = 1")
        joined = (match.join(sloppy_phrase(shifts, slop), ["query", "id"], "left").join(sum_idf, "query")
                  .withColumn("phrase_freq", F.when(single, F.col("tf").cast("double")).otherwise(F.col("phrase_freq")))
                  .withColumn("least_slop", F.when(single, F.lit(0)).otherwise(F.col("least_slop"))))
        bonus = F.coalesce(phrase_score(F.col("phrase_freq"), k1=k1, b=b), F.lit(0.0))
        out = joined.select("query", "id", "match", "phrase_freq", "least_slop", (F.col("match") + bonus).alias("score"),
                            F.expr("held = n_slots").alias("every_slot"))
    return slots.select("qid", F.xxhash64("terms").alias("query")).join(out, "query").drop("query")


def phrase_score(phrase_freq: Column, k1: float = K1, b: float = B) -> Column:
    """sum_idf * sat(phrase_freq) over columns sum_idf, dl and avg_len."""
    return F.col("sum_idf") * saturation(phrase_freq, F.col("dl"), F.col("avg_len"), k1, b)


def sloppy_phrase(slots: DataFrame, slop: int) -> DataFrame:
    """(query, id, phrase_freq, least_slop) from slot occurrences
    (query, id, slot, shift, n_slots); documents without a window drop out.

    The occurrences of one (query, document) -- bounded by the document's
    length -- are collected, sorted by shift and folded once: the fold keeps
    the latest shift of every slot and, whenever the shift advances, closes
    the window ending at the previous shift.  Because the latest shifts only
    grow, ``lo`` never decreases, so the first window seen for a ``lo`` is
    the one with the smallest ``hi``.
    """
    grouped = slots.groupBy("query", "id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("shift").alias("s"), F.col("slot").alias("j")))).alias("occ"),
        F.first("n_slots").alias("n"))
    folded = grouped.select("query", "id", _phrase_fold(F.col("occ"), F.col("n"), slop).alias("r"))
    return (folded.where(F.col("r.least").isNotNull())
            .select("query", "id", F.col("r.freq").alias("phrase_freq"), F.col("r.least").cast("int").alias("least_slop")))


def _phrase_fold(occ: Column, n_slots: Column, slop: int) -> Column:
    """struct(freq, least) of a shift-sorted occurrence list (fields s =
    shift, j = slot) of one (query, document); ``least`` is null when no
    window fits within `slop`."""

    def close(acc):
        complete = acc["prev"].isNotNull() & ~F.exists(acc["last"], lambda v: v.isNull())
        lo = F.array_min(acc["last"])
        new = complete & (acc["lo"].isNull() | (lo != acc["lo"]))
        width = acc["prev"] - lo
        counted = new & (width <= F.lit(slop))
        return new, lo, width, counted

    def step(acc, x):
        advance = acc["prev"].isNotNull() & (x["s"] > acc["prev"])
        new, lo, width, counted = close(acc)
        new, counted = advance & new, advance & counted
        return F.struct(
            F.transform(acc["last"], lambda v, i: F.when(i == x["j"], x["s"]).otherwise(v)).alias("last"),
            x["s"].alias("prev"),
            F.when(new, lo).otherwise(acc["lo"]).alias("lo"),
            (acc["freq"] + F.when(counted, F.lit(1.0) / (F.lit(1.0) + width)).otherwise(F.lit(0.0))).alias("freq"),
            F.when(counted, F.least(F.coalesce(acc["least"], width), width)).otherwise(acc["least"]).alias("least"))

    def finish(acc):
        _, _, width, counted = close(acc)
        return F.struct(
            (acc["freq"] + F.when(counted, F.lit(1.0) / (F.lit(1.0) + width)).otherwise(F.lit(0.0))).alias("freq"),
            F.when(counted, F.least(F.coalesce(acc["least"], width), width)).otherwise(acc["least"]).alias("least"))

    init = F.struct(F.array_repeat(F.lit(None).cast("int"), n_slots).alias("last"),
                    F.lit(None).cast("int").alias("prev"), F.lit(None).cast("int").alias("lo"),
                    F.lit(0.0).alias("freq"), F.lit(None).cast("int").alias("least"))
    return F.aggregate(occ, init, step, finish)


def match_counts(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, query: str) -> DataFrame:
    """(id, matched, n_query_terms): distinct query tokens each document holds.
    Computed inside each row with array functions, so it needs no shuffle."""
    qterms = sorted(set(literal_tokens(spark, query)))
    arr = F.array(*[F.lit(t) for t in qterms]) if qterms else F.array().cast("array<string>")
    held = F.size(F.array_intersect(F.array_distinct(tokens(text_col)), arr))
    return docs.select(F.col(id_col).alias("id"), F.coalesce(held, F.lit(0)).cast("int").alias("matched"),
                       F.lit(len(qterms)).alias("n_query_terms"))


# ----------------------------------------------------------------- fuzzy ---

def swap_variants(term: str, max_swaps: int) -> list[tuple[str, int]]:
    """`term` with up to `max_swaps` disjoint adjacent swaps applied, each
    with its swap count; the unswapped term comes first."""
    out = {term: 0}
    frontier = [(term, 0, 0)]
    for _ in range(max_swaps):
        nxt = []
        for t, n, start in frontier:
            for i in range(start, len(t) - 1):
                if t[i] == t[i + 1]:
                    continue
                v = t[:i] + t[i + 1] + t[i] + t[i + 2:]
                if v not in out or out[v] > n + 1:
                    out[v] = n + 1
                nxt.append((v, n + 1, i + 2))
        frontier = nxt
    return sorted(out.items(), key=lambda kv: (kv[1], kv[0]))


def swap_edit_distance(col: Column, term: str, max_edits: int) -> Column:
    """Edit distance from `col` to the literal `term` where an adjacent swap
    counts as one edit: the least of (swaps + levenshtein) over the term's
    swap variants.  Runs in the JVM; exact up to `max_edits`."""
    parts = [F.lit(n) + F.levenshtein(col, F.lit(v)) for v, n in swap_variants(term, max_edits)]
    return F.least(*parts) if len(parts) > 1 else parts[0]


def may_match(term: Column, query_term: str) -> Column:
    """A cheap test that every term within AUTO fuzziness of a query token passes.

    Spark's thresholded ``levenshtein`` counts a swap as two edits: an edit
    distance of k with swaps implies a plain one of at most 2k.
    """
    k = auto_edits(len(query_term))
    if k == 0:
        return term == query_term
    return (F.abs(F.length(term) - len(query_term)) <= k) & (F.levenshtein(term, F.lit(query_term), 2 * k) >= 0)


def edits_to(term: Column, query_term: str) -> Column:
    """Edits between `term` and a query token, null beyond AUTO fuzziness.
    Only terms that pass the cheap test get the swap-aware distance."""
    k = auto_edits(len(query_term))
    if k == 0:
        return F.when(term == query_term, F.lit(0))
    edits = F.when(may_match(term, query_term), swap_edit_distance(term, query_term, k))
    return F.when(edits <= k, edits)


def fuzzy_expansions(vocab: DataFrame, query_terms: list[str], max_expansions: int | None = 50) -> DataFrame:
    """(slot, qterm, term, edits): vocabulary terms within AUTO edits of each
    query token, the `max_expansions` closest per token (ties by term)."""
    if not query_terms:
        return vocab.sparkSession.createDataFrame([], "slot int, qterm string, term string, edits int")
    slots = F.array(*[F.struct(F.lit(slot).alias("slot"), F.lit(q).alias("qterm"), edits_to(F.col("term"), q).alias("edits"))
                      for slot, q in enumerate(query_terms)])
    near = (vocab.select("term", F.inline(F.filter(slots, lambda s: s["edits"].isNotNull())))
            .select("slot", "qterm", "term", "edits"))
    if max_expansions is None:
        return near
    from quarry.operators.paging import top_k_per_group
    return top_k_per_group(near, ["slot"], [F.col("edits").asc(), F.col("term").asc()], max_expansions,
                           tiebreak_cols=["term"]).drop("rank")


def fuzzy_rank(docs: DataFrame, id_col: str, text_col: str, query_terms: list[str],
               max_expansions: int = 50, k1: float = K1, b: float = B) -> DataFrame:
    """(id, score): per query token the best held expansion scores
    bm25(term) * (1 - edits / min(len(query token), len(term))); scores add
    over query tokens.

    Only terms that may be close to a query token leave their row, so no task
    counts all words of its documents.  They are written once, with the
    document's length; the exact distance is taken once for each term."""
    near = materialize(doc_tokens(docs, id_col, text_col).select(
        "id", F.size("toks").alias("dl"),
        F.filter("toks", lambda t: reduce(or_, [may_match(t, q) for q in query_terms], F.lit(False))).alias("terms")), "near-terms")
    stats = stats_from_frequencies(near.where("dl > 0"))
    held = near.select("id", "dl", F.explode("terms").alias("term"))
    exp = fuzzy_expansions(held.select("term").distinct(), query_terms, max_expansions)
    # At most max_expansions rows per query token: bounded, safe to broadcast.
    tf = (held.join(F.broadcast(exp.select("term").distinct()), "term", "left_semi")
          .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl")))
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = dfs.join(F.broadcast(stats), how="inner", on=F.lit(True)) \
        .select("term", idf(F.col("n_docs"), F.col("df")).alias("idf"), "avg_len")
    scored = (tf.join(F.broadcast(w), "term")
              .withColumn("bm25", F.col("idf") * saturation(F.col("tf"), F.col("dl"), F.col("avg_len"), k1, b)))
    factor = F.lit(1.0) - F.col("edits") / F.least(F.length("qterm"), F.length("term"))
    per_slot = (scored.join(F.broadcast(exp), "term")
                .groupBy("id", "slot").agg(F.max(F.col("bm25") * factor).alias("s")))
    return per_slot.groupBy("id").agg(F.sum("s").alias("score"))


def fuzzy_token_match(docs: DataFrame, id_col: str, text_cols: list[str], query_terms: list[str]) -> DataFrame:
    """(id, field, term, edits): tokens of the given fields within AUTO edits
    of a query token, without an expansion cap; one row per distinct
    (document, field, token).  Tokens are compared within their row, so
    nothing is shuffled."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.array_distinct(tokens(f)).alias("terms")) for f in text_cols])
    held = (docs.select(F.col(id_col).alias("id"), F.inline(fields))
            .select("id", "field", F.explode("terms").alias("term")))
    edits = F.array_min(F.array(F.lit(None).cast("int"), *[edits_to(F.col("term"), q) for q in query_terms]))
    return held.withColumn("edits", edits).where(F.col("edits").isNotNull())


def multi_match(spark: SparkSession, docs: DataFrame, id_col: str, fields: list[str], query: str, *,
                fuzzy: bool = False, require_all: bool = False) -> DataFrame:
    """(id, score, best_field): one query over several text fields; each
    field is scored with its own statistics and the best field wins (ties go
    to the earlier field).  With `fuzzy` each field uses the typo-tolerant
    score; with `require_all` a field only counts when it holds every
    distinct query token."""
    terms = literal_tokens(spark, query)
    scored = None
    for i, f in enumerate(fields):
        if fuzzy:
            hits = fuzzy_rank(docs, id_col, f, terms)
        else:
            hits = search(spark, docs, id_col, f, query).select("id", "score")
        if require_all:
            m = match_counts(spark, docs, id_col, f, query)
            full = m.where((F.col("n_query_terms") > 0) & (F.col("matched") == F.col("n_query_terms")))
            hits = hits.join(full.select("id"), "id", "left_semi")
        part = hits.select("id", F.struct(F.col("score"), F.lit(-i).alias("pref"), F.lit(f).alias("field")).alias("c"))
        scored = part if scored is None else scored.unionByName(part)
    best = scored.groupBy("id").agg(F.max("c").alias("c"))
    return best.select("id", F.col("c.score").alias("score"), F.col("c.field").alias("best_field"))
