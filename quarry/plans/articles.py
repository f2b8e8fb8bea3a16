"""Ranking and analytics jobs over the article collection."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.text import highlight_terms, literal_tokens, tokens
from quarry.operators import paging, ranking
from quarry.operators.clauses import Bool, Holds, Text, bool_search
from quarry.operators.postings import TermIndex
from quarry.operators.related import related
from quarry.operators.spelling import closest_words
from quarry.plans.sqltext import bm25_sql, tokens_sql
from quarry.session import materialize, new_location, read_table

FLAGSHIP_QUERY = "java spark"
FLAGSHIP_SLOP = 50


def _articles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "articles")


# ------------------------------------------------------------- tokens ---

def content_tokens(spark: SparkSession, base: str) -> DataFrame:
    """(id, pos, term) for every token of article content."""
    return ranking.token_table(_articles(spark, base), "id", "content").withColumn("pos", F.col("pos").cast("int"))


def content_term_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-term document and total frequency, with corpus size and mean length."""
    return ranking.term_stats(_articles(spark, base), "id", "content")


# ----------------------------------------------------------- matching ---

def match_any_terms(spark: SparkSession, base: str) -> DataFrame:
    """Articles holding any token of 'Cache Latency 缓存', with how many."""
    m = ranking.match_counts(spark, _articles(spark, base), "id", "content", "Cache Latency 缓存")
    return m.where(F.col("matched") > 0).select("id", "matched")


def match_every_term(spark: SparkSession, base: str) -> DataFrame:
    """Articles holding every token of 'java spark'."""
    m = ranking.match_counts(spark, _articles(spark, base), "id", "content", "java spark")
    return m.where((F.col("n_query_terms") > 0) & (F.col("matched") == F.col("n_query_terms"))).select("id")


def bm25(spark: SparkSession, base: str, query: str = "stream batch engine") -> DataFrame:
    """BM25 relevance of every article holding a token of the query."""
    return ranking.search(spark, _articles(spark, base), "id", "content", query).select("id", "score")


def top_ten(spark: SparkSession, base: str) -> DataFrame:
    """The ten best BM25 hits for 'stream batch engine', ties by id."""
    return paging.top_k(bm25(spark, base), [F.col("score").desc(), F.col("id").asc()], 10).select("id", "score", "rank")


def third_page(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based page 2 (size 10) of the BM25 hits with total and top score."""
    p = paging.page_with_total(bm25(spark, base), [F.col("score").desc(), F.col("id").asc()], 2, 10)
    return p.select("id", "score", "ordinal", "total", "max_score")


def proximity(spark: SparkSession, base: str, query: str = FLAGSHIP_QUERY, slop: int = FLAGSHIP_SLOP) -> DataFrame:
    """Flagship ranking: BM25 over content plus a sloppy-phrase bonus."""
    return ranking.search(spark, _articles(spark, base), "id", "content", query, slop=slop).select("id", "score")


def proximity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total hits and top score of the flagship search."""
    return paging.hit_summary(proximity(spark, base))


def search_batch(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The flagship search run for every logged request; the k best
    articles per request.  All requests are ranked in one job, over blocks of
    articles that each give the k best of a request."""
    req = read_table(spark, base, "search_requests")
    qt = ranking.query_table(req, "request_id", "query_text")
    hits = ranking.rank_best(_articles(spark, base), "id", "content", qt, k, slop=FLAGSHIP_SLOP)
    top = paging.top_k_per_group(hits, ["qid"], [F.col("score").desc(), F.col("id").asc()], k,
                                 tiebreak_cols=["id"])
    return top.select(F.col("qid").alias("request_id"), "id", "score", F.col("rank").cast("int"))


def must_spark_and_title_java(spark: SparkSession, base: str) -> DataFrame:
    """Both required: content token 'spark' and title token 'java'; scores add."""
    return bool_search(_articles(spark, base), "id", Bool(must=[Text("content", "spark"), Text("title", "java")]))


def visible_search(spark: SparkSession, base: str) -> DataFrame:
    """BM25 for 'search engine' over all articles, then only visible ones kept;
    the filter adds no score and does not change the statistics."""
    visible = Holds(F.col("hidden") == F.lit(False))
    return bool_search(_articles(spark, base), "id", Bool(must=[Text("content", "search engine")], filters=[visible]))


def title_or_content_java(spark: SparkSession, base: str) -> DataFrame:
    """Optional clauses: 8 x BM25('java' on title) + BM25('java' on content)."""
    return bool_search(_articles(spark, base), "id",
                       Bool(should=[Text("title", "java", boost=8.0), Text("content", "java")]))


def composed_search(spark: SparkSession, base: str) -> DataFrame:
    """Articles of 2018 to 2022 about 'spark cluster' that are not hidden; a
    title with 'java' adds its score and the tag 'java' adds 8."""
    return bool_search(_articles(spark, base), "id", Bool(
        must=[Text("content", "spark cluster")],
        should=[Text("title", "java"), Holds(F.array_contains("tag", "java"), boost=8.0)],
        filters=[Holds(F.col("post_date").between(datetime.date(2018, 1, 1), datetime.date(2022, 12, 31)))],
        must_not=[Holds(F.col("hidden"))]))


# -------------------------------------------------------- saved index ---

INDEXED_FIELDS = ["title", "sub_title", "content"]


def _content_index(spark: SparkSession, base: str, fields: list[str]) -> TermIndex:
    return TermIndex.build(_articles(spark, base), "id", fields, new_location(spark, "article-index"))


def term_index(spark: SparkSession, base: str) -> DataFrame:
    """The postings of titles, subtitles and content, saved as a term index."""
    return _content_index(spark, base, INDEXED_FIELDS).postings().drop("bucket")


def indexed_proximity(spark: SparkSession, base: str) -> DataFrame:
    """The flagship ranking answered from a saved index, without its text."""
    return _content_index(spark, base, ["content"]).search("content", FLAGSHIP_QUERY, FLAGSHIP_SLOP).select("id", "score")


def fuzzy_titles(spark: SparkSession, base: str, query: str = "sprak serach") -> DataFrame:
    """Typo-tolerant scored match over titles."""
    return ranking.fuzzy_rank(_articles(spark, base), "id", "title", literal_tokens(spark, query))


def best_field(spark: SparkSession, base: str, query: str = "cache queue") -> DataFrame:
    """One query over title and sub_title; the better field's score wins
    (ties to title)."""
    return ranking.multi_match(spark, _articles(spark, base), "id", ["title", "sub_title"], query)


def exact_phrase(spark: SparkSession, base: str, query: str = "merge batch") -> DataFrame:
    """Articles with the query tokens adjacent and in order; freq = starts."""
    p = ranking.phrase_hits(spark, _articles(spark, base), "id", "content", query, 0)
    return p.select("id", F.col("phrase_freq").cast("int").alias("freq"))


def sloppy(spark: SparkSession, base: str, query: str = "java spark", slop: int = 5) -> DataFrame:
    """Articles with all query tokens within `slop` moves."""
    p = ranking.phrase_hits(spark, _articles(spark, base), "id", "content", query, slop)
    return p.select("id", "least_slop", "phrase_freq")


def title_highlight(spark: SparkSession, base: str, query: str = "Java") -> DataFrame:
    """Titles holding the query token, with each occurrence tagged."""
    terms = literal_tokens(spark, query)
    arr = F.array(*[F.lit(t) for t in terms])
    hl = highlight_terms("title", arr)
    return _articles(spark, base).select("id", hl.alias("title_highlight")).where(F.col("title_highlight").isNotNull())


def spelling_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Every searched word with the requests and articles that hold it, and the
    closest word of article content if none does."""
    def holders(texts: DataFrame, field: str, word: str, count: str) -> DataFrame:
        words = texts.select(F.explode(F.array_distinct(tokens(field))).alias(word))
        return words.groupBy(word).agg(F.count(F.lit(1)).alias(count))

    vocabulary = materialize(holders(_articles(spark, base), "content", "term", "articles"), "vocabulary")
    searched = holders(read_table(spark, base, "search_requests"), "query_text", "token", "requests")
    counted = materialize(searched.join(vocabulary.withColumnRenamed("term", "token"), "token", "left"), "searched-words")
    near = closest_words(counted.where("articles is null").select("token"), vocabulary)
    return counted.join(near, "token", "left").select(
        "token", "requests", F.coalesce("articles", F.lit(0).cast("long")).alias("articles"), "suggestion", "edits")


def search_recall(spark: SparkSession, base: str) -> DataFrame:
    """For every logged search, the articles that hold any of its words, all of
    them, and all of them close together."""
    req = read_table(spark, base, "search_requests").withColumn("words", F.array_distinct(tokens("query_text")))
    queries = req.select(F.col("request_id").alias("qid"), F.posexplode("words").alias("slot", "term"),
                         F.size("words").alias("n_slots"))
    counts = ranking.count_hits(_articles(spark, base), "id", "content", queries, slop=FLAGSHIP_SLOP).withColumnRenamed("qid", "request_id")
    zero = F.lit(0).cast("long")
    return req.select("request_id").join(counts, "request_id", "left").select(
        "request_id", *[F.coalesce(c, zero).alias(c) for c in ("any_hits", "all_hits", "near_hits")])


def related_articles(spark: SparkSession, base: str) -> DataFrame:
    """For every article the five others most like it by its 25 most characteristic words."""
    return related(_articles(spark, base), "id", "content")


# ---------------------------------------------------------- analytics ---

def view_range(spark: SparkSession, base: str) -> DataFrame:
    """100 <= view_cnt <= 1000 and 1 < tag_cnt < 5."""
    from quarry.operators.filters import in_range
    a = _articles(spark, base)
    return a.where(in_range("view_cnt", gte=100, lte=1000) & in_range("tag_cnt", gt=1, lt=5)) \
        .select("id", "view_cnt", "tag_cnt")


def top_tags(spark: SparkSession, base: str) -> DataFrame:
    """The ten tags carried by the most articles (a tag counts once per article).
    Repeats are removed inside each row, so no extra shuffle is needed."""
    el = _articles(spark, base).select(F.explode(F.array_distinct("tag")).alias("tag")).where(F.col("tag").isNotNull())
    counts = el.groupBy("tag").agg(F.count(F.lit(1)).alias("doc_count"))
    return paging.top_k(counts, [F.col("doc_count").desc(), F.col("tag").asc()], 10).select("tag", "doc_count", "rank")


def tag_values(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: element occurrences (repeats count) and articles holding it."""
    a = _articles(spark, base).select("tag")
    el = a.select("tag", F.explode(F.array_distinct("tag")).alias("t")).where(F.col("t").isNotNull())
    el = el.withColumn("n", F.size(F.filter("tag", lambda x: x == F.col("t"))))
    return el.groupBy(F.col("t").alias("tag")).agg(F.sum("n").cast("bigint").alias("value_count"),
                                                  F.count(F.lit(1)).alias("doc_count"))


def author_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per author: articles and count, sum, min and max of view counts."""
    return (_articles(spark, base).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("doc_count"), F.count("view_cnt").alias("view_values"),
                 F.coalesce(F.sum("view_cnt"), F.lit(0)).cast("bigint").alias("view_sum"),
                 F.min("view_cnt").alias("view_min"), F.max("view_cnt").alias("view_max")))


def by_min_follower(spark: SparkSession, base: str) -> DataFrame:
    """Articles ordered by their least follower name, no followers last."""
    a = _articles(spark, base).select("id", F.array_min("followers").alias("min_follower"))
    return paging.global_rank(a, [F.col("min_follower").asc_nulls_last(), F.col("id").asc()])


# ------------------------------------------- reference SQL (DuckDB) ---

CONTENT_TOKENS_SQL = f"""SELECT id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS term
FROM (SELECT id, {tokens_sql('content')} AS t FROM articles)"""
CONTENT_TERM_STATS_SQL = f"""WITH d AS (SELECT id, {tokens_sql('content')} AS t FROM articles),
st AS (SELECT count(*) AS n_docs, avg(len(t)) AS avg_len FROM d WHERE len(t) > 0),
o AS (SELECT id, unnest(t) AS term FROM d)
SELECT term, count(DISTINCT id) AS df, count(*) AS tf_total, (SELECT n_docs FROM st) AS n_docs,
       (SELECT avg_len FROM st) AS avg_len FROM o GROUP BY term"""
MATCH_ANY_SQL = f"""SELECT id, matched FROM (
  SELECT id, len(list_intersect(list_distinct({tokens_sql('content')}), ['cache', 'latency', '缓', '存']))::INT
         AS matched FROM articles) WHERE matched > 0"""
MATCH_EVERY_SQL = f"""SELECT id FROM articles
WHERE len(list_intersect(list_distinct({tokens_sql('content')}), ['java', 'spark'])) = 2"""
BM25_SQL = f"SELECT id, score FROM ({bm25_sql('articles', 'id', 'content', ['stream', 'batch', 'engine'])})"
TOP_TEN_SQL = f"""SELECT id, score, rank::INT AS rank FROM (
  SELECT id, score, row_number() OVER (ORDER BY score DESC, id) AS rank FROM ({BM25_SQL})) WHERE rank <= 10"""
THIRD_PAGE_SQL = f"""WITH h AS ({BM25_SQL})
SELECT id, score, ordinal, (SELECT count(*) FROM h) AS total, (SELECT max(score) FROM h) AS max_score FROM (
  SELECT id, score, row_number() OVER (ORDER BY score DESC, id) AS ordinal FROM h) WHERE ordinal BETWEEN 21 AND 30"""
PROXIMITY_SQL = f"SELECT id, score FROM ({bm25_sql('articles', 'id', 'content', ['java', 'spark'], 50)})"
PROXIMITY_SUMMARY_SQL = f"SELECT count(*) AS total, max(score) AS max_score FROM ({PROXIMITY_SQL})"
TERM_INDEX_SQL = " UNION ALL ".join(f"""SELECT '{f}' AS field, term, id, list(pos ORDER BY pos) AS positions, doc_len FROM (
  SELECT id, len(t)::INT AS doc_len, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS term
  FROM (SELECT id, {tokens_sql(f)} AS t FROM articles)) GROUP BY term, id, doc_len""" for f in INDEXED_FIELDS)
RELATED_SQL = f"""WITH d AS (SELECT id, {tokens_sql('content')} AS toks FROM articles),
st AS (SELECT count(*)::DOUBLE AS n, avg(len(toks)) AS avgdl FROM d WHERE len(toks) > 0),
tf AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl
       FROM (SELECT id, len(toks) AS dl, unnest(toks) AS term FROM d) GROUP BY id, term),
w AS (SELECT term, count(*) AS df, ln(1 + ((SELECT n FROM st) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM tf GROUP BY term),
p AS (SELECT id, term, tf * idf AS weight,
             idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avgdl FROM st))) AS part FROM tf JOIN w USING (term) WHERE df > 1),
k AS (SELECT id, term FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY weight DESC, term) <= 25),
s AS (SELECT k.id, p.id AS related_id, sum(part) AS score FROM k JOIN p USING (term) WHERE k.id <> p.id GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, related_id))::INT AS rank, related_id, score
FROM s QUALIFY rank <= 5"""
COMPOSED_SEARCH_SQL = f"""SELECT a.id, m.score + coalesce(t.score, 0) + CASE WHEN list_contains(a.tag, 'java') THEN 8 ELSE 0 END AS score
FROM articles a JOIN ({bm25_sql('articles', 'id', 'content', ['spark', 'cluster'])}) m USING (id)
LEFT JOIN ({bm25_sql('articles', 'id', 'title', ['java'])}) t USING (id)
WHERE a.post_date BETWEEN DATE '2018-01-01' AND DATE '2022-12-31' AND a.hidden IS DISTINCT FROM true"""
MUST_BOTH_SQL = f"""SELECT a.id, a.score + b.score AS score
FROM ({bm25_sql('articles', 'id', 'content', ['spark'])}) a JOIN ({bm25_sql('articles', 'id', 'title', ['java'])}) b
USING (id)"""
VISIBLE_SEARCH_SQL = f"""SELECT h.id, h.score FROM ({bm25_sql('articles', 'id', 'content', ['search', 'engine'])}) h
WHERE h.id IN (SELECT id FROM articles WHERE hidden = false)"""
TITLE_OR_CONTENT_SQL = f"""SELECT coalesce(t.id, c.id) AS id, 8 * coalesce(t.score, 0) + coalesce(c.score, 0) AS score
FROM ({bm25_sql('articles', 'id', 'title', ['java'])}) t
FULL OUTER JOIN ({bm25_sql('articles', 'id', 'content', ['java'])}) c USING (id)"""
BEST_FIELD_SQL = f"""SELECT id, greatest(t.score, s.score) AS score,
       CASE WHEN t.score IS NOT NULL AND (s.score IS NULL OR t.score >= s.score) THEN 'title' ELSE 'sub_title' END
       AS best_field
FROM ({bm25_sql('articles', 'id', 'title', ['cache', 'queue'])}) t
FULL OUTER JOIN ({bm25_sql('articles', 'id', 'sub_title', ['cache', 'queue'])}) s USING (id)"""
VIEW_RANGE_SQL = ("SELECT id, view_cnt, tag_cnt FROM articles WHERE view_cnt BETWEEN 100 AND 1000 "
                  "AND tag_cnt > 1 AND tag_cnt < 5")
TOP_TAGS_SQL = """SELECT tag, doc_count, rank::INT AS rank FROM (
  SELECT tag, count(DISTINCT id) AS doc_count, row_number() OVER (ORDER BY count(DISTINCT id) DESC, tag) AS rank
  FROM (SELECT id, unnest(tag) AS tag FROM articles) WHERE tag IS NOT NULL GROUP BY tag) WHERE rank <= 10"""
TAG_VALUES_SQL = """SELECT tag, count(*) AS value_count, count(DISTINCT id) AS doc_count
FROM (SELECT id, unnest(tag) AS tag FROM articles) WHERE tag IS NOT NULL GROUP BY tag"""
AUTHOR_STATS_SQL = """SELECT user_id, count(*) AS doc_count, count(view_cnt) AS view_values,
       coalesce(sum(view_cnt), 0)::BIGINT AS view_sum, min(view_cnt) AS view_min, max(view_cnt) AS view_max
FROM articles GROUP BY user_id"""
MIN_FOLLOWER_SQL = """SELECT id, m AS min_follower, row_number() OVER (ORDER BY m ASC NULLS LAST, id) AS rank
FROM (SELECT id, list_min(followers) AS m FROM articles)"""


def search_requests_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Logged searches per UTC day, and those among them whose text has no token."""
    empty = F.coalesce(F.size(tokens("query_text")) == 0, F.lit(True))
    return (read_table(spark, base, "search_requests").groupBy(utc_date("requested_at").alias("day"))
            .agg(F.count("*").alias("requests"), F.count_if(empty | F.col("query_text").isNull()).alias("tokenless")))
