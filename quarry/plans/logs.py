"""Jobs over application logs: typed load, filters, aggregations and the
compound log search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mixed_timestamp, utc_date, utc_instant
from quarry.functions.text import has_token, literal_tokens, tokens
from quarry.operators import aggs, filters, paging, ranking
from quarry.plans.sqltext import mixed_ts_sql, tokens_sql
from quarry.session import materialize, new_location, read_table
from quarry.sources.documents import LOG_COLUMNS, ingest_logs, write_table
from quarry.sources.parts import PartedTable

ENTITY_QUERY = "java 程序员 书 推荐"


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "logs")


def _one_per_id(df: DataFrame, cols: list[str]) -> DataFrame:
    """Redelivered copies are identical: keep one row per id (map-side combined)."""
    rest = [c for c in cols if c != "id"]
    return df.groupBy("id").agg(F.first(F.struct(*rest)).alias("_r")).select("id", "_r.*")


def typed_log_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per log id with event_time parsed to UTC, written as a table;
    the number of rows whose time text does not parse is written beside it."""
    loc = new_location(spark, "logs-typed")
    table = write_table(ingest_logs(_logs(spark, base)), loc)
    unparsed = table.where(F.col("event_time").isNull()).agg(F.count(F.lit(1)).alias("unparsed_times"))
    unparsed.write.parquet(loc + "-metrics")
    return table.select(*LOG_COLUMNS)


def any_of_three(spark: SparkSession, base: str) -> DataFrame:
    """Logs meeting at least one of: status 5, app 'gateway-edge', message
    token 'error'; with how many hold."""
    a = filters.term("status", 5)
    b = filters.term("appli_name", "gateway-edge")
    c = has_token("message", "error")
    d = _one_per_id(_logs(spark, base).select("id", "status", "appli_name", "message"),
                    ["id", "status", "appli_name", "message"])
    n = filters.should_count(a, b, c)
    return d.select("id", n.cast("int").alias("clauses_matched")).where(F.col("clauses_matched") > 0)


def daily_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct log ids per application, UTC day and status."""
    d = _one_per_id(_logs(spark, base).select("id", "appli_name", "status", "log_time"),
                    ["id", "appli_name", "status", "log_time"])
    return (d.where(F.col("appli_name").isNotNull())
            .groupBy("appli_name", utc_date("log_time").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("doc_count")))


def chosen_fields(spark: SparkSession, base: str) -> DataFrame:
    """id and fields.{port, entity_id, message}; fields.title excluded."""
    return filters.select_fields(_logs(spark, base),
                                 ["id", "fields.port", "fields.entity_id", "fields.message", "fields.title"],
                                 ["fields.title"])


def status_four(spark: SparkSession, base: str) -> DataFrame:
    """Log rows with status = 4."""
    return _logs(spark, base).where(filters.term("status", 4)).select("id", "status", "appli_name")


def event_days(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose event time falls on 2024-03-10 through 2024-03-12 (UTC)."""
    t = _logs(spark, base).select("id", parse_mixed_timestamp("fields_timestamp").alias("event_time"))
    return t.where(filters.date_range("event_time", "2024-03-10", "2024-03-12"))


def without_error(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose message lacks the token 'error'; rows without a message stay."""
    return _logs(spark, base).where(filters.must_not(has_token("message", "error"))).select("id", "message")


def status_four_buckets_and_gateway_hits(spark: SparkSession, base: str) -> DataFrame:
    """Per-app counts of the status-4 search beside its 'gateway-edge' hits."""
    base_rows = _logs(spark, base).where(filters.term("status", 4)).select("id", "appli_name")
    out = filters.post_filter(base_rows, "appli_name", filters.term("appli_name", "gateway-edge"),
                              ["appli_name", "id"])
    return out.select("kind", "appli_name", "id", "doc_count")


def status_four_page(spark: SparkSession, base: str) -> DataFrame:
    """Status-4 logs, one per id, by id: from 200, size 100."""
    ids = _logs(spark, base).where(filters.term("status", 4)).select("id").distinct()
    return paging.paginate(ids, [F.col("id").asc()], 200, 100).select("id", "ordinal")


def entity_half_match(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose entity_name holds at least half (floor, min 1) of the
    distinct query tokens."""
    m = ranking.match_counts(spark, _logs(spark, base), "id", "fields.entity_name", ENTITY_QUERY)
    n = len(set(literal_tokens(spark, ENTITY_QUERY)))
    need = max(1, (n * 50) // 100)
    return m.where((F.col("matched") >= need) & (F.col("matched") > 0)).select("id", "matched")


def top_apps_approximate(spark: SparkSession, base: str) -> DataFrame:
    """Top ten applications by log count, from summaries of bounded size that each
    task makes of its rows."""
    summary = aggs.summarize_terms(_logs(spark, base), "appli_name", [])
    return aggs.summary_top_terms(summary, "appli_name", []).select("appli_name", "doc_count", "rank")


def error_words(spark: SparkSession, base: str) -> DataFrame:
    """For every application the ten words that mark the content of its error logs,
    compared with all its logs."""
    # Redelivered copies are equal, so distinct rows are logs.
    logs = _logs(spark, base).select("id", "appli_name", "content", has_token("message", "error").alias("error")).distinct()
    found = aggs.marking_terms(logs.withColumn("words", tokens("content")), "appli_name", "words", "error")
    return found.select("appli_name", "rank", "word", F.col("marked_docs").alias("error_logs"), F.col("docs").alias("logs"), "score")


def day_store(spark: SparkSession, base: str, delivered_from: str = "2024-03-25 00:00:00",
              cleared_day: str = "2024-03-10", cleared_app: str = "gateway-edge") -> DataFrame:
    """What each day of a log store gained, lost and holds after a late delivery (the
    logs from `delivered_from` on) was merged into it and one application's logs of
    one day were deleted.

    The store keeps logs by the UTC day of their event; a change writes files only
    for the days it touches."""
    typed = ingest_logs(_logs(spark, base)).withColumn("day", utc_date("event_time"))
    store = PartedTable(spark, new_location(spark, "log-days"), typed.schema, "day")
    late = F.col("log_time") >= utc_instant(delivered_from)
    first = store.add(typed.where(~late), "id")
    added = store.add(typed.where(late), "id")
    removed = store.delete((F.col("day") == F.lit(cleared_day).cast("date")) & (F.col("appli_name") == cleared_app))
    left = store.read().groupBy("day").agg(F.count("*").alias("rows"))
    counts = [df.select("day", *[(F.col("rows") * int(df is one)).alias(name) for name, one in
                                 (("logs", left), ("added", added), ("removed", removed))])
              for df in (first, added, removed, left)]
    return (reduce(DataFrame.union, counts).groupBy("day")
            .agg(*[F.sum(c).alias(c) for c in ("logs", "added", "removed")]))


# ---------------------------------------------------- compound search ---

def _entity_half(spark: SparkSession) -> Column:
    """fields.entity_name holds at least half (floor, min 1) of the distinct
    entity query tokens; evaluated inside each row."""
    qterms = sorted(set(literal_tokens(spark, ENTITY_QUERY)))
    need = max(1, (len(qterms) * 50) // 100)
    held = F.size(F.array_intersect(F.array_distinct(tokens("fields.entity_name")),
                                    F.array(*[F.lit(t) for t in qterms])))
    return F.coalesce(held >= need, F.lit(False))


def _compound_matches(spark: SparkSession, base: str, q: str, lo_day: str, hi_day: str) -> DataFrame:
    """Log rows (one per id) meeting all four clauses.  Redelivered copies are
    identical, so the cheap clauses run on the raw rows, in the scan's own
    stage, and only the survivors are de-duplicated and fuzzy-matched."""
    raw = (_logs(spark, base).select("id", "status", "content", "fields_timestamp", "fields")
           .where(filters.term("status", 4))
           .withColumn("event_time", parse_mixed_timestamp("fields_timestamp"))
           .where(filters.date_range("event_time", lo_day, hi_day) & _entity_half(spark)))
    cheap = _one_per_id(raw, ["id", "status", "content", "fields_timestamp", "fields", "event_time"])
    fuzzy = ranking.fuzzy_token_match(cheap, "id", ["content"], literal_tokens(spark, q))
    return cheap.join(fuzzy.select("id").distinct(), "id", "left_semi")


def compound_search(spark: SparkSession, base: str, q: str = "timeout retry",
                    lo_day: str = "2024-03-05", hi_day: str = "2024-03-20") -> DataFrame:
    """status 4 AND fuzzy content match AND event time in range AND half of
    the entity words; first 100 by id, port/entity_id/message returned.
    An empty query drops all conditions."""
    if not q or not q.strip():
        rows = _one_per_id(_logs(spark, base).select("id", "fields"), ["id", "fields"])
    else:
        rows = _compound_matches(spark, base, q, lo_day, hi_day)
    top = paging.top_k(rows, [F.col("id").asc()], 100)
    return top.select("id", F.col("fields.port").alias("port"), F.col("fields.entity_id").alias("entity_id"),
                      F.col("fields.message").alias("message"))


def compound_search_ranked(spark: SparkSession, base: str, q: str = "timeout retry",
                           lo_day: str = "2024-03-05", hi_day: str = "2024-03-20") -> DataFrame:
    """The compound search ranked by its boosted clause scores: 8 for the
    status term, the fuzzy BM25 content score, 1 for the time range and the
    BM25 entity-name score; best 100, ties by id."""
    rows = _compound_matches(spark, base, q, lo_day, hi_day)
    # Each score reads one text: the other columns stay out of its shuffle.
    contents = _one_per_id(_logs(spark, base), ["id", "content"])
    names = _one_per_id(_logs(spark, base).select("id", "fields.entity_name"), ["id", "entity_name"])
    fz = ranking.fuzzy_rank(contents, "id", "content", literal_tokens(spark, q), max_expansions=50) \
        .withColumnRenamed("score", "content_score")
    ent = ranking.search(spark, names, "id", "entity_name", ENTITY_QUERY).select("id", F.col("score").alias("entity_score"))
    scored = (rows.join(fz, "id", "left").join(ent, "id", "left")
              .withColumn("score", F.lit(9.0) + F.coalesce("content_score", F.lit(0.0))
                          + F.coalesce("entity_score", F.lit(0.0))))
    top = paging.top_k(scored, [F.col("score").desc(), F.col("id").asc()], 100)
    return top.select("id", "score", F.col("fields.port").alias("port"),
                      F.col("fields.entity_id").alias("entity_id"), F.col("fields.message").alias("message"), "rank")


def incident_search(spark: SparkSession, base: str, size: int = 50) -> DataFrame:
    """The newest error or warning logs with a code of 500 to 599 but 503, from
    after 10 March to before 20 March 2024, with the number of all that match."""
    def word(pattern: str) -> Column:
        return filters.word_wildcard("message", pattern)

    span = (F.col("log_time") > utc_instant("2024-03-10")) & (F.col("log_time") < utc_instant("2024-03-20"))
    found = _logs(spark, base).where(span & word("code=5??") & (word("error") | word("warn")) & ~word("code=503"))
    # Redelivered copies are equal; few rows are left to compare.
    hits = materialize(_one_per_id(found.select("id", "log_time", "appli_name", "message"),
                                   ["id", "log_time", "appli_name", "message"]), "incidents")
    top = paging.top_k(hits, [F.col("log_time").desc(), F.col("id").asc()], size)
    # The total is a global aggregate: exactly one row.
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    return top.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        "id", "log_time", "appli_name", "message", "rank", "total")


def entity_search(spark: SparkSession, base: str, q: str = "peazoi trudi", entities: str = "e0000001 e0000319",
                  lo_day: str = "2024-03-05", hi_day: str = "2024-03-20") -> DataFrame:
    """status 4 AND fuzzy content match AND event time in range AND any of the
    entity ids; first 100 by id, port, entity_id and message returned."""
    wanted = F.array(*map(F.lit, literal_tokens(spark, entities)))
    terms = literal_tokens(spark, q)
    cheap = (_logs(spark, base).where(filters.term("status", 4))
             .where(filters.date_range(parse_mixed_timestamp("fields_timestamp"), lo_day, hi_day)
                    & F.arrays_overlap(tokens("fields.entity_id"), wanted)))
    fuzzy = F.exists(tokens("content"), lambda t: F.array_min(F.array(
        *[ranking.edits_to(t, term) for term in terms])).isNotNull())
    rows = _one_per_id(cheap.where(fuzzy).select("id", "fields"), ["id", "fields"])
    return paging.top_k(rows, [F.col("id").asc()], 100).select("id", "fields.port", "fields.entity_id", "fields.message")


# ------------------------------------------- reference SQL (DuckDB) ---

_ERROR_TOKEN = f"coalesce(list_contains({tokens_sql('message')}, 'error'), false)"
INCIDENTS_SQL = r"""WITH l AS (SELECT DISTINCT id, log_time, appli_name, message,
  regexp_extract_all(lower(message), '[^ \t\n\r\f\v]+') AS w FROM logs),
h AS (SELECT * FROM l WHERE log_time > TIMESTAMP '2024-03-10' AND log_time < TIMESTAMP '2024-03-20'
  AND len(list_filter(w, lambda x: x LIKE 'code=5__')) > 0 AND list_has_any(w, ['error', 'warn'])
  AND NOT list_contains(w, 'code=503'))
SELECT id, log_time, appli_name, message, (row_number() OVER (ORDER BY log_time DESC, id))::INT AS rank,
       count(*) OVER () AS total FROM h QUALIFY rank <= 50"""
ERROR_WORDS_SQL = f"""WITH l AS (SELECT DISTINCT id, appli_name, content, {_ERROR_TOKEN} AS error FROM logs),
t AS (SELECT appli_name, count(*) AS n, count(*) FILTER (error) AS ne FROM l GROUP BY appli_name),
w AS (SELECT appli_name, error, unnest(list_distinct({tokens_sql('content')})) AS word FROM l),
c AS (SELECT appli_name, word, count(*) FILTER (error) AS error_logs, count(*) AS logs FROM w GROUP BY appli_name, word),
s AS (SELECT c.*, error_logs / ne AS e, logs / n AS a, (e - a) * e / a AS score
      FROM c JOIN t ON c.appli_name IS NOT DISTINCT FROM t.appli_name
      WHERE error_logs >= 3 AND error_logs * n > logs * ne)
SELECT appli_name, (row_number() OVER (PARTITION BY appli_name ORDER BY round(score, 6) DESC, word))::INT AS rank,
       word, error_logs, logs, score FROM s QUALIFY rank <= 10"""
STATUS_FOUR_SQL = "SELECT id, status, appli_name FROM logs WHERE status = 4"
CHOSEN_FIELDS_SQL = ("SELECT id, CASE WHEN fields IS NULL THEN NULL ELSE {'port': fields.port, "
                     "'entity_id': fields.entity_id, 'message': fields.message} END AS fields FROM logs")
WITHOUT_ERROR_SQL = f"SELECT id, message FROM logs WHERE NOT {_ERROR_TOKEN}"
ANY_OF_THREE_SQL = f"""SELECT id, clauses_matched FROM (
  SELECT id, (coalesce(status = 5, false)::INT + coalesce(appli_name = 'gateway-edge', false)::INT
              + {_ERROR_TOKEN}::INT) AS clauses_matched
  FROM (SELECT DISTINCT id, status, appli_name, message FROM logs)) WHERE clauses_matched > 0"""
DAILY_STATUS_SQL = """SELECT appli_name, (log_time AT TIME ZONE 'UTC')::DATE AS day, status, count(*) AS doc_count
FROM (SELECT DISTINCT id, appli_name, status, log_time FROM logs) WHERE appli_name IS NOT NULL
GROUP BY ALL"""
POST_FILTER_SQL = """SELECT 'bucket' AS kind, appli_name, NULL::BIGINT AS id, count(*) AS doc_count
FROM logs WHERE status = 4 AND appli_name IS NOT NULL GROUP BY appli_name
UNION ALL
SELECT 'hit', appli_name, id, NULL FROM logs WHERE status = 4 AND appli_name = 'gateway-edge'"""
STATUS_FOUR_PAGE_SQL = """SELECT id, ordinal FROM (
  SELECT id, row_number() OVER (ORDER BY id) AS ordinal FROM (SELECT DISTINCT id FROM logs WHERE status = 4))
WHERE ordinal BETWEEN 201 AND 300"""
ENTITY_HALF_SQL = f"""SELECT id, matched FROM (
  SELECT id, len(list_intersect(list_distinct({tokens_sql('fields.entity_name')}),
                                ['java', '程', '序', '员', '书', '推', '荐']))::INT AS matched FROM logs)
WHERE matched >= 3"""
TOP_APPS_SQL = """SELECT appli_name, doc_count, rank::INT AS rank FROM (
  SELECT appli_name, count(*) AS doc_count, row_number() OVER (ORDER BY count(*) DESC, appli_name) AS rank
  FROM logs WHERE appli_name IS NOT NULL GROUP BY appli_name) WHERE rank <= 10"""
EVENT_DAYS_SQL = f"""SELECT id, event_time FROM (SELECT id, {mixed_ts_sql('fields_timestamp')} AS event_time FROM logs)
WHERE event_time >= TIMESTAMP '2024-03-10' AND event_time < TIMESTAMP '2024-03-13'"""
DAY_STORE_SQL = f"""WITH l AS (SELECT DISTINCT id, appli_name, log_time >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS late,
  ({mixed_ts_sql('fields_timestamp')})::DATE AS day FROM logs),
m AS (SELECT *, coalesce(day = DATE '2024-03-10' AND appli_name = 'gateway-edge', false) AS gone FROM l)
SELECT day, count(*) FILTER (NOT gone) AS logs, count(*) FILTER (late) AS added, count(*) FILTER (gone) AS removed
FROM m GROUP BY day"""
TYPED_LOGS_SQL = f"""SELECT DISTINCT id, status, appli_name, content, message, {mixed_ts_sql('fields_timestamp')} AS event_time,
       log_time, fields FROM logs"""
