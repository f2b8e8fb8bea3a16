"""Jobs over the person collection: lookups, filters, metrics, keyed
changes, bulk import and export, and the highlighted people search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_range, parse_mixed_timestamp
from quarry.functions.documents import PEOPLE_COLUMNS
from quarry.functions.text import highlight_where, literal_tokens, tokens
from quarry.operators import aggs, changes, filters, paging
from quarry.operators.ranking import edits_to
from quarry.plans.sqltext import mixed_ts_sql
from quarry.session import new_location, read_table
from quarry.sources import catalog, documents


def _people(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "people").select(*PEOPLE_COLUMNS)


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "people_changes")


# ------------------------------------------------------------ lookups ---

def people_alias(spark: SparkSession, base: str) -> DataFrame:
    """Read the person collection through the second name ``people_alias``.
    The alias is a view over the name ``people``, so replacing that view
    with a new version changes what the alias shows."""
    _people(spark, base).createOrReplaceTempView("people")
    return catalog.register_alias(spark, "people_alias", "people")


def match_all(spark: SparkSession, base: str) -> DataFrame:
    """Every person as a typed row, no limit."""
    return _people(spark, base)


def _requested_keys(spark: SparkSession, base: str) -> DataFrame:
    return _changes(spark, base).select("id").where(F.col("id").isNotNull()).distinct()


def get_by_id(spark: SparkSession, base: str) -> DataFrame:
    """People whose key is requested (keys: ids named in the change log)."""
    return _people(spark, base).join(_requested_keys(spark, base), "id", "left_semi")


def doc_exists(spark: SparkSession, base: str) -> DataFrame:
    """For every requested key, whether a person with it exists.  Only the
    key column of the collection is read."""
    found = _people(spark, base).select("id").distinct().withColumn("found", F.lit(True))
    return (_requested_keys(spark, base).join(found, "id", "left")
            .select("id", F.coalesce("found", F.lit(False)).alias("found")))


def multi_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """People, products and articles side by side, tagged with their table."""
    return catalog.multi_table_scan(
        {"people": read_table(spark, base, "people"),
         "products": read_table(spark, base, "products"),
         "articles": read_table(spark, base, "articles")},
        ["id", "name", "product_name", "title", "content"])


def _collection_name(prefix: str) -> str:
    import uuid
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def create_collection(spark: SparkSession, base: str) -> DataFrame:
    """Create an empty person collection (the person schema, bucketed by key
    so later keyed joins need no shuffle), load the people into it and read
    it back."""
    src = _people(spark, base)
    name = _collection_name("people_collection")
    catalog.create_table(spark, name, src.schema, new_location(spark, name), bucket_key="id", buckets=3)
    src.write.insertInto(name)
    return spark.table(name)


# ------------------------------------------------------------ filters ---

def name_prefix(spark: SparkSession, base: str) -> DataFrame:
    """People whose stored name starts with 王."""
    return _people(spark, base).where(filters.prefix("name", "王")).select("id", "name")


def name_wildcard(spark: SparkSession, base: str) -> DataFrame:
    """People whose whole name fits ``*%0?`` (% literal)."""
    return _people(spark, base).where(filters.wildcard("name", "*%0?")).select("id", "name")


def birthday_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Mixed birthday text normalised to UTC timestamps."""
    return _people(spark, base).select("id", "birthday", parse_mixed_timestamp("birthday").alias("birthday_ts"))


def money_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Everyone ranked by money descending, missing money last, ties by id."""
    p = _people(spark, base).select("id", "money")
    return paging.global_rank(p, [F.col("money").desc_nulls_last(), F.col("id").asc()])


def birthday_search(spark: SparkSession, base: str) -> DataFrame:
    """Born 1991-01-01 through 2010-10-10 (the upper day whole), youngest
    age first, first ten.  The optional name-prefix clause only adds score
    and the order is by age, so it changes neither rows nor order."""
    lo, hi = day_range("1991-01-01", "2010-10-10")
    ts = parse_mixed_timestamp("birthday")
    p = _people(spark, base).where((ts >= lo) & (ts < hi))
    top = paging.top_k(p, [F.col("age").asc_nulls_last(), F.col("id").asc()], 10)
    return top.select("id", "name", "age", "birthday", "rank")


# ------------------------------------------------------------ metrics ---

def avg_age_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Mean age per exact name, truncated toward zero."""
    return (_people(spark, base).where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.avg("age").cast("bigint").alias("avg_age")))


def sum_age_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Sum of ages per exact name, 0 when none is known."""
    return (_people(spark, base).where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.coalesce(F.sum("age"), F.lit(0)).cast("bigint").alias("sum_age")))


def age_stats(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, maximum and value count of age, and all rows."""
    return aggs.metric_stats(_people(spark, base), "age", "age")


def age_terms(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent ages."""
    return aggs.terms_agg(_people(spark, base), "age", 10).select("age", "doc_count", "rank")


def name_terms(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest exact-name buckets with a value count of name."""
    t = aggs.terms_agg(_people(spark, base), "name", 10, extra_aggs=[F.count("name").alias("count_name")])
    return t.select("name", "doc_count", "count_name", "rank")


# ------------------------------------------------------------ changes ---

def delete_smallest_id(spark: SparkSession, base: str) -> DataFrame:
    """The collection without the person whose key is the smallest."""
    p = _people(spark, base)
    # A global aggregate: exactly one row.
    key = p.agg(F.min("id").alias("id"))
    return p.join(F.broadcast(key), "id", "left_anti")


def delete_logged_deletes(spark: SparkSession, base: str) -> DataFrame:
    """The collection without every key of a delete change."""
    keys = _changes(spark, base).where(F.col("op") == "delete").select("id")
    return changes.delete_keys(_people(spark, base), keys)


def _write_people(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return documents.write_table(df.select(*PEOPLE_COLUMNS), new_location(spark, name))


def upsert_indexed(spark: SparkSession, base: str) -> DataFrame:
    """Index changes as full documents: the last per key replaces or inserts."""
    log = changes.parse_change_log(_changes(spark, base).where(F.col("op") == "index"))
    return _write_people(spark, changes.apply_change_log(_people(spark, base), log), "people-upsert")


def append_imported(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Every valid import line appended under a newly generated key.

    Only the new rows are written, to the people table at `location`; without
    one, the people are first copied to a new table."""
    if location is None:
        location = new_location(spark, "people-append")
        documents.write_table(_people(spark, base), location)
    valid, _ = documents.split_json_lines(read_table(spark, base, "people_json"))
    bodies = valid.select(*[F.col(f"d_{c}").alias(c) for c in PEOPLE_COLUMNS])
    return documents.write_table(changes.with_new_keys(bodies), location, "append")


def patch_people(spark: SparkSession, base: str) -> DataFrame:
    """Update patches merged into existing people in log order."""
    log = changes.parse_change_log(_changes(spark, base).where(F.col("op") == "update"))
    return _write_people(spark, changes.apply_patches(_people(spark, base), log), "people-patch")


def suffix_imported_names(spark: SparkSession, base: str) -> DataFrame:
    """' updated' appended once to the name of every key of the import batch."""
    valid, _ = documents.split_json_lines(read_table(spark, base, "people_json"))
    keys = valid.select(F.col("d_id").alias("id"))
    return changes.append_suffix(_people(spark, base), keys, "name", " updated")


def zero_money_for_age_zero(spark: SparkSession, base: str) -> DataFrame:
    """money set to 0.0 where age = 0."""
    return changes.update_where(_people(spark, base), F.col("age") == 0, {"money": F.lit(0.0)})


def bulk_import(spark: SparkSession, base: str) -> DataFrame:
    """Raw import lines loaded by their own key, the last valid line per key
    winning; invalid lines are written to a quarantine table."""
    table, rejected = documents.bulk_import(_people(spark, base), read_table(spark, base, "people_json"))
    rejected.write.parquet(new_location(spark, "people-import-rejects"))
    return _write_people(spark, table, "people-import")


def import_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine table of the bulk import, with the first problem found."""
    _, rejected = documents.split_json_lines(read_table(spark, base, "people_json"))
    return documents.write_table(rejected.select("line_no", "file", "body", "reason"),
                                 new_location(spark, "people-import-rejects"))


def apply_changes(spark: SparkSession, base: str, state_root: str | None = None) -> DataFrame:
    """The change log applied in (batch_id, seq) order, written as a new table;
    the last applied batch is recorded, so a rerun with the same `state_root` resumes after it."""
    from quarry.streaming.changes import ChangeLogApplier
    job = ChangeLogApplier(spark, state_root or new_location(spark, "people-changes-state"))
    return job.run(_people(spark, base), _changes(spark, base))


def change_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """What every change did against the table as it stood just before it."""
    log = changes.parse_change_log(_changes(spark, base))
    return changes.change_outcomes(_people(spark, base), log)


def version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state of every person under the change log, written as a table from which
    `changes.as_of` reads the people as they were after any batch."""
    log = changes.parse_change_log(_changes(spark, base))
    return documents.write_table(changes.version_history(_people(spark, base), log), new_location(spark, "people-versions"))


def export_json(spark: SparkSession, base: str) -> DataFrame:
    """People written as JSON lines (null fields omitted); returns each
    written line with its key."""
    loc = new_location(spark, "people-json-export")
    documents.export_json_lines(_people(spark, base), loc)
    lines = documents.read_lines(spark, loc)
    return lines.select(F.get_json_object("line", "$.id").alias("id"), F.col("line").alias("doc"))


def widen_schema_import(spark: SparkSession, base: str) -> DataFrame:
    """Import lines as arbitrary JSON objects, adding columns for new keys."""
    return documents.widen_import(read_table(spark, base, "people"), read_table(spark, base, "people_json"))


# ------------------------------------------------------------- search ---

SEARCH_QUERY = "peazio"


def _people_search(spark: SparkSession, base: str, query: str = SEARCH_QUERY) -> DataFrame:
    """People with a name or account token close to the query, an account token
    that holds it, or a name token that holds it in its own case: both fields
    with these tokens tagged, the edits of the closest token of each, and
    whether account or name hold the query."""
    needle, qterms = query.lower(), literal_tokens(spark, query)

    def edits(token: Column) -> Column:
        return F.array_min(F.array(*[edits_to(token, q) for q in qterms]))

    def in_name(token: Column) -> Column:
        return F.contains(token, F.lit(query))

    def in_account(token: Column) -> Column:
        return F.contains(F.lower(token), F.lit(needle))

    def closest(field: str) -> Column:
        return F.array_min(F.transform(tokens(field), edits))

    found = _people(spark, base).select(
        "id", highlight_where("name", lambda t: edits(F.lower(t)).isNotNull() | in_name(t)).alias("name_highlight"),
        highlight_where("account", lambda t: edits(F.lower(t)).isNotNull() | in_account(t)).alias("account_highlight"),
        closest("name").alias("name_edits"), closest("account").alias("account_edits"),
        F.coalesce(F.exists(tokens("account"), in_account), F.lit(False)).alias("in_account"),
        F.coalesce(in_name(F.col("name")), F.lit(False)).alias("in_name"))
    return found.where(F.col("name_highlight").isNotNull() | F.col("account_highlight").isNotNull())


def search_highlight(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy search of name and account for 'peazio', or the substring in
    either; matched tokens wrapped in red span tags, original case kept."""
    return _people_search(spark, base).select("id", "name_highlight", "account_highlight")


def search_ranked_page(spark: SparkSession, base: str) -> DataFrame:
    """The highlighted people search ranked by relevance, first page of ten.

    Score: the better field's fuzzy closeness (1 - edits / 6 for the best
    token of a field, best field wins) plus 1 for each substring clause that
    holds; ties by id."""
    edits = F.least("name_edits", "account_edits")
    closeness = F.coalesce(F.lit(1.0) - edits / F.lit(float(len(SEARCH_QUERY))), F.lit(0.0))
    score = closeness + F.col("in_account").cast("double") + F.col("in_name").cast("double")
    scored = _people_search(spark, base).withColumn("score", score)
    page = paging.paginate(scored, [F.col("score").desc(), F.col("id").asc()], 0, 10, "rank")
    return page.select("id", "score", "name_highlight", "account_highlight", "rank")


# ------------------------------------------- reference SQL (DuckDB) ---

PEOPLE_ROWS_SQL = "SELECT id, name, age, money, address, birthday, account FROM people"
REQUESTED_PEOPLE_SQL = ("SELECT p.id, p.name, p.age, p.money, p.address, p.birthday, p.account FROM people p "
                        "WHERE p.id IN (SELECT id FROM people_changes WHERE id IS NOT NULL)")
KEY_EXISTS_SQL = ("SELECT k.id, k.id IN (SELECT id FROM people) AS found "
                  "FROM (SELECT DISTINCT id FROM people_changes WHERE id IS NOT NULL) k")
ALL_COLLECTIONS_SQL = """SELECT * FROM (
  SELECT 'people' AS table_name, id, name, NULL::VARCHAR AS product_name, NULL::VARCHAR AS title,
         NULL::VARCHAR AS content FROM people
  UNION ALL SELECT 'products', id, NULL, product_name, NULL, NULL FROM products
  UNION ALL SELECT 'articles', id, NULL, NULL, title, content FROM articles)"""
NAME_PREFIX_SQL = "SELECT id, name FROM people WHERE starts_with(name, '王')"
NAME_WILDCARD_SQL = r"SELECT id, name FROM people WHERE name LIKE '%\%0_' ESCAPE '\'"
MONEY_RANK_SQL = ("SELECT id, money, row_number() OVER (ORDER BY money DESC NULLS LAST, id) AS rank FROM people")
AVG_AGE_BY_NAME_SQL = ("SELECT name, trunc(avg(age))::BIGINT AS avg_age FROM people "
                       "WHERE name IS NOT NULL GROUP BY name")
SUM_AGE_BY_NAME_SQL = ("SELECT name, coalesce(sum(age), 0)::BIGINT AS sum_age FROM people "
                       "WHERE name IS NOT NULL GROUP BY name")
AGE_STATS_SQL = ("SELECT min(age) AS min_age, max(age) AS max_age, count(age) AS age_count, "
                 "count(*) AS doc_count FROM people")
AGE_TERMS_SQL = """SELECT age, doc_count, rank::INT AS rank FROM (
  SELECT age, count(*) AS doc_count, row_number() OVER (ORDER BY count(*) DESC, age) AS rank
  FROM people WHERE age IS NOT NULL GROUP BY age) WHERE rank <= 10"""
NAME_TERMS_SQL = """SELECT name, doc_count, count_name, rank::INT AS rank FROM (
  SELECT name, count(*) AS doc_count, count(name) AS count_name,
         row_number() OVER (ORDER BY count(*) DESC, name) AS rank
  FROM people WHERE name IS NOT NULL GROUP BY name) WHERE rank <= 10"""
DELETE_SMALLEST_SQL = ("SELECT id, name, age, money, address, birthday, account FROM people "
                       "WHERE id <> (SELECT min(id) FROM people)")
DELETE_LOGGED_SQL = ("SELECT id, name, age, money, address, birthday, account FROM people "
                     "WHERE id NOT IN (SELECT id FROM people_changes WHERE op = 'delete' AND id IS NOT NULL)")
ZERO_MONEY_SQL = ("SELECT id, name, age, CASE WHEN age = 0 THEN 0.0 ELSE money END AS money, address, birthday, "
                  "account FROM people")
BIRTHDAY_SEARCH_SQL = r"""WITH p AS (SELECT *, trim(birthday) AS b FROM people),
t AS (SELECT *, CASE
    WHEN regexp_full_match(b, '\d+') THEN make_timestamp(b::BIGINT * 1000)
    WHEN regexp_full_match(b, '\d{4}-\d{2}-\d{2}') THEN try_strptime(b, '%Y-%m-%d')
    WHEN regexp_full_match(b, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN (try_cast(b AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS ts FROM p)
SELECT id, name, age, birthday, rank::INT AS rank FROM (
  SELECT id, name, age, birthday, row_number() OVER (ORDER BY age ASC NULLS LAST, id) AS rank FROM t
  WHERE ts >= TIMESTAMP '1991-01-01' AND ts < TIMESTAMP '2010-10-11') WHERE rank <= 10"""
BIRTHDAY_UTC_SQL = f"SELECT id, birthday, {mixed_ts_sql('birthday')} AS birthday_ts FROM people"
