"""Jobs over intercept events: buckets, membership, range scans and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_range, utc_date, utc_instant
from quarry.operators import aggs, filters, paging
from quarry.session import materialize, new_location, read_table
from quarry.sources import documents


def _intercepts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "intercepts")


def top_nids(spark: SparkSession, base: str) -> DataFrame:
    """The ten nids with the most intercept rows."""
    return aggs.terms_agg(_intercepts(spark, base), "nid", 10).select("nid", "doc_count", "rank")


def listed_nids(spark: SparkSession, base: str) -> DataFrame:
    """Intercepts whose nid is exactly one of three values."""
    return (_intercepts(spark, base).where(filters.terms("nid", ["0008675309", "0042424242", "0000000000"]))
            .select("intercept_id", "nid"))


def range_scan(spark: SparkSession, base: str, lo: str = "2019-11-20 00:00:00",
               hi: str = "2019-12-05 12:00:00") -> DataFrame:
    """Every intercept with lo <= time <= hi (UTC), no limit.  A caller wanting
    a cursor can iterate with ``toLocalIterator()``."""
    t = _intercepts(spark, base)
    return t.where(documents.time_range("intercept_time", utc_instant(lo), utc_instant(hi))) \
        .select("intercept_id", "nid", "intercept_time")


def export_december_nids(spark: SparkSession, base: str, lo_day: str = "2019-12-01",
                         hi_day: str = "2019-12-20") -> DataFrame:
    """nid of every intercept of the inclusive date range written as a
    headerless one-column CSV; returns the written lines read back."""
    lo, hi = day_range(lo_day, hi_day)
    t = _intercepts(spark, base)
    rows = t.where((F.col("intercept_time") >= lo) & (F.col("intercept_time") < hi)).select("nid")
    loc = new_location(spark, "intercept-nids-csv")
    documents.export_csv_column(rows, "nid", loc)
    return documents.read_lines(spark, loc).select(F.col("line").alias("nid"))


def week_top_nids(spark: SparkSession, base: str) -> DataFrame:
    """For every day the ten busiest nids of the seven days up to it.

    One summary a day is saved; a week is merged from seven of them, so a new day
    costs a scan of that day alone."""
    t = _intercepts(spark, base).where("nid is not null and intercept_time is not null")
    days = materialize(aggs.summarize_terms(t.withColumn("day", utc_date("intercept_time")), "nid", ["day"]), "nid-days")
    reach = F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day")
    weeks = aggs.merge_summaries(days.select(reach, "summary").join(days.select("day"), "day", "left_semi"), ["day"])
    return aggs.summary_top_terms(weeks, "nid", ["day"], 10, "intercepts").select("day", "nid", "intercepts", "rank")


def page_export(spark: SparkSession, base: str, size: int = 5000) -> DataFrame:
    """All intercepts in time order, saved as pages of 5,000.  A reader that stopped
    goes on with `paging.next_page` or `paging.rows_after`."""
    t = _intercepts(spark, base).select("intercept_id", "nid", "intercept_time")
    return paging.save_pages(t, [F.col("intercept_time").asc_nulls_last(), "intercept_id"], size,
                             new_location(spark, "intercept-pages"))


# ------------------------------------------- reference SQL (DuckDB) ---

TOP_NIDS_SQL = """SELECT nid, doc_count, rank::INT AS rank FROM (
  SELECT nid, count(*) AS doc_count, row_number() OVER (ORDER BY count(*) DESC, nid) AS rank
  FROM intercepts WHERE nid IS NOT NULL GROUP BY nid) WHERE rank <= 10"""
LISTED_NIDS_SQL = ("SELECT intercept_id, nid FROM intercepts "
                   "WHERE nid IN ('0008675309', '0042424242', '0000000000')")
RANGE_SCAN_SQL = ("SELECT intercept_id, nid, intercept_time FROM intercepts WHERE intercept_time "
                  "BETWEEN TIMESTAMPTZ '2019-11-20 00:00:00+00' AND TIMESTAMPTZ '2019-12-05 12:00:00+00'")
DECEMBER_NIDS_SQL = ("SELECT coalesce(nid, '') AS nid FROM intercepts WHERE intercept_time >= "
                     "TIMESTAMPTZ '2019-12-01 00:00:00+00' AND intercept_time < TIMESTAMPTZ '2019-12-21 00:00:00+00'")
WEEK_TOP_NIDS_SQL = """WITH d AS (
  SELECT (intercept_time AT TIME ZONE 'UTC')::DATE AS day, nid, count(*) AS n FROM intercepts
  WHERE nid IS NOT NULL AND intercept_time IS NOT NULL GROUP BY ALL),
w AS (SELECT e.day, d.nid, sum(d.n)::BIGINT AS intercepts FROM (SELECT DISTINCT day FROM d) e
  JOIN d ON d.day BETWEEN e.day - 6 AND e.day GROUP BY ALL)
SELECT day, nid, intercepts, (row_number() OVER (PARTITION BY day ORDER BY intercepts DESC, nid))::INT AS rank
FROM w QUALIFY rank <= 10"""
PAGE_EXPORT_SQL = """SELECT (place - 1) // 5000 + 1 AS page, ((place - 1) % 5000 + 1)::INT AS line, intercept_id, nid, intercept_time
FROM (SELECT *, row_number() OVER (ORDER BY intercept_time NULLS LAST, intercept_id) AS place FROM intercepts)"""
