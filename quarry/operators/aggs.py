"""Bucket and metric aggregations.  Spark plans each as a partial (map-side)
and a final aggregate, so a hot bucket never gathers its rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.paging import top_k, top_k_per_group
from quarry.session import materialize


def terms_agg(df: DataFrame, key: str, size: int = 10, *, distinct_per: str | None = None,
              rank_col: str = "rank", extra_aggs: list | None = None) -> DataFrame:
    """The `size` most frequent non-null values of `key` with doc_count,
    ties by key, and rank 1..size.  With `distinct_per`, a value counts once
    per distinct value of that column (e.g. once per document)."""
    base = df.where(F.col(key).isNotNull())
    if distinct_per is not None:
        base = base.select(key, distinct_per).distinct()
    aggs = [F.count(F.lit(1)).alias("doc_count")] + list(extra_aggs or [])
    counts = base.groupBy(key).agg(*aggs)
    return top_k(counts, [F.col("doc_count").desc(), F.col(key).asc()], size, rank_col)


def array_terms(df: DataFrame, id_col: str, array_col: str, key: str = "tag") -> DataFrame:
    """(id, key) for every non-null element of a multi-valued field."""
    return (df.select(F.col(id_col).alias("_doc"), F.explode(array_col).alias(key))
            .where(F.col(key).isNotNull()))


def metric_stats(df: DataFrame, field: str, prefix: str) -> DataFrame:
    """One row: min, max and value count of `field`, plus all rows."""
    return df.agg(F.min(field).alias(f"min_{prefix}"), F.max(field).alias(f"max_{prefix}"),
                  F.count(field).alias(f"{prefix}_count"), F.count(F.lit(1)).alias("doc_count"))


def marking_terms(docs: DataFrame, group: str, words: str, marked: str, size: int = 10, least: int = 3) -> DataFrame:
    """(group, rank, word, marked_docs, docs, score): for every value of `group`, null
    included, the words that are more common in its marked documents than in all.

    `words` is an array column, in which repeats count once; `marked` is a boolean one.
    With e and a the parts of the marked and of all documents that hold a word, its
    score is (e - a) * e / a.  Words in fewer than `least` marked documents take no part.
    """
    # A null word stands for the document itself, so one aggregate counts words and documents.
    each = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.array_distinct(words), F.array())))
    counts = materialize(docs.select(group, marked, each.alias("word")).groupBy(group, "word").agg(
        F.count("*").alias("docs"), F.count_if(marked).alias("marked_docs")), "word-counts")
    totals = counts.where("word is null and marked_docs > 0").select(
        F.col(group).alias("_group"), F.col("docs").alias("_docs"), F.col("marked_docs").alias("_marked"))
    part, overall = F.col("marked_docs") / F.col("_marked"), F.col("docs") / F.col("_docs")
    # Compared as whole numbers, so that equal parts are never taken for different ones.
    more = F.col("marked_docs") * F.col("_docs") > F.col("docs") * F.col("_marked")
    found = (counts.where(F.col("word").isNotNull() & (F.col("marked_docs") >= least))
             .join(totals, F.col(group).eqNullSafe(F.col("_group"))).where(more)
             .withColumn("score", (part - overall) * part / overall))
    return top_k_per_group(found, [group], [F.round("score", 6).desc(), F.col("word").asc()], size, tiebreak_cols=["word"]) \
        .select(group, "rank", "word", "marked_docs", "docs", "score")


# Values that one summary keeps.  A count is off by at most 3.5 / 2^19 (0.0007%) of
# the rows summarised, and exact while they hold no more different values than this.
TRACKED = 300_000
# Values estimated for each place asked for, so that ties are cut by value.
SPARE = 100


def summarize_terms(df: DataFrame, key: str, by: list[str], tracked: int = TRACKED) -> DataFrame:
    """One mergeable summary of the most frequent non-null values of `key` for each
    group: the `by` columns and ``summary``, whose size is bounded whatever the rows."""
    return (df.where(F.col(key).isNotNull()).groupBy(*by)
            .agg(F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})").alias("summary")))


def merge_summaries(summaries: DataFrame, by: list[str], tracked: int = TRACKED) -> DataFrame:
    """One summary for each group of `by`, as if its rows had been summarised at once."""
    return summaries.groupBy(*by).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))


def summary_top_terms(summaries: DataFrame, key: str, by: list[str], size: int = 10, count: str = "doc_count") -> DataFrame:
    """The `size` most frequent values of each summary as `key`, with their number and
    rank 1..size, ties by value."""
    found = (summaries.select(*by, F.explode(F.expr(f"approx_top_k_estimate(summary, {size * SPARE})")).alias("found"))
             .select(*by, F.col("found.item").alias(key), F.col("found.count").alias(count)))
    # At most size * SPARE rows for each summary.
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(count).desc(), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)
