"""Jobs over product names: fuzzy term lookup and windowed rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import paging, ranking
from quarry.session import read_table


def _products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "products")


def fuzzy_name_term(spark: SparkSession, base: str, term: str = "peazoi") -> DataFrame:
    """Products with a name token within AUTO edits of the unanalysed term,
    with the least edit count."""
    m = ranking.fuzzy_token_match(_products(spark, base), "id", ["product_name"], [term])
    return m.groupBy("id").agg(F.min("edits").cast("int").alias("edits"))


def rescore(spark: SparkSession, base: str, query: str = "COLUT VH5519", window: int = 10,
            slop: int = 10) -> DataFrame:
    """BM25 match on product names; only the `window` best matches get the
    sloppy-phrase score added (statistics from the whole collection)."""
    p = _products(spark, base)
    hits = ranking.search(spark, p, "id", "product_name", query).drop("phrase_freq", "least_slop")
    top = paging.top_k(hits, [F.col("match").desc(), F.col("id").asc()], window).select("id")
    # The window holds at most `window` ids.
    in_window = p.join(F.broadcast(top), "id", "left_semi")
    phr = ranking.phrase_hits(spark, in_window, "id", "product_name", query, slop)
    j = (hits.join(F.broadcast(top.withColumn("rescored", F.lit(True))), "id", "left")
         .join(F.broadcast(phr), "id", "left"))
    rescored = F.coalesce("rescored", F.lit(False))
    bonus = F.when(rescored, F.coalesce(ranking.phrase_score(F.col("phrase_freq")), F.lit(0.0))).otherwise(0.0)
    return j.select("id", (F.col("match") + bonus).alias("score"), rescored.alias("rescored"))
