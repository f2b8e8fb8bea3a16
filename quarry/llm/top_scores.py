"""Exact nearest vectors by inner product with one KD-tree per shard.

A shard's vectors are split at the median of their widest component until a
leaf holds few of them; each leaf keeps the tight box around its vectors.  The
largest inner product that a box allows bounds every vector in it, so a query
visits leaves from the highest bound down and stops at the first below its
k-th best score.  Each query first searches one shard, its home; the k-th score
found there goes with it to all other shards as the mark to beat.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

RESULT = "query_id long, vec_id long, score long"


def _leaves(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    todo, done = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        part = vectors[rows]
        widest = np.argmax(part.max(0) - part.min(0))
        split = np.argpartition(part[:, widest], len(rows) // 2)
        todo += [rows[split[:len(rows) // 2]], rows[split[len(rows) // 2:]]]
    return done


def _best(query: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `k` best rows of each query, ties to the smaller id, ordered by query."""
    order = np.lexsort((ident, -score, query))
    query, score, ident = query[order], score[order], ident[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], ident[keep]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 floor: np.ndarray, k: int, leaf: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, score, id) of the `k` best vectors of a shard for each
    query, leaving out the query's own id and scores below `floor`.

    Components are whole numbers held as floats, so that sums are exact below 2**53.
    """
    parts = _leaves(vectors, leaf)
    low = np.array([vectors[p].min(0) for p in parts])
    high = np.array([vectors[p].max(0) for p in parts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    floor = floor.astype(float)
    found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    active = np.arange(len(queries))
    for step in range(len(parts)):
        leaf_of = visits[active, step]
        alive = bounds[active, leaf_of] >= floor[active]
        active, leaf_of = active[alive], leaf_of[alive]
        if not len(active):
            break
        new = [found]
        for x in np.unique(leaf_of):
            rows = active[leaf_of == x]
            scores = queries[rows] @ vectors[parts[x]].T
            ident = ids[parts[x]]
            q, v = np.nonzero((scores >= floor[rows, None]) & (ident[None, :] != query_ids[rows, None]))
            new.append((rows[q], scores[q, v], ident[v]))
        found = _best(*(np.concatenate(x) for x in zip(*new)), k)
        last = np.flatnonzero(np.diff(np.append(found[0], -1)))
        full = last[(last >= k - 1) & (found[0][last - (k - 1)] == found[0][last])]
        floor[found[0][full]] = np.maximum(floor[found[0][full]], found[1][full])
    return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float).reshape(rows, -1)


def top_inner_products(vectors: DataFrame, is_query, k: int, key: str = "vec_id", vector: str = "embedding",
                       scale: int = 1024, shard_rows: int = 20_000, query_rows: int = 50_000) -> DataFrame:
    """The `k` highest inner products of every row of `vectors` that meets the
    condition `is_query` with all other rows: query_id, rank (from 1), vec_id, score.

    Components are scaled and rounded down to whole numbers.  Ties go to the
    smaller key.  A row takes no part if its key or vector is null or empty, or
    a component is null or not finite.  Vectors are compared with those of their
    own length.  Of several rows with the same key, each is a candidate and each
    query result counts once.  Fewer than `k` candidates give fewer rows.
    `shard_rows` and `query_rows` bound what one task holds, not what is compared.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(key).cast("long").alias("vec_id"), whole.alias("v"), is_query.alias("asks")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = math.ceil(total / shard_rows) or 1, math.ceil(asking / query_rows) or 1
    place = F.pmod(F.xxhash64("vec_id", "v"), F.lit(shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    width = F.size("v").alias("width")
    held = rows.select("vec_id", "v", width, place, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = (rows.where("asks").dropDuplicates(["vec_id", "v"])
             .select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), width, place, block))

    def search(mine: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(mine) and len(queries):
            query_ids = queries["query_id"].to_numpy()
            q, score, ident = search_shard(mine["vec_id"].to_numpy(), _matrix(mine["v"], len(mine)), query_ids,
                                           _matrix(queries["q"], len(queries)), queries["floor"].to_numpy(), k)
            found = (query_ids[q], ident, score.astype(np.int64))
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    def searched(queries: DataFrame) -> DataFrame:
        by = ["width", "shard", "block"]
        return held.groupBy(*by).cogroup(queries.groupBy(*by)).applyInArrow(search, RESULT)

    lowest = F.lit(-(2**62)).cast("long")
    at_home = materialize(searched(asked.withColumn("floor", lowest)), "home_scores")
    marks = (at_home.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
             .where(F.col("n") >= k).select("query_id", "floor"))
    away = (asked.join(marks, "query_id", "left")
            .select("query_id", "q", "width", "block", F.coalesce("floor", lowest).alias("floor"), F.filter(
                F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard")).alias("others"))
            .withColumn("shard", F.explode("others")).drop("others"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.union(searched(away)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)
