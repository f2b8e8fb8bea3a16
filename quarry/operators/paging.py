"""Sorting, ranking, paging and top-k without funnelling data into one task.

* Global top-k and pages use ``orderBy(...).offset(n).limit(k)``, which Spark
  plans as a per-partition top-k followed by a small merge.
* A rank over a whole table uses a range-partitioned sort, per-partition
  ordinals and a prefix sum of the (few) partition sizes -- never a window
  without a partition key.
* Top-k per group ranks within salted sub-groups first, so a group holding a
  large share of the rows is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

SALT_BUCKETS = 32
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` 1..n following `order`, which must be a total order
    (end it with a unique key).  Works at any size: rows are range
    partitioned and sorted, each partition numbers its rows, and a prefix
    sum over the per-partition counts turns local ordinals into ranks.  The
    numbered rows are written once so both uses see identical rows."""
    order = _cols(order)
    s = (df.repartitionByRange(*order).sortWithinPartitions(*order)
         .withColumn("_mid", F.monotonically_increasing_id()))
    # Sizes and rows must come from the very same partitions: range bounds
    # are sampled per evaluation, so the numbered rows are written once.
    s = materialize(s, "numbered-rows")
    s = s.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)) \
         .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
    counts = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: tiny, so a running sum over it is cheap.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (s.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_off") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_off"))


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank", offset: int = 0) -> DataFrame:
    """Rows offset+1..offset+k of `order` with their 1-based ordinal."""
    order = _cols(order)
    page = df.orderBy(*order).offset(offset).limit(k) if offset else df.orderBy(*order).limit(k)
    # At most k rows remain, so an unpartitioned window here is harmless.
    return page.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


# Pages ending beyond this many rows are cut from a whole-table rank
# instead of a per-partition ordered limit, whose memory grows with the depth.
DEEP_PAGE_ROWS = 100_000


def paginate(df: DataFrame, order, from_: int = 0, size: int = 10, ordinal_col: str = "ordinal") -> DataFrame:
    """One page: skip `from_` rows, take `size`, with ordinals from_+1.."""
    if from_ + size > DEEP_PAGE_ROWS:
        ranked = global_rank(df, order, ordinal_col)
        return ranked.where(F.col(ordinal_col).between(from_ + 1, from_ + size))
    return top_k(df, order, size, ordinal_col, from_).withColumn(ordinal_col, F.col(ordinal_col).cast("bigint"))


def save_pages(df: DataFrame, order, size: int, location: str) -> DataFrame:
    """Write `df` in `order`, a total order, as pages of `size` rows at `location`:
    its columns plus ``page`` and ``line``, both from 1.

    The files follow the order, so their statistics let a reader that goes on after
    some page skip what lies before it (see `rows_after`)."""
    at = F.col("place") - 1
    pages = global_rank(df, order, "place").select(
        (F.floor(at / size) + 1).alias("page"), (at % size + 1).cast("int").alias("line"), *df.columns)
    pages.sortWithinPartitions("page", "line").write.parquet(location)
    return df.sparkSession.read.parquet(location)


def rows_after(saved: DataFrame, page: int, line: int) -> DataFrame:
    """All saved rows after row `line` of page `page`.  The bound on the page reaches
    the Parquet reader."""
    return saved.where((F.col("page") >= page) & ((F.col("page") > page) | (F.col("line") > line)))


def next_page(saved: DataFrame, page: int, line: int) -> DataFrame:
    """The rows after row `line` of page `page`, as many as a page holds."""
    return rows_after(saved, page, line).where((F.col("page") == page) | ((F.col("page") == page + 1) & (F.col("line") <= line)))


def top_k_per_group(df: DataFrame, group_cols: list[str], order, k: int, rank_col: str = "rank",
                    tiebreak_cols: list[str] | None = None, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first k rows of every group by `order` with rank 1..k.

    Stage one ranks inside (group, salt) sub-groups, salt being a hash of
    `tiebreak_cols`; only k rows per sub-group survive.  Stage two ranks the
    at most k * salt_buckets survivors of each group.
    """
    order = _cols(order)
    salt_src = [F.col(c) for c in (tiebreak_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def hit_summary(hits: DataFrame, score_col: str = "score") -> DataFrame:
    """One row: total hits and the top score (null without hits)."""
    return hits.agg(F.count(F.lit(1)).alias("total"), F.max(score_col).alias("max_score"))


def page_with_total(hits: DataFrame, order, page: int, size: int, score_col: str = "score") -> DataFrame:
    """A zero-based page of `hits` in `order`, each row carrying the total
    number of hits and the top score over all of them."""
    pg = paginate(hits, order, page * size, size)
    # The summary is a global aggregate: exactly one row.
    return pg.join(F.broadcast(hit_summary(hits, score_col)), how="inner", on=F.lit(True))
