"""Dealing documents to shards by jump consistent hashing.

A key starts in shard 0 and jumps ahead to ever later shards; each landing
place decides, with a hash of the key, where the next jump ends.  The last
landing place below the number of shards is the key's shard.  No table of
shards is kept, and appending a shard moves only the keys whose next jump ends
in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import numbered
from quarry.session import read_table


def jump_shard(key: str | Column, shards: int) -> Column:
    """The shard, 0 to `shards` - 1, of a key.

    Equal keys share a shard; null is a key like any other.
    """
    key = F.col(key) if isinstance(key, str) else key

    def landing(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        return F.least(F.floor((at + 1) / draw), F.lit(shards).cast("long"))

    def jump(state: Column, _: Column) -> Column:
        ahead = state["ahead"]
        return F.when(ahead < shards, F.struct(ahead.alias("at"), landing(ahead).alias("ahead"))).otherwise(state)

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("at"), landing(zero).alias("ahead"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of `docs` with its place: (key, size, text_crc32, law, shard,
    slot, grown_shard).

    `size` is the text's UTF-8 bytes plus 16 for the row itself; `slot` numbers
    the rows of a shard from 0 without gaps; `grown_shard` is the shard if one
    more is appended.  A null text counts as empty, a null key as a key, and
    rows with the same key each take their own slot in the same shard.  Other
    columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"))
    return (numbered(placed, ["shard"], ["doc_id"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards by their key."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 40)
