"""Collections as catalog objects: create, alias, test, drop, scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, name: str, schema: StructType | str, location: str,
                 bucket_key: str | None = None, buckets: int = 3) -> DataFrame:
    """Create an empty Parquet collection at `location`, registered as `name`.
    With `bucket_key` the files are bucketed by it so later keyed joins on
    the same key need no shuffle."""
    empty = spark.createDataFrame([], schema)
    w = empty.write.format("parquet").option("path", location).mode("errorifexists")
    if bucket_key:
        w = w.bucketBy(buckets, bucket_key).sortBy(bucket_key)
    w.saveAsTable(name)
    return spark.table(name)


def register_alias(spark: SparkSession, alias: str, table: str) -> DataFrame:
    """A second name for a collection.  It is a view over the name, so it
    shows whatever the table holds when read, without re-registering."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{alias}` AS SELECT * FROM `{table}`")
    return spark.table(alias)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a collection if present (views included)."""
    if spark.catalog.tableExists(name):
        if any(t.name == name and t.isTemporary for t in spark.catalog.listTables()):
            spark.catalog.dropTempView(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def multi_table_scan(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Rows of several collections side by side, tagged with table_name;
    columns a table lacks are null."""
    out = None
    for name, df in tables.items():
        keep = [c for c in columns if c in df.columns]
        part = df.select(F.lit(name).alias("table_name"), *keep)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("table_name", *columns)
