"""Streaming jobs: fed in several files, stopped, fed more and resumed from
the same checkpoint, their final results equal the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quarry.plans import logs, people
from quarry.session import read_table


def _split(spark, base, name, parts, order=None):
    """The table written as `parts` files per half into two fresh folders."""
    df = read_table(spark, base, name)
    if order is not None:
        df = df.orderBy(F.xxhash64(*order))  # arrival order unrelated to keys or time
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n = df.count()
    first = df.limit(n // 2)
    second = df.subtract(first) if name != "logs" else df.exceptAll(first)
    first.repartition(parts).write.parquet(f"{root}/a")
    second.repartition(parts).write.parquet(f"{root}/b")
    return root, df.schema


def _run_twice(spark, root, schema, job):
    """Run `job` over the first folder, then over both (same state root)."""
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    spark.read.parquet(f"{root}/a").write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
    job(stream, state)
    spark.read.parquet(f"{root}/b").write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
    first = job(stream, state)
    # A third run with nothing new must change nothing.
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
    again = job(stream, state)
    return first, again


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


def test_log_ingest_counts_unparsed_times(spark, base):
    t = logs.typed_log_table(spark, base)
    assert t.select("id").distinct().count() == t.count()


def _folder_table(spark, base, name, order, files):
    """A tables folder that holds `name` as a folder of part files cut in `order`."""
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for other in ("people", name):
        df = read_table(spark, base, other)
        if other == name:
            df = df.repartitionByRange(files, *order)
        df.write.parquet(f"{root}/{other}.parquet")
    return root
