"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """`name`, or a longer form of it that no column of `df` has (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str, slices: int = 256) -> DataFrame:
    """`df` with the column `name`: gapless numbers from 0 within each group.

    A group of any size is numbered in parallel: its rows are dealt to
    `slices` by a hash of the `order` columns, numbered inside a slice, and
    moved up by the rows of the slices before it.  Group columns must not be
    null.  Rows that are equal in every `order` column take their numbers in
    any order.
    """
    part, before = unused(df, "slice"), unused(df, "before")
    rows = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(slices)))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*groups, part).agg(F.count("*").alias(before))
               .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy(*groups, part).orderBy(*order)) - 1
    return (rows.withColumn(name, inside).join(offsets, [*groups, part])
            .withColumn(name, F.col(name) + F.col(before)).select(*df.columns, name))


def all_of(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of about `rows` rows from batches that are sorted by the long
    column `key`; no group of equal keys is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table[:cut]
            held = table[cut:].to_batches()
    if held:
        yield pa.Table.from_batches(held)
