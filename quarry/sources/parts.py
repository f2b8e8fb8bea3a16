"""A table kept in parts, of which a change rewrites only those it touches.

Rows lie under ``<root>/rows/change=<name>/<part column>=<value>``; files are never
altered.  After each change one small list, written last as a single file, names the
folders that make up the table.  A write that stops early leaves no list, so readers
keep seeing the table as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.streaming.state import read_if_exists


class PartedTable:
    """Rows of `schema` in parts by the column `part`, which has few values (such as
    days) and may be null.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part: str):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        self.names = schema.names
        self.part_type = schema[part].dataType
        self.stored = StructType([f for f in schema if f.name != part]).add("change", "string").add(part, self.part_type)

    def _folders(self) -> tuple[int, list[tuple[str, object]]]:
        """(version, [(change, part)]) of the newest complete list."""
        lists = read_if_exists(self.spark, f"{self.root}/lists")
        if lists is None:
            return 0, []
        version = lists.agg(F.max("version")).first()[0]
        return version, [(r["change"], r["part"]) for r in lists.where(F.col("version") == version).collect() if r["change"]]

    def _write_list(self, version: int, folders: list[tuple[str, object]]) -> None:
        rows = folders or [(None, None)]
        schema = StructType().add("change", "string").add("part", self.part_type)
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.root}/lists/version={version}")

    def _rows(self, folders: list[tuple[str, object]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.stored).select(*self.names)
        changes: dict[str, list] = {}
        for change, part in folders:
            changes.setdefault(change, []).append(part)
        wanted = reduce(or_, [(F.col("change") == c) & self._in(parts) for c, parts in changes.items()])
        return self.spark.read.schema(self.stored).parquet(f"{self.root}/rows").where(wanted).select(*self.names)

    def _in(self, parts: list) -> Column:
        return F.col(self.part).isin([p for p in parts if p is not None]) | (F.col(self.part).isNull() & F.lit(None in parts))

    def _store(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write `rows` to a new folder; its name and the rows of each part."""
        change = f"c-{uuid.uuid4().hex}"
        # Large parts are split over several tasks and small ones share a task.
        (rows.select(*self.names).hint("rebalance", self.part)
         .write.partitionBy(self.part).parquet(f"{self.root}/rows/change={change}"))
        found = self.spark.read.schema(self.stored).parquet(f"{self.root}/rows").where(F.col("change") == change)
        return change, self._counts(found)

    def _counts(self, rows: DataFrame) -> DataFrame:
        """Rows of each part, held as a local table: one row for each part."""
        counts = rows.groupBy(self.part).agg(F.count("*").alias("rows"))
        return self.spark.createDataFrame(counts.collect(), counts.schema)

    def read(self) -> DataFrame:
        """The table as of now.  The result stays readable and unchanged whatever is
        written later."""
        return self._rows(self._folders()[1])

    def add(self, rows: DataFrame, key: str) -> DataFrame:
        """Add the rows whose `key` their part does not hold yet; returns how many
        each part gained.  Files already there stay as they are, and adding the same
        rows again changes nothing.  `rows` hold each key once."""
        version, folders = self._folders()
        parts = [r[0] for r in rows.select(self.part).distinct().collect()]
        known = self._rows([f for f in folders if f[1] in parts]).select(key)
        change, counts = self._store(rows.join(known, key, "left_anti"))
        new = [(change, r[self.part]) for r in counts.collect()]
        if new:
            self._write_list(version + 1, folders + new)
        return counts

    def delete(self, condition: Column) -> DataFrame:
        """Delete the rows that meet `condition`; returns how many each part lost.
        Only parts that lose rows are written anew."""
        version, folders = self._folders()
        lost = self._counts(self._rows(folders).where(condition))
        touched = [r[self.part] for r in lost.collect()]
        if touched:
            left = self._rows([f for f in folders if f[1] in touched]).where(~F.coalesce(condition, F.lit(False)))
            change, counts = self._store(left)
            self._write_list(version + 1, [f for f in folders if f[1] not in touched]
                             + [(change, r[self.part]) for r in counts.collect()])
        return lost
