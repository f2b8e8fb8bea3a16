"""Applying a change log to a collection, as a resumable batch job or as a
stream of change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.documents import PEOPLE_COLUMNS
from quarry.operators.changes import apply_change_log, parse_change_log
from quarry.streaming.state import VersionedTable


class ChangeLogApplier:
    """Applies change batches in (batch_id, seq) order to a versioned table.

    Each run writes a new table version together with the last applied
    batch_id.  Changes of batches at or below that id are skipped, so a rerun
    after a stop resumes with the next batch and never applies one twice.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.table = VersionedTable(spark, state_root)

    def apply(self, initial: DataFrame, changes: DataFrame, version: int | None = None) -> DataFrame:
        prev_version, last_batch = self.table.latest(before=version)
        current = initial if prev_version is None else self.table.read(prev_version)
        pending = changes if last_batch is None else changes.where(F.col("batch_id") > last_batch)
        top = pending.agg(F.max("batch_id")).first()[0]
        if top is None:
            return current.select(*PEOPLE_COLUMNS)
        new = apply_change_log(current.select(*PEOPLE_COLUMNS), parse_change_log(pending))
        v = version if version is not None else (prev_version or 0) + 1
        return self.table.write(new, v, top)

    def run(self, initial: DataFrame, changes: DataFrame) -> DataFrame:
        return self.apply(initial, changes)

    def current(self, initial: DataFrame) -> DataFrame:
        v, _ = self.table.latest()
        return initial.select(*PEOPLE_COLUMNS) if v is None else self.table.read(v)
