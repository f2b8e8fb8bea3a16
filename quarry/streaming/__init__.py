"""Incremental jobs on Structured Streaming.

Every job reads its source with ``readStream``, keeps its offsets in a
checkpoint folder and handles each micro-batch in ``foreachBatch``.  Output
of micro-batch ``n`` goes to a folder named after ``n`` and is written with
overwrite, so a batch that is replayed after a failure replaces its own
output instead of adding to it: restarts neither lose nor repeat rows.

Keyed state (seen log ids, running counts, winning import lines) lives in
Spark's streaming state store, partitioned by key across executors.  For key
sets larger than executor memory, run the session with the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
"""
