"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame from any source, its target tables and a
:class:`~tallyboard.streaming.runs.Run`, and returns the started query. Results are independent of
batch size, arrival order and restarts. Updates can arrive weeks late and none may be dropped, so no
job sets a watermark; state is stored in RocksDB, on disk rather than on the heap.

Each job has a trial run function taking ``(spark, location)``, which streams a standard Parquet
table into scratch storage and returns the final result.
"""
