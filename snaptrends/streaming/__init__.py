"""Structured Streaming jobs.

All four jobs use ``foreachBatch`` with an idempotent sink: every micro-batch
first merges its rows into a state table kept as Parquet partitioned by run
(rows already present are skipped with an anti-join), then recomputes only the
runs the batch touched and replaces those partitions with dynamic overwrite.
A batch replayed after a failure therefore finds its rows already merged and
rewrites the same partitions, and a restarted query resumes from its checkpoint
without loss or double counting.  Late rows of old runs simply touch old
partitions again; no watermark ever drops them.
"""
