"""Structured Streaming jobs: keyed readings, daily site means and daily fire counts.

Each job reads a folder of Parquet files as a stream, keeps its state in a
checkpoint under the job's output folder, and applies every micro-batch to
keyed tables with ``foreachBatch``.  A stopped job restarted on the same
folder resumes from its checkpoint; replayed micro-batches rewrite the same
values, so nothing is lost or counted twice.
"""
