"""Incremental jobs over delivered lines, with checkpoints and exactly-once sinks.

Every job reads the delivered flight (or weather) lines as a file stream,
keeps its progress in a checkpoint folder and writes to a sink that a
restart can neither skip nor double: the Parquet file sink (its commit log
makes appends exactly-once) or ``foreachBatch`` writes that are idempotent
per batch.  ``run_available`` processes everything delivered so far and
stops, so the same job serves scheduled runs and continuous ones.
"""
