"""Structured Streaming jobs over raw extracts that arrive in batches.

Raw files land in a folder in load order and are read with
``readStream``.  State lives in two places, both restart-safe:

* Spark's own state store and checkpoint (dedup and aggregation state),
* tables written by ``foreachBatch`` under one folder per batch id, which
  a re-run of the same batch after a failure simply overwrites.
"""
