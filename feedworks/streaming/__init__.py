"""Structured Streaming jobs: ingest, lake replication and report refreshes.

All streams write through ``foreachBatch``.  Each attempt at a micro-batch has
a folder of its own (``batch_id=N/attempt=...``) and only a finished one is
read, so a batch that is retried after a failure is stored once.  Offsets
live in the checkpoint, so a restart resumes where the last committed batch
ended.
"""
