"""Structured Streaming jobs.

Micro-batches are written with ``foreachBatch`` into folders partitioned by
batch id and overwritten per batch, so a batch replayed after a failure
replaces its own output instead of adding to it; the checkpoint then records
the batch as done.  Together that gives exactly-once results across restarts.
"""
