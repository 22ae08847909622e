"""Structured Streaming jobs that keep stored tables current as rows land.

Every stream writes through ``foreachBatch`` into a folder per micro-batch
(``batch_id=N``), overwritten on replay, so a restart from the checkpoint
re-runs the unfinished batch without counting a row twice.  Readers merge the
batches; after a run, many batches are compacted into one snapshot.
"""
