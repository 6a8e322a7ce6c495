"""Structured Streaming versions of publishing, raw storage and progress tracking.

All streams write through ``foreachBatch`` into one folder per micro-batch id,
overwritten on replay, so a batch re-run after a failure replaces its own
output instead of adding to it.  Readers merge the batch folders.  No stream
uses a watermark: late rows are never dropped, they update old keys.
"""
