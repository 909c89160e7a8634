"""Structured Streaming jobs.

Both jobs write through ``foreachBatch`` into one folder per micro-batch id, which
the batch overwrites: a batch replayed after a failure replaces its own output, so
restarting from the checkpoint neither loses nor repeats rows.
"""
