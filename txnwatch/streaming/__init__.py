"""Structured Streaming versions of the live-feed jobs.

Every job reads its feed folder as a file stream with a checkpoint, so a
restart resumes from the last committed micro-batch.  Outputs are written
per micro-batch into `epoch=<id>` folders with overwrite: when Spark replays
a batch after a failure, the batch replaces its own earlier attempt, which
makes the outputs exactly-once.
"""
