"""Structured Streaming jobs over the click-log topic.

Every job reads the log stream with an explicit schema, drops replayed
messages with Spark-managed de-duplication state on ``seq``, and writes
sinks whose content does not depend on micro-batch sizes, replays or
restarts from the checkpoint: file sinks are exactly-once through their
commit log, and ``foreachBatch`` sinks replace the partition of their batch
id, so a re-executed batch overwrites itself.
"""
