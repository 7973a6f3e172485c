"""Continuous versions of the jobs, on Structured Streaming.

Every stream records its progress in a checkpoint folder, and each
micro-batch writes its output to a folder named by the batch id, replacing
it if the batch is replayed after a failure, so outputs are exactly once
even though ``foreachBatch`` itself is at-least-once.
"""
