"""Structured Streaming jobs: landed responses and snapshots processed as they arrive.

Every job keeps its progress in a checkpoint under the shared folder and
writes so that a replayed micro-batch changes nothing: appends go to a
folder keyed by the batch id (overwritten on replay), aggregates live in
Spark's checkpointed state and are rewritten whole, and merges are guarded
by a ledger.
"""
