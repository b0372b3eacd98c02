"""Structured Streaming jobs: ingest into the store, backfill, and live counters.

Stateful results that must count each invoice number once are kept as
folders of per-batch files under the job's state folder (on the shared
checkpoint storage). Each micro-batch ``N`` reads only what batches before
``N`` wrote and overwrites its own ``batch_id=N`` folder, so a batch replayed
after a failure produces the same files again: no loss and no duplicates,
with no unbounded in-memory state.
"""
