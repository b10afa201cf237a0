"""Structured Streaming versions of the whole jobs.

Each stream reads landed response files as they arrive and runs the batch
operators per micro-batch in ``foreachBatch``.  Every output a batch writes is
keyed by its batch id (a ``batch_id`` partition or a ``v=<batch_id>`` version
folder), so a batch replayed after a failure overwrites its own output and a
restart from the checkpoint never adds rows twice.
"""
