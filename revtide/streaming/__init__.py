"""Continuous forms of capture, feed numbering and push apply.

Each reads its input with ``readStream`` and does its per-micro-batch work in
``foreachBatch``, writing segments named by the batch id so that a batch
replayed after a failure rewrites its own output instead of adding to it.
"""
