"""Structured Streaming ingest: landing files to bronze, silver and gold, resumable.

Every micro-batch is handled by ``foreachBatch`` with writes that are
idempotent for a replayed batch, so a restart from the checkpoint never loses
or repeats a line.  ``trigger="60 seconds"`` runs continuously; ``once=True``
processes everything available and stops.
"""
