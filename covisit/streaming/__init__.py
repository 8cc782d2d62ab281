"""Structured Streaming jobs over the view topic and the landed views.

Each job is a ``foreachBatch`` handler that reads the previous committed
snapshot, applies the micro-batch with the batch functions of
:mod:`covisit.operators`, writes the next snapshot and commits it under the
micro-batch id. A retried or replayed micro-batch finds its id committed and
does nothing, or is written to new folders, so each batch is applied
exactly once. The stream's checkpoint and the snapshots live under
one root folder.
"""
