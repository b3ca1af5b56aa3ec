"""Structured Streaming jobs: event intake, live DAU, live mart and continuous file loads.

Every job runs as micro-batches with a checkpoint. Outputs are written per
micro-batch in a way that a replayed batch (after a failure or restart)
overwrites its own output or finds its rows already stored, so nothing is
counted twice.
"""
