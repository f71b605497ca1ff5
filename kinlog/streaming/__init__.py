"""Structured Streaming runs of the batch jobs.

Each stream reads a raw table with its explicit schema, processes every
micro-batch with the batch operators in ``foreachBatch``, and writes to
sinks keyed by the batch ID: a replayed batch overwrites exactly what it
wrote before, so a restart from the checkpoint never duplicates rows.
"""
