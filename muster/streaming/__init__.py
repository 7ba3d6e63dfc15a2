"""Incremental jobs built on Structured Streaming.

Each run processes the input files not yet consumed by earlier runs with the same ``output``, then stops.
Corrections can arrive years late, so the jobs use no watermarks: state is stored in warehouse tables,
and each micro-batch recomputes only the affected part of the result. Batch processing is idempotent,
so a job can safely be stopped at any point.
"""
